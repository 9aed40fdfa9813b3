"""Detect personal data (PII) in text and generate keyed, format-preserving surrogates of the same type."""

import hashlib
import hmac
import ipaddress
import re
import string
import unicodedata
from collections.abc import Collection, Iterator
from itertools import count
from typing import NamedTuple

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Aisha Alice Amanda Amelia Anna Ashley Barbara Camille Carmen Charlotte Chloé Claire Elena Elizabeth Emily "
        "Emma Fatima Giulia Hannah Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret "
        "Maria María Marie Mary Michelle Nancy Olga Olivia Patricia Petra Priya Sandra Sarah Sofia Sophie Susan Ursula"
    ),
    ("latin", "male"): (
        "Ahmed Alexander Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David François George "
        "Giovanni Hans Henry Hiroshi Jacques James Jason Javier John José Joseph Juan Jürgen Kevin Klaus Lucas Luis "
        "Marco Matthew Michael Miguel Mohammed Paul Peter Pierre Rahul Richard Robert Stefan Steven Thomas William "
        "Wolfgang"
    ),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης",
}
# Honorifics that precede a surname.
_TITLES = frozenset(
    "Mr Mrs Ms Miss Mx Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
)
# Common surnames that are not also common words. A match implies that the preceding word is a given name.
_SURNAMES = frozenset(
    "Chen Davis Dubois García Garcia Johnson Jones Khan Kumar López Martínez Müller Nguyen Patel Rodríguez Rossi "
    "Schmidt Sharma Silva Singh Smith Tanaka Wang Williams Wilson Zhang".split()
)
# Capitalised non-name words that commonly start a sentence or appear in place of a name.
_NAME_STOPWORDS = frozenset(
    "After All An And As At Both But By Customer Dear Everyone For Friend From He Hello Her Hi His If In It Madam My "
    "Of On Our She Sir So Team Thanks That The Their Then They This To We When While With World You Your".split()
)
# Gendered surname suffixes. They are preserved so that masculine and feminine forms share a surrogate stem.
_SURNAME_SUFFIX_RE = re.compile(
    r"(?<=..)(?:ова|ева|ина|ская|ов|ев|ин|ский|όπουλος|οπούλου|ος|ου|ης|ska|ski|ová|dóttir)$"
)
_GIVEN_NAME_SUFFIX_RE = re.compile(r"(?<=..)[aeoаяαη]$")
# Consonants and vowels of each script.
_LETTERS_BY_SCRIPT = {
    "latin": ("bcdfghklmnprstvz", "aeiou"),
    "cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "greek": ("βγδζκλμνπρτφ", "αειου"),
}
_EMAIL_DOMAINS = ("example.com", "example.net", "example.org")

_GROUP_BY_GIVEN_NAME = {
    name: group for group, names in GIVEN_NAMES.items() for name in names.split()
}
_UPPER = "A-ZÀ-ÖØ-ÞĀ-ŽΆ-ΫЀ-Я"
_LOWER = "a-zß-öø-ÿĀ-žά-ώа-џ"
_NAME_TAIL_PATTERN = rf"(?:(?:'|a?c)[{_UPPER}])?(?:[{_LOWER}]++|[{_UPPER}]{{2,}}+)"
_NAME_PATTERN = rf"[{_UPPER}](?<!\w.){_NAME_TAIL_PATTERN}(?:-[{_UPPER}]{_NAME_TAIL_PATTERN})?(?![\w@])"
_NAME_SEQUENCE_RE = re.compile(
    rf"({_NAME_PATTERN})(?=([.,]? )(?:[{_UPPER}]\. )?({_NAME_PATTERN})(?: ({_NAME_PATTERN}))?)"
)
_NAME_RE = re.compile(_NAME_PATTERN)
# Context cues that identify two capitalised words as a name when they appear immediately before or after them.
_NAME_LEFT_CONTEXTS = (
    "name is ",
    "name: ",
    "i am ",
    "i'm ",
    "dear ",
    "regards,\n",
    "regards, ",
    "sincerely,\n",
    "sincerely, ",
    "from: ",
    "author: ",
    "written by ",
    "posted by ",
    "signed by ",
    "ich heiße ",
    "je m'appelle ",
    "me llamo ",
)
_NAME_RIGHT_CONTEXT_RE = re.compile(
    r" (?:said|says|wrote|writes|told|replied|was born)\b|, aged [0-9]| <[\w.%+-]++@"
)
_PRIVATE_KEY_RE = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----\s*+(.+?)(?:\s?-----END |\Z)",
    re.DOTALL,
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_STRUCTURED_PII_RE = re.compile(
    "(?<![\\w+])(?:"
    + "|".join(
        [
            r"(?<![.%-])(?P<email>[\w.%+-]++@[\w-]++(?:\.[\w-]++)++)",
            r"""(?i:\w*(?:token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key))["']?\s?[=:]\s?["']?"""
            r"(?P<secret>(?=[^\s\"'0-9]*+[0-9])[\w/+=!@#$%^&*-]{8,})",
            r"(?:AKIA|gh[pousr]_|sk[-_](?:live_|test_)?|xox[abps]-)"
            r"(?P<secret_>(?=[a-z_-]*+[0-9A-Z])[A-Za-z0-9-]{16,})",
            r"(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)(?!\w)",
            r"(?P<card>[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}|(?<![0-9]\.)[0-9]{13,19})(?!\w)",
            r"(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?!\w)",
            rf"(?<![0-9]\.)(?P<ipv4>{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}})(?!\w|\.[0-9])",
            r"(?P<ipv6>[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){7})(?!\w)",
            r"(?P<ipv6_>(?=[a-fA-F]*[0-9])[0-9a-fA-F]{4}(?::{1,2}[0-9a-fA-F]{1,4}){1,6})(?!\w)",
            r"(?:\+1[ .-]?)?(?P<phone>(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})(?![0-9])",
            r"\+(?:1|[0-9]{1,3}(?=[ .(-])|[0-9]{2})[ .-]?(?P<phone_>\(?[0-9](?:\)?[ .-]?[0-9]){6,11})(?![0-9])",
            r"(?<![0-9][ .-])\(?0(?P<phone__>[1-9](?:[0-9]{1,3}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4}|(?:[ .][0-9]{2}){4}))"
            r"(?![ .-]?[0-9])",
        ]
    )
    + ")"
)
_PII_PREFILTER_RE = re.compile(r"[0-9@_]|AKIA|sk-")


class Mention(NamedTuple):
    """A span of personal data. ``value`` is the normalised form shared by all spellings of an entity."""

    start: int
    end: int
    kind: str
    value: str


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _expand_ipv6(address: str) -> str | None:
    """Expand an IPv6 address to eight groups without leading zeros, or return None if it is invalid."""
    try:
        return ":".join(
            f"{int(group, 16):x}"
            for group in ipaddress.IPv6Address(address).exploded.split(":")
        )
    except ValueError:
        return None


def _find_structured_mentions(text: str) -> Iterator[Mention]:
    """Yield structured PII mentions. Lines are prefiltered so that most prose skips the expensive regex."""
    yield from (
        Mention(*match.span(1), "secret", match[1])
        for match in _PRIVATE_KEY_RE.finditer(text)
    )
    end = 0
    while prefilter_match := _PII_PREFILTER_RE.search(text, end):
        start = text.rfind("\n", 0, prefilter_match.start()) + 1
        end = text.find("\n", prefilter_match.start()) % (len(text) + 1)
        for match in _STRUCTURED_PII_RE.finditer(text, start, end):
            kind = match.lastgroup.rstrip("_")
            value = match[match.lastgroup]
            if kind == "email":
                value = value.lower()
            elif kind == "ipv6":
                if not (value := _expand_ipv6(value)):
                    continue
            elif kind in ("iban", "card", "ssn", "phone"):
                value = "".join(filter(str.isalnum, value))
            if kind == "iban" and _iban_remainder(value) != 1:
                continue
            # Treat any 16-digit number as a card to allow for typos; other lengths must pass the Luhn check.
            if kind == "card" and len(value) != 16 and not _passes_luhn(value):
                continue
            yield Mention(*match.span(match.lastgroup), kind, value)


def _normalise_case(word: str) -> str:
    return word.title() if word.isupper() else word


def detect_names(text: str) -> dict[str, str]:
    """Return a mapping from each case-normalised name detected in the text to its kind.

    A word is a name if it follows a title or a known given name, or precedes a common surname. Any two
    capitalised words are a name after an introductory phrase, or before a reporting verb or an email address.
    """
    kind_by_name = {}
    for match in _NAME_SEQUENCE_RE.finditer(text):
        first, separator, second, third = map(_normalise_case, match.groups(""))
        if second in _TITLES or first in _NAME_STOPWORDS or second in _NAME_STOPWORDS:
            continue
        if first in _TITLES:
            given_name, surname = (second, third) if third else (None, second)
        elif (
            separator == ", "
            and second in _GROUP_BY_GIVEN_NAME
            and first not in _GROUP_BY_GIVEN_NAME
            and not third
        ):
            # A following lowercase word suggests a sentence opener ("Later, Anna left"), not "Surname, Given".
            if (
                first not in _SURNAMES
                and text[match.end(3) : match.end(3) + 2].islower()
            ):
                continue
            given_name, surname = second, first
        elif separator == " " and (
            first in _GROUP_BY_GIVEN_NAME
            or second in _SURNAMES
            or text[max(match.start() - 16, 0) : match.start()]
            .lower()
            .endswith(_NAME_LEFT_CONTEXTS)
            or _NAME_RIGHT_CONTEXT_RE.match(text, match.end(3))
        ):
            given_name, surname = first, second
        else:
            continue
        kind_by_name.setdefault(surname, "surname")
        if given_name:
            kind_by_name[given_name] = (
                "given_name" if given_name in _GROUP_BY_GIVEN_NAME else "rare_name"
            )
    return kind_by_name


def _find_name_mentions(text: str, surnames: Collection[str]) -> Iterator[Mention]:
    """Yield every mention of the detected names and the supplied ``surnames``, excluding gendered suffixes."""
    kind_by_name = dict.fromkeys(
        map(_normalise_case, surnames), "surname"
    ) | detect_names(text)
    for match in _NAME_RE.finditer(text) if kind_by_name else ():
        if kind := kind_by_name.get(name := _normalise_case(match[0])):
            stem = {
                "surname": _SURNAME_SUFFIX_RE.sub("", name),
                "rare_name": _GIVEN_NAME_SUFFIX_RE.sub("", name),
            }.get(kind, name)
            yield Mention(
                match.start(), match.end() - len(name) + len(stem), kind, stem
            )


def find_mentions(text: str, surnames: Collection[str] = ()) -> list[Mention]:
    """Return non-overlapping PII mentions sorted by position. ``surnames`` lists additional known surnames."""
    mentions = []
    for mention in sorted(
        [*_find_structured_mentions(text), *_find_name_mentions(text, surnames)],
        key=lambda m: (m.start, -m.end),
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def entity_id(key: bytes, kind: str, value: str) -> bytes:
    """Return a truncated HMAC that identifies an entity without revealing its value."""
    return hmac.digest(key, f"{kind}:{value}".encode(), "sha256")[:16]


def substitute_given_name(key: bytes, name: str) -> str:
    """Map a name to another of the same script and gender, using a keyed cyclic permutation to avoid collisions."""
    cycle = sorted(
        GIVEN_NAMES[_GROUP_BY_GIVEN_NAME[name]].split(),
        key=lambda candidate: entity_id(key, "given_name", candidate),
    )
    return cycle[(cycle.index(name) + 1) % len(cycle)]


def _detect_script(character: str) -> str:
    script = unicodedata.name(character, "").partition(" ")[0].lower()
    return script if script in _LETTERS_BY_SCRIPT else "latin"


def _randomise_characters(template: str, random_ints: Iterator[int]) -> str:
    """Randomise digits and letters, preserving character class, script and case. Hexadecimal stays hexadecimal."""
    is_hex = all(character in string.hexdigits + ":-" for character in template)
    result = []
    for character in template:
        if character.isdigit():
            choices = string.digits
        elif character.isalpha():
            choices = (
                "abcdef"
                if is_hex
                else "".join(_LETTERS_BY_SCRIPT[_detect_script(character)])
            )
        else:
            choices = character
        choice = choices[next(random_ints) % len(choices)]
        result.append(choice.upper() if character.isupper() else choice)
    return "".join(result)


def generate_surrogate(
    kind: str, template: str, entity_digest: bytes, attempt: int = 0
) -> str:
    """Generate a surrogate of ``kind`` in the format of ``template``, either the real value or an earlier surrogate.

    Surnames, rare names and email addresses get longer every third attempt, so that collisions are
    eventually resolved even for the shortest values.
    """
    blocks = (
        hashlib.sha512(b"%b %d %d" % (entity_digest, attempt, block)).digest()
        for block in count()
    )
    random_ints = (
        block[i] << 8 | block[i + 1] for block in blocks for i in range(0, 64, 2)
    )
    should_lengthen = attempt > 0 and attempt % 3 == 0
    if kind in ("surname", "rare_name"):
        letters = _LETTERS_BY_SCRIPT[_detect_script(template[0])]
        length = max(len(template) | 1, 5) + 2 * should_lengthen
        return "".join(
            letters[i % 2][next(random_ints) % len(letters[i % 2])]
            for i in range(length)
        ).capitalize()
    if kind == "email":
        return f"{_randomise_characters(template.partition('@')[0] + '0' * should_lengthen, random_ints)}@{_EMAIL_DOMAINS[next(random_ints) % 3]}"
    if kind == "ipv4":
        return ".".join(
            str(1 + next(random_ints) % limit) for limit in (223, 254, 254, 254)
        )
    if kind == "iban":
        account = _randomise_characters(template[4:], random_ints)
        return f"{template[:2]}{98 - _iban_remainder(template[:2] + '00' + account):02}{account}"
    if kind == "card":
        payload = template[0] + _randomise_characters(template[1:-1], random_ints)
        candidates = [
            payload + digit
            for digit in string.digits
            if _passes_luhn(payload + digit) == _passes_luhn(template)
        ]
        return candidates[next(random_ints) % len(candidates)]
    return _randomise_characters(template, random_ints)


def match_mention_format(kind: str, surrogate: str, mention_text: str) -> str:
    """Apply the original mention's separators or capitalisation to its surrogate."""
    if kind in ("iban", "card", "ssn", "phone"):
        characters = iter(surrogate)
        return "".join(
            next(characters) if character.isalnum() else character
            for character in mention_text
        )
    return (
        surrogate.upper() if kind != "secret" and mention_text.isupper() else surrogate
    )
