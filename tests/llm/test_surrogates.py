"""Tests that surrogates preserve type, format, uniqueness and coreference. All personal data here is synthetic."""

import re
import string
from itertools import count, product

import pytest

from airledger.llm.personal_data import (
    GIVEN_NAMES,
    generate_surrogate,
    entity_id,
    find_mentions,
    substitute_given_name,
)
from airledger.llm.surrogates import pseudonymise, replace_mentions
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text
from tests.made_up import collect_tuples

KEY = b"made up for the test"

CASES = [
    (
        "email",
        "write to ",
        "zoë.92@mail3.example.com",
        ".",
        r"[a-z]{3}\.\d\d@example\.(com|net|org)",
    ),
    ("phone", "call +1 ", "(788) 555-0142", " now", r"\(\d{3}\) \d{3}-\d{4}"),
    ("phone", "+49 ", "30 5550 1234", "", r"\d\d \d{4} \d{4}"),
    ("card", "paid with ", "4111 1111 1111 1111", ",", r"4\d{3}( \d{4}){3}"),
    ("card", "", "9859476043669043", "!!", r"9\d{15}"),
    ("card", "amex ", "378282246310005", "", r"3\d{14}"),
    ("ssn", "no. ", "078-05-1120", "", r"\d{3}-\d\d-\d{4}"),
    ("iban", "", "DE89 3704 0044 0532 0130 00", " please", r"DE\d\d( \d{4}){4} \d\d"),
    ("ipv4", "from ", "192.0.2.17", ".", r"\d+(\.\d+){3}"),
    ("ipv6", "", "2001:db8:0:0:0:ff00:42:8329", "", r"[0-9a-f]{4}(:[0-9a-f]+){7}"),
    (
        "secret",
        'token = "',
        "0123456789abcdef0123456789abcdef01234567",
        '"',
        "[0-9a-f]{40}",
    ),
    ("secret", "AKIA", "IOSFODNN7EXAMPLE", "", r"[A-Z]{8}\d[A-Z]{7}"),
    (
        "secret",
        f"{'PAYMENTS_PRODUCTION_' * 9}API_KEY=",
        "x" * 300 + "7",
        "",
        r"[a-z]{300}\d",
    ),
    (
        "secret",
        "-----BEGIN PRIVATE KEY-----\n",
        "bWFkZSB1\ncA==",
        "\n-----END PRIVATE KEY-----",
        r"\w{8}\n\w\w==",
    ),
    ("phone", "ring 0", "20 7946 0958", ".", r"\d\d \d{4} \d{4}"),
    ("ipv6", "[", "2001:db8::8a2e:370:7334", "]", r"[0-9a-f]{4}(:[0-9a-f]+){7}"),
    ("surname", "Dr. ", "O'Neill", " came", "[A-Z][a-z]+"),
]


@pytest.mark.parametrize(("kind", "before", "value", "after", "shape"), CASES)
def test_surrogate_preserves_format_and_depends_on_key(
    kind, before, value, after, shape
):
    text, [(detected_kind, start, end)] = replace_mentions(
        before + value + after, KEY, {}
    )
    assert (detected_kind, text[:start], text[end:]) == (kind, before, after)
    assert re.fullmatch(shape, text[start:end]) and value not in text
    assert [mention.kind for mention in find_mentions(text)] == [kind]
    assert replace_mentions(before + value + after, b"another key", {})[0] != text


@pytest.mark.parametrize(
    "text",
    [
        make_text(1).title(),
        "3.14.1, 1.2.3.4.5, 2021-03-04 and 0.1234567890123456",
        "token = unknown; a@b",
        "Anna went.",
    ],
)
def test_finds_no_mentions_in_text_without_pii(text):
    assert find_mentions(text) == []


def test_name_surrogates_preserve_gender_script_and_coreference():
    text, _ = replace_mentions(
        "Then Anna Weber met Ms. Weber's son. Anna left. Иван Петров и Ольга Петрова",
        KEY,
        {},
    )
    names = re.fullmatch(
        r"Then (\w+) (\w+) met Ms\. \2's son\. \1 left\. (\w+) ([А-Я][а-я]+)ов и (\w+) \4ова",
        text,
    )
    assert names[1] in GIVEN_NAMES["latin", "female"].split() and names[2].isascii()
    assert (
        names[3] in GIVEN_NAMES["cyrillic", "male"].split()
        and names[5] in GIVEN_NAMES["cyrillic", "female"].split()
    )
    assert not re.search("Anna|Weber|Иван|Петров|Ольга", text)
    all_given_names = " ".join(GIVEN_NAMES.values()).split()
    assert sorted(
        substitute_given_name(KEY, name) for name in all_given_names
    ) == sorted(all_given_names)


@pytest.mark.parametrize(
    "text",
    [
        "Later, Anna went to New York.",
        "Dear Valued Customer",
        "rows[1::2] and face::add",
    ],
)
def test_no_false_positives_for_names_or_ip_addresses(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize(
    ("before", "name", "after"),
    [
        ("", "Kevin Smith", ""),
        ("ask ", "Oluwaseun Sharma", " first"),
        ("My name is ", "Ngozi Adeyemi", "."),
        ("Kind regards,\n", "Tuomas Virtanen", ""),
        ("as ", "Xiomara Quispe", " wrote"),
        ("", "Weber, Anna", ": present"),
        ("", "ANNA WEBER", ""),
    ],
)
def test_detects_names_from_context(before, name, after):
    text, spans = replace_mentions(before + name + after, KEY, {})
    assert len(spans) == 2 and text.startswith(before) and text.endswith(after)
    assert (
        not set(name.replace(",", "").split()) & set(re.findall(r"\w+", text))
        and text.isupper() == name.isupper()
    )


def test_replaces_surname_across_documents_unless_mostly_used_as_common_word(
    either_spark,
):
    texts = [
        "Anna Weber met Mr. Long.",
        "Weber's turn.",
        "WEBER",
        "Long ago.",
        "a long way",
        "so long",
        "not long",
    ]
    actual = [
        text
        for _, text in collect_tuples(
            pseudonymise(documents(either_spark, enumerate(texts)), KEY),
            "doc_id",
            "text",
        )
    ]
    surname = actual[0].split()[1]
    assert surname != "Weber" and "Long" not in actual[0]
    assert actual[1:] == [f"{surname}'s turn.", surname.upper(), *texts[3:]]


def test_format_variants_of_same_entity_share_surrogate():
    text, _ = replace_mentions(
        "+1 (788) 555-0142 or 788.555.0142; Kim@Example.org or kim@example.org", KEY, {}
    )
    assert re.fullmatch(r"\+1 \((\d+)\) (\d+)-(\d+) or \1\.\2\.\3; (\S+) or \4", text)
    text, _ = replace_mentions(
        "+44 20 7946 0958 or 020 7946 0958; 2001:db8::1 or 2001:0db8:0:0:0:0:0:1",
        KEY,
        {},
    )
    assert (
        re.fullmatch(r"\+44 (.+) or 0\1; (\S+) or \2", text)
        and "7946" not in text
        and "db8" not in text
    )


def test_resolves_surrogate_collisions_across_documents(either_spark):
    # A two-letter local part allows only about 1,300 surrogates, so first attempts collide with each other and with real values.
    originals = [
        f"{a}{b}@example.com" for a, b in product(string.ascii_lowercase[:12], repeat=2)
    ]
    assert len({replace_mentions(address, KEY, {})[0] for address in originals}) < len(
        originals
    )
    rows = [
        (i, f"{address} and {originals[i - 1]}") for i, address in enumerate(originals)
    ]
    pseudonymised_df = pseudonymise(documents(either_spark, rows), KEY)
    pairs = [
        text.split(" and ")
        for _, text in collect_tuples(pseudonymised_df, "doc_id", "text")
    ]
    surrogates = [first for first, _ in pairs]
    assert len(set(surrogates)) == len(originals) and not set(surrogates) & set(
        originals
    )
    assert [second for _, second in pairs] == surrogates[-1:] + surrogates[:-1]

    used_values = set(originals)
    expected = dict(zip(originals, originals, strict=True))
    attempts = count()
    pending = sorted(originals, key=lambda address: entity_id(KEY, "email", address))
    while pending:
        attempt = next(attempts)
        batch = pending
        pending = []
        for address in batch:
            expected[address] = generate_surrogate(
                "email", expected[address], entity_id(KEY, "email", address), attempt
            )
            pending += [address] * (expected[address] in used_values)
            used_values.add(expected[address])
    assert surrogates == list(expected.values())


def test_edge_case_rows_pass_through_unchanged(spark):
    df = documents(spark, EDGE_CASE_ROWS)
    assert collect_tuples(pseudonymise(df, KEY)) == [
        (*row, []) for row in collect_tuples(df, "doc_id", "text")
    ]
    assert pseudonymise(documents(spark, []), KEY).isEmpty()
