"""Build chat transcripts from messages that quote each other, as in email and forums. Uses DataFrame functions only.

Quoted passages are normalised, hashed and joined to the latest earlier message that contains them
unquoted, which produces a reply tree. The tree is split into *branches*, in which each message
replies to the previous one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.batches import text_or_empty
from airledger.operators.joins import lookup
from airledger.runtime import materialize, scratch

_MESSAGE = ["scope", "seq"]
_TURNS_PER_BLOCK = 4096
_MARKERS = r"^[> \t]*>"
_NO_LETTER = r"[^\p{L}\p{N}]+"
_SENTENCE_END = r"[.!?…]\s|[。！？]"
# Consecutive non-blank lines with the same quote markers.
_PARAGRAPH = r"(?md)^((?:[ \t]*+>)*+)[ \t\r]*+[^>\n].*+(?:\n\1[ \t\r]*+[^>\n].*+)*+"
# A line such as "On Monday, Kim wrote:" directly above a quote.
_ATTRIBUTION = r"(?md)^.*+(?<=(?:wrote|writes|said|schrieb|écrit|escribió) ?:[ \t\r]{0,3})\n(?=\s*+>)"
_QUOTE = r"(?md)^[ \t]*+>.*+(?:\n\s*?(?=^.|\z)|\z)"
# Code lines that look like quotes are masked with a leading Unicode noncharacter, which is reserved for internal use.
_FENCE, _CODE_MARK = "\n```", "\ufdd0"
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"


def _quote_level(passage: Column) -> Column:
    return F.regexp_count(F.regexp_extract(passage, _MARKERS, 0), F.lit(">"))


def _fingerprint_passages(text: Column) -> Column:
    """Return ``level, hash, chars`` for each line, paragraph and sentence, using only its letters and digits.

    Paragraphs and sentences are included so that a quote still matches if it is rewrapped or taken from a longer line.
    """

    def tag_quote_level(passage: Column) -> Column:
        return F.struct(
            _quote_level(passage).alias("level"), F.lower(passage).alias("said")
        )

    def split_sentences(passage: Column) -> Column:
        sentences = F.split(passage["said"], _SENTENCE_END)
        normalised = F.transform(
            sentences, lambda sentence: F.regexp_replace(sentence, _NO_LETTER, "")
        )
        return F.struct(passage["level"].alias("level"), normalised.alias("sentences"))

    def build_digests(passage: Column) -> Column:
        candidates = F.array_union(
            passage["sentences"], F.array(F.array_join(passage["sentences"], ""))
        )
        return F.transform(
            candidates,
            lambda candidate: _build_passage_digest(passage["level"], candidate),
        )

    passages = F.array_union(F.split(text, "\n"), _split_paragraphs(text))
    return F.flatten(
        reduce(F.transform, (tag_quote_level, split_sentences, build_digests), passages)
    )


def _mask_false_quotes(text: Column) -> Column:
    """Mask lines that only look quoted: fenced code, a leading ``>=``, or ``>>>`` when there is no shallower quote."""

    def mask_if_fenced(part: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, part).otherwise(
            F.regexp_replace(part, r"\n(?=[ \t]*+>)", "\n" + _CODE_MARK)
        )

    parts = F.transform(F.split(F.concat(F.lit("\n"), text), _FENCE), mask_if_fenced)
    masked = F.when(
        text.contains(_FENCE[1:]), F.substr(F.array_join(parts, _FENCE), F.lit(2))
    ).otherwise(text)
    has_shallow_quote = text.rlike(r"(?md)^[ \t]*+>>?+(?![>=])")
    false_quote_pattern = F.when(has_shallow_quote, r"(?md)^(?=[ \t]*+>=)").otherwise(
        r"(?md)^(?=[ \t]*+>(?:=|>>))"
    )
    return F.regexp_replace(masked, false_quote_pattern, F.lit(_CODE_MARK))


def _build_passage_digest(level: Column, normalised: Column) -> Column:
    return F.struct(
        level.alias("level"),
        F.xxhash64(normalised).alias("hash"),
        F.length(normalised).alias("chars"),
    )


def _split_paragraphs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_PARAGRAPH), 0)


def _select_passages(text: Column, fingerprints: Column, min_chars: int) -> Column:
    """Keep ``fingerprints`` of at least ``min_chars``, falling back to the full text of any quote level that has none.

    The fallback covers short messages and short quotes. Inline replies can separate several short quotes,
    so each quoted paragraph is also fingerprinted individually.
    """

    def fingerprint_level(level: Column) -> Column:
        paragraphs = F.filter(
            _split_paragraphs(text), lambda paragraph: _quote_level(paragraph) == level
        )
        candidates = F.array_union(
            F.array(F.array_join(paragraphs, "\n")),
            F.filter(paragraphs, lambda _: level > 0),
        )
        return F.transform(
            candidates, lambda passage: _build_passage_digest(level, normalise(passage))
        )

    def normalise(passage: Column) -> Column:
        alphanumeric = F.regexp_replace(F.lower(passage), _NO_LETTER, "")
        return F.when(alphanumeric != "", alphanumeric).otherwise(
            F.regexp_replace(passage, r"[\s>]+", "")
        )

    long_passages = F.filter(
        fingerprints, lambda passage: passage["chars"] >= min_chars
    )
    fallbacks = F.flatten(
        F.transform(
            F.array_except(fingerprints["level"], long_passages["level"]),
            fingerprint_level,
        )
    )
    return F.concat(
        long_passages, F.filter(fallbacks, lambda passage: passage["chars"] > 0)
    )


def _parse_messages(messages: DataFrame, min_chars: int) -> DataFrame:
    """Extract each message's unquoted ``text`` and the hashes of its ``passages``. Quoted text is never shuffled."""
    raw_text = F.col("whole")
    cleaned_text = F.col("bare")
    turn = F.col("turn").cast("long")
    df = messages.select(
        "conv_id", turn, F.col("role").cast("string"), text_or_empty().alias("whole")
    )
    df = df.withColumn(
        "bare", F.regexp_replace(_mask_false_quotes(raw_text), _ATTRIBUTION, "")
    )
    df = df.withColumn(
        "cut",
        F.regexp_replace(cleaned_text, rf"{_QUOTE}|^{_CODE_MARK}(?=[ \t]*+>)", ""),
    )
    passages = _select_passages(cleaned_text, F.col("described"), min_chars)
    df = df.withColumn("described", _fingerprint_passages(cleaned_text))
    unquoted_text = F.when(F.col("cut") == raw_text, raw_text).otherwise(
        F.btrim("cut", F.lit(" \t\r\n"))
    )
    output_cols = (
        unquoted_text.alias("text"),
        F.xxhash64(raw_text).alias("digest"),
        passages.alias("passages"),
    )
    return df.select(F.struct("conv_id").alias("scope"), "turn", "role", *output_cols)


def _with_sequence_numbers(parsed: DataFrame) -> DataFrame:
    """Deduplicate messages and number them within each conversation as ``seq``.

    The window over messages is partitioned by block of turns to limit partition size.
    """
    turn = F.col("turn")
    dedup_key = F.struct("turn", "role", "text", "digest")
    # Messages with a null turn are hashed into blocks that sort after all others.
    null_turn_block = 2**62 + F.pmod("digest", F.lit(_TURNS_PER_BLOCK))
    df = parsed.withColumn(
        "block",
        F.coalesce(turn - F.pmod(turn, F.lit(_TURNS_PER_BLOCK)), null_turn_block),
    )
    block_window = Window.partitionBy("scope", "block").orderBy(
        "turn", "role", "text", "digest"
    )
    is_first = ~dedup_key.eqNullSafe(F.lag(dedup_key).over(block_window))
    df = df.withColumns(
        {"inside": F.dense_rank().over(block_window), "is_first": is_first}
    )
    df = materialize(df.filter("is_first"))
    block_sizes = df.groupBy("scope", "block").agg(F.count("*").alias("size"))
    offset = F.sum("size").over(Window.partitionBy("scope").orderBy("block")) - F.col(
        "size"
    )
    block_offsets = materialize(
        block_sizes.select("scope", "block", offset.alias("before")).filter(
            F.col("before") > 0
        )
    )
    seq = F.coalesce("before", F.lit(0)) + F.col("inside")
    return lookup(df, block_offsets, ["scope", "block"]).select(
        "scope", seq.alias("seq"), "turn", "role", "text", "passages"
    )


def _find_quote_sources(messages: DataFrame) -> DataFrame:
    """Return each quoted passage with ``quoted``, the latest earlier message that contains it unquoted, or null.

    The window is partitioned by block of messages. Only multi-block conversations need a lookup in earlier blocks.
    """
    keys = ["hash", "scope", "block"]
    source_seq = F.when(F.col("level") == 0, F.col("seq"))
    with_block = messages.select(
        *_MESSAGE, F.floor(F.col("seq") / _TURNS_PER_BLOCK).alias("block"), "passages"
    )
    passages = with_block.select(*_MESSAGE, "block", F.inline("passages"))
    block_window = (
        Window.partitionBy(keys)
        .orderBy("seq")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    quotes = passages.withColumn("quoted", F.max(source_seq).over(block_window)).filter(
        F.col("level") > 0
    )
    if (
        multi_block_convs := with_block.filter(F.col("block") > 0)
        .select("scope")
        .distinct()
    ).isEmpty():
        return quotes
    earlier_blocks = (
        Window.partitionBy("hash", "scope")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sources = (
        lookup(passages, multi_block_convs, ["scope"], "left_semi")
        .groupBy(keys)
        .agg(F.max(source_seq).alias("last"))
    )
    sources = sources.select(
        *keys, F.max("last").over(earlier_blocks).alias("before")
    ).dropna(subset="before")
    return lookup(quotes, materialize(sources), keys).withColumn(
        "quoted", F.coalesce("quoted", "before")
    )


def _find_quoted_parents(messages: DataFrame) -> DataFrame:
    """Pick each message's parent as ``quoted``, by outermost quote level, then most characters quoted, then recency."""
    matched_quotes = _find_quote_sources(messages).dropna(subset="quoted")
    candidates = matched_quotes.groupBy(*_MESSAGE, "quoted", "level").agg(
        F.sum("chars").alias("chars")
    )
    priority = F.struct(-F.col("level"), "chars", "quoted")
    return candidates.groupBy(*_MESSAGE).agg(
        F.max_by("quoted", priority).alias("quoted")
    )


def _assign_branches(replies: DataFrame) -> DataFrame:
    """Compute each message's ``head, position`` by pointer jumping. A message's first reply continues its branch."""
    first_replies = (
        replies.filter(F.col("parent") > 0)
        .groupBy("scope", "parent")
        .agg(F.min("seq").alias("seq"))
    )
    continues_branch = F.col("parent").isNotNull()
    state = materialize(
        replies.select(*_MESSAGE)
        .join(first_replies, _MESSAGE, "left")
        .select(
            *_MESSAGE,
            F.coalesce("parent", "seq").alias("head"),
            continues_branch.cast("long").alias("position"),
            (~continues_branch).alias("done"),
        )
    )
    finished = []
    while not (pending := state.filter(~F.col("done"))).isEmpty():
        pointers = reduce(DataFrame.union, finished, state).toDF(
            "scope", "head", "next_head", "further", "arrived"
        )
        finished.append(state.filter("done"))
        joined = pending.join(pointers, ["scope", "head"])
        position = F.col("position") + F.col("further")
        state = joined.select(*_MESSAGE, "next_head", position, "arrived").toDF(
            *state.columns
        )
        state = materialize(state)
    return reduce(DataFrame.union, finished, state).drop("done")


def link_replies(messages: DataFrame, min_chars: int = 10) -> DataFrame:
    """Deduplicate ``conv_id, turn, role, text`` rows, strip their quotes and add their position in the reply tree.

    ``seq`` numbers a conversation's messages from 1, ordered by turn (nulls last), role and text.
    ``parent`` is the ``seq`` that a message replies to: the quoted message if ``linked``, otherwise
    the previous one. ``branch`` is the ``seq`` of the branch's first message, and ``position`` is the
    offset from it.

    Quotes are lines that start with ``>`` and are not code. They are matched by line, paragraph and
    sentence within the same conversation, ignoring case, whitespace and punctuation. A match needs at
    least ``min_chars`` letters and digits; a shorter quote must match a whole message. A passage found
    in several messages is attributed to the nearest earlier one, and ties between equally quoted
    messages go to the latest.

    A null text is treated as empty, a null role stays null, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input gives empty output.
    """
    numbered = _with_sequence_numbers(_parse_messages(messages, min_chars))
    with scratch(messages.sparkSession) as persist:
        replies = numbered.select(*_MESSAGE).join(
            _find_quoted_parents(numbered), _MESSAGE, "left"
        )
        parent = F.coalesce("quoted", F.nullif(F.col("seq") - 1, F.lit(0)))
        linked = F.col("quoted").isNotNull()
        replies = materialize(
            replies.select(*_MESSAGE, parent.alias("parent"), linked.alias("linked"))
        )
        reply_tree = persist(replies.join(_assign_branches(replies), _MESSAGE))
    tree_cols = "seq", "parent", "linked", F.col("head").alias("branch"), "position"
    return numbered.join(reply_tree, _MESSAGE).select(
        "scope.conv_id", "turn", "role", "text", *tree_cols
    )


def build_transcripts(replies: DataFrame, max_messages: int = 256) -> DataFrame:
    """Aggregate the output of ``link_replies`` into ``conv_id, branch, part, answers, turns, n_linked, chat``.

    Each row is one branch in reply order. Longer branches are split into parts of up to ``max_messages``
    messages, so nothing is dropped. ``answers`` is the ``seq`` that the row's first message replies to.
    ``chat`` is ChatML: a null role defaults to ``user``, and ChatML markers inside a message are escaped
    by inserting a space.
    """
    role = F.coalesce("role", F.lit("user"))
    escaped = F.regexp_replace(
        F.concat(role, F.lit("\n"), "text"), r"<\|(?=im_(?:start|end)\|>)", "<| "
    )
    chatml_turn = F.concat(F.lit(_TURN_START), escaped, F.lit(_TURN_END + "\n")).alias(
        "chat"
    )
    part = F.floor(F.col("position") / max_messages).alias("part")
    sorted_messages = F.array_sort(
        F.collect_list(F.struct("position", "turn", "parent", chatml_turn))
    ).alias("messages")
    parts = replies.groupBy("conv_id", "branch", part).agg(
        sorted_messages, F.count_if("linked").alias("n_linked")
    )
    messages = F.col("messages")
    first_parent = messages[0]["parent"].alias("answers")
    chat = F.array_join(messages["chat"], "").alias("chat")
    return parts.select(
        "conv_id",
        "branch",
        "part",
        first_parent,
        messages["turn"].alias("turns"),
        "n_linked",
        chat,
    )
