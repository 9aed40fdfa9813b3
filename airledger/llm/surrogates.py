"""Pseudonymisation of personal data with keyed surrogates that are unique and consistent across a corpus.

An entity's initial surrogate is derived deterministically from the key and its value, so tasks need no
coordination. Spark then finds surrogates that collide with a real value in the corpus or with another
entity's surrogate, and regenerates them until no collisions remain. It also joins surnames detected in any
text against the words of all other texts. Intermediate tables hold keyed digests, never real values.
"""

from collections.abc import Collection
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.batches import map_texts, to_python_strings, text_or_empty
from airledger.llm.personal_data import (
    generate_surrogate,
    entity_id,
    find_mentions,
    detect_names,
    substitute_given_name,
    match_mention_format,
)
from airledger.operators.joins import lookup
from airledger.runtime import materialize, scratch

_MAX_ATTEMPTS = 64
_CANDIDATE_SCHEMA = (
    "struct<kind: string, entity: binary, surrogate: string, claim: binary>"
)
_WORD_PATTERN = r"\p{L}++(?:(?:(?<=\b\p{Lu})'|-)\p{Lu}\p{L}++)?"


def _keyed_word_hash(word: Column, key: bytes) -> Column:
    return F.xxhash64(F.lit(entity_id(key, "word", "")), F.lower(word))


def _detect_entities(texts: DataFrame, key: bytes) -> DataFrame:
    """Return the initial surrogate candidates (``draws``) and keyed ``surnames`` hashes for each text with entities.

    A candidate's ``claim`` is the entity id of its surrogate value, which is used to detect collisions.
    """

    def detect_in_text(text: str) -> tuple[list, list]:
        candidates = []
        for kind, value in {
            (mention.kind, mention.value)
            for mention in find_mentions(text)
            if mention.kind != "given_name"
        }:
            entity = entity_id(key, kind, value)
            surrogate = generate_surrogate(kind, value, entity)
            candidates.append(
                (kind, entity, surrogate, entity_id(key, kind, surrogate))
            )
        names = (
            detect_names(text)
            if any(candidate[0] == "surname" for candidate in candidates)
            else {}
        )
        return candidates, [name for name, kind in names.items() if kind == "surname"]

    def detect_batch(text_batch: pa.Array) -> list:
        return list(
            zip(*map(detect_in_text, to_python_strings(text_batch)), strict=True)
        )

    added_schema = f"draws array<{_CANDIDATE_SCHEMA}>, surnames array<string>"
    detected_df = map_texts(
        texts, ["text_hash"], [F.col("text")], added_schema, detect_batch
    ).filter(F.size("draws") > 0)
    return detected_df.withColumn(
        "surnames", F.transform("surnames", lambda name: _keyed_word_hash(name, key))
    )


def _words() -> Column:
    return F.array_distinct(F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))


def _find_surnames_per_text(
    texts: DataFrame, surnames: DataFrame, key: bytes
) -> DataFrame:
    """Collect each text's corpus surnames as ``known``. Those that more texts write in lowercase are skipped as common words."""
    words = texts.select("text_hash", F.explode(_words()).alias("word")).withColumn(
        "name", _keyed_word_hash(F.col("word"), key)
    )
    occurrences = lookup(
        words.limit(0) if surnames.isEmpty() else words, surnames, ["name"], "left_semi"
    )
    occurrences = materialize(
        occurrences.select(
            "text_hash", "name", (F.col("word") != F.lower("word")).alias("capital")
        ).distinct()
    )
    likely_surnames = (
        occurrences.groupBy("name")
        .agg(F.avg(F.col("capital").cast("int")).alias("share"))
        .filter(F.col("share") >= 0.5)
    )
    surname_mentions = lookup(
        occurrences.filter("capital"),
        likely_surnames.select("name"),
        ["name"],
        "left_semi",
    )
    return surname_mentions.groupBy("text_hash").agg(
        F.collect_set("name").alias("known")
    )


def _regenerate_surrogates(
    collisions: DataFrame, key: bytes, attempt: int
) -> DataFrame:
    def regenerate_batch(*columns: pa.Array) -> list:
        rows = list(zip(*(column.to_pylist() for column in columns), strict=True))
        candidates = [
            (kind, generate_surrogate(kind, template, entity, attempt))
            for template, kind, entity in rows
        ]
        return [
            [surrogate for _, surrogate in candidates],
            [entity_id(key, *candidate) for candidate in candidates],
        ]

    input_cols = [F.col("surrogate"), F.col("kind"), F.col("entity")]
    return map_texts(
        collisions,
        ["kind", "entity"],
        input_cols,
        "surrogate string, claim binary",
        regenerate_batch,
    )


def _resolve_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Return the final ``surrogate`` of each ``entity`` that needs a new one. In a collision, the smallest digest has priority."""
    reserved_df = entities.select(F.col("entity").alias("claim"))
    pending_df = entities
    attempt_dfs = []
    for attempt in count(1):
        # Reserved values have a null entity, so they rank ahead of every candidate.
        row_number = F.row_number().over(
            Window.partitionBy("claim").orderBy(F.asc_nulls_first("entity"))
        )
        ranked_df = pending_df.unionByName(
            reserved_df, allowMissingColumns=True
        ).withColumn("place", row_number)
        collisions = ranked_df.filter(
            (F.col("place") > 1) & F.col("entity").isNotNull()
        )
        reserved_df = reserved_df.union(pending_df.select("claim"))
        pending_df = materialize(_regenerate_surrogates(collisions, key, attempt))
        attempt_dfs.append(pending_df.withColumn("attempt", F.lit(attempt)))
        if pending_df.isEmpty():
            latest_surrogate = F.max_by("surrogate", "attempt").alias("surrogate")
            return (
                reduce(DataFrame.union, attempt_dfs)
                .groupBy("entity")
                .agg(latest_surrogate)
            )
        if attempt == _MAX_ATTEMPTS:
            raise RuntimeError(
                "the corpus holds so many values of one format that too few are left as surrogates"
            )


def replace_mentions(
    text: str, key: bytes, overrides: dict[bytes, str], surnames: Collection[str] = ()
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with mentions replaced by surrogates, and the kind and span of each surrogate."""
    segments = []
    spans = []
    input_pos = 0
    output_pos = 0
    for start, end, kind, value in find_mentions(text, surnames):
        if kind == "given_name":
            surrogate = substitute_given_name(key, value)
        else:
            entity = entity_id(key, kind, value)
            surrogate = overrides.get(entity) or generate_surrogate(kind, value, entity)
        surrogate = match_mention_format(kind, surrogate, text[start:end])
        segments += text[input_pos:start], surrogate
        output_pos += start - input_pos + len(surrogate)
        spans.append((kind, output_pos - len(surrogate), output_pos))
        input_pos = end
    return "".join([*segments, text[input_pos:]]), spans


def pseudonymise(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data with surrogates, returning ``doc_id, text, entities`` for each ``doc_id, text`` row.

    Detects email addresses, phone, card, social security and bank account numbers, IP addresses,
    secrets and private keys, and names in Latin, Cyrillic or Greek script (see ``detect_names``). A surname
    detected in one text is replaced in all texts, unless it mostly occurs as a common word. Surrogates
    preserve separators, check digits, script and gender. An entity gets the same surrogate regardless of
    formatting or location, distinct entities get distinct surrogates, and only a given name may map to a
    real value in the corpus. Anyone who knows ``key`` can test guesses of the original values.

    ``entities`` holds each surrogate's ``kind, start, end`` in the output text. Null text stays null,
    text without personal data is unchanged, and null or duplicate ids are passed through.
    Other columns are ignored, and empty input produces empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    is_null = F.col("text").isNull().alias("is_null")
    text = text_or_empty()
    texts = documents.select(
        "doc_id", is_null, text.alias("text"), F.xxhash64(text).alias("text_hash")
    )
    with scratch(documents.sparkSession) as retain:
        detected_df = materialize(_detect_entities(texts, key))
        mentions = detected_df.select("text_hash", F.inline("draws"))
        resolved_df = materialize(
            _resolve_collisions(materialize(mentions.drop("text_hash").distinct()), key)
        )
        affected_by_text = lookup(
            mentions.select("text_hash", "entity"), resolved_df, ["entity"], "inner"
        ).groupBy("text_hash")
        overrides_df = affected_by_text.agg(
            F.collect_set(F.struct("entity", "surrogate")).alias("redrawn")
        )
        surnames = materialize(
            detected_df.select(F.explode("surnames").alias("name")).distinct()
        )
        text_metadata = retain(
            overrides_df.join(
                _find_surnames_per_text(texts, surnames, key), "text_hash", "full"
            )
        )

    def pseudonymise_batch(
        text_batch: pa.Array, override_lists: pa.Array, surname_lists: pa.Array
    ) -> list:
        override_maps = [
            {pair["entity"]: pair["surrogate"] for pair in pairs or ()}
            for pairs in override_lists.to_pylist()
        ]
        rows = zip(
            to_python_strings(text_batch),
            override_maps,
            surname_lists.to_pylist(),
            strict=True,
        )
        return list(
            zip(
                *[
                    replace_mentions(text, key, overrides, names or ())
                    for text, overrides, names in rows
                ],
                strict=True,
            )
        )

    known_surnames = F.filter(
        _words(), lambda word: F.array_contains("known", _keyed_word_hash(word, key))
    )
    added_schema = (
        "text string, entities array<struct<kind: string, start: int, end: int>>"
    )
    input_cols = [
        F.col("text"),
        F.col("redrawn"),
        F.when(F.col("known").isNotNull(), known_surnames),
    ]
    pseudonymised_df = map_texts(
        lookup(texts, text_metadata, ["text_hash"]),
        ["doc_id", "is_null"],
        input_cols,
        added_schema,
        pseudonymise_batch,
    )
    return pseudonymised_df.select(
        "doc_id", F.when(~F.col("is_null"), F.col("text")).alias("text"), "entities"
    )
