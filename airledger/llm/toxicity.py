"""Toxicity scoring with two Kneser-Ney word bigram models, one trained on toxic texts and one on ordinary texts.

Each model backs off from bigrams to per-class word continuation counts, then to stems, and finally
to counts shared by both classes. Inflected forms of a word therefore share statistics, and a rare
expression has a similar probability under both models and contributes little to the score.

Most words in a toxic text are ordinary and would dilute the signal. A toxic text is therefore modelled
as a mixture that draws a small fraction of its words from the toxic model, and a word contributes only
the part of its likelihood ratio that exceeds a margin. The per-word log-likelihood ratio against the
ordinary model is the text's ``evidence``, which Platt scaling converts to a score.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    arrow_schema,
    split_batches_by_size,
    limit_arrow_batch_size,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    to_record_batch,
    to_python_strings,
    text_or_empty,
)
from airledger.llm.words import SPACE, to_normalized_code_points
from airledger.operators.joins import lookup
from airledger.runtime import MAX_BROADCAST_BYTES, materialize, scratch, get_size_limit

logger = logging.getLogger(__name__)

THRESHOLD = 0.3

_CLASSES = ("ordinary", "toxic")
_TABLES = _PAIRS, _CONTEXTS, _WORDS, _STEMS = range(4)
_TOXIC_SHARE = 0.02
# Likelihood ratios below this reflect differences in language and topic mix between the two classes.
_MARGIN = 3
# Added to every text's word count so that a single unusual word cannot dominate a very short text.
_PRIOR_WORDS = 100
# Evidence spans orders of magnitude. Above this value it is effectively log-scaled before calibration.
_EVIDENCE_UNIT = 0.002

# A word key is a 40-bit stem hash followed by a full-word hash. Its context is a 32-bit hash of the previous word.
_FORM_BITS, _CONTEXT_BITS = 24, 32
_MULTIPLIER = 0x9E3779B97F4A7C15
# One key and two doubles, stored in flat arrays.
_BYTES_PER_ENTRY = 24
_COUNTED_BYTES = 6 * 2**20
_SPLIT_BUCKETS = 1024


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for the bigram models.

    Each bigram count is reduced by ``pair_discount`` and multiplied by ``pair_weight``; the remaining probability
    mass goes to backoff. The defaults are aggressive because boilerplate and near-duplicates inflate bigram counts.
    Bigrams discounted to zero are pruned, so a discount below 1 keeps them all. A stem is the first ``stem_chars``
    characters of a word.
    """

    pair_discount: float = 5
    pair_weight: float = 0.1
    stem_chars: int = 5


def extract_bigrams(
    texts: list[str], stem_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, context hashes and each text's offset into them. A text's first word has context 0."""
    code_points, text_starts = to_normalized_code_points(texts)
    boundaries = np.flatnonzero(np.diff(code_points != SPACE)) + 1
    offsets = np.searchsorted(boundaries[::2], text_starts)
    powers, inverses = (
        np.cumprod(np.full(len(code_points), base, np.uint64))
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64))
    )
    prefix_sums = np.cumsum(powers * code_points)
    word_starts = boundaries[::2]
    word_ends = boundaries[1::2]

    def hash_prefixes(ends: np.ndarray) -> np.ndarray:
        hashes = (prefix_sums[ends - 1] - prefix_sums[word_starts - 1]) * inverses[
            word_starts
        ]
        return (hashes ^ hashes >> 29) * np.uint64(_MULTIPLIER)

    words = hash_prefixes(word_ends)
    stems = hash_prefixes(np.minimum(word_starts + stem_chars, word_ends))
    contexts = np.roll(words >> 64 - _CONTEXT_BITS, 1).astype(np.uint32).view(np.int32)
    contexts[offsets[offsets < len(words)]] = 0
    return (
        (stems >> _FORM_BITS << _FORM_BITS | words >> 64 - _FORM_BITS).view(np.int64),
        contexts,
        offsets,
    )


def _deduplicate_bigrams(
    words: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the vocabulary, each distinct bigram's vocabulary index and context, and each token's bigram index."""
    vocabulary, word_indices = np.unique(words, return_inverse=True)
    pairs, bigram_indices = np.unique(
        word_indices << _CONTEXT_BITS | contexts.view(np.uint32), return_inverse=True
    )
    return vocabulary, pairs >> _CONTEXT_BITS, pairs.astype(np.int32), bigram_indices


def _stem_key(word: Column) -> Column:
    return F.shiftright(word, _FORM_BITS)


def _bigram_key() -> Column:
    return F.col("word").bitwiseXOR(
        F.shiftleft(F.col("context").cast("long"), _CONTEXT_BITS)
    )


def _table(entries: DataFrame, table_id: int) -> DataFrame:
    return entries.filter(F.col("table") == table_id).drop("table")


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class bigram model in which the probability of a word given its context is ``pairs + contexts * words``.

    All four tables have the columns ``key, ordinary, toxic`` and are stored together in ``entries``.
    A missing pair defaults to 0 and a missing context to 1. A missing word falls back to its stem's entry,
    then to ``unknown``.
    """

    entries: DataFrame
    unknown: tuple[float, float]
    stem_chars: int
    slope: float = 0.0
    intercept: float = 0.0

    @property
    def tables(self) -> list[DataFrame]:
        """The pair, context, word and stem tables, in that order."""
        return [_table(self.entries, table_id) for table_id in _TABLES]


def _count_bigrams(examples: DataFrame, stem_chars: int) -> DataFrame:
    """Count bigram occurrences in each ``group`` from 0 to 3, returning ``word, context, n0, n1, n2, n3``.

    Each batch's counts are shuffled as arrays, one ``pack`` per target partition, which is far more compact than rows.
    """
    spark = examples.sparkSession
    count_cols = [f"n{group}" for group in range(4)]
    ddl = "pack int, word array<long>, context array<int>, " + ", ".join(
        f"{name} array<int>" for name in count_cols
    )
    schema = arrow_schema(ddl)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", _COUNTED_BYTES):
            chunks = [
                extract_bigrams(to_python_strings(chunk["text"]), stem_chars)
                for chunk in split_batches_by_size([batch], "text")
            ]
            words, contexts, lengths = map(
                np.concatenate,
                zip(*[(*c[:2], np.diff(c[2])) for c in chunks], strict=True),
            )
            vocabulary, word_indices, contexts, bigram_indices = _deduplicate_bigrams(
                words, contexts
            )
            bins = (
                np.repeat(batch["group"].to_numpy(), lengths) * len(word_indices)
                + bigram_indices
            )
            arrays = (
                vocabulary[word_indices],
                contexts,
                *np.bincount(bins, minlength=4 * len(word_indices)).reshape(4, -1),
            )
            partition_ids = (arrays[0] + contexts) % n_partitions
            order, (distinct_ids, sizes) = np.argsort(
                partition_ids, kind="stable"
            ), np.unique(partition_ids, return_counts=True)
            yield to_record_batch(
                [
                    distinct_ids,
                    *[
                        to_list_array(values[order], lengths_to_offsets(sizes))
                        for values in arrays
                    ],
                ],
                schema,
            )

    limit_arrow_batch_size(spark)
    packed = examples.select("text", F.col("group").cast("long")).mapInArrow(
        count_partition, ddl
    )
    counts = packed.repartitionById(n_partitions, "pack").select(
        "pack", F.inline(F.arrays_zip("word", "context", *count_cols))
    )
    return (
        counts.groupBy("pack", "word", "context")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .drop("pack")
    )


def _alias_class_columns(class_columns: dict[str, str]) -> list[Column]:
    return [F.col(name).alias(c) for c, name in class_columns.items()]


def _aggregate_counts(
    counts: DataFrame, columns: list[str], discount: float
) -> DataFrame:
    """Aggregate ``columns`` by ``table, key`` for pairs and contexts whose counts exceed the discount, and all words.

    A context's count is the sum of its pair counts. A word's is its continuation count: the number of distinct
    contexts it follows. All three are computed in one pass, so the much larger full set of pair counts is never stored.
    """
    table = F.col("table")
    context = F.col("context").cast("long")
    is_frequent = F.greatest(*columns) > discount
    table_ids = F.when(is_frequent, F.lit([_PAIRS, _CONTEXTS, _WORDS])).otherwise(
        F.lit([_CONTEXTS, _WORDS])
    )
    key = (
        F.when(table == _PAIRS, _bigram_key())
        .when(table == _CONTEXTS, context)
        .otherwise(F.col("word"))
    )
    group_keys = (
        "table",
        key.alias("key"),
        F.when(table == _PAIRS, context).alias("context"),
    )
    sums = [
        F.sum(F.when(table == _WORDS, F.least(n, F.lit(1))).otherwise(F.col(n))).alias(
            n
        )
        for n in columns
    ]
    aggregated = (
        counts.withColumn("table", F.explode(table_ids)).groupBy(*group_keys).agg(*sums)
    )
    return aggregated.filter((table == _WORDS) | is_frequent)


def _estimate_models(
    counts: DataFrame,
    variants: list[dict[str, str]],
    smoothing: Smoothing,
    keep: Callable,
) -> list[ToxicityModel]:
    """Estimate one model per variant in a single pass over ``counts``. A variant maps classes to count columns."""
    columns = [name for class_columns in variants for name in class_columns.values()]
    discount = smoothing.pair_discount
    discounted = {
        name: smoothing.pair_weight * F.greatest(F.col(name) - discount, F.lit(0))
        for name in columns
    }
    aggregated = materialize(_aggregate_counts(counts, columns, discount))
    frequent_pairs, contexts, continuation_counts = (
        _table(aggregated, table_id) for table_id in (_PAIRS, _CONTEXTS, _WORDS)
    )
    total_cols = [F.greatest(name, F.lit(1)).alias(f"{name}_total") for name in columns]
    totals = frequent_pairs.groupBy("context").agg(
        *[F.sum(discounted[name]).alias(f"{name}_kept") for name in columns]
    )
    totals = materialize(
        totals.join(
            contexts.select(F.col("key").alias("context"), *total_cols), "context"
        )
    )
    frequent_pairs = lookup(frequent_pairs, totals, ["context"], "inner")
    models = []
    for class_columns in variants:
        words, stems, unknown = _estimate_word_probabilities(
            continuation_counts.select("key", *_alias_class_columns(class_columns))
        )
        backoff_weights = [
            (1 - F.col(f"{name}_kept") / F.col(f"{name}_total")).alias(c)
            for c, name in class_columns.items()
        ]
        pair_probs = [
            (discounted[name] / F.col(f"{name}_total")).alias(c)
            for c, name in class_columns.items()
        ]
        pairs = frequent_pairs.select("key", *pair_probs)
        tables = (
            pairs,
            totals.select(F.col("context").alias("key"), *backoff_weights),
            words,
            stems,
        )
        tagged = [
            table.withColumn("table", F.lit(table_id))
            for table_id, table in enumerate(tables)
        ]
        models.append(
            ToxicityModel(
                keep(reduce(DataFrame.union, tagged)), unknown, smoothing.stem_chars
            )
        )
    return models


def _estimate_word_probabilities(
    continuation_counts: DataFrame,
) -> tuple[DataFrame, DataFrame, tuple[float, float]]:
    """Return per-class probabilities for in-vocabulary words, other forms of each stem, and words with an unknown stem.

    ``continuation_counts`` holds the number of distinct words that precede each word. Counts are discounted
    by one, so a word seen in only one context can be left out of the vocabulary.
    """
    in_vocabulary = F.greatest(*_CLASSES) > 1
    n_classes = F.sign("ordinary") + F.sign("toxic")
    # The shared count is the number of classes that use a stem or in-vocabulary word, and 1 for any other word.
    by_stem = continuation_counts.filter(n_classes > 0).groupBy(
        _stem_key(F.col("key")).alias("stem")
    )
    stems = by_stem.agg(
        (F.sum(F.when(in_vocabulary, n_classes).otherwise(1)) + 1).alias("forms"),
        *[F.sum(c).alias(c) for c in _CLASSES],
        *[F.count_if(F.col(c) > 0).alias(f"{c}_words") for c in _CLASSES],
    )
    stems = materialize(stems)
    total_exprs = {"shared": n_classes}
    for c in _CLASSES:
        total_exprs |= {
            f"{c}_mass": F.col(c),
            f"{c}_words": F.col(f"{c}_words"),
            f"{c}_stems": F.sign(c),
        }
    row = stems.agg(
        *[F.sum(column).alias(name) for name, column in total_exprs.items()]
    ).first()
    totals = {name: (value or 0) + 1 for name, value in row.asDict().items()}
    discounted_prob = {
        c: F.greatest(F.col(c) - 1, F.lit(0)) / totals[f"{c}_mass"] for c in _CLASSES
    }
    stem_backoff = {c: totals[f"{c}_words"] / totals[f"{c}_mass"] for c in _CLASSES}
    shared_backoff = {
        c: totals[f"{c}_stems"] / totals[f"{c}_mass"] / totals["shared"]
        for c in _CLASSES
    }

    form_prob = {
        c: stem_backoff[c]
        * (discounted_prob[c] + shared_backoff[c] * n_classes)
        / F.col("forms")
        for c in _CLASSES
    }
    stems = stems.select("stem", *[form_prob[c].alias(f"{c}_form") for c in _CLASSES])
    words = lookup(
        continuation_counts.filter(in_vocabulary).withColumn(
            "stem", _stem_key(F.col("key"))
        ),
        stems,
        ["stem"],
        "inner",
    )
    words = words.select(
        "key",
        *[
            (discounted_prob[c] + F.col(f"{c}_form") * n_classes).alias(c)
            for c in _CLASSES
        ],
    )
    return (
        words,
        stems.toDF("key", *_CLASSES),
        tuple(stem_backoff[c] * shared_backoff[c] for c in _CLASSES),
    )


def _to_sorted_arrays(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = table.toArrow()
    order = np.argsort(keys := rows["key"].to_numpy())
    return keys[order], np.column_stack([rows[c].to_numpy() for c in _CLASSES])[order]


def _lookup_values(
    table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, default
) -> np.ndarray:
    sorted_keys, values = table
    if not len(sorted_keys):
        return np.broadcast_to(default, (len(keys), 2))
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where((sorted_keys[indices] == keys)[:, None], values[indices], default)


def _log_odds_by_broadcast(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    tables = [_to_sorted_arrays(table) for table in model.tables]
    broadcast_tables = rows.sparkSession.sparkContext.broadcast(tables)
    unknown = model.unknown
    stem_chars = model.stem_chars

    def compute_evidence(texts: pa.Array) -> list:
        (pairs, contexts, words, stems), (*keys, offsets) = (
            broadcast_tables.value,
            extract_bigrams(to_python_strings(texts), stem_chars),
        )
        vocabulary, word_indices, context_keys, bigram_indices = _deduplicate_bigrams(
            *keys
        )
        word_probs = _lookup_values(
            words, vocabulary, _lookup_values(stems, vocabulary >> _FORM_BITS, unknown)
        )[word_indices]
        context_keys = context_keys.astype(int)
        pair_probs = _lookup_values(
            pairs, vocabulary[word_indices] ^ context_keys << _CONTEXT_BITS, 0.0
        )
        ordinary, toxic = (
            pair_probs + _lookup_values(contexts, context_keys, 1.0) * word_probs
        ).T
        log_ratios = np.log1p(_TOXIC_SHARE * np.maximum(toxic / ordinary - _MARGIN, 0))[
            bigram_indices
        ]
        lengths = np.diff(offsets)
        return [
            np.bincount(
                np.repeat(np.arange(len(texts)), lengths), log_ratios, len(texts)
            )
            / (lengths + _PRIOR_WORDS)
        ]

    return map_texts(
        rows, ["row"], [F.col("text")], "evidence double", compute_evidence
    )


def _most_frequent_keys(table: DataFrame, max_keys: int) -> np.ndarray:
    """Return a table's sorted keys, limited to roughly the ``max_keys`` most probable in ordinary texts."""
    if not max_keys:
        return np.zeros(0, np.int64)
    if (n_keys := table.count()) > max_keys:
        [cutoff] = table.approxQuantile(
            "ordinary", [1 - max_keys / n_keys], min(max_keys / n_keys, 0.1) / 10
        )
        table = table.filter(F.col("ordinary") > cutoff)
    return np.sort(table.select("key").toArrow()["key"].to_numpy())


def _build_prefilter(
    model: ToxicityModel, n_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return safe words, safe stems and a bitmap of the pairs and words that may add evidence, each about ``n_bytes``.

    A probability is the sum of a pair term and a word term. If neither term's likelihood ratio exceeds the margin,
    neither does that of the sum. A word is safe if its term stays within the margin in every context, and a stem
    is safe if its out-of-vocabulary forms do. A small size limit adds false positives but never false negatives.
    """
    pairs, contexts, words, stems = model.tables
    key = F.col("key")
    ordinary = F.col("ordinary")
    toxic = F.col("toxic")
    capacity = max(n_bytes // 8, 0)
    max_backoff_ratio = contexts.agg(
        F.max(F.coalesce(F.try_divide(toxic, ordinary), F.lit(np.inf)))
    ).first()[0]
    is_safe = toxic * max(max_backoff_ratio or 1, 1) <= _MARGIN * ordinary
    bitmap = np.zeros(max(capacity, 1), np.int64)
    bucket = F.pmod(F.shiftright(key, _CONTEXT_BITS), F.lit(len(bitmap))).alias("cell")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int")
    )
    candidates = pairs.filter(toxic > _MARGIN * ordinary).union(words.filter(~is_safe))
    buckets = candidates.groupBy(bucket).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    bitmap[buckets["cell"].to_numpy()] = buckets["bits"].to_numpy()
    return (
        _most_frequent_keys(words.filter(is_safe), capacity),
        _most_frequent_keys(stems.filter(is_safe), capacity),
        bitmap,
    )


def _isin_sorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_keys, keys) < np.searchsorted(
        sorted_keys, keys, "right"
    )


def _bitmap_contains(
    bitmap: np.ndarray, words: np.ndarray, contexts: np.ndarray | int = 0
) -> np.ndarray:
    return (
        bitmap[(words >> _CONTEXT_BITS ^ contexts) % len(bitmap)] >> (words & 63) & 1
    ).astype(bool)


def _extract_candidate_words(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each text's ``text_hash``, ``n_words``, and ``word`` and ``context`` arrays of its candidate bigrams."""
    spark = rows.sparkSession
    stem_chars = model.stem_chars
    broadcast_prefilter = spark.sparkContext.broadcast(
        _build_prefilter(model, get_size_limit(spark, MAX_BROADCAST_BYTES) // 4)
    )

    def find_candidates(texts: pa.Array) -> list:
        safe_words, safe_stems, bitmap = broadcast_prefilter.value
        words, contexts, offsets = extract_bigrams(to_python_strings(texts), stem_chars)
        vocabulary, word_indices = np.unique(words, return_inverse=True)
        safe_by_stem = _isin_sorted(
            safe_stems, vocabulary >> _FORM_BITS
        ) & ~_bitmap_contains(bitmap, vocabulary)
        is_candidate = ~(safe_by_stem | _isin_sorted(safe_words, vocabulary))[
            word_indices
        ] | _bitmap_contains(bitmap, words, contexts)
        candidate_offsets = lengths_to_offsets(is_candidate)[offsets]
        return [
            np.diff(offsets),
            to_list_array(words[is_candidate], candidate_offsets),
            to_list_array(contexts[is_candidate], candidate_offsets),
        ]

    output_schema = "n_words long, word array<long>, context array<int>"
    return map_texts(
        rows, ["text_hash"], [F.col("text")], output_schema, find_candidates
    )


def _log_odds_by_join(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute evidence with joins: tokenize once, keep only candidate words, and score each distinct bigram once."""
    bigram_cols = ["word", "context"]
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    text_cols = ["text_hash", "n_words"]
    context = F.col("col.context").cast("long").alias("context")
    with scratch(rows.sparkSession) as keep:
        tokens = materialize(_extract_candidate_words(rows, model)).select(
            *text_cols, F.posexplode(F.arrays_zip(*bigram_cols))
        )
        tokens = tokens.select(*text_cols, "pos", "col.word", context)
        bigram_scores = materialize(
            _score_bigrams(materialize(tokens.select(*bigram_cols).distinct()), model)
        )
        # Duplicate texts are aggregated together. Each copy has one row at pos 0, so its length is counted once.
        evidence = F.sum("ratio") / F.sum(
            F.when(F.col("pos") == 0, F.col("n_words") + _PRIOR_WORDS)
        )
        evidence_by_text = keep(
            lookup(tokens, bigram_scores, bigram_cols)
            .groupBy("text_hash")
            .agg(evidence.alias("evidence"))
            .dropna()
        )
    joined = lookup(rows.drop("text"), evidence_by_text, ["text_hash"])
    return joined.select("row", F.coalesce("evidence", F.lit(0.0)).alias("evidence"))


def _score_bigrams(bigrams: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the distinct ``word, context`` bigrams that exceed the margin, with their log-likelihood ``ratio``."""
    scored = bigrams.withColumns(
        {"pair": _bigram_key(), "stem": _stem_key(F.col("word"))}
    )
    for key, table in zip(
        ("pair", "context", "word", "stem"), model.tables, strict=True
    ):
        scored = materialize(
            lookup(scored, table.toDF(key, *[f"{key}_{c}" for c in _CLASSES]), [key])
        )
    ordinary, toxic = (
        F.coalesce(f"pair_{c}", F.lit(0))
        + F.coalesce(f"context_{c}", F.lit(1))
        * F.coalesce(f"word_{c}", f"stem_{c}", F.lit(unknown))
        for c, unknown in zip(_CLASSES, model.unknown, strict=True)
    )
    excess = toxic / ordinary - _MARGIN
    return scored.filter(excess > 0).select(
        "word", "context", F.log1p(_TOXIC_SHARE * excess).alias("ratio")
    )


def _compute_log_odds(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Map ``row, text`` to ``row, evidence``. A model too large to broadcast is joined to candidate words instead."""
    can_broadcast = model.entries.count() * _BYTES_PER_ENTRY <= get_size_limit(
        rows.sparkSession, MAX_BROADCAST_BYTES
    )
    return (_log_odds_by_broadcast if can_broadcast else _log_odds_by_join)(rows, model)


def _fit_platt_scaling(x: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept. Smoothed targets keep them finite on separable data."""
    n_positive = is_toxic.sum()
    n_negative = (~is_toxic).sum()
    if not n_positive or not n_negative:
        return 0.0, float(np.log((n_positive + 0.1) / (n_negative + 1)))
    targets = np.where(
        is_toxic, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    features = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + 1e-3 * np.eye(2)
        weights -= np.clip(
            np.linalg.solve(hessian, features.T @ (probs - targets)), -1, 1
        )
    return float(weights[0]), float(weights[1])


def _is_holdout(examples: DataFrame) -> Column:
    """Return a predicate that holds out about a third of each class by text hash.

    Duplicate texts within a class land in the same split, and no class is held out entirely.
    """
    bucket = F.pmod(F.xxhash64("text"), F.lit(_SPLIT_BUCKETS))
    is_holdout = F.lit(False)
    for label, buckets in (
        examples.groupBy("toxic").agg(F.sort_array(F.collect_set(bucket))).collect()
    ):
        is_holdout |= (F.col("toxic") == label) & (
            bucket < buckets[(len(buckets) + 1) // 3]
        )
    return is_holdout


def fit(
    labelled: DataFrame,
    smoothing: Smoothing = Smoothing(),
    max_calibration_rows: int = 50_000,
) -> ToxicityModel:
    """Fit a model on ``text, toxic`` rows. Other columns, and rows whose label is not 0 or 1, are ignored.

    Bigram counts use all rows. For calibration, a third of each class is held out and scored by a model
    trained on the rest, and at most ``max_calibration_rows`` results are collected to the driver. If a class
    has fewer than two texts, a warning is logged and every text gets the same score, which is low unless
    all examples are toxic.
    """
    examples = labelled.select(
        text_or_empty().alias("text"), F.col("toxic").try_cast("int")
    ).filter(F.col("toxic").isin(0, 1))
    is_holdout = _is_holdout(examples)
    holdout = examples.filter(is_holdout).select(
        F.struct("toxic", F.crc32("text").alias("order")).alias("row"), "text"
    )
    with scratch(labelled.sparkSession) as keep:
        counts = _count_bigrams(
            examples.withColumn("group", F.col("toxic") + 2 * is_holdout.cast("int")),
            smoothing.stem_chars,
        )
        counts = counts.selectExpr(
            "word", "context", "n0", "n1", "n0 + n2 AS all0", "n1 + n3 AS all1"
        )
        variants = [
            dict(zip(_CLASSES, names, strict=True))
            for names in (("n0", "n1"), ("all0", "all1"))
        ]
        calibration_model, model = _estimate_models(counts, variants, smoothing, keep)
        scored = (
            _compute_log_odds(holdout, calibration_model)
            .select("row.*", "evidence")
            .distinct()
        )
        sample = scored.orderBy("order", "toxic").limit(max_calibration_rows).toArrow()
    x = np.arcsinh(sample["evidence"].to_numpy() / _EVIDENCE_UNIT)
    slope, intercept = _fit_platt_scaling(x, sample["toxic"].to_numpy() == 1)
    if slope <= 0:
        logger.warning(
            "the labelled texts are too few, or too alike, to tell toxic ones from others"
        )
    return replace(model, slope=slope, intercept=intercept)


def _score_rows(documents: DataFrame, row: Column, model: ToxicityModel) -> DataFrame:
    rows = _compute_log_odds(
        documents.select(row.alias("row"), text_or_empty().alias("text")), model
    )
    logit = model.slope * F.asinh(F.col("evidence") / _EVIDENCE_UNIT) + model.intercept
    return rows.withColumn("score", 1 / (1 + F.exp(-logit)))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, evidence, score`` for each ``doc_id, text`` row.

    The score ranges from 0 to 1 and depends only on the text. Null texts and texts without words have zero
    evidence. Null and duplicate ids pass through unchanged. Other columns are ignored, and empty input
    produces empty output.
    """
    return _score_rows(documents, F.struct("doc_id"), model).select(
        "row.doc_id", "evidence", "score"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all their columns."""
    return (
        _score_rows(documents, F.struct("*"), model)
        .filter(F.col("score") < threshold)
        .select("row.*")
    )
