"""Token counting with a persistent cache, so each distinct text is encoded only once within and across runs.

The cache is an append-only Parquet table of ``digest, n_tokens``, partitioned by tokenizer version. A digest
is the SHA-256 of a text after normalising differences that do not affect the tokenizer. Each run scans the
table once. Concurrent or interrupted runs may write duplicate entries, which are harmless.
"""

import logging

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from airledger.llm.batches import map_texts, text_or_empty
from airledger.llm.encoders import Encoder, broadcast_encoder
from airledger.operators.joins import fits_broadcast, lookup
from airledger.runtime import materialize, scratch
from airledger.schemas import LONG, build_schema
from airledger.storage.parquet import read_or_empty

logger = logging.getLogger(__name__)

_CACHE_ENTRY_SCHEMA = build_schema(digest=BinaryType(), n_tokens=LONG)
# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[ \t-\r](?:[ \t-\r]++|(?<! ))"


def _normalise_text(encoder: Encoder) -> Column:
    """Collapse whitespace for word-based encoders. Case and Unicode forms are kept, as both affect special token matching."""
    return (
        F.trim(F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "))
        if encoder.by_words
        else text_or_empty()
    )


def _hash_content(content: Column | str) -> Column:
    return F.unhex(F.sha2(content, 256)).alias("digest")


def _select_hashed_contents(documents: DataFrame, encoder: Encoder) -> DataFrame:
    return documents.select(_normalise_text(encoder).alias("content")).select(
        _hash_content("content"), "content"
    )


def _deduplicate_contents(
    documents: DataFrame, requested_df: DataFrame, encoder: Encoder
) -> DataFrame:
    """Return the content of each requested digest. Map-side deduplication stops frequent texts from becoming hot keys."""
    digests = requested_df.select("digest")
    if not fits_broadcast(requested_df.select("digest", "first_id")):
        # The join reuses the partitioning from the deduplication shuffle.
        return (
            _select_hashed_contents(documents, encoder)
            .dropDuplicates(["digest"])
            .join(digests.hint("merge"), "digest")
        )
    # One id represents all duplicates of a text, but other texts may share that id, so also filter by digest.
    first_ids = F.broadcast(requested_df.select("first_id"))
    candidates = documents.select("doc_id", "text").join(
        first_ids, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi"
    )
    return (
        _select_hashed_contents(candidates, encoder)
        .join(F.broadcast(digests), "digest", "left_semi")
        .dropDuplicates(["digest"])
    )


def _find_distinct_cache_misses(
    documents: DataFrame, digests: DataFrame, encoder: Encoder
) -> DataFrame:
    """Return one ``digest, content`` row for each digest without a cached count.

    In a new corpus, most texts are cache misses with no duplicates. If the remaining digests are small
    enough to broadcast, those texts are encoded in their input partitions and only duplicates are shuffled.
    """
    is_miss = F.col("n_tokens").isNull()
    is_unique_miss = is_miss & (F.col("copies") == 1)
    other_digests = digests.filter(~is_unique_miss).select("digest")
    if digests.agg(F.count_if(is_unique_miss) > F.count_if(~is_unique_miss)).first()[
        0
    ] and fits_broadcast(other_digests):
        unique_misses = _select_hashed_contents(documents, encoder).join(
            F.broadcast(other_digests), "digest", "left_anti"
        )
        return unique_misses.unionByName(
            _deduplicate_contents(
                documents, digests.filter(is_miss & ~is_unique_miss), encoder
            )
        )
    return _deduplicate_contents(documents, digests.filter(is_miss), encoder)


def _with_cached_counts(digests: DataFrame, partition_path: str) -> DataFrame:
    """Add ``n_tokens``, null on a cache miss. Avoids shuffling the full cache when the digests can be broadcast."""
    cache_df = read_or_empty(digests.sparkSession, partition_path, _CACHE_ENTRY_SCHEMA)
    lookup_keys = digests.select("digest")
    if fits_broadcast(lookup_keys):
        cache_df = cache_df.join(F.broadcast(lookup_keys), "digest", "left_semi")
    return digests.join(
        cache_df.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")),
        "digest",
        "left",
    )


def count_tokens(
    documents: DataFrame, tokenizer_path: str, cache_path: str
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, cached`` for each ``doc_id, text`` row, appending new counts to the cache.

    Counts match the tokenizer's library on the full text, without truncation or added special tokens.
    ``cached`` is true if the count was cached before this run. Null text is treated as empty. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    partition_path = f"{cache_path.rstrip('/')}/tokenizer={encoder.version}"
    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")

    def count_batch(contents: pa.Array) -> list:
        return [encoder.encode(contents)[1]]

    with scratch(spark) as retain:
        hashed_df = retain(
            documents.select("doc_id", n_bytes, _hash_content(_normalise_text(encoder)))
        )
        distinct_df = hashed_df.groupBy("digest").agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
        )
        digests = retain(_with_cached_counts(materialize(distinct_df), partition_path))
        counts = digests.dropna(subset="n_tokens").select(
            *_CACHE_ENTRY_SCHEMA.names, F.lit(True).alias("cached")
        )
        if n_misses := digests.filter(F.col("n_tokens").isNull()).count():
            misses = _find_distinct_cache_misses(documents, digests, encoder)
            content = F.col("content")
            new_entries = retain(
                map_texts(
                    misses,
                    ["digest"],
                    [content],
                    "n_tokens long",
                    count_batch,
                    encoder.batch_bytes,
                )
            )
            new_entries.write.mode("append").parquet(partition_path)
            counts = counts.unionByName(new_entries.withColumn("cached", F.lit(False)))
    logger.info("encoded %d texts that %s did not hold", n_misses, partition_path)
    return lookup(hashed_df, counts, ["digest"], "inner").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )
