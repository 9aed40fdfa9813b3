"""Storage of token ids in Re-Pair compressed shards, with random access to any range.

A store is a directory with two Parquet tables:

- ``shards``: one row per shard, with its ``grammar`` (see ``Grammar.to_bytes``), the ``doc_ids`` and
  ``doc_tokens`` of its documents, its ``n_tokens``, the ``part`` (Spark partition) that wrote it and its
  ``offset`` within that partition.
- ``parts``: the global token offset of each ``part``. It is written last, so it serves as the commit marker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.llm.batches import (
    arrow_schema,
    to_binary_array,
    split_batches_by_size,
    to_list_array,
    lengths_to_offsets,
    to_record_batch,
    runs,
    text_or_empty,
)
from airledger.llm.encoders import broadcast_encoder
from airledger.llm.grammar import MIN_GAIN, Grammar, compress
from airledger.operators.joins import lookup

_SHARD_SCHEMA = "offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, grammar binary"
_SHARD_WRITE_OPTIONS = {
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 4,
    "parquet.enable.dictionary": False,
}


def write_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = 2**18,
    min_gain: float = MIN_GAIN,
) -> None:
    """Encode each ``text``, append ``eos_id``, and write the token ids in ``doc_id`` order to the new directory ``path``.

    Null or empty text is stored as just ``eos_id``. Null ids sort first, and rows with duplicate ids are all
    stored, ordered by text hash. Empty input produces an empty store. Each shard holds whole documents
    totalling about ``shard_tokens`` tokens. Other columns are ignored. ``min_gain`` is passed to ``compress``.
    """
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    schema = arrow_schema(_SHARD_SCHEMA)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in split_batches_by_size(batches, "text", encoder.batch_bytes):
            ids, counts = encoder.encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_id)
            counts = counts + 1
            doc_offsets = lengths_to_offsets(counts)
            for start, end in runs(counts, shard_tokens):
                shard = ids[doc_offsets[start] : doc_offsets[end]]
                doc_columns = [batch["doc_id"][start:end].to_pylist()], [
                    counts[start:end]
                ]
                grammar = compress(shard, least_gain=min_gain).to_bytes()
                yield to_record_batch(
                    [[offset], [len(shard)], *doc_columns, [grammar]], schema
                )
                offset += len(shard)

    sort_cols = [F.col("doc_id"), F.xxhash64("text")]
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    shards = (
        texts.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(build_shards, _SHARD_SCHEMA)
    )
    shards.withColumn("part", F.spark_partition_id()).write.options(
        **_SHARD_WRITE_OPTIONS
    ).parquet(f"{path}/shards")

    # There is only one row per partition, so an unpartitioned window is safe for the running total.
    parts = (
        spark.read.parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts.select("part", part_start.alias("part_start")).write.parquet(f"{path}/parts")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's shards, with each shard's global token offset as ``start``."""
    shards = spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(f"{path}/shards")
    parts = spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    start = (F.col("part_start") + F.col("offset")).alias("start")
    return lookup(shards, parts, ["part"], "inner").select(
        start, "n_tokens", "doc_ids", "doc_tokens", "grammar"
    )


def read_documents(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for each stored document.

    ``ids`` is an array or, if ``as_bytes`` is set, a binary value of packed little-endian unsigned 32-bit integers.
    """
    schema_ddl = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    schema = arrow_schema(schema_ddl)

    def decompress_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, doc_ids, doc_tokens, grammar in zip(
                *batch.columns, strict=True
            ):
                ids = Grammar.from_bytes(grammar.as_py()).decode()
                doc_offsets = lengths_to_offsets(doc_tokens.values.to_numpy())
                ids_column = (
                    to_binary_array(ids.view(np.uint8), 4 * doc_offsets)
                    if as_bytes
                    else to_list_array(ids, doc_offsets)
                )
                yield to_record_batch(
                    [
                        doc_ids.values,
                        start.as_py() + doc_offsets[:-1],
                        doc_tokens.values,
                        ids_column,
                    ],
                    schema,
                )

    return read_shards(spark, path).mapInArrow(decompress_shards, schema_ddl)


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token ids at global positions ``[start, end)``, as one ``start, ids`` row per overlapping shard."""
    schema_ddl = "start long, ids array<int>"
    schema = arrow_schema(schema_ddl)

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_start, grammar in zip(
                batch["start"].to_pylist(), batch["grammar"], strict=True
            ):
                ids = Grammar.from_bytes(grammar.as_py()).decode(
                    start - shard_start, end - shard_start
                )
                yield to_record_batch(
                    [
                        [max(start, shard_start)],
                        to_list_array(ids, np.array([0, len(ids)])),
                    ],
                    schema,
                )

    overlaps_range = (F.col("start") < end) & (
        F.col("start") + F.col("n_tokens") > start
    )
    return (
        read_shards(spark, path)
        .filter(overlaps_range)
        .select("start", "grammar")
        .mapInArrow(decompress_range, schema_ddl)
    )
