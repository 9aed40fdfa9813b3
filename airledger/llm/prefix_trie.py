"""Build a trie of conversation prefixes to measure what prefix caching or tree packing would save.

Each turn is hashed to a digest, and each conversation becomes a path of digests. Paths are
range-partitioned into shards. Each shard is converted to a padded matrix of turn ids and sorted, so
the conversations that share a node are adjacent rows. Only nodes on a shard's first and last path
can span shards, so only those need to be merged.

To avoid collecting a whole conversation into one row, long conversations are split into segments.
Each later segment is attached to a virtual root (``top``) that represents all preceding turns. The
subtrees of the virtual roots are aggregated first, and their totals are propagated to the earlier segments.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.batches import (
    arrow_schema,
    to_byte_buffer,
    limit_arrow_batch_size,
    to_list_array,
    lengths_to_offsets,
    to_record_batch,
    text_or_empty,
)
from airledger.operators.joins import lookup
from airledger.operators.quantiles import GROUP_SIZE_COLUMN, with_rank
from airledger.runtime import materialize, scratch

_DIGEST_BYTES = 16
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_BELOW = ["children_below", "leaves_below", "saved_below"]

# Schema of a piece: one shard's partial aggregate for a node. Only nodes that may span shards have a key.
_PIECE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends array<long>, tokens long, childless boolean, is_top boolean, key binary, parent_key binary"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes. A node is identified by its ``depth`` and the smallest ``conv_id`` sharing it.

    ``nodes`` has one row per node with its ``parent_conv_id``, its conversation and child counts
    (``n_convs``, ``n_children``), and the subtree totals ``n_leaves`` and ``saved_tokens``, the tokens
    saved by storing each turn once. ``ends_sha256`` identifies the group of exact duplicates that end
    at the node: it is the SHA-256 of their ids, sorted ascending and joined by commas. ``endings`` maps
    each ``conv_id`` to the ``depth`` and ``node_conv_id`` of the node where it ends.
    """

    nodes: DataFrame
    endings: DataFrame


def _digest(*parts: Column) -> Column:
    return F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, 2 * _DIGEST_BYTES)


def _group_into_segments(turns: DataFrame, n_turns: Column) -> DataFrame:
    """Aggregate turns into one row per segment, keyed by ``conv_id`` and ``depth`` (the number of preceding turns).

    A row with a null ``said`` is a placeholder that creates the segment without adding a turn.
    """
    sorted_turns = F.sort_array(F.collect_list("said")).alias("said")
    segments = turns.groupBy("conv_id", "depth").agg(
        sorted_turns, n_turns.alias("n_turns")
    )
    return segments.select(
        "conv_id",
        "depth",
        "n_turns",
        F.array_join("said.digest", "").alias("turns"),
        "said.tokens",
    )


def _segment_long_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split conversations into segments, each with the digest of all preceding turns as ``top``.

    A full segment is always followed by another, possibly empty, so that a virtual root covers every
    conversation of the node it represents.
    """
    ranked = with_rank(turns, ["conv_id"], "said")
    depth, next_depth = (
        pos - pos % segment_turns for pos in (F.col("rank") - 1, F.col("rank"))
    )
    assigned = ranked.withColumn(
        "depth", F.explode(F.array_distinct(F.array(depth, next_depth)))
    )
    assigned = assigned.withColumn(
        "said", F.when(F.col("depth") == depth, F.col("said"))
    )
    segments = materialize(_group_into_segments(assigned, F.max(GROUP_SIZE_COLUMN)))
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hashes = segments.select(
        "conv_id",
        "depth",
        *[F.xxhash64(F.lit(h), "depth", "turns").alias(h) for h in "ab"],
    )
    roots = hashes.select(
        "conv_id",
        "depth",
        _digest(*[F.bit_xor(h).over(preceding) for h in "ab"]).alias("top"),
    )
    return segments.join(roots, ["conv_id", "depth"])


def _build_segments(
    turns: DataFrame, conv_ids: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Return ``conv_id, depth, n_turns, path, tokens`` per segment. Path and tokens start with the root's entry."""
    long_ids = materialize(
        turns.groupBy("conv_id")
        .count()
        .filter(F.col("count") >= segment_turns)
        .select("conv_id")
    )
    short_turns = (
        turns
        if conv_ids is None
        else turns.unionByName(conv_ids, allowMissingColumns=True)
    )
    short_turns = lookup(short_turns, long_ids, ["conv_id"], "left_anti").withColumn(
        "depth", F.lit(0).cast("long")
    )
    segments = _group_into_segments(short_turns, F.count("said")).withColumn(
        "top", _digest(F.lit(""))
    )
    if not long_ids.isEmpty():
        segments = segments.unionByName(
            _segment_long_conversations(
                lookup(turns, long_ids, ["conv_id"], "left_semi"), segment_turns
            )
        )
    path = F.unhex(F.concat("top", "turns"))
    tokens = F.array_prepend("tokens", F.lit(0).cast("long"))
    return materialize(
        segments.select(
            "conv_id", "depth", "n_turns", path.alias("path"), tokens.alias("tokens")
        )
    )


def _to_sorted_matrices(segments: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the segments sorted by path and id, with zero-padded matrices of their turn ids and token counts."""
    digests, offsets = to_byte_buffer(segments["path"].combine_chunks())
    lengths = np.diff(offsets) // _DIGEST_BYTES
    valid = np.arange(lengths.max()) < lengths[:, None]
    turn_ids = np.zeros(valid.shape, np.int32)
    tokens = np.zeros(valid.shape, np.int64)
    # Ids preserve the digest sort order, so a shard's first and last rows border the neighbouring shards.
    turn_ids[valid] = (
        np.unique(digests.view(f"S{_DIGEST_BYTES}"), return_inverse=True)[1] + 1
    )
    tokens[valid] = pc.list_flatten(segments["tokens"]).to_numpy()
    order = np.lexsort((segments["conv_id"].to_numpy(), *turn_ids.T[::-1]))
    return segments.take(order), turn_ids[order], tokens[order]


def _build_shard_pieces(segments: pa.Table) -> list:
    """Aggregate one shard's segments into partial nodes, returned as the columns of ``_PIECE``."""
    segments, turn_ids, tokens = _to_sorted_matrices(segments)
    conv_id, depth, n_turns, children_below, leaves_below, saved_below = (
        segments[name].to_numpy()[:, None]
        for name in ("conv_id", "depth", "n_turns", *_BELOW)
    )
    valid = turn_ids > 0
    is_last = valid & ~np.pad(valid[:, 1:], ((0, 0), (0, 1)))
    # Once a row diverges from the previous row, each of its remaining cells starts a new node.
    diverged = np.logical_or.accumulate(
        np.diff(turn_ids, axis=0, prepend=0, append=0) != 0, axis=1
    )
    is_start = diverged[:-1] & valid
    is_leaf = (diverged[1:] & is_last).any(axis=1, keepdims=True)
    node_offsets, (column, row) = np.flatnonzero(is_start.T[valid.T]), np.nonzero(
        is_start.T
    )

    def reduce_by_node(values: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce ``values`` per node. Nodes are contiguous in column-major order, so one call covers all depths."""
        return ufunc.reduceat(
            np.broadcast_to(values, valid.shape).T[valid.T],
            node_offsets,
            dtype=np.int64,
        )

    min_conv_id = reduce_by_node(conv_id, np.minimum)
    n_convs = reduce_by_node(valid)
    n_children = reduce_by_node(np.pad(is_start[:, 1:], ((0, 0), (0, 1))))
    saved_tokens = np.cumsum(np.where(is_start, 0, tokens)[:, ::-1], axis=1)[:, ::-1]
    is_end = is_last & (depth + valid.sum(axis=1, keepdims=True) - 1 == n_turns)
    flat_idx = column * len(turn_ids) + row
    parent_idx = pa.array(
        np.searchsorted(flat_idx, flat_idx - len(turn_ids), side="right") - 1,
        mask=column == 0,
    )
    keys = np.full(len(row), None)
    for node in np.flatnonzero((row == 0) | (row + n_convs == len(turn_ids))):
        prefix = segments["path"][row[node]].as_py()[
            : (column[node] + 1) * _DIGEST_BYTES
        ]
        keys[node] = hashlib.sha256(prefix).digest()[:_DIGEST_BYTES]
    keys = pa.array(keys, pa.binary())
    return [
        min_conv_id,
        depth[row, 0] + column,
        pa.array(min_conv_id).take(parent_idx),
        n_convs,
        n_children + reduce_by_node(is_last * children_below),
        reduce_by_node(is_leaf + leaves_below),
        reduce_by_node(saved_tokens + saved_below),
        to_list_array(
            np.broadcast_to(conv_id, is_end.shape).T[is_end.T],
            lengths_to_offsets(reduce_by_node(is_end)),
        ),
        tokens[row, column],
        n_children == 0,
        (column == 0) & (depth[row, 0] > 0),
        keys,
        keys.take(parent_idx),
    ]


def _pieces(segments: DataFrame, shard_rows: int) -> DataFrame:
    spark = segments.sparkSession
    schema = arrow_schema(_PIECE)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if len(batch)]:
            yield to_record_batch(
                _build_shard_pieces(pa.Table.from_batches(non_empty_batches)), schema
            )

    n_shards = max(
        spark.sparkContext.defaultParallelism, ceil(segments.count() / shard_rows)
    )
    # Including conv_id in the partition key lets duplicates of one conversation be split across partitions.
    partitioned = segments.repartitionByRange(n_shards, "path", "conv_id")
    return partitioned.mapInArrow(process_partition, _PIECE).withColumn(
        "shard", F.spark_partition_id()
    )


def _merge_boundary_nodes(pieces: DataFrame) -> DataFrame:
    """Merge the partial aggregates of nodes on shard boundaries.

    A piece that continues a node from an earlier shard treated its own first conversation as the node's
    first. This omits that conversation's saved tokens, double-counts a child, and can leave the previous
    piece wrongly counted as a leaf. All three errors are corrected before summing.
    """
    prev_childless = F.lag("childless").over(Window.partitionBy("key").orderBy("shard"))
    boundary = (
        pieces.filter(F.col("key").isNotNull())
        .drop("ends")
        .withColumn("after_leaf", prev_childless.cast("long"))
    )
    is_continuation = F.col("after_leaf").isNotNull()
    # A shard's continuation pieces form a single path, so those in a piece's subtree are simply the deeper ones.
    subtree_window = Window.partitionBy("shard", is_continuation).orderBy(
        F.desc("depth")
    )
    overcounts = {
        "n_children": (F.row_number().over(subtree_window) > 1).cast("long"),
        "n_leaves": F.sum("after_leaf").over(subtree_window),
        "saved_tokens": -F.sum("tokens").over(subtree_window),
    }
    corrected = boundary.withColumns(
        {
            name: F.col(name) - F.when(is_continuation, delta).otherwise(0)
            for name, delta in overcounts.items()
        }
    )
    grouped = corrected.groupBy("key", "parent_key", "depth", "is_top")
    return grouped.agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in _SUMS]
    )


def _with_descendant_sums(
    segments: DataFrame, segment_turns: int, shard_rows: int
) -> DataFrame:
    """Add each virtual root's subtree totals to the earlier segments of its smallest ``conv_id``.

    That conversation passes through all of the root's ancestors, so each of them receives the totals.
    """
    zero_filled = segments.withColumns(dict.fromkeys(_BELOW, F.lit(0).cast("long")))
    if (later_segments := zero_filled.filter(F.col("depth") > 0)).isEmpty():
        return zero_filled
    pieces = materialize(_pieces(later_segments, shard_rows))
    join_keys = ["conv_id", "depth"]
    nodes = pieces.filter(F.col("key").isNull()).unionByName(
        _merge_boundary_nodes(pieces), allowMissingColumns=True
    )
    roots = nodes.filter("is_top").select(
        "conv_id", (F.col("depth") - segment_turns).alias("depth"), *_SUMS
    )
    deepest_first = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    # The preceding segment already counted the virtual root as a leaf, so subtract one.
    sums = (
        F.col("n_children"),
        F.sum(F.col("n_leaves") - 1).over(deepest_first),
        F.sum("saved_tokens").over(deepest_first),
    )
    joined = (
        segments.filter(F.col("n_turns") >= segment_turns)
        .select(*join_keys)
        .join(roots, join_keys, "left")
    )
    descendant_sums = materialize(
        joined.select(*join_keys, *sums).toDF(*join_keys, *_BELOW)
    )
    return lookup(segments, descendant_sums, join_keys).fillna(0, _BELOW)


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the SHA-256 of each ``key``'s comma-joined ``ids``, streaming a sorted partition one row at a time."""
    rows = (
        (key.as_py(), ids)
        for batch in batches
        for key, ids in zip(batch["key"], batch["ids"], strict=True)
    )
    for key, group in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for i, (_, ids) in enumerate(group):
            digest.update(b"," if i else b"")
            digest.update(ids.as_buffer())
        yield pa.record_batch([[key], [digest.hexdigest()]], ["key", "ends_sha256"])


def build(
    messages: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    segment_turns: int = 64,
    shard_rows: int = 2**16,
) -> PrefixTrie:
    """Build the prefix trie from ``conv_id, turn, role, text`` rows. Two turns are equal if role and text match.

    Turns are ordered by ``turn``, nulls first, with ties broken by digest. Tied rows are all kept,
    including duplicates. A null role or text is treated as empty, rows with a null ``conv_id`` are
    dropped, and other columns are ignored. Texts are never truncated. ``conv_ids`` may list additional
    conversations, which have no turns and end at the root. With no conversations, the trie has no
    nodes, not even a root.

    ``tokens`` is the size of a turn, by default its text length in UTF-8 bytes; it must depend only on
    role and text. Each task holds about ``shard_rows`` segments of up to ``segment_turns`` turns.
    Neither setting affects the result.
    """
    spark = messages.sparkSession
    role = text_or_empty("role")
    conv_id = F.col("conv_id").cast("long")
    size = F.coalesce(
        F.octet_length(text_or_empty()) if tokens is None else tokens, F.lit(0)
    ).cast("long")
    turn_struct = F.struct(
        "turn",
        _digest(F.length(role), role, text_or_empty()).alias("digest"),
        size.alias("tokens"),
    )
    ids_csv = F.array_join(F.col("ends").cast("array<string>"), ",")
    limit_arrow_batch_size(spark)
    with scratch(spark) as persist:
        turns = materialize(
            messages.select(conv_id, turn_struct.alias("said")).dropna(subset="conv_id")
        )
        segments = _build_segments(
            turns,
            None if conv_ids is None else conv_ids.select(conv_id).dropna(),
            segment_turns,
        )
        pieces = persist(
            _pieces(
                _with_descendant_sums(segments, segment_turns, shard_rows), shard_rows
            )
        )
        boundary_ends = pieces.filter(
            F.col("key").isNotNull() & (F.size("ends") > 0)
        ).select("key", "shard", ids_csv.alias("ids"))
        sorted_ends = boundary_ends.repartition("key").sortWithinPartitions(
            "key", "shard"
        )
        hashes = sorted_ends.mapInArrow(
            _hash_in_order, "key binary, ends_sha256 string"
        )
        boundary_nodes = persist(
            _merge_boundary_nodes(pieces)
            .join(hashes, "key", "left")
            .fillna(hashlib.sha256().hexdigest())
        )

    interior_nodes = pieces.filter(F.col("key").isNull()).withColumn(
        "ends_sha256", F.sha2(ids_csv, 256)
    )
    boundary_ids = boundary_nodes.select("key", F.col("conv_id").alias("name"))
    nodes = (
        interior_nodes.unionByName(boundary_nodes, allowMissingColumns=True)
        .filter(~F.col("is_top"))
        .drop("ends")
    )
    nodes = lookup(
        nodes, boundary_ids.withColumnRenamed("key", "parent_key"), ["parent_key"]
    )
    endings = lookup(
        pieces.filter(~F.col("is_top") & (F.size("ends") > 0)), boundary_ids, ["key"]
    )
    parent_id = F.coalesce("name", "parent_conv_id")
    node_id = F.coalesce("name", "conv_id")
    return PrefixTrie(
        nodes.select(
            "conv_id", "depth", parent_id.alias("parent_conv_id"), *_SUMS, "ends_sha256"
        ),
        endings.select(
            F.explode("ends").alias("conv_id"), "depth", node_id.alias("node_conv_id")
        ),
    )
