"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tile comparisons to find every match.

A tile holds distinct fingerprints with the same popcount (number of set bits). The Hamming distance of two
fingerprints is at least the difference of their popcounts, so tile pairs whose popcounts differ by more
than the maximum distance are pruned. The remaining pairs are compared with XOR and popcount.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, islice, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import map_texts, text_or_empty
from airledger.operators.components import connected_components, add_component_labels
from airledger.operators.joins import lookup, lookup_groups
from airledger.runtime import materialize, scratch

_SEED = 42
_MAX_SHINGLES_PER_BATCH = 2**16
_STRIP_CELLS = 2**16
_TILE_PAIRS_PER_TASK = 512
_TILE_SIZE, _BIN_SIZE = 4096, 2**16


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Return the SimHash as a signed integer. A bit is set if it is set in over half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    n_shingles = 0
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _MAX_SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find over the edges in place, so each entry of ``roots`` points to the smallest member of its set."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def link_tiles(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connected components as all matches between two tiles, at most one per member."""
    members = np.concatenate([left, right])
    roots = np.arange(len(members))
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    strip_height = max(_STRIP_CELLS // len(right), 1)
    xor_buffer = np.empty((strip_height, len(right)), np.uint64)
    distance_buffer = np.empty((strip_height, len(right)), np.uint8)
    for start in range(0, len(left), strip_height):
        strip = left[start : start + strip_height, None]
        differing_bits = np.bitwise_xor(strip, right, out=xor_buffer[: len(strip)])
        distances = np.bitwise_count(differing_bits, out=distance_buffer[: len(strip)])
        if distances.min() <= max_distance:
            rows, columns = np.divmod(
                np.flatnonzero(distances <= max_distance), len(right)
            )
            _union_roots(roots, start + rows, len(left) + columns)
    has_edge = members != members[roots]
    return members[has_edge], members[roots[has_edge]]


def _plan_bins(
    n_fingerprints: int, max_distance: int, bin_size: int
) -> tuple[list[int], int]:
    """Return blocking bit masks and the number of bins. Matching fingerprints agree under at least one mask.

    Comparing all tiles is quadratic in ``n_fingerprints``. When replication is cheaper, the 64 bits are
    split into blocks. A matching pair differs in at most ``max_distance`` blocks, so each combination of
    the remaining number of blocks serves as a key that hashes fingerprints into independently tiled bins.
    Neither strategy misses a match.
    """

    def estimate_cost(n_blocks: int) -> float:
        n_replicas = comb(n_blocks, max_distance)
        key_bits = 64 * (n_blocks - max_distance) // n_blocks
        return n_replicas * max(bin_size, n_replicas * n_fingerprints / 2**key_bits)

    n_blocks = min(
        range(max_distance + 1, min(2 * max_distance + 3, 65)),
        key=estimate_cost,
        default=0,
    )
    if not n_blocks or estimate_cost(n_blocks) >= n_fingerprints:
        return [0], 1
    block_masks = [
        (1 << 64 * (i + 1) // n_blocks) - (1 << 64 * i // n_blocks)
        for i in range(n_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)],
        np.uint64,
    )
    return masks.view(np.int64).tolist(), ceil(n_fingerprints * len(masks) / bin_size)


def _build_tiles(
    fingerprints: DataFrame, max_distance: int, tile_size: int, bin_size: int
) -> DataFrame:
    """Return ``bin, ones, tile, members``. Oversized (bin, popcount) groups are hash-partitioned into multiple tiles."""
    masks, n_bins = _plan_bins(fingerprints.count(), max_distance, bin_size)
    replicated_df = fingerprints.select(
        "bits",
        F.explode(F.array(*[F.lit(mask).cast("long") for mask in masks])).alias("mask"),
    )
    blocking_key = F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("mask")))
    binned_df = replicated_df.select(
        "bits",
        F.pmod(blocking_key, F.lit(n_bins)).alias("bin"),
        F.bit_count("bits").alias("ones"),
    )
    tile_counts = binned_df.groupBy("bin", "ones").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    with_tile_counts = lookup(
        binned_df, materialize(tile_counts.filter(F.col("tiles") > 1)), ["bin", "ones"]
    )
    tile = F.pmod(F.xxhash64("bits"), F.coalesce("tiles", F.lit(1))).alias("tile")
    return with_tile_counts.groupBy("bin", "ones", tile).agg(
        F.collect_set("bits").alias("members")
    )


def _find_links(
    fingerprints: DataFrame, max_distance: int, tile_size: int, bin_size: int
) -> DataFrame:
    tiles = materialize(_build_tiles(fingerprints, max_distance, tile_size, bin_size))
    left_keys = tiles.select("bin", "ones", "tile")
    candidate_popcounts = F.explode(
        F.sequence("ones", F.col("ones") + max_distance)
    ).alias("other_ones")
    right_keys = left_keys.toDF("bin", "other_ones", "other_tile")
    pairs = left_keys.select("*", candidate_popcounts).join(
        right_keys, ["bin", "other_ones"]
    )
    pairs = materialize(
        pairs.filter(
            (F.col("ones") < F.col("other_ones"))
            | (F.col("tile") <= F.col("other_tile"))
        )
    )
    pairs_with_members = pairs.join(tiles, left_keys.columns).join(
        tiles.toDF(*right_keys.columns, "other_members"), right_keys.columns
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                link_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
                for left, right in zip(
                    batch["members"], batch["other_members"], strict=True
                )
            ]
            yield pa.record_batch(
                [np.concatenate(side) for side in zip(*edges, strict=True)],
                ["one", "other"],
            )

    # Repartition explicitly: the comparisons are CPU-bound, which Spark cannot infer from the tiles' small byte size.
    spark = fingerprints.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        ceil(pairs.count() / _TILE_PAIRS_PER_TASK),
    )
    repartitioned_df = pairs_with_members.repartition(
        n_partitions, *pairs.columns
    ).select("members", "other_members")
    return repartitioned_df.mapInArrow(compare_tiles, "one long, other long")


def _compute_fingerprints(
    documents: DataFrame, passthrough_cols: Sequence[str | Column], shingle_words: int
) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return materialize(
        map_texts(
            documents,
            passthrough_cols,
            [text_or_empty()],
            "bits long",
            fingerprint_batch,
        )
    )


def _label_components(
    members: DataFrame,
    max_distance: int,
    tile_size: int,
    bin_size: int,
    extra_edges: DataFrame | None = None,
) -> DataFrame:
    """Label each distinct ``bits`` value with the minimum ``first`` in its connected component."""
    with scratch(members.sparkSession) as retain:
        distinct_df = materialize(
            members.groupBy("bits").agg(F.min("first").alias("own_first"))
        )
        edges = _find_links(
            distinct_df.select("bits"), max_distance, tile_size, bin_size
        )
        components = connected_components(
            edges if extra_edges is None else edges.union(extra_edges)
        )
        labelled_df = materialize(add_component_labels(distinct_df, "bits", components))
        component_minimums = materialize(
            labelled_df.groupBy("component").agg(F.min("own_first").alias("first"))
        )
        return retain(
            lookup(labelled_df, component_minimums, ["component"]).select(
                "bits", "first"
            )
        )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = _TILE_SIZE,
    bin_size: int = _BIN_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms one shingle, and null or blank text has fingerprint zero. Fingerprints match if their Hamming
    distance is at most ``max_distance``, and ``component_id`` is the smallest id in the connected component.
    Duplicate rows are preserved, null ids are never chosen as labels, other columns are ignored, and empty
    input produces empty output. ``tile_size`` and ``bin_size`` only affect performance.
    """
    fingerprints = _compute_fingerprints(documents, ["doc_id"], shingle_words)
    labels = _label_components(
        fingerprints.withColumnRenamed("doc_id", "first"),
        max_distance,
        tile_size,
        bin_size,
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return lookup(fingerprints, labels, ["bits"]).select(
        "doc_id", hex_fingerprint, F.col("first").alias("component_id")
    )


def _hash_lines(alias: str) -> Column:
    return F.transform(F.split(text_or_empty(), "\n"), lambda line: F.hash(line)).alias(
        alias
    )


def _link_to_original_texts(
    fingerprints: DataFrame, uncut: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``bits, former`` edges for texts that are their ``uncut`` original (by id) with some lines removed."""
    originals = _compute_fingerprints(
        uncut, ["doc_id", _hash_lines("lines")], shingle_words
    ).groupBy("doc_id")
    originals = materialize(
        originals.agg(F.min(F.struct("bits", "lines")).alias("whole"))
    )
    trimmed_df = lookup(fingerprints, originals, ["doc_id"], "inner").filter(
        F.size(F.array_except("lines", "whole.lines")) == 0
    )
    return materialize(
        trimmed_df.select("bits", F.col("whole.bits").alias("former")).filter(
            F.col("bits") != F.col("former")
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component, with all its columns.

    Null ids sort last. Ties on id are broken by the smallest text hash, and rows with the same id and
    text are deduplicated.

    Removing lines changes a fingerprint and can separate near-duplicates. To handle this, pass the original
    documents as ``uncut``; a text that has since lost lines is then matched on both its fingerprints.
    """
    key_cols = ["doc_id", "text_hash"]
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), *key_cols)
    with scratch(documents.sparkSession) as retain:
        line_hash_cols = [] if uncut is None else [_hash_lines("lines")]
        fingerprints = _compute_fingerprints(
            documents, ["doc_id", text_hash, *line_hash_cols], shingle_words
        )
        members, extra_edges = (
            fingerprints.select("bits", sort_key.alias("first")),
            None,
        )
        if uncut is not None:
            extra_edges = _link_to_original_texts(fingerprints, uncut, shingle_words)
            members = members.union(extra_edges.select("former", F.lit(None)))
        labelled_df = lookup(
            fingerprints,
            _label_components(
                members, max_distance, _TILE_SIZE, _BIN_SIZE, extra_edges
            ),
            ["bits"],
        )
        key_stats = labelled_df.groupBy(*key_cols).agg(
            F.bool_or(sort_key == F.col("first")).alias("leads"),
            F.count("*").alias("rows"),
        )
        duplicate_keys = retain(key_stats.filter(~F.col("leads") | (F.col("rows") > 1)))
    keyed_df = documents.select("doc_id", text_hash, F.struct("*").alias("row"))
    deduplicated_df = lookup_groups(
        keyed_df, duplicate_keys.select(*key_cols), key_cols, "left_anti"
    )
    repeated_canonical_keys = duplicate_keys.filter("leads").select(*key_cols)
    if not repeated_canonical_keys.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            lookup_groups(
                keyed_df, repeated_canonical_keys, key_cols, "left_semi"
            ).dropDuplicates(key_cols)
        )
    return deduplicated_df.select("row.*")
