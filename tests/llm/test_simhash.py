"""Tests for SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import re
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from airledger.llm import queries, simhash
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_text
from tests.made_up import collect_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_groups(rows, radius=4):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = []
    for fp in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((fp ^ other).bit_count() <= radius for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fp}.union(*matching_groups)
        ]
    group_index = {fp: i for i, group in enumerate(groups) for fp in group}
    ids_by_group = {i: [] for i in range(len(groups))}
    for (doc_id, _), fp in zip(rows, fingerprints, strict=True):
        ids_by_group[group_index[fp]] += [doc_id] * (doc_id is not None)
    labels = [min(ids_by_group[group_index[fp]], default=None) for fp in fingerprints]
    return sorted(
        repr((row[0], f"{fp:016x}", label))
        for row, fp, label in zip(rows, fingerprints, labels, strict=True)
    )


def make_near_duplicate_chains():
    """Build chains of texts, each one word edit from the previous, so distant texts are linked only transitively."""
    rows, rng = [], Random(0)
    for chain in range(6):
        words = make_text(chain, 400).split()
        for _ in range(50):
            words[rng.randrange(len(words))] = "changed"
            rows.append((rng.randrange(10, 10**9), " ".join(words)))
    return rows


@pytest.mark.parametrize(("tile_size", "bin_size"), [(4096, 2**16), (3, 2**16), (2, 4)])
def test_groups_are_independent_of_tile_and_bin_size(spark, tile_size, bin_size):
    rows = EDGE_CASE_ROWS + make_near_duplicate_chains()
    actual = collect_tuples(
        simhash.find_near_duplicates(
            documents(spark, rows), tile_size=tile_size, bin_size=bin_size
        )
    )
    assert sorted(map(repr, actual)) == reference_groups(rows)
    assert len({row[2] for row in actual}) < len({row[1] for row in actual}) / 2


def test_sample_table_matches_reference(spark, data_root):
    sample = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    actual = collect_tuples(queries.simhash_groups(spark, str(data_root / "sf0.01")))
    assert sorted(map(repr, actual)) == reference_groups(
        list(zip(sample["doc_id"], sample["text"], strict=True))
    )


def test_edge_count_is_linear_in_dense_cluster_size():
    cluster = np.array([1 << i | 1 << j for i in range(60) for j in range(i)])
    src, dst = simhash.link_tiles(cluster, cluster, 4)
    assert set(src) | set(dst) == set(cluster) and len(src) <= 2 * len(cluster)


def test_keeps_one_document_per_group_and_preserves_columns(either_spark):
    uppercase_text = make_text(1).upper().replace("É", "é")
    rows = [
        (3, make_text(1)),
        (2, uppercase_text),
        (4, None),
        (5, ""),
        (6, make_text(2)),
        (6, make_text(2)),
        (None, "x"),
    ]
    df = documents(either_spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "row") == [
        (2, "extra"),
        (4, "extra"),
        (6, "extra"),
        (None, "extra"),
    ]


def test_distinct_texts_with_shared_or_null_id_are_deduplicated_independently(spark):
    rows = [
        (1, make_text(1)),
        (2, make_text(1)),
        (2, make_text(2)),
        (None, make_text(2)),
        (None, make_text(3)),
        (None, make_text(4)),
    ]
    rows += [(5, make_text(5)), (5, f" {make_text(5)}")]
    dfs = documents(spark, rows), documents(spark, rows[::-1])
    actual, actual_reversed = (
        collect_tuples(simhash.drop_near_duplicates(df), "doc_id", "text") for df in dfs
    )
    assert actual == actual_reversed
    assert sorted(repr((doc_id, text.strip())) for doc_id, text in actual) == sorted(
        repr(rows[i]) for i in (0, 2, 4, 5, 6)
    )


def test_original_text_is_matched_only_for_documents_trimmed_from_it(spark):
    full_text = "\n".join(make_text(seed) for seed in range(5))
    original_df = documents(
        spark, [(1, full_text), (2, full_text), (3, full_text), (0, full_text)]
    )
    trimmed_df = documents(
        spark, [(1, full_text), (2, make_text(3)), (3, make_text(9)), (4, make_text(4))]
    )
    assert collect_tuples(
        simhash.drop_near_duplicates(trimmed_df, uncut=original_df), "doc_id"
    ) == [(1,), (3,), (4,)]


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
