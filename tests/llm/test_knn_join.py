"""Test the Voronoi-partitioned kNN join against a brute-force dot product search."""

import duckdb
import numpy as np
import pytest

from airledger.llm import knn_join, queries
from tests.compare import assert_same_rows
from tests.llm.texts import table
from tests.made_up import collect_tuples

SCHEMA = "id long, vector array<long>"


def reference_top_k(query_rows, rows, k):
    neighbours = []
    for query_id, query in query_rows:
        candidates = [row for row in rows if row[0] != query_id]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in candidates
        )
        neighbours += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(scores[:k], 1)
        ]
    return sorted(neighbours)


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 6))
    vectors = centroids[rng.integers(12, size=count)] + rng.normal(size=(count, 6)) / 50
    return list(
        enumerate(
            (1000 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
            .astype(int)
            .tolist()
        )
    )


@pytest.mark.parametrize(
    "shape", [{}, {"pivots": 20, "block_queries": 4, "slice_rows": 50}, {"pivots": 1}]
)
def test_handles_clusters_ties_and_mismatched_dimensions(spark, shape):
    rows = make_clustered_vectors(400) + [
        (vec_id, [5, 5, 5, 5, 5, 900]) for vec_id in range(400, 600)
    ]
    rows += [(600, [0] * 6), (610, []), (620, [-7]), (630, [1] * 8)]
    query_rows = [row for row in rows if row[0] % 10 == 0]
    result_df = knn_join.top_k(
        table(spark, query_rows, SCHEMA), table(spark, rows, SCHEMA), 5, **shape
    )
    assert collect_tuples(result_df) == reference_top_k(query_rows, rows, 5)


def test_prunes_distant_cells_for_each_query_group(spark, monkeypatch):
    plans = []
    original_plan_routes = knn_join.plan_routes
    rows = make_clustered_vectors(1200)
    monkeypatch.setattr(
        knn_join,
        "plan_routes",
        lambda *args: plans.append(original_plan_routes(*args)) or plans[0],
    )
    result_df = knn_join.top_k(
        table(spark, rows[::20], SCHEMA),
        table(spark, rows, SCHEMA),
        3,
        pivots=60,
        block_queries=3,
    )
    assert collect_tuples(result_df) == reference_top_k(rows[::20], rows, 3)
    assert (plans[0][2] > 0.3).mean() > 0.5


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    vectors = [
        (0, [0.5, -0.0001]),
        (1, None),
        (2, [None, 1.0]),
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
    ]
    vectors += [
        (5, [1.0, 1.0]),
        (5, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (6, [3e5 + 0.25, 0.0]),
    ]
    quantised_df = knn_join.quantise(
        table(spark, vectors, "vec_id long, embedding array<float>"),
        "vec_id",
        "embedding",
        1024,
    )
    result_df = knn_join.top_k(quantised_df.filter("id = 0"), quantised_df, 10)
    assert collect_tuples(result_df) == [
        (0, 1, 6, 512 * 307200256),
        (0, 2, 5, 511 * 1024),
    ]
    assert (
        knn_join.top_k(quantised_df.limit(0), quantised_df, 10).isEmpty()
        and knn_join.top_k(quantised_df, quantised_df.limit(0), 10).isEmpty()
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30 + 1, 1]), (1, [2**30 + 1, 1]), (2, [2**30 + 1, 2])]
    vectors_df = table(spark, rows, SCHEMA)
    assert collect_tuples(knn_join.top_k(vectors_df, vectors_df, 1)) == reference_top_k(
        rows, rows, 1
    )


def test_sample_data_matches_duckdb(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_root / "sf0.1" / "embeddings.parquet")
        ).create_view("embeddings")
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_rows(
        queries.nearest_embeddings(spark, str(data_root / "sf0.1")), expected
    )
