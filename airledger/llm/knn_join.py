"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Candidates are augmented with an extra dimension that equalises their norms (Bachrach et al., 2014),
so a higher inner product means a smaller distance. Queries and candidates are partitioned into cells
by nearest pivot. Per-cell summary statistics bound the distance to any query's k-th neighbour, so
each group of query cells receives only the candidates that could be in its top k.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.batches import map_texts, spans
from airledger.runtime import materialize, scratch, create_small_df
from airledger.schemas import DOUBLE, INT, LONG, build_schema

_ROUTE = build_schema(cell=INT, group=INT, least=DOUBLE, blocks=INT)
_MAX_PIVOTS = 1024
_SCORES_AT_ONCE = 2**22
# Tolerance well above the floating-point error of distances between points in the unit ball.
_SLACK = 1e-6


def quantise(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Return ``id, vector`` with each component quantised to ``floor(scale * x)``.

    Drops vectors that are null or contain a null or non-finite component.
    """
    vector = F.col(vector_column).cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    quantised = F.transform(vector, lambda x: F.floor(x * scale))
    return df.filter(is_finite).select(
        F.col(id_column).cast("long").alias("id"), quantised.alias("vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dim), np.int64)
    matrix.ravel()[spans(np.arange(len(lengths)) * dim, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _project_to_unit_sphere(
    matrix: np.ndarray, max_sq_norm: float | None
) -> np.ndarray:
    """Append a dimension that pads each squared norm to ``max_sq_norm``, then scale to unit length.

    Pass ``None`` for queries, whose extra dimension is zero.
    """
    matrix = matrix.astype(np.float64)
    sq_norms = np.square(matrix).sum(axis=1, keepdims=True)
    target_sq_norms = (
        sq_norms if max_sq_norm is None else np.maximum(sq_norms, max_sq_norm)
    )
    return np.hstack([matrix, np.sqrt(target_sq_norms - sq_norms)]) / np.sqrt(
        np.maximum(target_sq_norms, 1)
    )


def _compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _assign_cells(
    df: DataFrame, pivots: int, dim: int, max_sq_norm: float | None
) -> tuple[DataFrame, np.ndarray]:
    """Sample pivots from ``df`` and assign each row to the nearest one.

    Returns the rows with ``cell`` and pivot ``distance`` columns, and the pivot vectors.
    """
    sample = df.orderBy(F.xxhash64("id"), "id").limit(pivots).toArrow()
    pivot_vectors = np.unique(
        _project_to_unit_sphere(_to_matrix(sample["vector"], dim), max_sq_norm), axis=0
    )

    def assign_batch(vectors: pa.Array) -> list:
        distances = _compute_pivot_distances(
            _project_to_unit_sphere(_to_matrix(vectors, dim), max_sq_norm),
            pivot_vectors,
        )
        return [distances.argmin(axis=1), distances.min(axis=1)]

    assigned_df = map_texts(
        df,
        ["id", "vector"],
        [F.col("vector")],
        "cell int, distance double",
        assign_batch,
        2**17,
    )
    return materialize(assigned_df), pivot_vectors


def _group_cells(
    pivots: np.ndarray, sizes: np.ndarray, block_queries: int
) -> list[list[int]]:
    """Greedily pack neighbouring query cells into groups that fit one block. An oversized cell gets its own group."""
    distances = _compute_pivot_distances(pivots, pivots)
    unassigned = set(np.flatnonzero(sizes).tolist())
    groups = []
    while unassigned:
        seed_cell, group, capacity = min(unassigned), [], block_queries
        for cell in sorted(unassigned, key=lambda cell: distances[seed_cell, cell]):
            if group and sizes[cell] > capacity:
                break
            group.append(cell)
            capacity -= sizes[cell]
        unassigned -= set(group)
        groups.append(group)
    return groups


def plan_routes(
    queries: DataFrame,
    query_pivots: np.ndarray,
    data: DataFrame,
    data_pivots: np.ndarray,
    k: int,
    block_queries: int,
) -> tuple[list[list[int]], list[int], np.ndarray]:
    """Return the query cell groups, their block counts, and a pruning threshold per group and data cell.

    A candidate is routed to a group only if its distance to its own pivot reaches the threshold.
    Thresholds are derived from each query cell's size and radius, and each data cell's ``k + 1``
    smallest pivot distances. The extra distance allows for a query matching itself.
    """
    sizes = np.zeros(len(query_pivots), np.int64)
    radii = np.zeros(len(query_pivots))
    for cell, size, radius in (
        queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = (
        data.select("cell", "distance", rank.alias("rank"))
        .filter(F.col("rank") <= k + 1)
        .toArrow()
    )
    cells = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    pivot_distances = _compute_pivot_distances(query_pivots, data_pivots)
    # Adding the cell radius to this gives an upper bound on the k-th neighbour distance of any query in the cell.
    kth_distances = np.array(
        [
            np.partition(row[cells] + distances, k)[k] if len(cells) > k else np.inf
            for row in pivot_distances
        ]
    )
    upper_bounds = radii + kth_distances
    thresholds = pivot_distances - (radii + upper_bounds)[:, None] - _SLACK
    groups = _group_cells(query_pivots, sizes, block_queries)
    block_counts = [ceil(sizes[group].sum() / block_queries) for group in groups]
    return (
        groups,
        block_counts,
        np.array([thresholds[group].min(axis=0) for group in groups]),
    )


def _search_slice(
    queries: pa.Table, data: pa.Table, k: int, dim: int, kind: type
) -> Iterator[np.ndarray]:
    """Yield batches of (query id, candidate id, score) rows with each query's top matches in one candidate slice.

    Keeps up to ``k + 1`` matches per query, since a self-match is filtered out later.
    """
    data = data.sort_by("id")
    query_ids = queries["id"].to_numpy()
    candidate_ids = data["id"].to_numpy()
    query_matrix = _to_matrix(queries["vector"], dim).astype(kind)
    data_matrix = _to_matrix(data["vector"], dim).astype(kind).T
    batch_size = max(_SCORES_AT_ONCE // len(candidate_ids), 1)
    top_n = min(k + 1, len(candidate_ids))
    for start in range(0, len(query_ids), batch_size):
        scores = query_matrix[start : start + batch_size] @ data_matrix
        cutoff = np.partition(scores, -top_n, axis=1)[:, [-top_n]]
        is_above = scores > cutoff
        is_tied = scores == cutoff
        # Break ties at the cutoff by smallest id. Candidates are sorted by id, so those come first.
        is_tied &= np.cumsum(is_tied, axis=1, dtype=np.int32) <= top_n - is_above.sum(
            axis=1, keepdims=True
        )
        rows, columns = np.nonzero(is_above | is_tied)
        yield np.column_stack(
            [
                query_ids[start + rows],
                candidate_ids[columns],
                scores[rows, columns].astype(np.int64),
            ]
        )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    valid_df = df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    vector = F.max(F.col("vector").cast("array<long>")).alias("vector")
    return materialize(
        valid_df.groupBy(F.col("id").cast("long").alias("id")).agg(vector)
    )


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, float]:
    """Return the vector count, maximum dimension and maximum squared norm."""
    sq_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return tuple(df.agg(F.count("*"), F.max(F.size("vector")), F.max(sq_norm)).first())


def _explode_range(count: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1))


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int = 256,
    block_queries: int = 8192,
    slice_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` highest inner products.

    Both inputs are ``id, vector`` with integer components; other columns are ignored. Ties are broken by
    smallest id, and a query never matches its own id. Rows with a null id, vector or component are
    dropped, duplicate ids keep their greatest vector, and shorter vectors are zero-padded. If either
    input is empty, so is the result. Raises ``ValueError`` if inner products could overflow 64 bits.

    Only ``pivots`` sampled vectors per input and the per-cell statistics are collected to the driver. Each
    task scores about ``block_queries`` queries against ``slice_rows`` candidates, regardless of cell skew.
    These three parameters do not affect the result.
    """
    if k < 1 or not 1 <= pivots <= _MAX_PIVOTS:
        raise ValueError(f"k must be positive, and pivots from 1 to {_MAX_PIVOTS}")
    with scratch(data.sparkSession) as keep:
        return keep(
            _compute_top_k(
                _deduplicate_by_id(queries),
                _deduplicate_by_id(data),
                k,
                pivots,
                block_queries,
                slice_rows,
            )
        )


def _compute_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int,
    block_queries: int,
    slice_rows: int,
) -> DataFrame:
    spark = data.sparkSession
    (n_queries, query_dim, query_sq_norm), (n_data, data_dim, data_sq_norm) = (
        _compute_vector_stats(queries),
        _compute_vector_stats(data),
    )
    if not n_queries or not n_data:
        return create_small_df(
            spark, [], build_schema(query_id=LONG, rank=INT, vec_id=LONG, score=LONG)
        )
    dim = max(query_dim, data_dim)
    score_bound = (query_sq_norm * data_sq_norm) ** 0.5
    if score_bound >= 2**63:
        raise ValueError("inner products may not fit 64 bits")
    dtype = np.float64 if score_bound < 2**52 else np.int64

    queries, query_pivots = _assign_cells(queries, pivots, dim, None)
    data, data_pivots = _assign_cells(data, pivots, dim, data_sq_norm)
    groups, block_counts, thresholds = plan_routes(
        queries, query_pivots, data, data_pivots, k, block_queries
    )
    # Both routing tables have at most pivots**2 rows, so they are safe to broadcast.
    query_routes = [
        (cell, group, 0.0, block_counts[group])
        for group, cells in enumerate(groups)
        for cell in cells
    ]
    data_routes = [
        (cell, group, float(bound), block_counts[group])
        for (group, cell), bound in np.ndenumerate(thresholds)
    ]
    data_routes_df = F.broadcast(create_small_df(spark, data_routes, _ROUTE))
    candidates_df = data.join(data_routes_df, "cell").filter(
        F.col("distance") >= F.col("least")
    )
    candidate_counts = dict(candidates_df.groupBy("group").count().collect())
    n_slices = F.array(
        *[
            F.lit(ceil(candidate_counts[group] / slice_rows))
            for group in range(len(groups))
        ]
    )[F.col("group")]

    partition_hash = F.xxhash64("id", "group")
    routed_queries_df = queries.join(
        F.broadcast(create_small_df(spark, query_routes, _ROUTE)), "cell"
    )
    block_id = F.pmod(partition_hash, "blocks").cast("int")
    slice_id = F.pmod(partition_hash, n_slices).cast("int")
    left_df = routed_queries_df.select(
        "id",
        "vector",
        "group",
        block_id.alias("block"),
        _explode_range(n_slices).alias("slice"),
    )
    right_df = candidates_df.select(
        "id",
        "vector",
        "group",
        _explode_range(F.col("blocks")).alias("block"),
        slice_id.alias("slice"),
    )

    def compute_local_top_k(queries: pa.Table, data: pa.Table) -> pa.Table:
        batches = (
            list(_search_slice(queries, data, k, dim, dtype))
            if len(queries) and len(data)
            else []
        )
        columns = np.concatenate([np.zeros((0, 3), np.int64), *batches]).T
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    group_keys = ["group", "block", "slice"]
    cogrouped = left_df.groupBy(*group_keys).cogroup(right_df.groupBy(*group_keys))
    local_top_k_df = cogrouped.applyInArrow(
        compute_local_top_k, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = local_top_k_df.filter(F.col("query_id") != F.col("vec_id")).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)
