"""Exact median of each station's neighbours, including in densely covered areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import lookup
from airledger.operators.quantiles import (
    MEDIAN_RANKS,
    GROUP_SIZE_COLUMN,
    order_statistics,
    with_rank,
)
from airledger.operators.spatial import (
    pairs_within,
    patch_neighbours,
    point_cell,
    target_distance,
    explode_cells_in_range,
)
from airledger.runtime import MAX_GROUP_ROWS, materialize, get_size_limit

# A grid cell with more stations than this is too dense for a pairwise join.
_DENSE_CELL_THRESHOLD = 256

# Removing one value from a group shifts its median by at most one rank.
_MEDIAN_BOUND_RANKS = {
    **{
        name: lambda size, rank_fn=rank_fn: F.greatest(rank_fn(size - 1), F.lit(1))
        for name, rank_fn in MEDIAN_RANKS.items()
    },
    **{
        f"{name}_next": lambda size, rank_fn=rank_fn: rank_fn(size - 1) + 1
        for name, rank_fn in MEDIAN_RANKS.items()
    },
}


def neighbour_medians(
    stations: DataFrame, radius_km: float, keys: Sequence[str]
) -> DataFrame:
    """Add ``n_neighbours`` and ``neighbour_median`` over other stations within ``radius_km`` with the same ``keys``.

    ``stations`` has one row per ``location_id`` and ``keys``, with ``lat``, ``lon`` and ``value``.
    Median bounds are computed once per position, including the stations at that position,
    and each station's leave-one-out median is derived from those bounds.
    """
    stations = materialize(stations)
    centre_keys = ["lat", "lon", *keys]
    centres = stations.select(*centre_keys).distinct()
    targets = stations.select("location_id", "value", *centre_keys).toDF(
        "other_id", "value", "other_lat", "other_lon", *keys
    )

    limit = min(
        _DENSE_CELL_THRESHOLD, get_size_limit(stations.sparkSession, MAX_GROUP_ROWS)
    )
    dense_cells = (
        stations.groupBy(*keys, point_cell(2 * radius_km).alias("_cell"))
        .count()
        .filter(F.col("count") > limit)
    )
    if dense_cells.isEmpty():
        bounds = _median_bounds_by_pairs(centres, targets, radius_km, keys)
    else:
        dense_matches = lookup(
            explode_cells_in_range(centres, radius_km, 2 * radius_km),
            dense_cells,
            [*keys, "_cell"],
            "left_semi",
        )
        dense_centres = materialize(dense_matches.select(*centre_keys).distinct())
        bounds = _median_bounds_by_pairs(
            centres.join(dense_centres, centre_keys, "left_anti"),
            targets,
            radius_km,
            keys,
        )
        bounds = bounds.unionByName(
            _median_bounds_by_patches(dense_centres, targets, radius_km, keys)
        )

    lower, upper = (
        F.when(F.col(name) < F.col("value"), F.col(name)).otherwise(
            F.col(f"{name}_next")
        )
        for name in MEDIAN_RANKS
    )
    return lookup(stations, materialize(bounds), centre_keys, "inner").select(
        *stations.columns,
        (F.col(GROUP_SIZE_COLUMN) - 1).alias("n_neighbours"),
        ((lower + upper) / 2).alias("neighbour_median"),
    )


def _median_bounds_by_pairs(
    centres: DataFrame, targets: DataFrame, radius_km: float, keys: Sequence[str]
) -> DataFrame:
    """Compute median bounds by pairwise join. Outside dense areas, a centre matches at most eight small cells."""
    neighbours = pairs_within(centres, targets, radius_km, keys)
    return order_statistics(
        neighbours, centres.columns, "value", _MEDIAN_BOUND_RANKS, crowded=False
    )


def _median_bounds_by_patches(
    centres: DataFrame, targets: DataFrame, radius_km: float, keys: Sequence[str]
) -> DataFrame:
    """Compute median bounds with ``patch_neighbours``, ranking the shared neighbours once per patch.

    Trimming the same number of values from both tails does not change the median. Each centre is therefore
    joined only to the boundary targets and the few shared values that could still be the median.
    """
    patch_keys = [*keys, "_patch"]
    centres, patch_targets = patch_neighbours(centres, targets, radius_km, keys)
    boundary = patch_targets.filter(~F.col("_shared"))
    shared = with_rank(patch_targets.filter("_shared"), patch_keys, "value", "other_id")
    shared = lookup(
        shared,
        boundary.groupBy(*patch_keys).agg(F.count("*").alias("_rim")),
        patch_keys,
    ).fillna({"_rim": 0})
    trim_count = F.greatest(
        F.floor((F.col(GROUP_SIZE_COLUMN) - F.col("_rim")) / 2) - 2, F.lit(0)
    )
    trimmed = shared.withColumn("_trim", trim_count).filter(
        F.col("rank").between(trim_count + 1, F.col(GROUP_SIZE_COLUMN) - trim_count)
    )
    candidates = materialize(
        trimmed.select(*patch_targets.columns, "_trim").unionByName(
            boundary.withColumn("_trim", F.lit(0))
        )
    )

    neighbours = lookup(centres, candidates, patch_keys, "inner").filter(
        F.col("_shared") | (target_distance() <= radius_km)
    )
    total_trimmed = (2 * F.max("_trim")).alias("_trimmed")
    bounds = order_statistics(
        neighbours,
        ["lat", "lon", *keys],
        "value",
        _MEDIAN_BOUND_RANKS,
        total_trimmed,
        crowded=True,
    )
    return bounds.withColumn(
        GROUP_SIZE_COLUMN, F.col(GROUP_SIZE_COLUMN) + F.col("_trimmed")
    ).drop("_trimmed")
