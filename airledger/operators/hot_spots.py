"""Detect significant spatial clusters of high or low values with the Gi* statistic (Ord and Getis, 1995)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import lookup
from airledger.operators.spatial import patch_neighbours, target_distance
from airledger.runtime import materialize, scratch

_MIN_STDDEV = 1e-9


def _sum_within_radius(
    stations: DataFrame, radius_km: float, keys: Sequence[str]
) -> DataFrame:
    """Return the count (``n_nearby``) and sum (``total``) of values within ``radius_km``, per position and ``keys``.

    This avoids a pairwise station join. Co-located stations are pre-aggregated into one target, targets
    shared by a whole patch are summed once, and distances are computed only for targets near the boundary.
    """
    position_keys = ["lat", "lon", *keys]
    patch_keys = [*keys, "_patch"]
    sum_exprs = [F.sum(name).alias(name) for name in ("n_nearby", "total")]
    positions = stations.groupBy(*position_keys).agg(
        F.count("*").alias("n_nearby"), F.sum("value").alias("total")
    )
    targets = positions.withColumnsRenamed({"lat": "other_lat", "lon": "other_lon"})
    centres, patch_targets = patch_neighbours(
        positions.select(*position_keys), targets, radius_km, keys
    )
    shared_sums = (
        patch_targets.filter("_shared").groupBy(*patch_keys, "_shared").agg(*sum_exprs)
    )
    candidates = patch_targets.filter(~F.col("_shared")).unionByName(
        shared_sums, allowMissingColumns=True
    )
    neighbours = lookup(centres, candidates, patch_keys, "inner").filter(
        F.col("_shared") | (target_distance() <= radius_km)
    )
    return neighbours.groupBy(*position_keys).agg(*sum_exprs)


def gi_star(stations: DataFrame, radius_km: float, keys: Sequence[str]) -> DataFrame:
    """Add ``n_nearby``, ``nearby_mean`` and ``z_score`` to stations with ``lat``, ``lon`` and ``value``.

    Stations with the same ``keys`` form one network, and a station's neighbourhood includes itself.
    The z-score is null if the neighbourhood covers the whole network or the network has near-zero variance.
    """
    with scratch(stations.sparkSession) as checkpoint:
        stations = checkpoint(stations)
        sums = checkpoint(_sum_within_radius(stations, radius_km, keys))
    stat_exprs = (
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("spread"),
    )
    network_stats = materialize(stations.groupBy(*keys).agg(*stat_exprs))
    k = F.col("n_nearby")
    n = F.col("n")
    stddev = F.col("spread")
    nearby_mean = F.col("total") / k
    z_score = (nearby_mean - F.col("mean")) / stddev * F.sqrt(k * (n - 1) / (n - k))
    return lookup(
        lookup(stations, sums, ["lat", "lon", *keys], "inner"),
        network_stats,
        keys,
        "inner",
    ).select(
        *stations.columns,
        "n_nearby",
        nearby_mean.alias("nearby_mean"),
        F.when((k < n) & (stddev >= _MIN_STDDEV), z_score).alias("z_score"),
    )
