"""Cluster stations by the shape of their daily cycle."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.clock import HOURS_PER_DAY, utc_hour
from airledger.operators.joins import lookup
from airledger.operators.quantiles import GROUP_SIZE_COLUMN, group_medians
from airledger.runtime import materialize

_KMEANS_RESTARTS = 3


def daily_profiles(
    readings_df: DataFrame, min_readings: int, *, crowded: bool
) -> DataFrame:
    """Return each station's ``n_readings`` and ``profile``: the 24 hourly medians divided by their mean.

    A station needs at least ``min_readings`` in every hour of the day, and a mean above 0.
    """
    with_hour_df = readings_df.withColumn("slot", utc_hour("datetime"))
    medians_df = group_medians(
        with_hour_df, ["location_id", "slot"], "value", "median", crowded=crowded
    )
    stations_df = (
        medians_df.filter(F.col(GROUP_SIZE_COLUMN) >= min_readings)
        .groupBy("location_id")
        .agg(
            F.sum(GROUP_SIZE_COLUMN).alias("n_readings"),
            F.avg("median").alias("mean"),
            F.sort_array(F.collect_list(F.struct("slot", "median"))).alias("slots"),
        )
    )
    return stations_df.filter(
        (F.size("slots") == HOURS_PER_DAY) & (F.col("mean") > 0)
    ).select(
        "location_id",
        "n_readings",
        F.transform("slots", lambda slot: slot["median"] / F.col("mean")).alias(
            "profile"
        ),
    )


def cluster_profiles(profiles_df: DataFrame, k: int) -> DataFrame:
    """Add each profile's k-means ``cluster`` and its Euclidean ``distance`` from the cluster centroid."""
    profiles_df = materialize(profiles_df)
    k = profiles_df.select("profile").distinct().limit(k).count()
    assigned_df = (
        _assign_clusters(profiles_df, k)
        if k > 1
        else profiles_df.withColumn("cluster", F.lit(0))
    )
    centroid = F.array(
        *[F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY)]
    )
    with_centroid_df = lookup(
        assigned_df,
        assigned_df.groupBy("cluster").agg(centroid.alias("centre")),
        ["cluster"],
        "inner",
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return with_centroid_df.select(*assigned_df.columns, distance.alias("distance"))


def _assign_clusters(profiles_df: DataFrame, k: int) -> DataFrame:
    """Assign clusters from the best of several k-means runs, as one can hit a poor local optimum or leave a cluster empty."""
    vectors_df = profiles_df.withColumn(
        "features", array_to_vector("profile")
    ).persist()
    try:
        # An initialization step may find only one new centroid if some profiles are extreme outliers.
        kmeans = KMeans(k=k, initSteps=k, maxIter=100, predictionCol="cluster")
        models = [
            kmeans.fit(vectors_df, {kmeans.seed: seed})
            for seed in range(_KMEANS_RESTARTS)
        ]
        best_model = min(
            models,
            key=lambda model: (
                model.summary.clusterSizes.count(0),
                model.summary.trainingCost,
            ),
        )
        return materialize(best_model.transform(vectors_df).drop("features"))
    finally:
        vectors_df.unpersist()
