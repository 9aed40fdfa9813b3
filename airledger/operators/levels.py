"""Network-wide daily levels, adjusted for changes in the set of reporting stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import fits_broadcast
from airledger.runtime import materialize, scratch

_STATION_KEYS = ["parameter", "location_id"]
_DAY_KEYS = ["parameter", "reading_date"]
_PASSES_PER_PLAN = 5
_ROWS_PER_TASK = 2_000_000


def adjusted_levels(station_days: DataFrame, num_passes: int) -> DataFrame:
    """Decompose each station's ``day_mean`` into a daily level and a station offset.

    Offsets start at 0. Each pass estimates the levels from the offsets, then the offsets from the levels.
    Returns ``n_stations``, ``raw_mean`` and the final ``adjusted_level`` per parameter and date.

    The input is partitioned by station once. The levels, at most one row per parameter and date,
    are broadcast when they fit, so a pass shuffles only partial aggregates.
    """
    with scratch(station_days.sparkSession) as checkpoint:
        return checkpoint(_fit_alternating_means(station_days, num_passes))


def _fit_alternating_means(station_days: DataFrame, num_passes: int) -> DataFrame:
    daily = materialize(station_days)
    mean = F.col("day_mean")
    level = F.col("adjusted_level")
    raw_means = materialize(
        daily.groupBy(*_DAY_KEYS).agg(
            F.count("*").alias("n_stations"), F.avg(mean).alias("raw_mean")
        )
    )
    levels = raw_means.select(*_DAY_KEYS, F.col("raw_mean").alias("adjusted_level"))
    can_broadcast = fits_broadcast(levels)
    # Spark does not coalesce cached partitions, and each one adds task overhead to every pass.
    num_partitions = max(
        daily.sparkSession.sparkContext.defaultParallelism,
        daily.count() // _ROWS_PER_TASK,
    )
    daily = (
        daily.repartition(num_partitions, *_STATION_KEYS)
        .sortWithinPartitions(*_STATION_KEYS)
        .persist()
    )
    try:
        offset = F.avg(mean - level).over(Window.partitionBy(*_STATION_KEYS))
        for pass_num in range(2, num_passes + 1):
            adjusted = daily.join(
                F.broadcast(levels) if can_broadcast else levels, _DAY_KEYS
            ).withColumn("_rest", mean - offset)
            levels = adjusted.groupBy(*_DAY_KEYS).agg(
                F.avg("_rest").alias("adjusted_level")
            )
            if pass_num % _PASSES_PER_PLAN == 0 or pass_num == num_passes:
                levels = materialize(levels)
        return raw_means.join(levels, _DAY_KEYS)
    finally:
        daily.unpersist()
