"""Validated hourly means: deduplicated, converted to a common unit, and excluding stuck sensors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.clock import hour_start
from airledger.functions.units import convert_to_micrograms
from airledger.operators.cleaning import sensor_readings
from airledger.operators.versions import SENSOR_SERIES_KEYS, latest_per_timestamp


def _aggregate_sensor_hours(raw: DataFrame) -> DataFrame:
    """Compute the ``mean`` of deduplicated readings per series and ``hour``. ``flat`` holds the value if constant."""
    readings = sensor_readings(raw.filter(F.col("location_id").isNotNull())).withColumn(
        "value", convert_to_micrograms()
    )
    latest = latest_per_timestamp(readings.filter(F.col("value").isNotNull()))
    return latest.groupBy(*SENSOR_SERIES_KEYS, "hour").agg(
        F.avg("value").alias("mean"),
        F.when(F.min("value") == F.max("value"), F.min("value")).alias("flat"),
        F.count("*").alias("n_winners"),
        F.sum(F.col("n_copies") - 1).alias("n_superseded"),
    )


def _with_stuck_flag(hourly: DataFrame, min_hours: int) -> DataFrame:
    """Flag constant-value runs of at least ``min_hours``. Window partitions are bounded at one row per hour."""
    window = Window.partitionBy(*SENSOR_SERIES_KEYS).orderBy("hour")
    continues_run = (F.lag("flat").over(window) == F.col("flat")) & (
        F.lag("hour").over(window) == F.col("hour") - 1
    )
    runs = hourly.withColumn("starts", ~F.coalesce(continues_run, F.lit(False)))
    runs = runs.withColumn("run", F.count_if("starts").over(window))
    return runs.withColumn(
        "stuck",
        F.count("flat").over(Window.partitionBy(*SENSOR_SERIES_KEYS, "run"))
        >= min_hours,
    )


def validated_hours(raw: DataFrame, stuck_hours: int = 6) -> DataFrame:
    """Return ``mean_ugm3`` and counts of used and excluded readings per station, pollutant and ``hour_start``.

    One row is kept per sensor and timestamp; its duplicates count as ``n_superseded``. Kept rows count as
    ``n_stuck`` if the value is constant for ``stuck_hours`` or more consecutive hours, otherwise as ``n_used``.
    Sensors are weighted equally in the mean, which is null if all of them are stuck.
    """
    hourly = _with_stuck_flag(_aggregate_sensor_hours(raw), stuck_hours)
    is_stuck = F.col("stuck")
    return hourly.groupBy(
        "location_id", "parameter", hour_start(F.col("hour")).alias("hour_start")
    ).agg(
        F.avg(F.when(~is_stuck, F.col("mean"))).alias("mean_ugm3"),
        F.sum(F.when(is_stuck, 0).otherwise(F.col("n_winners"))).alias("n_used"),
        F.sum(F.when(is_stuck, F.col("n_winners")).otherwise(0)).alias("n_stuck"),
        F.sum("n_superseded").alias("n_superseded"),
    )
