"""Approximate aggregations using sketches that are built per task and merged losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import epoch_hour
from airledger.operators.cleaning import (
    concentration_readings,
    sensor_readings,
    station_readings,
)
from airledger.operators.dimensions import station_countries
from airledger.operators.joins import lookup
from airledger.operators.sampling import stratified_sample
from airledger.operators.series import STATION_SERIES_KEYS
from airledger.plans.shared import resolve_table_path
from airledger.schemas import MONTH_COLUMNS
from airledger.sources.landing import read_raw, read_stations
from airledger.storage.parquet import overwrite_table

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000

# 2^14 buckets give a standard error below one percent.
_HLL_BUCKET_BITS = 14

# Tracking this many values bounds the error of each count to 1/2000 of the total rows.
_TRACKED_VALUES = 10_000

# Given that error bound, this threshold keeps every value with a frequency of at least 1/250 and none below 1/500.
_COMMON_SHARE = 0.003
_MAX_COMMON_VALUES = 500


def _join_countries(readings: DataFrame, data_dir: str) -> DataFrame:
    return lookup(
        readings,
        station_countries(read_stations(readings.sparkSession, data_dir)),
        ["location_id"],
        "inner",
    )


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles per country and pollutant, to help set realistic upper bounds.

    Each estimate is an observed value with a relative rank error of at most 1/5,000.
    """
    readings = _join_countries(
        concentration_readings(read_raw(spark, data_dir)), data_dir
    )
    estimates = F.percentile_approx(
        "value", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return readings.groupBy("country_code", "parameter").agg(
        F.count("*").alias("n_readings"),
        *[estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)],
    )


def approx_distinct_sensor_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct sensor-hours per country and archive month, plus country totals with a null month.

    The monthly HyperLogLog sketches are stored and then merged into totals without rescanning the readings.
    """
    readings = _join_countries(sensor_readings(read_raw(spark, data_dir)), data_dir)
    sensor_hour_hash = F.xxhash64("sensors_id", epoch_hour("datetime"))
    monthly = readings.groupBy("country_code", *MONTH_COLUMNS).agg(
        F.count("*").alias("n_readings"),
        F.hll_sketch_agg(sensor_hour_hash, _HLL_BUCKET_BITS).alias("sketch"),
    )
    monthly = overwrite_table(
        monthly, resolve_table_path(spark, output, "sensor_hours")
    )
    totals = monthly.groupBy("country_code").agg(
        F.sum("n_readings").alias("n_readings"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    sketches = monthly.unionByName(totals, allowMissingColumns=True)
    return sketches.withColumn("sensor_hours", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent raw values (heavy hitters) per parameter, such as sentinel values and error codes.

    The result includes every value that accounts for at least 1/250 of the parameter's finite values, and
    none that accounts for less than 1/500.
    """
    raw = read_raw(spark, data_dir).filter(
        F.col("parameter").isNotNull() & (F.abs("value") < float("inf"))
    )
    value = F.when(F.col("value") == 0, 0.0).otherwise(
        F.col("value")
    )  # Normalize -0.0 to 0.0.
    top_k = F.call_function(
        "approx_top_k", value, F.lit(_MAX_COMMON_VALUES), F.lit(_TRACKED_VALUES)
    )
    counts = raw.groupBy("parameter").agg(
        F.count("*").alias("n_rows"), top_k.alias("top")
    )
    return (
        counts.select("parameter", "n_rows", F.inline("top"))
        .filter(F.col("count") >= _COMMON_SHARE * F.col("n_rows"))
        .select(
            "parameter",
            F.col("item").alias("value"),
            "n_rows",
            F.col("count").alias("est_count"),
        )
    )


def stratified_reading_sample(
    spark: SparkSession, data_dir: str, size: int = 24, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of ``size`` readings per station and pollutant.

    Every station is represented and none dominates. Weighting by ``weight`` gives unbiased totals.
    """
    readings = station_readings(read_raw(spark, data_dir)).select(
        *STATION_SERIES_KEYS, "datetime", "units", "value"
    )
    return stratified_sample(readings, STATION_SERIES_KEYS, size, seed)
