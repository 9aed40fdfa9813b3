"""Per-sensor data quality checks for problems that the fixed range checks miss."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.clock import (
    HOURS_PER_DAY,
    count_distinct_hours_of_day,
    utc_date,
    utc_month,
)
from airledger.operators.cleaning import filter_mass_units, sensor_readings
from airledger.operators.crowding import apply_by_skew
from airledger.operators.outliers import sigma_clip, find_spikes
from airledger.operators.series import find_constant_runs, find_gaps
from airledger.rules import MIN_HOURS_PER_DAY
from airledger.sources.landing import read_raw


def sensor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours with data, data capture rate and number of complete days per sensor and month.

    Low data capture makes a mean unreliable. Each hour counts once regardless of reporting frequency, and a
    complete day has at least 18 hours with data.
    """
    readings = sensor_readings(read_raw(spark, data_dir)).withColumn(
        "date", utc_date("datetime")
    )
    daily = readings.groupBy("sensors_id", "date").agg(
        count_distinct_hours_of_day("datetime").alias("hours")
    )
    hours_in_month = F.dayofmonth(F.last_day("reading_month")) * HOURS_PER_DAY
    return (
        daily.withColumn("reading_month", F.trunc("date", "month"))
        .groupBy("sensors_id", "reading_month")
        .agg(
            F.sum("hours").alias("n_hours"),
            (F.sum("hours") / hours_in_month).alias("capture"),
            F.count_if(F.col("hours") >= MIN_HOURS_PER_DAY).alias("n_full_days"),
        )
    )


def sensor_outages(spark: SparkSession, data_dir: str, min_hours: int = 3) -> DataFrame:
    """Find gaps of at least ``min_hours`` between a sensor's consecutive valid readings.

    A run of invalid values also counts as a gap. Time before a sensor's first reading or after its last
    is not reported.
    """
    return find_gaps(
        sensor_readings(read_raw(spark, data_dir)), ["sensors_id"], min_hours
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_hours: int = 6
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which a sensor reported a constant value.

    Real concentrations do not stay constant that long, but a stuck sensor still passes the range checks.
    An hour without readings ends a run.
    """
    return find_constant_runs(
        sensor_readings(read_raw(spark, data_dir)), ["sensors_id"], min_hours
    )


def robust_spikes(
    spark: SparkSession, data_dir: str, mads: float = 10.0, min_readings: int = 24
) -> DataFrame:
    """Find readings more than ``mads`` median absolute deviations (MADs) above their sensor's monthly median.

    The median and MAD are computed exactly and, unlike the mean, are robust to the spikes themselves.
    Months with fewer than ``min_readings`` readings or a MAD of zero are skipped.
    """
    series_keys = ["sensors_id", "parameter", "units"]

    def find_monthly_spikes(raw: DataFrame, crowded: bool) -> DataFrame:
        readings = sensor_readings(raw).select(
            *series_keys, "datetime", "value", utc_month("datetime").alias("month")
        )
        return find_spikes(
            readings, [*series_keys, "month"], mads, min_readings, crowded=crowded
        ).drop("month")

    return apply_by_skew(read_raw(spark, data_dir), "sensors_id", find_monthly_spikes)


def sigma_clipped_baselines(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute each sensor's baseline and highest non-outlier value using iterative sigma clipping.

    ``highest_kept`` is a sensor-specific upper bound, whereas the fixed upper bounds must accommodate the
    most polluted site.
    """

    def compute_baselines(raw: DataFrame, crowded: bool) -> DataFrame:
        readings = sensor_readings(filter_mass_units(raw))
        return sigma_clip(
            readings, ["sensors_id", "parameter"], sigmas, max_passes, crowded=crowded
        )

    return apply_by_skew(read_raw(spark, data_dir), "sensors_id", compute_baselines)


def sensor_unit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that have reported more than one pollutant or unit, with the time range and mean of each.

    Consecutive time ranges indicate a real change; similar means indicate that only the label changed.
    """
    label_stats = (
        sensor_readings(read_raw(spark, data_dir))
        .groupBy("sensors_id", "parameter", "units")
        .agg(
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
            F.count("*").alias("n_readings"),
            F.avg("value").alias("mean_value"),
        )
    )
    with_label_count = label_stats.withColumn(
        "n_labels", F.count("*").over(Window.partitionBy("sensors_id"))
    )
    return with_label_count.filter(F.col("n_labels") > 1)
