"""Forecasting, calibration and clustering models trained on the landed readings.

The predictive models are trained on readings before ``cutoff`` and return predictions from
``cutoff`` onward, alongside the observed values.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import hour_start, utc_date
from airledger.models import faults, fine_particles, forecasts, profiles, source_factors
from airledger.operators.change_points import segment_series
from airledger.operators.cleaning import concentration_readings
from airledger.operators.crowding import apply_by_skew
from airledger.operators.dimensions import station_positions
from airledger.operators.quantiles import GROUP_SIZE_COLUMN, with_rank
from airledger.operators.series import STATION_SERIES_KEYS, hourly_matrix, hourly_means
from airledger.plans.limits import PM10_DAILY_LIMIT
from airledger.runtime import materialize
from airledger.sources.landing import read_raw, read_stations

CUTOFF = date(2023, 11, 1)


def _with_hour_start(hours: DataFrame) -> DataFrame:
    return hours.withColumn("hour", hour_start(F.col("hour"))).withColumnRenamed(
        "hour", "hour_start"
    )


def forecast_pm25(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each station's day-ahead hourly pm25 forecast, alongside a naive persistence baseline."""
    hourly_df = hourly_means(
        concentration_readings(read_raw(spark, data_dir), ["pm25"]), ["location_id"]
    )
    return _with_hour_start(forecasts.forecast_day_ahead(hourly_df, cutoff))


def predict_pm10_exceedance(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that a station exceeds the daily pm10 limit, as of the previous evening.

    Returns one row for each complete day that follows a complete day.
    """
    hourly_df = hourly_means(
        concentration_readings(read_raw(spark, data_dir), ["pm10"]), ["location_id"]
    )
    return forecasts.predict_exceedance_probabilities(
        hourly_df, PM10_DAILY_LIMIT, cutoff
    )


def calibrate_low_cost_pm25(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, km: float = 1.0
) -> DataFrame:
    """Calibrate each low-cost device's hourly pm25 using devices co-located with reference monitors.

    Optical devices overestimate, especially at high humidity. ``monitor_value`` is included where a
    monitor is within ``km``, but values from ``cutoff`` onward are not used for calibration.
    """
    hourly_df = fine_particles.hourly_particle_means(read_raw(spark, data_dir))
    positions_df = station_positions(read_stations(spark, data_dir))
    return _with_hour_start(
        fine_particles.calibrate(hourly_df, positions_df, km, cutoff)
    )


def estimate_missing_pm25(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate pm25 for every station-hour that has a pm10 value.

    Many stations measure only the coarse fraction. ``observed`` is included where available, but values
    from ``cutoff`` onward are not used for the estimate.
    """
    hourly_df = fine_particles.hourly_particle_means(read_raw(spark, data_dir))
    return _with_hour_start(fine_particles.estimate_from_pm10(hourly_df, cutoff))


def cluster_station_profiles(
    spark: SparkSession, data_dir: str, k: int = 4, min_readings: int = 3
) -> DataFrame:
    """Cluster stations by their daily no2 profile, which distinguishes traffic sites from background sites.

    Profiles are normalized to a mean of 1, so clusters reflect shape rather than magnitude.
    """

    def build_profiles(raw_df: DataFrame, crowded: bool) -> DataFrame:
        return profiles.daily_profiles(
            concentration_readings(raw_df, ["no2"]), min_readings, crowded=crowded
        )

    return profiles.cluster_profiles(
        apply_by_skew(read_raw(spark, data_dir), "location_id", build_profiles), k
    ).drop("profile")


def detect_faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pollutant sensor-days by descending fault score and report the main symptom of each."""
    features_df = faults.daily_sensor_features(read_raw(spark, data_dir))
    scored_df = faults.score_faults(
        features_df, station_positions(read_stations(spark, data_dir))
    )
    sort_columns = [
        F.desc("fault_score"),
        "sensors_id",
        "reading_date",
        "location_id",
        "parameter",
    ]
    return with_rank(scored_df, [], *sort_columns).drop(GROUP_SIZE_COLUMN)


def pollution_source_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each station-hour's pm25, pm10, no2 and o3 into three network-wide source factors.

    Pollutants from the same source are correlated, so the factors tend to be particles, traffic and ozone.
    Only station-hours with all four pollutants are included.
    """
    parameters = ["pm25", "pm10", "no2", "o3"]
    hourly_df = hourly_matrix(
        concentration_readings(read_raw(spark, data_dir), parameters), parameters
    ).dropna()
    samples_df = materialize(
        hourly_df.withColumn("hour_start", hour_start(F.col("hour")))
    )
    return source_factors.fit(samples_df, parameters).split(
        samples_df, ["location_id", "hour_start"]
    )


def level_change_points(
    spark: SparkSession, data_dir: str, min_days: int = 7, penalty: float = 2.0
) -> DataFrame:
    """Segment each station's daily means for each pollutant into the best-fitting constant-level periods.

    ``period_start`` marks an abrupt change, such as a traffic ban or a new instrument. Each period has at
    least ``min_days`` days, and a change point must reduce the squared error of the log levels by ``penalty``.
    """
    readings_df = concentration_readings(read_raw(spark, data_dir))
    daily_groups = readings_df.groupBy(
        *STATION_SERIES_KEYS, utc_date("datetime").alias("reading_date")
    )
    return segment_series(
        daily_groups.agg(F.avg("value").alias("level")),
        STATION_SERIES_KEYS,
        min_days,
        penalty,
    )
