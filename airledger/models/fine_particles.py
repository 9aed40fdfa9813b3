"""PM2.5 models: calibrate low-cost devices, and estimate pm25 where only pm10 is measured."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.clock import HOURS_PER_DAY
from airledger.models.regression import (
    corrected_level,
    cyclical_features,
    first_hour,
    or_zero,
    spike_features,
    with_station_correction,
)
from airledger.operators.cleaning import station_readings
from airledger.operators.colocation import with_monitor_mean
from airledger.operators.series import hourly_matrix
from airledger.rules import MASS_UNITS
from airledger.runtime import materialize

HUMIDITY = "relativehumidity"

_HOURS_PER_YEAR = 365.25 * HOURS_PER_DAY


def hourly_particle_means(raw_df: DataFrame) -> DataFrame:
    """Return mean pm25 and pm10 (µg/m³) and mean humidity (percent) per station and epoch ``hour``."""
    is_valid_percent = (F.col("units") == "%") & (F.col("value") <= 100)
    is_usable = F.when(F.col("parameter") == HUMIDITY, is_valid_percent).otherwise(
        F.col("units") == MASS_UNITS
    )
    parameters = ["pm25", "pm10", HUMIDITY]
    return hourly_matrix(
        station_readings(raw_df.filter(is_usable), parameters), parameters
    )


def _humidity_features() -> dict[str, Column]:
    """Build features for hygroscopic growth, which accelerates near saturation and which optical devices read as mass."""
    humidity_fraction = F.col(HUMIDITY) / 100
    return {
        "has_humidity": humidity_fraction.isNotNull().cast("double"),
        "damp": or_zero(humidity_fraction),
        "swelling": or_zero(F.log(1.05 - humidity_fraction)),
    }


def _jump_features(log_level: Column) -> dict[str, Column]:
    """Build features for each hour's deviation from the mean of the previous six hours."""
    jump = log_level - F.avg(log_level).over(
        Window.partitionBy("location_id").orderBy("hour").rangeBetween(-6, -1)
    )
    return {"jump": or_zero(jump), **spike_features(jump)}


def _fit_and_correct(
    hourly_df: DataFrame,
    features: dict[str, Column],
    log_level: Column,
    label_col: str,
    cutoff: date,
) -> DataFrame:
    """Fit a correction of ``log_level`` towards ``label_col`` before ``cutoff``, and return the later hours corrected."""
    features_df = materialize(
        hourly_df.withColumns({**features, "target": F.log1p(label_col) - log_level})
    )
    is_train = F.col("hour") < first_hour(cutoff)
    scored_df = with_station_correction(
        features_df.filter(~is_train),
        features_df.filter(is_train).dropna(subset="target"),
        list(features),
    )
    return scored_df.withColumn(
        "corrected", corrected_level(log_level, F.col("correction"))
    )


def calibrate(
    hourly_df: DataFrame, positions_df: DataFrame, radius_km: float, cutoff: date
) -> DataFrame:
    """Return ``raw_value``, ``monitor_value`` and ``corrected`` per low-cost device and ``hour`` from ``cutoff`` on.

    The correction is trained on devices with monitors within ``radius_km`` and applied to all devices.
    """
    hourly_df = hourly_df.dropna(subset="pm25").select(
        "location_id", "hour", F.col("pm25").alias("value"), HUMIDITY
    )
    log_level = F.log1p("value")
    features = {"level": log_level, **_humidity_features(), **_jump_features(log_level)}
    corrected_df = _fit_and_correct(
        with_monitor_mean(materialize(hourly_df), positions_df, radius_km),
        features,
        log_level,
        "monitor_value",
        cutoff,
    )
    return corrected_df.select(
        "location_id",
        "hour",
        F.col("value").alias("raw_value"),
        "monitor_value",
        "corrected",
    )


def estimate_from_pm10(hourly_df: DataFrame, cutoff: date) -> DataFrame:
    """Return ``pm10``, the ``observed`` pm25 if any, and its ``estimate`` per station and ``hour`` from ``cutoff`` on."""
    log_level = F.log1p("pm10")
    seasonal_features = cyclical_features(F.col("hour"), _HOURS_PER_YEAR, "year")
    features = {
        "level": log_level,
        **_humidity_features(),
        **_jump_features(log_level),
        **seasonal_features,
    }
    corrected_df = _fit_and_correct(
        hourly_df.dropna(subset="pm10"), features, log_level, "pm25", cutoff
    )
    renamed_df = corrected_df.withColumnsRenamed(
        {"pm25": "observed", "corrected": "estimate"}
    )
    return renamed_df.select("location_id", "hour", "pm10", "observed", "estimate")
