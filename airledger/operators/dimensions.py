"""Flatten the catalogue service's nested records into country, station and sensor dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.geo import is_valid_coordinate
from airledger.rules import DEFAULT_RULES, Rules


def build_country_rows(
    records_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the allowed countries. A code shared by two ids produces two rows."""
    allowed_df = records_df.filter(F.col("code").isin(*rules.countries))
    return allowed_df.select("id", "code", "name").toDF(
        "country_id", "country_code", "country_name"
    )


def flatten_stations(records_df: DataFrame) -> DataFrame:
    """Flatten each station record into one row. Missing structs produce nulls; timestamps remain strings."""
    return records_df.select(
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
        F.col("country.id").alias("country_id"),
        F.col("country.code").alias("country_code"),
        F.col("provider.id").alias("provider_id"),
        F.col("provider.name").alias("provider_name"),
        "is_monitor",
        F.col("coordinates.latitude").alias("lat"),
        F.col("coordinates.longitude").alias("lon"),
        F.col("datetime_first.utc").alias("datetime_first"),
        F.col("datetime_last.utc").alias("datetime_last"),
    )


def explode_sensors(records_df: DataFrame, *station_columns: str) -> DataFrame:
    """Explode station records into one row per sensor, appending any ``station_columns``."""
    return records_df.withColumn("sensor", F.explode("sensors")).select(
        F.col("sensor.id").alias("sensor_id"),
        F.col("id").alias("location_id"),
        F.col("sensor.parameter.name").alias("param"),
        F.col("sensor.parameter.units").alias("units"),
        *station_columns,
    )


def filter_pollutant_sensors(
    sensors_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the sensors that measure one of the configured pollutants."""
    return sensors_df.filter(F.col("param").isin(*rules.pollutants))


def monitor_ids(stations_df: DataFrame) -> DataFrame:
    """Return the distinct ids of stations that any row marks as a regulatory monitor."""
    monitors_df = stations_df.filter(
        F.col("is_monitor") & F.col("location_id").isNotNull()
    )
    return monitors_df.select("location_id").distinct()


def station_countries(stations_df: DataFrame) -> DataFrame:
    """Return the distinct station and country code pairs, excluding nulls."""
    return stations_df.select("location_id", "country_code").dropna().distinct()


def station_providers(stations_df: DataFrame) -> DataFrame:
    """Return the distinct station and provider name pairs, including nulls."""
    return stations_df.select("location_id", "provider_name").distinct()


def station_positions(stations_df: DataFrame) -> DataFrame:
    """Return one position and monitor flag per station, taking the minimum valid ``(lat, lon)`` if there are several."""
    position = F.when(
        is_valid_coordinate(F.col("lat"), F.col("lon")), F.struct("lat", "lon")
    )
    return (
        stations_df.groupBy("location_id")
        .agg(
            F.min(position).alias("position"),
            (F.count_if("is_monitor") > 0).alias("is_monitor"),
        )
        .filter(F.col("position").isNotNull())
        .select("location_id", "position.*", "is_monitor")
    )
