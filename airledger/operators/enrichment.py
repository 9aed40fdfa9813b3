"""Enrich readings with station and country attributes.

These are plain left joins: readings from unknown stations are kept with null attributes, and a
duplicate dimension key fans out its readings. ``dimension_key_audit`` reports such keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import lookup

_STATION_ATTRIBUTES = ["country_code", "provider_name", "is_monitor"]


def add_station(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the station's ``country_code``, ``provider_name`` and ``is_monitor``."""
    return lookup(
        readings, stations.select("location_id", *_STATION_ATTRIBUTES), ["location_id"]
    )


def add_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_name`` by joining on ``country_code``."""
    return lookup(
        df, countries.select("country_code", "country_name"), ["country_code"]
    )


def build_station_attributes(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Return all enrichment attributes by ``location_id``, preserving any fan-out from duplicate keys."""
    return add_country(stations.select("location_id", *_STATION_ATTRIBUTES), countries)


def add_station_attributes(
    readings: DataFrame, station_attributes: DataFrame
) -> DataFrame:
    """Join the output of ``build_station_attributes`` to the readings."""
    enriched = lookup(readings, station_attributes, ["location_id"])
    return enriched.select(
        "country_code", *readings.columns, "provider_name", "is_monitor", "country_name"
    )


def find_changed_stations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each ``location_id`` whose rows or row counts differ between two ``build_station_attributes`` outputs."""
    deltas = before.withColumn("gained", F.lit(-1)).unionByName(
        after.withColumn("gained", F.lit(1))
    )
    net_deltas = (
        deltas.dropna(subset="location_id")
        .groupBy(*before.columns)
        .agg(F.sum("gained").alias("gained"))
    )
    return net_deltas.filter(F.col("gained") != 0).select("location_id").distinct()


def enrich(readings: DataFrame, stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Add station and country attributes. The dimensions are pre-joined, so readings are joined only once."""
    return add_station_attributes(
        readings, build_station_attributes(stations, countries)
    )


def filter_by_station_folders(df: DataFrame, station_ids: DataFrame) -> DataFrame:
    """Keep rows from the given stations' source folders, regardless of each row's own ``location_id``."""
    folder_ids = station_ids.select(F.col("location_id").alias("src_location_id"))
    return lookup(df, folder_ids, ["src_location_id"], "left_semi").select(*df.columns)
