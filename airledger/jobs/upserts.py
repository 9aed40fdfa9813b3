"""Upsert incoming batches into tables with one row per reading or station.

Give each batch a unique ``merge_id``. Rerunning a merge with the same ID is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import versions
from airledger.schemas import (
    RAW_READING_SCHEMA,
    STATION_SCHEMA,
    STRING,
    TIMESTAMP,
    select_fields,
    build_schema,
)
from airledger.storage.merged_table import MergedTable

_MERGE_METADATA_SCHEMA = build_schema(change=STRING, merge_id=STRING)


def open_readings_table(
    spark: SparkSession, path: str, grain: str = "month"
) -> MergedTable:
    """Open the readings table, which has one row per sensor and timestamp."""
    columns = select_fields(
        RAW_READING_SCHEMA, *versions.READING_KEY, *versions.READING_VERSION_COLUMNS
    )
    schema = build_schema(columns, _MERGE_METADATA_SCHEMA, datetime=TIMESTAMP)
    return MergedTable(spark, path, schema, versions.READING_KEY, "datetime", grain)


def open_stations_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the stations table, which has one row per station returned by any fetch."""
    schema = build_schema(
        select_fields(STATION_SCHEMA, "location_id", *versions.STATION_VERSION_COLUMNS),
        _MERGE_METADATA_SCHEMA,
    )
    return MergedTable(spark, path, schema, ["location_id"])


def merge_readings(table: MergedTable, raw_df: DataFrame, merge_id: str) -> DataFrame:
    """Upsert readings, inserting new ones and updating corrected ones.

    Returns the whole table, with this merge's ``change``: ``inserted``, ``updated`` or ``unchanged``.
    """
    table.merge(
        merge_id,
        versions.latest_readings(raw_df),
        partial(versions.upsert_readings, merge_id=merge_id),
    )
    return (
        table.read()
        .withColumn("change", versions.merge_change_type(merge_id, "unchanged"))
        .drop("merge_id")
    )


def merge_stations(table: MergedTable, stations: DataFrame, merge_id: str) -> DataFrame:
    """Upsert the station rows from a fetch, retaining stations that are no longer in the catalogue.

    Returns the whole table, with this merge's ``change``: ``inserted``, ``updated``, ``unchanged``
    or ``absent``.
    """
    table.merge(
        merge_id,
        versions.deduplicate_stations(stations),
        partial(versions.upsert_station_rows, merge_id=merge_id),
    )
    return (
        table.read()
        .withColumn("change", versions.merge_change_type(merge_id, "absent"))
        .drop("merge_id")
    )
