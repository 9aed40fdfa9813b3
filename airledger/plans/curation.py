"""Curation of raw readings: cleaning, quarantine, deduplication and corrections."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_hour_to_date,
    epoch_hour_to_hour_of_day,
    offset_minutes,
)
from airledger.functions.units import convert_to_micrograms
from airledger.jobs import exports, upserts
from airledger.operators import cleaning
from airledger.operators.dimensions import flatten_stations
from airledger.operators.paging import (
    filter_by_countries,
    extract_accepted_records,
    resolve_pagination,
)
from airledger.operators.versions import READING_KEY, latest_readings
from airledger.plans.shared import resolve_table_path
from airledger.rules import DEFAULT_RULES, POLLUTANTS
from airledger.schemas import CLEAN_READING_SCHEMA, ARCHIVE_PARTITION_COLUMNS
from airledger.sources.csv_lines import parse_files
from airledger.sources.landing import (
    read_countries,
    read_late_files,
    read_raw,
    read_stations,
    read_table,
)
from airledger.storage.parquet import overwrite_table

_FIRST_LOAD = "first-load"


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-range readings with a parsed timestamp and UTC calendar columns.

    Negative values are error codes and values above the maximum are instrument faults; both would distort
    averages. Duplicates are kept, as are rows with an unparseable timestamp, whose time columns are null.
    """
    return cleaning.clean(read_raw(spark, data_dir)).select(*CLEAN_READING_SCHEMA.names)


def quarantine_rejected_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write accepted and rejected rows to separate tables, and return the rejected rows with their reason.

    Every raw row is in exactly one of the two tables, so a provider can be shown exactly what was
    dropped.
    """
    rejected = exports.quarantine_readings(
        read_raw(spark, data_dir), resolve_table_path(spark, output, "screened")
    )
    return rejected.select(
        *ARCHIVE_PARTITION_COLUMNS, "sensors_id", "datetime", "parameter", "reason"
    )


def validate_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the key, header and lines of each late-arriving file, and quarantine the invalid lines.

    The load silently turns malformed fields into nulls; this reports how much of a delivery would be
    affected. A line with the correct field count can be flagged as both ``bad_number`` and ``bad_time``.
    """
    return exports.validate_files(
        read_late_files(spark, data_dir),
        resolve_table_path(spark, output, "faulty_lines"),
    )


def dedupe_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one reading per sensor and timestamp, keeping the latest delivery, then the largest value.

    Providers send duplicate lines and resend whole files, sometimes with revisions. ``n_copies`` is the
    number of valid rows for the reading before deduplication.
    """
    stored = overwrite_table(
        latest_readings(read_raw(spark, data_dir)),
        resolve_table_path(spark, output, "deduplicated"),
    )
    return stored.select(
        *READING_KEY,
        "location_id",
        "parameter",
        "units",
        "value",
        "delivered_at",
        "n_copies"
    )


def upsert_late_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert late-arriving files into the deduplicated readings, and return each reading with its change type.

    Only the affected month partitions are rewritten. No rows are deleted, and invalid lines are
    ignored.
    """
    table = upserts.open_readings_table(
        spark, resolve_table_path(spark, output, "merged_readings")
    )
    upserts.merge_readings(table, read_raw(spark, data_dir), _FIRST_LOAD)
    merged = upserts.merge_readings(
        table, parse_files(read_late_files(spark, data_dir)), uuid.uuid4().hex
    )
    return merged.select(*READING_KEY, "value", "delivered_at", "change")


def upsert_stations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the later station fetch into the earlier one, and return each station with its change type.

    Overwriting the table would orphan the readings of stations removed from the catalogue, so those
    stations are kept and marked ``absent``.
    """
    table = upserts.open_stations_table(
        spark, resolve_table_path(spark, output, "merged_stations")
    )
    upserts.merge_stations(table, read_stations(spark, data_dir), _FIRST_LOAD)
    responses = read_table(spark, data_dir, "station_pages")
    pages = resolve_pagination(
        filter_by_countries(responses, read_countries(spark, data_dir))
    )
    return upserts.merge_stations(
        table,
        flatten_stations(extract_accepted_records(responses, pages)),
        uuid.uuid4().hex,
    )


def normalize_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid pollutant readings with ``value_ugm3``, which is null if the units cannot be converted.

    Gases are reported in ppb, ppm, mg/m³ and three spellings of µg/m³, which are not directly comparable.
    Range checks apply to the value before conversion.
    """
    raw = read_raw(spark, data_dir).filter(F.col("parameter").isin(*POLLUTANTS))
    return cleaning.parse_time(cleaning.filter_valid(raw)).select(
        "location_id",
        "sensors_id",
        "datetime",
        "parameter",
        "units",
        "value",
        convert_to_micrograms().alias("value_ugm3"),
    )


def local_time_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings with the local date, hour and weekend flag, using the UTC offset the station reported.

    Rush hours and weekends follow local time, whereas the standard calendar columns are in UTC.
    """
    raw = cleaning.filter_valid(read_raw(spark, data_dir)).withColumn(
        "offset_minutes", offset_minutes("datetime")
    )
    local_hour = F.floor(
        (F.unix_seconds("datetime") + F.col("offset_minutes") * 60) / SECONDS_PER_HOUR
    )
    return cleaning.filter_valid_time(raw).select(
        "location_id",
        "sensors_id",
        "datetime",
        "value",
        "offset_minutes",
        epoch_hour_to_date(local_hour).alias("local_date"),
        epoch_hour_to_hour_of_day(local_hour).alias("local_hour"),
        F.dayofweek(epoch_hour_to_date(local_hour))
        .isin(*DEFAULT_RULES.weekend_days)
        .alias("local_is_weekend"),
    )
