"""Streaming plans that incrementally update tables from the landed raw readings.

Rerunning a plan with the same ``output`` processes only the files that have landed since the last run.
This requires ``raw_readings`` to be append-only: rows rewritten to new files would be counted again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.dimensions import monitor_ids, station_countries
from airledger.operators.series import STATION_SERIES_KEYS
from airledger.plans.shared import resolve_table_path
from airledger.schemas import ARCHIVE_PARTITION_COLUMNS
from airledger.sources.landing import read_countries, read_stations, stream_raw
from airledger.streaming import appends, summaries


def stream_ingest_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append cleaned monitor readings as their files arrive, and return row counts per archive partition."""
    raw_stream = stream_raw(spark, data_dir)
    table_path = resolve_table_path(spark, output, "live_measurements")
    ingested = appends.ingest(
        raw_stream, monitor_ids(read_stations(spark, data_dir)), table_path
    ).catch_up()
    return ingested.groupBy(*ARCHIVE_PARTITION_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("datetime").isNull()).alias("n_without_time"),
        F.max("datetime").alias("last_time"),
    )


def stream_enrich_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append cleaned readings as they arrive, enriched with their station's country and provider."""
    raw_stream = stream_raw(spark, data_dir)
    table_path = resolve_table_path(spark, output, "live_enriched")
    enriched = appends.enriched(
        raw_stream,
        read_stations(spark, data_dir),
        read_countries(spark, data_dir),
        table_path,
    ).catch_up()
    reading_columns = [
        "location_id",
        "sensors_id",
        "datetime",
        "parameter",
        "units",
        "value",
    ]
    return enriched.select(
        *reading_columns, "country_code", "provider_name", "is_monitor", "country_name"
    )


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate valid readings, so each is emitted once even if its row or whole file is redelivered."""
    raw_stream = stream_raw(spark, data_dir)
    table_path = resolve_table_path(spark, output, "unique_readings")
    return appends.without_repeats(raw_stream, table_path).catch_up()


def stream_hourly_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly means per station, excluding readings delivered more than three days late."""
    raw_stream = stream_raw(spark, data_dir)
    table_path = resolve_table_path(spark, output, "hourly_means")
    hourly = summaries.hourly_means(raw_stream, table_path).catch_up()
    return hourly.select(
        *STATION_SERIES_KEYS, "hour_start", "n_readings", "mean_value", "max_value"
    )


def stream_sliding_country_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain means per country and pollutant over 24-hour windows that slide every six hours."""
    raw_stream = stream_raw(spark, data_dir)
    table_path = resolve_table_path(spark, output, "country_means")
    return summaries.sliding_country_means(
        raw_stream, station_countries(read_stations(spark, data_dir)), table_path
    ).catch_up()


def stream_latest_per_sensor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the latest valid reading for each pollutant sensor."""
    raw_stream = stream_raw(spark, data_dir)
    table_path = resolve_table_path(spark, output, "current_conditions")
    latest_readings = summaries.latest_per_sensor(raw_stream, table_path).catch_up()
    return latest_readings.select(
        "sensors_id", "datetime", "value", "delivered_at", "n_readings"
    )


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain one alert per sustained breach of the pm10, no2 or ozone threshold at a station."""
    raw_stream = stream_raw(spark, data_dir)
    table_path = resolve_table_path(spark, output, "breach_spells")
    return summaries.threshold_alerts(raw_stream, table_path).catch_up()


def stream_pm_consistency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of timestamps at which a station's pm25 exceeds its pm10, which is physically impossible."""
    raw_stream = stream_raw(spark, data_dir)
    table_path = resolve_table_path(spark, output, "pm_fractions")
    return summaries.pm_consistency(raw_stream, table_path).catch_up()
