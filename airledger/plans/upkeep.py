"""Build and maintain tables derived from the archive as new files arrive."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.jobs.daily_summary import DailySummary
from airledger.jobs.reading_history import ReadingHistory
from airledger.operators.cleaning import clean, sensor_readings
from airledger.operators.validated import validated_hours
from airledger.plans.shared import resolve_table_path
from airledger.schemas import MONTH_COLUMNS
from airledger.sources.csv_lines import parse_files
from airledger.sources.landing import read_late_files, read_raw, read_table
from airledger.storage.appended_months import MonthlyAppendStore
from airledger.storage.parquet import overwrite_table
from airledger.storage.snapshots import COMMITTED
from airledger.storage.tiered_readings import SERIES_KEY, TieredReadingStore

# Cutoff dates for each downsampling run. Earlier readings are rolled up by day and by hour, respectively.
AGEING_RUNS = (
    (date(2023, 3, 1), date(2023, 9, 1)),
    (date(2023, 6, 1), date(2023, 12, 1)),
)


def build_validated_hourly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an hourly table in µg/m³ from the archive and late files, with counts of excluded readings.

    Analysts then need not handle duplicates, corrections, units or stuck sensors. A rerun overwrites the table.
    """
    raw = read_raw(spark, data_dir).unionByName(
        parse_files(read_late_files(spark, data_dir))
    )
    return overwrite_table(
        validated_hours(raw), resolve_table_path(spark, output, "validated_hourly")
    )


def refresh_daily_after_late_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a daily summary of the archive, merge in the late files, and report the resulting changes.

    Only the station-days affected by late rows are recomputed, but the result equals a full rebuild.
    """
    summary = DailySummary(spark, resolve_table_path(spark, output, "daily_summary"))
    merge_id = uuid.uuid4().hex
    summary.start(read_raw(spark, data_dir))
    summary.refresh(parse_files(read_late_files(spark, data_dir)), merge_id)
    return summary.read(merge_id)


def compact_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid readings as daily appends if the store is empty, then compact it and return monthly statistics.

    Appends produce many small files that every lookup must open. Compaction rewrites them into a few
    files sorted by station and time, without changing any rows.
    """
    store = MonthlyAppendStore(
        spark, resolve_table_path(spark, output, "appended_measurements")
    )
    if store.read().isEmpty():
        store.append(clean(read_raw(spark, data_dir)))
    compaction_report = store.compact()
    rows_by_month = (
        store.read().withColumn("file", F.input_file_name()).groupBy(*MONTH_COLUMNS)
    )
    monthly_stats = rows_by_month.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("location_id").alias("n_stations"),
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
        F.size(F.collect_set("file")).cast("long").alias("n_files"),
    )
    return compaction_report.join(monthly_stats, MONTH_COLUMNS)


def downsample_old_readings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs: Sequence[tuple[date, date]] = AGEING_RUNS,
) -> DataFrame:
    """Write pollutant readings if the store is empty, apply each downsampling run, and summarise each series by month.

    Old readings are queried by month or year, which needs far fewer rows. Downsampling reduces ``n_stored``
    while preserving the count, mean, min and max of the original readings.
    """
    store = TieredReadingStore(
        spark, resolve_table_path(spark, output, "tiered_readings")
    )
    if store.read().isEmpty():
        store.append(sensor_readings(read_raw(spark, data_dir)))
    for daily_cutoff, hourly_cutoff in runs:
        store.age(daily_cutoff, hourly_cutoff)
    return (
        store.read()
        .groupBy(
            *SERIES_KEY, F.col("month").cast("date").alias("reading_month"), "tier"
        )
        .agg(
            F.count("*").alias("n_stored"),
            F.sum("n_readings").alias("n_readings"),
            (F.sum("total") / F.sum("n_readings")).alias("mean_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def reproduce_past_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every version of each reading and compare monthly station means as of each commit with current ones.

    The difference shows how much a month changes after it is committed, due to late-arriving readings
    and to revised values (counted in ``n_revised``).
    """
    history = ReadingHistory(
        spark, resolve_table_path(spark, output, "reading_history")
    )
    history.record(read_raw(spark, data_dir))
    commits = read_table(spark, data_dir, "load_log").filter(
        F.col("state") == COMMITTED
    )
    reports = commits.select("entry_id", *MONTH_COLUMNS, "logged_at").toDF(
        "entry_id", "year", "month", "known_at"
    )
    return history.station_means(reports)
