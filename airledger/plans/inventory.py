"""Reports on archive contents, completeness and delivery latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.archive_keys import month_prefix
from airledger.functions.clock import (
    SECONDS_PER_HOUR,
    start_of_day,
    parse_instant,
    seconds_between,
)
from airledger.operators.cleaning import filter_valid_time
from airledger.operators.dimensions import station_providers
from airledger.operators.joins import lookup
from airledger.operators.quantiles import (
    GROUP_SIZE_COLUMN,
    percentile_rank,
    order_statistics_from_counts,
)
from airledger.plans.shared import fill_missing_months, listed_folders, monitor_folders
from airledger.rules import DEFAULT_YEAR, MONTHS
from airledger.runtime import materialize
from airledger.schemas import ARCHIVE_PARTITION_COLUMNS
from airledger.sources.csv_lines import filter_data_files
from airledger.sources.landing import read_raw, read_stations, read_table


def archive_manifest(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """List the folders to read for a year, one per monitor and month with at least one data file.

    Folder markers, hidden files and malformed object keys are ignored. ``n_files`` is the number of data
    files in the folder.
    """
    folder = month_prefix(*ARCHIVE_PARTITION_COLUMNS).alias("folder")
    return monitor_folders(spark, data_dir, year).select(
        "src_location_id", "src_month", folder, "n_files"
    )


def archive_folders_by_month(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count monitor folders, files and bytes per month, to size a year's load before running it.

    All twelve months are returned, with zeros for any that are missing from the archive.
    """
    monthly_totals = (
        monitor_folders(spark, data_dir, year)
        .groupBy("src_month")
        .agg(
            F.count("*").alias("n_folders"),
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )
    return fill_missing_months(monthly_totals)


def reconcile_listing_with_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listed files with raw row counts per folder, to find folders with no rows or no listed files.

    ``status`` is ``no_rows``, ``not_listed`` or ``both``. Rows are counted before any cleaning.
    """
    row_counts = (
        read_raw(spark, data_dir)
        .groupBy(*ARCHIVE_PARTITION_COLUMNS)
        .agg(F.count("*").alias("n_rows"))
    )
    folder_counts = (
        listed_folders(spark, data_dir)
        .drop("total_bytes")
        .join(row_counts, ARCHIVE_PARTITION_COLUMNS, "full")
        .fillna(0)
    )
    status = (
        F.when(F.col("n_rows") == 0, "no_rows")
        .when(F.col("n_files") == 0, "not_listed")
        .otherwise("both")
    )
    return folder_counts.withColumn("status", status)


def silent_monitors(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Find the months in which the catalogue lists a monitor as in service but the archive has no file for it.

    A missing start or end of the service period is treated as unbounded.
    """
    monitors = (
        read_stations(spark, data_dir)
        .groupBy("location_id")
        .agg(
            F.bool_or("is_monitor").alias("is_monitor"),
            F.min(parse_instant("datetime_first")).alias("first"),
            F.max(parse_instant("datetime_last")).alias("last"),
        )
        .filter("is_monitor")
    )
    files = filter_data_files(read_table(spark, data_dir, "archive_objects")).filter(
        F.col("src_year") == year
    )
    delivered_months = files.groupBy(F.col("src_location_id").alias("location_id")).agg(
        F.collect_set("src_month").alias("delivered")
    )
    missing_months = F.array_except(
        F.lit(list(MONTHS)), F.coalesce("delivered", F.array())
    )
    month_start = F.make_date(F.lit(year), "src_month", F.lit(1))
    is_out_of_service = (
        F.col("first") >= start_of_day(F.add_months(month_start, 1))
    ) | (F.col("last") < start_of_day(month_start))
    return (
        monitors.join(delivered_months, "location_id", "left")
        .withColumn("src_month", F.explode(missing_months))
        .filter(~F.coalesce(is_out_of_service, F.lit(False)))
        .select(
            "location_id",
            "src_month",
            F.col("delivered").isNull().alias("silent_all_year"),
        )
    )


def delivery_lag_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery lag per provider, to help decide when a month's data can be considered final.

    Returns the exact median and 95th percentile in seconds, and the number of readings delayed by over 72 hours.
    """
    lag = seconds_between("datetime", "delivered_at").alias("lag")
    lags = filter_valid_time(read_raw(spark, data_dir)).select("location_id", lag)
    with_provider = lookup(
        lags, station_providers(read_stations(spark, data_dir)), ["location_id"]
    )
    lag_counts = materialize(with_provider.groupBy("provider_name", "lag").count())
    ranks = {"median_lag_s": percentile_rank(50), "p95_lag_s": percentile_rank(95)}
    percentiles = order_statistics_from_counts(
        lag_counts, ["provider_name"], "lag", ranks, SECONDS_PER_HOUR
    ).withColumnRenamed(GROUP_SIZE_COLUMN, "n_rows")
    late_counts = lag_counts.groupBy(F.col("provider_name").alias("provider")).agg(
        F.sum(
            F.when(F.col("lag") > 72 * SECONDS_PER_HOUR, F.col("count")).otherwise(0)
        ).alias("n_over_72h")
    )
    return percentiles.join(
        late_counts, F.col("provider_name").eqNullSafe(F.col("provider"))
    ).drop("provider")
