"""Input and setup helpers shared by several plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.cleaning import clean
from airledger.operators.dimensions import monitor_ids
from airledger.operators.enrichment import enrich, filter_by_station_folders
from airledger.rules import MONTHS
from airledger.runtime import new_scratch_path
from airledger.schemas import ENRICHED_READING_SCHEMA, ARCHIVE_PARTITION_COLUMNS
from airledger.sources.csv_lines import filter_data_files
from airledger.sources.landing import (
    read_countries,
    read_raw,
    read_stations,
    read_table,
)
from airledger.storage.warehouse import Warehouse


def resolve_table_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the table's path under ``output``, or a new scratch path if ``output`` is not set."""
    return f"{output.rstrip('/')}/{name}" if output else new_scratch_path(spark, name)


def open_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Open the warehouse at ``output``, or an empty one at a new scratch path if ``output`` is not set."""
    return Warehouse(spark, output or new_scratch_path(spark, "warehouse"))


def open_warehouse_with_dimensions(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    """Open a warehouse and overwrite its country and station dimensions from the landing tables."""
    warehouse = open_warehouse(spark, output)
    countries = read_countries(spark, data_dir)
    stations = read_stations(spark, data_dir)
    warehouse.replace_together({"countries": countries, "stations": stations})
    return warehouse


def read_enriched_year(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Return an archive year's valid readings for all stations, enriched with station and country but not stored."""
    readings = clean(read_raw(spark, data_dir).filter(F.col("src_year") == year))
    enriched = enrich(
        readings, read_stations(spark, data_dir), read_countries(spark, data_dir)
    )
    return enriched.select(*ENRICHED_READING_SCHEMA.names)


def listed_folders(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return ``n_files`` and ``total_bytes`` for each partition that has data files in the archive listing."""
    files = filter_data_files(read_table(spark, data_dir, "archive_objects"))
    if year is not None:
        files = files.filter(F.col("src_year") == year)
    return files.groupBy(*ARCHIVE_PARTITION_COLUMNS).agg(
        F.count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes")
    )


def monitor_folders(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """Filter ``listed_folders`` to the monitor partitions that a load of ``year`` would read."""
    return filter_by_station_folders(
        listed_folders(spark, data_dir, year),
        monitor_ids(read_stations(spark, data_dir)),
    )


def fill_missing_months(monthly_counts: DataFrame) -> DataFrame:
    """Return counts per ``src_month`` for all twelve months, filling missing months with zeros."""
    months = monthly_counts.sparkSession.range(1).select(
        F.explode(F.lit(list(MONTHS))).alias("src_month")
    )
    return months.join(monthly_counts, "src_month", "left").fillna(0)
