"""Individual ETL steps, each run in isolation against the landing tables.

They expose a step's input and output without running the full pipeline, which is the
quickest way to find out where a row was dropped or duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.archive_keys import (
    extract_month,
    extract_station_id,
    month_prefix,
)
from airledger.functions.clock import parse_instant
from airledger.jobs import catalogue, etl, measurements
from airledger.operators import cleaning, dimensions, enrichment, paging
from airledger.plans.shared import (
    fill_missing_months,
    listed_folders,
    monitor_folders,
    open_warehouse,
    open_warehouse_with_dimensions,
)
from airledger.rules import DEFAULT_YEAR
from airledger.schemas import (
    CSV_READING_SCHEMA,
    ENRICHED_READING_SCHEMA,
    ARCHIVE_PARTITION_COLUMNS,
    MONTH_COLUMNS,
)
from airledger.sources.archive import TableArchive
from airledger.sources.landing import (
    read_countries,
    read_raw,
    read_stations,
    read_table,
)
from airledger.storage.warehouse import Warehouse


def locations_paged_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched station record with its source pagination run (``walk_id``) and page."""
    responses = paging.filter_by_countries(
        read_table(spark, data_dir, "station_pages"), read_countries(spark, data_dir)
    )
    records = paging.extract_accepted_records(
        responses, paging.resolve_pagination(responses)
    )
    return records.select(
        "walk_id",
        "page",
        F.col("id").alias("location_id"),
        F.col("name").alias("location_name"),
    )


def locations_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested station records from the landing table."""
    return read_stations(spark, data_dir)


def sensors_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landing station records into one row per sensor."""
    return dimensions.explode_sensors(read_table(spark, data_dir, "api_stations"))


def pollutant_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensors that measure one of the six pollutants."""
    return dimensions.filter_pollutant_sensors(sensors_explode(spark, data_dir))


def monitor_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of the monitor stations, whose archive folders a load reads."""
    return dimensions.monitor_ids(read_stations(spark, data_dir))


def _open_warehouse_with_all_dimensions(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    warehouse = open_warehouse(spark, output)
    records = read_table(spark, data_dir, "api_stations")
    catalogue.publish_dimensions(warehouse, read_countries(spark, data_dir), records)
    return warehouse


def dimension_parquet_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three dimension tables from the landing records and return their row counts."""
    return catalogue.count_dimension_rows(
        _open_warehouse_with_all_dimensions(spark, data_dir, output)
    )


def dimension_parquet_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read stations and their country names from the stored dimension tables, as enrichment does."""
    warehouse = open_warehouse_with_dimensions(spark, data_dir, output)
    stations_with_country = enrichment.add_country(
        warehouse.read("stations"), warehouse.read("countries")
    )
    return stations_with_country.select(
        "location_id", "country_code", "provider_name", "is_monitor", "country_name"
    )


def cast_join_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per station and join the counts to the catalogue on a 32-bit join key.

    Catalogue IDs are cast to the same type. An ID that overflows matches nothing, rather than wrapping around.
    """
    int_join_key = F.col("location_id").try_cast("int").alias("location_id")
    counts = (
        read_raw(spark, data_dir)
        .groupBy(int_join_key)
        .agg(F.count("*").alias("n_rows"))
    )
    return enrichment.add_station(counts, read_stations(spark, data_dir))


def month_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the archive month from each object key; null if the object is not a data file."""
    month = F.when(
        extract_station_id("object_key").isNotNull(), extract_month("object_key")
    )
    return read_table(spark, data_dir, "archive_objects").select(
        "object_key", month.alias("src_month")
    )


def station_months_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct months in which each station has a data file."""
    return listed_folders(spark, data_dir).select(*ARCHIVE_PARTITION_COLUMNS)


def partition_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the archive partition path for each station and month in the raw readings."""
    partitions = read_raw(spark, data_dir).select(*ARCHIVE_PARTITION_COLUMNS).distinct()
    return partitions.withColumn("folder", month_prefix(*ARCHIVE_PARTITION_COLUMNS))


def paths_by_month(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the number of monitor folders to read per month, with the first and last path."""
    folder = month_prefix(*ARCHIVE_PARTITION_COLUMNS)
    folders_by_month = monitor_folders(spark, data_dir, year).groupBy("src_month")
    path_bounds = [
        F.min(folder).alias("first_folder"),
        F.max(folder).alias("last_folder"),
    ]
    return fill_missing_months(
        folders_by_month.agg(F.count("*").alias("n_folders"), *path_bounds)
    )


def pending_months_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count folders for each month that has monitor files but no commit in the ``load_log`` landing table."""
    folders = enrichment.filter_by_station_folders(
        listed_folders(spark, data_dir), monitor_stations(spark, data_dir)
    )
    pending = measurements.filter_pending_folders(
        folders, read_table(spark, data_dir, "load_log")
    )
    return pending.groupBy(*MONTH_COLUMNS).agg(F.count("*").alias("n_folders"))


def monitor_semi_join(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the raw rows from the monitor stations' folders for ``year``."""
    raw = read_raw(spark, data_dir).filter(F.col("src_year") == year)
    return enrichment.filter_by_station_folders(
        raw, monitor_stations(spark, data_dir)
    ).drop("delivered_at")


def drop_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows with a non-negative value."""
    return cleaning.drop_negative(read_raw(spark, data_dir)).select(
        *CSV_READING_SCHEMA.names
    )


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose value is non-negative and does not exceed the pollutant's upper bound."""
    return cleaning.drop_outliers(drop_negative(spark, data_dir))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct datetime string in the archive with its parsed timestamp and row count."""
    datetime_counts = (
        read_raw(spark, data_dir).groupBy("datetime").agg(F.count("*").alias("n_rows"))
    )
    return datetime_counts.withColumn("instant", parse_instant("datetime"))


def _count_readings_by(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return (
        cleaning.clean(read_raw(spark, data_dir))
        .groupBy(column)
        .agg(F.count("*").alias("n_readings"))
    )


def readings_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid readings per UTC hour of the day. Unparseable timestamps are grouped under null."""
    return _count_readings_by(spark, data_dir, "hour_of_day")


def readings_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid readings per UTC day of the week, from Sunday (1) to Saturday (7)."""
    return _count_readings_by(spark, data_dir, "day_of_week")


def readings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid readings per UTC month of the reading timestamp."""
    return _count_readings_by(spark, data_dir, "month_of_year")


def readings_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid readings on weekends and on weekdays, in UTC."""
    return _count_readings_by(spark, data_dir, "is_weekend")


def valid_rows_by_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load a year and return the number of rows this run wrote per month; 0 for months already loaded."""
    return incremental_load(spark, data_dir, output, year).select("src_month", "n_rows")


def valid_rows_total(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load a year and return the total number of rows this run wrote."""
    return (
        incremental_load(spark, data_dir, output, year)
        .select(F.col("run_total").alias("n_rows"))
        .distinct()
    )


def _load_warehouse(
    spark: SparkSession, data_dir: str, output: str | None, year: int | None
) -> Warehouse:
    warehouse = open_warehouse(spark, output)
    archive = TableArchive(read_raw(spark, data_dir))
    measurements.load_pending(
        warehouse, archive, monitor_stations(spark, data_dir), year
    )
    return warehouse


def monthly_parquet_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monitor readings for all years and count the rows in each monthly dataset."""
    stored_readings = _load_warehouse(spark, data_dir, output, None).measurements()
    return stored_readings.groupBy(*MONTH_COLUMNS).agg(F.count("*").alias("n_rows"))


def monthly_parquet_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Write monitor readings for all years and read one year's monthly datasets back as a single DataFrame."""
    return _load_warehouse(spark, data_dir, output, None).measurements(year)


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load the months of ``year`` that are missing from ``output`` and return the status of all twelve."""
    archive = TableArchive(read_raw(spark, data_dir))
    return measurements.load_year(
        open_warehouse(spark, output), archive, monitor_stations(spark, data_dir), year
    )


def join_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid readings to their station attributes (the first enrichment join)."""
    readings = cleaning.clean(read_raw(spark, data_dir)).select(
        "location_id", "sensors_id", "datetime", "value"
    )
    return enrichment.add_station(readings, read_stations(spark, data_dir))


def join_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the country name to the output of ``join_locations`` (the second enrichment join)."""
    return enrichment.add_country(
        join_locations(spark, data_dir), read_countries(spark, data_dir)
    )


def _enrich_monitor_readings(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    readings = cleaning.clean(monitor_semi_join(spark, data_dir, year))
    return enrichment.enrich(
        readings, read_stations(spark, data_dir), read_countries(spark, data_dir)
    )


def enrich_readings(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Enrich a year's monitor readings directly from the landing tables, without writing any output."""
    return _enrich_monitor_readings(spark, data_dir, year).select(
        *ENRICHED_READING_SCHEMA.names
    )


def enriched_parquet_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Overwrite a year's enriched table with the ``enrich_readings`` result and count its rows per archive month."""
    warehouse = open_warehouse(spark, output)
    warehouse.replace_enriched(year, _enrich_monitor_readings(spark, data_dir, year))
    return (
        warehouse.enriched(year).groupBy("src_month").agg(F.count("*").alias("n_rows"))
    )


def table_row_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Write the dimensions and a year's enriched readings from the landing records, and count the rows per table."""
    warehouse = _open_warehouse_with_all_dimensions(spark, data_dir, output)
    warehouse.replace_enriched(year, _enrich_monitor_readings(spark, data_dir, year))
    dimension_tables = {
        name: warehouse.read(name) for name in ("countries", "stations", "sensors")
    }
    return etl.row_counts(dimension_tables | {"enriched": warehouse.enriched(year)})
