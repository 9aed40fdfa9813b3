"""Plans that load and enrich the warehouse from the landing tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.clock import utc_month
from airledger.jobs import catalogue, etl, exports, measurements, monitor_sync, rollback
from airledger.operators.changes import MonitorLossLimit
from airledger.operators.dimensions import monitor_ids
from airledger.operators.enrichment import filter_by_station_folders
from airledger.operators.paging import filter_by_countries, resolve_pagination
from airledger.plans.shared import (
    read_enriched_year,
    open_warehouse,
    resolve_table_path,
    open_warehouse_with_dimensions,
)
from airledger.rules import DEFAULT_YEAR, MONTHS
from airledger.schemas import ENRICHED_READING_SCHEMA, MONTH_COLUMNS
from airledger.sources.archive import TableArchive
from airledger.sources.csv_lines import filter_data_files
from airledger.sources.landing import (
    read_countries,
    read_raw,
    read_stations,
    read_table,
)
from airledger.storage.warehouse import Warehouse


def _load_fetched_records(warehouse: Warehouse, data_dir: str) -> DataFrame:
    spark = warehouse.spark
    pages = read_table(spark, data_dir, "station_pages")
    return catalogue.accept_records(warehouse, pages, read_countries(spark, data_dir))


def load_stations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten and store the station records from the saved API pages of the European countries.

    The first successful response for each page is used, and pagination stops at the first partial or
    failed page. Pagination that ends in an error is logged, because the country would otherwise just
    appear to have fewer stations.
    """
    warehouse = open_warehouse(spark, output)
    return catalogue.refresh_stations(
        warehouse, _load_fetched_records(warehouse, data_dir)
    )


def load_sensors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the pollutant sensors listed in the fetched station records.

    Rows are not deduplicated, so the table mirrors the source catalogue.
    """
    warehouse = open_warehouse(spark, output)
    return catalogue.refresh_sensors(
        warehouse, _load_fetched_records(warehouse, data_dir)
    )


def stations_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched station records per European country, with a running total ordered by ``country_id``.

    This is a quick sanity check that a fetch returned about as many records as the previous one.
    Countries with no response have a count of 0.
    """
    countries = read_countries(spark, data_dir)
    pages = resolve_pagination(
        filter_by_countries(read_table(spark, data_dir, "station_pages"), countries)
    )
    fetched_counts = (
        pages.filter("taken")
        .groupBy("country_id")
        .agg(F.sum("n_records").alias("n_stations"))
    )
    counts = countries.join(fetched_counts, "country_id", "left").fillna(
        {"n_stations": 0}
    )
    # An unpartitioned window is safe here: there is only one row per allowed country.
    running_total = F.sum("n_stations").over(Window.orderBy("country_id"))
    return counts.select(
        "country_id", "country_code", "n_stations", running_total.alias("running_total")
    )


def resume_measurements_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Resume a year's load from the landing load log, skipping committed months and loading the rest.

    A month that was started but not committed may be partially written, so it is reloaded. The report
    contains each month's ``action``, the number of valid rows stored for it in this run, and the run total.
    """
    warehouse = open_warehouse(spark, output)
    warehouse.import_log(read_table(spark, data_dir, "load_log"))
    monitors = monitor_ids(read_stations(spark, data_dir))
    return measurements.load_year(
        warehouse, TableArchive(read_raw(spark, data_dir)), monitors, year
    )


def reload_stale_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload and report the committed months whose monitor files were added or modified after the commit.

    The regular load skips committed months, so this is how late-arriving files and corrections are ingested.
    """
    warehouse = open_warehouse(spark, output)
    warehouse.import_log(read_table(spark, data_dir, "load_log"))
    monitors = monitor_ids(read_stations(spark, data_dir))
    files = filter_by_station_folders(
        filter_data_files(read_table(spark, data_dir, "archive_objects")), monitors
    )
    archive = TableArchive(read_raw(spark, data_dir))
    return measurements.reload_stale(warehouse, archive, archive.find(monitors), files)


def enrich_measurements(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Store a year of valid readings for all stations, then build and return the enriched table.

    The table is denormalized so that analysts can filter by country or provider without joins. Readings
    from unknown stations are kept, with null dimension columns.
    """
    warehouse = open_warehouse_with_dimensions(spark, data_dir, output)
    raw = read_raw(spark, data_dir).filter(F.col("src_year") == year)
    measurements.store_months(warehouse, raw, measurements.collect_months(raw))
    etl.enrich_after_load(warehouse, year)
    return warehouse.enriched(year).select(*ENRICHED_READING_SCHEMA.names)


def backfill_all_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and enrich every year of the archive, and return row counts per archive month.

    ``n_other_month`` counts readings whose UTC timestamp falls outside their partition's month.
    """
    warehouse = open_warehouse_with_dimensions(spark, data_dir, output)
    raw = read_raw(spark, data_dir)
    etl.backfill(warehouse, TableArchive(raw))
    month = utc_month("datetime")
    is_other_month = (F.year(month) != F.col("src_year")) | (
        F.month(month) != F.col("src_month")
    )
    by_month = warehouse.measurements().groupBy(*MONTH_COLUMNS)
    counts = by_month.agg(
        F.count("*").alias("n_measurements"),
        F.count_if(is_other_month).alias("n_other_month"),
    )
    enriched_counts = (
        warehouse.enriched()
        .groupBy(*MONTH_COLUMNS)
        .agg(F.count("*").alias("n_enriched"))
    )
    calendar = (
        raw.select("src_year")
        .distinct()
        .withColumn("src_month", F.explode(F.lit(list(MONTHS))))
    )
    report = (
        calendar.join(counts, MONTH_COLUMNS, "left")
        .join(enriched_counts, MONTH_COLUMNS, "left")
        .fillna(0)
    )
    return report.select(
        *MONTH_COLUMNS, "n_measurements", "n_enriched", "n_other_month"
    )


def reenrich_after_station_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Re-enrich a loaded year after a station refresh, and return counts by country, provider and monitor flag.

    Stored measurements are not reloaded, so their stations may now be unknown or no longer be monitors.
    """
    warehouse = open_warehouse_with_dimensions(spark, data_dir, output)
    monitors = monitor_ids(warehouse.read("stations"))
    measurements.load_pending(
        warehouse, TableArchive(read_raw(spark, data_dir)), monitors, year
    )
    catalogue.refresh_stations(warehouse, _load_fetched_records(warehouse, data_dir))
    etl.enrich_after_load(warehouse, year)
    grouped = warehouse.enriched(year).groupBy(
        "country_code", "provider_name", "is_monitor"
    )
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("location_id").alias("n_stations"),
    )


def audit_catalogue_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: MonitorLossLimit = MonitorLossLimit(),
) -> DataFrame:
    """Replace the landing dimensions with the newer fetch, unless any country would lose too many monitors.

    Only the fetched countries are compared. Each row has a country's gains and losses, a ``suspect`` flag,
    and ``n_stored``, its station count afterwards. If any country is suspect, all keep their old stations.
    """
    warehouse = open_warehouse(spark, output)
    countries = read_countries(spark, data_dir)
    existing_stations = read_stations(spark, data_dir).join(
        countries, "country_code", "left_semi"
    )
    warehouse.replace_together({"countries": countries, "stations": existing_stations})
    with suppress(catalogue.SuspectRefreshError):
        catalogue.publish_dimensions(
            warehouse,
            countries,
            _load_fetched_records(warehouse, data_dir),
            loss_limit=limit,
        )
    snapshot = warehouse.snapshot()
    stored = snapshot.read("stations").groupBy(F.col("country_code").alias("code"))
    stored = stored.agg(F.count_distinct("location_id").alias("n_stored"))
    report = snapshot.read("station_changes").join(
        stored, F.col("country_code").eqNullSafe(F.col("code")), "left"
    )
    return report.drop("code").fillna({"n_stored": 0})


def undo_station_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Re-enrich a loaded year with the newly fetched stations, then roll back to the previous dimensions.

    For each month, report the original enriched row count (``n_rows``), the rows the refresh removed and added,
    and the rows that still differ after the rollback (``n_not_restored``). All three snapshots are read at the end.
    """
    warehouse = open_warehouse_with_dimensions(spark, data_dir, output)
    monitors = monitor_ids(warehouse.read("stations"))
    measurements.load_pending(
        warehouse, TableArchive(read_raw(spark, data_dir)), monitors, year
    )
    etl.enrich_after_load(warehouse, year)
    before = warehouse.snapshot()
    catalogue.publish_dimensions(
        warehouse,
        read_countries(spark, data_dir),
        _load_fetched_records(warehouse, data_dir),
    )
    etl.enrich_after_load(warehouse, year, whole=False)
    refreshed = warehouse.snapshot()
    rollback.restore_dimensions(warehouse, before.version)

    changes = rollback.count_changed_rows(before, refreshed, "enriched").select(
        *MONTH_COLUMNS, "n_removed", "n_added"
    )
    unrestored = rollback.count_changed_rows(before, warehouse.snapshot(), "enriched")
    unrestored = unrestored.select(
        *MONTH_COLUMNS, (F.col("n_removed") + F.col("n_added")).alias("n_not_restored")
    )
    counts = (
        before.enriched(year).groupBy(*MONTH_COLUMNS).agg(F.count("*").alias("n_rows"))
    )
    return (
        counts.join(changes, MONTH_COLUMNS, "left")
        .join(unrestored, MONTH_COLUMNS, "left")
        .fillna(0)
        .drop("src_year")
    )


def sync_store_with_monitors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load a year for the monitors in the landing table, then reconcile it with the newly fetched stations.

    New monitors are backfilled, and readings of former monitors are moved to a separate table. The report
    contains each station's ``change`` and its monthly row counts before and after the sync.
    """
    warehouse = open_warehouse_with_dimensions(spark, data_dir, output)
    archive = TableArchive(read_raw(spark, data_dir))
    measurements.load_pending(
        warehouse, archive, monitor_ids(warehouse.read("stations")), year
    )
    catalogue.refresh_stations(warehouse, _load_fetched_records(warehouse, data_dir))
    return monitor_sync.sync_monitors(warehouse, archive, year).drop("src_year")


def publish_by_country_and_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Write a year's enriched readings partitioned by country and reading month, and summarize each partition.

    This enables partition pruning for queries that filter on country or month. Rows without a country code
    or timestamp go to the null partition.
    """
    published = exports.publish(
        read_enriched_year(spark, data_dir, year),
        resolve_table_path(spark, output, "published"),
    )
    return published.groupBy("country_code", "reading_month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("location_id").alias("n_stations"),
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
    )
