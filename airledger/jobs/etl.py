"""End-to-end ETL from API responses and the archive to the five warehouse tables, for one year or all years."""

import logging
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.jobs.catalogue import Fetch, refresh_dimensions
from airledger.jobs.enriched_months import YearNotLoaded, enrich_outdated, enrich_year
from airledger.jobs.measurements import DEFAULT_LOAD_OPTIONS, LoadOptions, load_pending
from airledger.operators.changes import MonitorLossLimit
from airledger.operators.dimensions import monitor_ids
from airledger.rules import DEFAULT_RULES, DEFAULT_YEAR, Rules
from airledger.runtime import create_small_df
from airledger.schemas import LONG, STRING, build_schema
from airledger.sources.archive import Archive
from airledger.storage.warehouse import DEFAULT_RETENTION, Warehouse

logger = logging.getLogger(__name__)


def enrich_after_load(warehouse: Warehouse, year: int, whole: bool = True) -> None:
    """Enrich a newly loaded year, fully if ``whole`` and otherwise incrementally. An empty archive only logs a warning."""
    try:
        (enrich_year if whole else enrich_outdated)(warehouse, year)
    except YearNotLoaded as error:
        logger.warning("nothing to enrich: %s", error)


def backfill(
    warehouse: Warehouse,
    archive: Archive,
    rules: Rules = DEFAULT_RULES,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Load the pending months of every year for the stored monitors, then enrich the outdated months."""
    load_pending(
        warehouse,
        archive,
        monitor_ids(warehouse.read("stations")),
        rules=rules,
        options=options,
    )
    for year in sorted({year for year, _ in warehouse.finished_months()}):
        enrich_outdated(warehouse, year)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``n_rows``."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def run_etl(
    spark: SparkSession,
    fetch: Fetch,
    archive: Archive,
    output: str,
    year: int = DEFAULT_YEAR,
    rules: Rules = DEFAULT_RULES,
    require_complete: bool = False,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    loss_limit: MonitorLossLimit | None = None,
    keep: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Refresh the dimensions, load the year's pending months for monitors, and enrich the year.

    Returns each table's row count. Idempotent: rerunning on the same input does not reload or re-enrich any month.
    """
    warehouse = Warehouse(spark, output, keep)
    refresh_dimensions(warehouse, fetch, rules, require_complete, loss_limit)
    load_pending(
        warehouse,
        archive,
        monitor_ids(warehouse.read("stations")),
        year,
        rules,
        options,
    )
    enrich_after_load(warehouse, year, whole=False)
    counts = warehouse.snapshot().row_counts(year)
    logger.info("stored rows: %s", counts)
    return create_small_df(
        spark, counts.items(), build_schema(table_name=STRING, n_rows=LONG)
    )
