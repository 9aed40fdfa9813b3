"""Fetch the station catalogue and refresh the countries, stations and sensors tables from it.

Each fetch session (see ``visit``) checkpoints its API responses in its own directory. A session stays open
until its responses have been processed, and a run that finds an open session resumes it instead of starting
a new one. A *walk* is one pagination run over a country's station list.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.operators.changes import MonitorLossLimit, station_changes
from airledger.operators.dimensions import (
    build_country_rows,
    filter_pollutant_sensors,
    explode_sensors,
    flatten_stations,
)
from airledger.operators.paging import (
    audit_pagination,
    filter_by_countries,
    extract_accepted_records,
    resolve_pagination,
)
from airledger.rules import DEFAULT_RULES, Rules
from airledger.runtime import materialize, scratch, create_small_df
from airledger.schemas import RESPONSE_SCHEMA, STATION_SCHEMA, STATION_PAGE_SCHEMA
from airledger.sources.archive import CsvArchive
from airledger.sources.replies import ServiceError, decode_countries
from airledger.sources.saved_pages import OPEN, PageCheckpointStore
from airledger.sources.service import CatalogueClient
from airledger.storage.files import exists, qualify_path
from airledger.storage.twins import load_latest_manifest, publish
from airledger.storage.warehouse import WarehouseSnapshot, Warehouse

logger = logging.getLogger(__name__)

_DIMENSION_IDS = {
    "countries": "country_id",
    "stations": "location_id",
    "sensors": "sensor_id",
}


class PageLimitReached(ServiceError):
    """Raised when a run reaches its page limit before pagination has finished for every country."""


class SuspectRefreshError(ServiceError):
    """Raised when a refresh is rejected because a country would lose too many monitors. See ``station_changes``."""


@dataclass(frozen=True)
class Fetch:
    """Raw catalogue API responses from one fetch session."""

    country_replies: DataFrame
    station_pages: DataFrame

    @classmethod
    def saved(
        cls, spark: SparkSession, folder: str, unfinished: bool = False
    ) -> "Fetch":
        """Load the latest session in ``folder`` that finished paginating, or the latest started if ``unfinished``.

        If ``folder`` has no sessions, the two tables are read directly from it.
        """
        manifest = load_latest_manifest(spark, folder)
        if manifest["version"]:
            if not (session_id := manifest.get("begun" if unfinished else "fetched")):
                raise ServiceError(f"no fetch in {folder} has come to its end")
            folder = f"{folder}/{session_id}"
            if not exists(spark, f"{folder}/station_pages"):
                return cls(
                    _read_country_responses(spark, folder),
                    create_small_df(spark, [], STATION_PAGE_SCHEMA),
                )
        pages = spark.read.schema(STATION_PAGE_SCHEMA).parquet(
            f"{folder}/station_pages", recursiveFileLookup=True
        )
        return cls(_read_country_responses(spark, folder), pages)


def _read_country_responses(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).parquet(f"{folder}/country_replies")


@contextmanager
def visit(
    spark: SparkSession,
    service: CatalogueClient,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    retry_failed: bool = False,
    pages_per_walk: int | None = None,
) -> Iterator[Fetch]:
    """Start or resume a session in ``folder`` that fetches the countries and the allowed countries' stations.

    The session is closed if the ``with`` block exits without an error. Failed pagination runs are retried
    only if ``retry_failed`` is set. Use ``pages_per_walk`` to stay within an API quota; ``PageLimitReached``
    is raised if pages remain. Executors must be able to access ``folder`` through PyArrow.
    """
    manifest = load_latest_manifest(spark, folder)
    if manifest.get("begun") == manifest.get("closed"):
        responses = service.country_replies(spark)
        session_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        decode_countries(responses)
        responses.write.parquet(f"{folder}/{session_id}/country_replies")
        manifest = publish(spark, folder, manifest | {"begun": session_id})
    session_id = manifest["begun"]
    countries = build_country_rows(
        decode_countries(_read_country_responses(spark, f"{folder}/{session_id}")),
        rules,
    )
    checkpoint_store = PageCheckpointStore(
        qualify_path(spark, f"{folder}/{session_id}/station_pages"),
        retry_failed,
        pages_per_walk,
    )
    if (
        n_open := service.walk(countries, checkpoint_store)
        .filter(F.col("ending") == OPEN)
        .count()
    ):
        raise PageLimitReached(
            f"{n_open} station walks have pages left; run again to fetch them"
        )
    manifest = publish(spark, folder, manifest | {"fetched": session_id})
    yield Fetch.saved(spark, folder)
    publish(spark, folder, manifest | {"closed": session_id})


def fetch_catalogue(
    spark: SparkSession,
    service: CatalogueClient,
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> Fetch:
    """Fetch the catalogue with ``visit`` and close the session as soon as pagination finishes."""
    with visit(spark, service, folder, rules) as fetch:
        return fetch


def refresh_countries(
    warehouse: Warehouse, country_responses: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the countries table. An error response raises ``ServiceError`` and leaves the table unchanged."""
    return warehouse.replace(
        "countries", build_country_rows(decode_countries(country_responses), rules)
    )


def accept_records(
    warehouse: Warehouse,
    station_pages: DataFrame,
    countries: DataFrame,
    require_complete: bool = False,
) -> DataFrame:
    """Return the station records fetched for ``countries``.

    The final status of each pagination run is written to the ``fetch_audit`` table. Runs truncated by an
    error log a warning, or raise ``ServiceError`` if ``require_complete`` is set.
    """
    pages = materialize(
        resolve_pagination(filter_by_countries(station_pages, countries))
    )
    n_incomplete = (
        warehouse.replace("fetch_audit", audit_pagination(pages))
        .filter(F.col("ending") != "complete")
        .count()
    )
    if n_incomplete:
        message = f"{n_incomplete} station walks were cut short; see {warehouse.path('fetch_audit')}"
        if require_complete:
            raise ServiceError(message)
        logger.warning(message)
    return extract_accepted_records(station_pages, pages)


def refresh_stations(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Overwrite the stations table with one row per record."""
    return warehouse.replace("stations", flatten_stations(records))


def refresh_sensors(
    warehouse: Warehouse, records: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite the sensors table with the pollutant sensors in ``records``."""
    return warehouse.replace(
        "sensors", filter_pollutant_sensors(explode_sensors(records), rules)
    )


def publish_dimensions(
    warehouse: Warehouse,
    countries: DataFrame,
    records: DataFrame,
    rules: Rules = DEFAULT_RULES,
    snapshot: WarehouseSnapshot | None = None,
    loss_limit: MonitorLossLimit | None = None,
) -> None:
    """Replace the three dimension tables atomically, so readers never see a mix of old and new tables.

    A spurious empty page from the API makes pagination look complete. To guard against this, ``loss_limit``
    enables a comparison of the new and current stations, written to the ``station_changes`` table. If any
    country exceeds the limit, ``SuspectRefreshError`` is raised and the dimensions are left unchanged.
    """
    snapshot = snapshot or warehouse.snapshot()

    def check_monitor_loss(staged_tables: Mapping[str, DataFrame]) -> None:
        current_stations = (
            snapshot.read("stations")
            if "stations" in snapshot.parts
            else create_small_df(warehouse.spark, [], STATION_SCHEMA)
        )
        changes = warehouse.replace(
            "station_changes",
            station_changes(current_stations, staged_tables["stations"], loss_limit),
        )
        if n_suspect := changes.filter("suspect").count():
            report_path = warehouse.path("station_changes")
            raise SuspectRefreshError(
                f"{n_suspect} countries would lose too many monitors; see {report_path}"
            )

    sensors = filter_pollutant_sensors(explode_sensors(records), rules)
    tables = {
        "countries": countries,
        "stations": flatten_stations(records),
        "sensors": sensors,
    }
    warehouse.replace_together(
        tables, snapshot, check_monitor_loss if loss_limit else None
    )


def refresh_dimensions(
    warehouse: Warehouse,
    fetch: Fetch,
    rules: Rules = DEFAULT_RULES,
    require_complete: bool = False,
    loss_limit: MonitorLossLimit | None = None,
) -> None:
    """Decode a fetch and publish it with ``publish_dimensions``. No dimension changes if validation fails.

    Raises ``ConcurrentWriteError`` if another job publishes the dimensions first, even during decoding.
    """
    snapshot = warehouse.snapshot()
    with scratch(warehouse.spark):
        countries = materialize(
            build_country_rows(decode_countries(fetch.country_replies), rules)
        )
        records = accept_records(
            warehouse, fetch.station_pages, countries, require_complete
        )
        publish_dimensions(warehouse, countries, records, rules, snapshot, loss_limit)


def count_dimension_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows and distinct ids in each dimension table. A mismatch indicates duplicate keys."""
    snapshot = warehouse.snapshot()
    counts = [
        snapshot.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_distinct(key).alias("n_ids"),
        )
        for table, key in _DIMENSION_IDS.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def summarise_fetch(
    fetch: Fetch, archive: CsvArchive, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the status, monitor count, and archive file count and size per country and pagination run."""
    countries = build_country_rows(decode_countries(fetch.country_replies), rules)
    pages = materialize(resolve_pagination(fetch.station_pages))
    records = extract_accepted_records(fetch.station_pages, pages)
    monitors = records.filter("is_monitor").select(
        "walk_id", F.col("id").alias("location_id")
    )
    monitors = materialize(monitors.dropna().distinct())
    file_stats = (
        archive.find(monitors)
        .groupBy(F.col("src_location_id").alias("location_id"))
        .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes"))
    )
    monitor_stats = (
        monitors.join(file_stats, "location_id", "left")
        .groupBy("walk_id")
        .agg(
            F.count("*").alias("n_monitors"),
            F.sum("n_files").alias("n_files"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )
    pagination_audit = (
        fetch.station_pages.select("walk_id", "country_id")
        .distinct()
        .join(audit_pagination(pages), "walk_id")
    )
    summary = (
        pagination_audit.join(monitor_stats, "walk_id", "left")
        .fillna(0)
        .drop("walk_id")
    )
    return countries.select("country_id", "country_code").join(summary, "country_id")
