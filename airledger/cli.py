"""Command-line interface: ``python -m airledger COMMAND``."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs import (
    catalogue,
    enriched_months,
    etl,
    failed_files,
    landing,
    measurements,
    monitor_sync,
    rollback,
)
from airledger.operators.changes import MonitorLossLimit
from airledger.operators.dimensions import monitor_ids
from airledger.plans.index import PLANS
from airledger.rules import DEFAULT_YEAR
from airledger.runtime import scratch
from airledger.sources.archive import CsvArchive
from airledger.sources.replies import ServiceError
from airledger.sources.service import CatalogueClient, HttpTransport
from airledger.storage.twins import VersionUnavailableError, ConcurrentWriteError
from airledger.storage.warehouse import DEFAULT_RETENTION, MONTHLY_TABLES, Warehouse

API_KEY_VARIABLE = "AIRLEDGER_API_KEY"

_MAX_DISPLAY_ROWS = 40


def _open_archive(args: argparse.Namespace) -> CsvArchive:
    return CsvArchive(
        args.archive if ":" in args.archive else os.path.abspath(args.archive),
        args.anonymous,
    )


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.output, timedelta(days=args.keep_days))


def _month(text: str) -> tuple[int, int]:
    return datetime.strptime(text, "%Y-%m").timetuple()[:2]


def _build_load_options(args: argparse.Namespace) -> measurements.LoadOptions:
    return measurements.LoadOptions(args.pass_gib << 30, args.skip_broken)


def _open_fetch(
    spark: SparkSession, args: argparse.Namespace
) -> AbstractContextManager[catalogue.Fetch]:
    """Open a resumable fetch session if a service URL is given, otherwise use the saved responses."""
    if not args.service_url:
        return nullcontext(catalogue.Fetch.saved(spark, args.replies))
    if API_KEY_VARIABLE not in os.environ:
        raise SystemExit(f"put the service's key in {API_KEY_VARIABLE}")
    client = CatalogueClient(
        HttpTransport(args.service_url, os.environ[API_KEY_VARIABLE])
    )
    return catalogue.visit(
        spark,
        client,
        args.replies,
        retry_failed=True,
        pages_per_walk=args.pages_per_walk,
    )


def _cmd_etl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the dimensions, load a year's pending months and enrich the year."""
    with _open_fetch(spark, args) as fetch:
        return etl.run_etl(
            spark,
            fetch,
            _open_archive(args),
            args.output,
            args.year,
            require_complete=not args.allow_incomplete,
            options=_build_load_options(args),
            loss_limit=MonitorLossLimit(args.max_monitor_loss),
            keep=timedelta(days=args.keep_days),
        )


def _cmd_enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a year's enriched table from the stored measurements and dimensions."""
    job = (
        enriched_months.enrich_outdated
        if args.only_outdated
        else enriched_months.enrich_year
    )
    job(_open_warehouse(spark, args), args.year)


def _cmd_backfill(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load and enrich every year of the archive for the monitors in the warehouse."""
    warehouse = _open_warehouse(spark, args)
    etl.backfill(warehouse, _open_archive(args), options=_build_load_options(args))
    return etl.row_counts(
        {"measurements": warehouse.measurements(), "enriched": warehouse.enriched()}
    )


def _cmd_reload(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reload and re-enrich committed months that have newer source files."""
    warehouse = _open_warehouse(spark, args)
    archive = _open_archive(args)
    listed_at = datetime.now(UTC)
    files = archive.find(monitor_ids(warehouse.read("stations")))
    reloaded = measurements.reload_stale(
        warehouse,
        archive,
        files,
        files,
        listed_at=listed_at,
        options=_build_load_options(args),
    )
    for year in sorted({year for year, _ in measurements.collect_months(reloaded)}):
        enriched_months.enrich_outdated(warehouse, year)
    return reloaded


def _cmd_sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill a year's committed months for new monitors, move out former monitors' rows, and re-enrich the year."""
    warehouse = _open_warehouse(spark, args)
    folder_changes = monitor_sync.sync_monitors(
        warehouse, _open_archive(args), args.year, skip_broken=args.skip_broken
    )
    enriched_months.enrich_outdated(warehouse, args.year)
    return (
        folder_changes.groupBy("change")
        .sum("rows_before", "rows_after")
        .toDF("change", "rows_before", "rows_after")
    )


def _cmd_failed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the archive files that could not be read."""
    return (
        _open_warehouse(spark, args)
        .read("failed_files")
        .select("object_key", "error")
        .orderBy("object_key")
    )


def _cmd_retry(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retry a year's failed files, load those that are now readable, and re-enrich the affected months."""
    warehouse = _open_warehouse(spark, args)
    months = failed_files.retry_failed_files(warehouse, _open_archive(args), args.year)
    enriched_months.enrich_outdated(warehouse, args.year)
    return months


def _cmd_verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Verify each month's stored rows against its last commit, listing months that fail the check first."""
    months = measurements.verify_months(_open_warehouse(spark, args))
    return months.orderBy(months["status"] == "ok", "src_year", "src_month")


def _cmd_versions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the commits that changed the data visible to readers, newest first."""
    return _open_warehouse(spark, args).versions().orderBy("version", ascending=False)


def _cmd_changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows added to and removed from a monthly table since an earlier version."""
    warehouse = _open_warehouse(spark, args)
    changes = rollback.count_changed_rows(
        warehouse.snapshot(args.since), warehouse.snapshot(), args.table
    )
    return changes.orderBy("src_year", "src_month")


def _cmd_restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore all tables, the dimensions or selected months to an earlier version."""
    warehouse = _open_warehouse(spark, args)
    if args.dimensions:
        rollback.restore_dimensions(warehouse, args.version)
    elif args.months:
        rollback.restore_months(warehouse, args.version, args.months)
    else:
        rollback.restore_all(warehouse, args.version)


def _cmd_crawl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch the catalogue, list the archive, and summarise the available data per country."""
    with _open_fetch(spark, args) as fetch:
        return catalogue.summarise_fetch(fetch, _open_archive(args))


def _cmd_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the landing tables that plans use as input."""
    with _open_fetch(spark, args) as fetch:
        landing.land(fetch, _open_archive(args), args.data_dir, args.year)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a plan over the landing tables."""
    plan = PLANS[args.plan]
    plan_kwargs = {
        name: value
        for name in ("output", "year")
        if (value := getattr(args, name)) is not None
    }
    if unsupported := plan_kwargs.keys() - inspect.signature(plan).parameters.keys():
        raise SystemExit(f"{args.plan} takes no --{min(unsupported)}")
    result = plan(spark, args.data_dir, **plan_kwargs)
    if not args.save:
        return result
    result.write.parquet(args.save)
    return None


def _build_parser() -> argparse.ArgumentParser:
    fetch_opts, archive_opts, warehouse_opts, error_opts, batch_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    fetch_opts.add_argument(
        "--replies",
        required=True,
        help="folder of the catalogue service's saved replies",
    )
    fetch_opts.add_argument(
        "--service-url",
        help=f"fetch the replies from here first, with the key in {API_KEY_VARIABLE}",
    )
    fetch_opts.add_argument(
        "--pages-per-walk",
        type=int,
        help="stop after so many pages of each country; a rerun goes on",
    )
    archive_opts.add_argument(
        "--archive",
        required=True,
        help="path or URI of the folder that holds records/csv.gz",
    )
    archive_opts.add_argument(
        "--anonymous",
        action="store_true",
        help="read a public bucket without credentials",
    )
    warehouse_opts.add_argument(
        "--output", required=True, help="the warehouse's folder"
    )
    warehouse_opts.add_argument(
        "--keep-days",
        type=float,
        default=DEFAULT_RETENTION.days,
        help="how long replaced rows stay safe from later writes",
    )
    error_opts.add_argument(
        "--skip-broken",
        action="store_true",
        help="commit months without their unreadable files",
    )
    batch_opts.add_argument(
        "--pass-gib",
        type=int,
        default=measurements.DEFAULT_LOAD_OPTIONS.pass_bytes >> 30,
        help="GiB of files between commits",
    )

    parser = argparse.ArgumentParser(
        prog="airledger", description="An air-quality warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=list(parents)
        )
        subparser.set_defaults(job=job)
        return subparser

    etl_parser = add_command(
        "etl",
        _cmd_etl,
        fetch_opts,
        archive_opts,
        warehouse_opts,
        error_opts,
        batch_opts,
    )
    etl_parser.add_argument("--year", type=int, default=DEFAULT_YEAR)
    etl_parser.add_argument(
        "--allow-incomplete",
        action="store_true",
        help="go on if errors cut a station list short",
    )
    etl_parser.add_argument(
        "--max-monitor-loss",
        type=float,
        default=MonitorLossLimit.share,
        help="share of its monitors that a country may lose",
    )
    enrich_parser = add_command("enrich", _cmd_enrich, warehouse_opts)
    enrich_parser.add_argument("--year", type=int, default=DEFAULT_YEAR)
    enrich_parser.add_argument(
        "--only-outdated",
        action="store_true",
        help="write only the months whose inputs have changed",
    )
    add_command(
        "backfill", _cmd_backfill, archive_opts, warehouse_opts, error_opts, batch_opts
    )
    add_command(
        "reload", _cmd_reload, archive_opts, warehouse_opts, error_opts, batch_opts
    )
    add_command(
        "sync", _cmd_sync, archive_opts, warehouse_opts, error_opts
    ).add_argument("--year", type=int, default=DEFAULT_YEAR)
    add_command("failed", _cmd_failed, warehouse_opts)
    add_command("retry", _cmd_retry, archive_opts, warehouse_opts).add_argument(
        "--year", type=int, default=DEFAULT_YEAR
    )
    add_command("verify", _cmd_verify, warehouse_opts)
    add_command("versions", _cmd_versions, warehouse_opts)
    changes_parser = add_command("changes", _cmd_changes, warehouse_opts)
    changes_parser.add_argument("table", choices=MONTHLY_TABLES)
    changes_parser.add_argument("--since", type=int, required=True, metavar="VERSION")
    restore_parser = add_command("restore", _cmd_restore, warehouse_opts)
    restore_parser.add_argument("version", type=int, help="see the versions command")
    scope_group = restore_parser.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--dimensions", action="store_true", help="only countries, stations and sensors"
    )
    scope_group.add_argument(
        "--months",
        type=_month,
        nargs="+",
        metavar="YYYY-MM",
        help="only these months' measurements",
    )
    add_command("crawl", _cmd_crawl, fetch_opts, archive_opts)
    land_parser = add_command("land", _cmd_land, fetch_opts, archive_opts)
    land_parser.add_argument("data_dir", help="folder for the landing tables")
    land_parser.add_argument("--year", type=int, help="only this year's files")
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "plan", choices=PLANS, metavar="PLAN", help="see the list command"
    )
    run_parser.add_argument("data_dir", help="folder of the landing tables")
    run_parser.add_argument("--year", type=int)
    run_parser.add_argument(
        "--output", help="where the plan keeps its tables, if it has any"
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    subparsers.add_parser("list", help="List the plans.").set_defaults(job=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the Spark session provided by ``spark-submit`` or the environment."""
    args = _build_parser().parse_args(argv)
    if args.job is None:
        for name, plan in PLANS.items():
            print(f"{name:32} {plan.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    # Spark's default Parquet timestamp type (legacy INT96) has no statistics, so time filters cannot skip data.
    builder = SparkSession.builder.config(
        "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )
    spark = builder.appName("airledger").getOrCreate()
    try:
        with scratch(spark):
            if (result := args.job(spark, args)) is not None:
                result.show(_MAX_DISPLAY_ROWS, truncate=False)
    except ServiceError as error:
        raise SystemExit(
            f"the catalogue could not be fetched whole: {error}"
        ) from error
    except (
        enriched_months.YearNotLoaded,
        measurements.CorruptFilesError,
        VersionUnavailableError,
        ConcurrentWriteError,
    ) as error:
        raise SystemExit(str(error)) from error
