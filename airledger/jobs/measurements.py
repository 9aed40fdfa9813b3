"""Incrementally load the archive's monitor folders into the measurements table, by month.

A *pass* reads the input for a batch of months once and stages each month alongside its live data. The
months are then committed one at a time, in calendar order. A committed month is *finished*: later loads
do not list its folders again. Use ``reload_stale`` to reload it.
"""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.cleaning import clean_except, filter_valid
from airledger.operators.joins import lookup
from airledger.rules import DEFAULT_RULES, MONTHS, Rules
from airledger.runtime import materialize, scratch, create_small_df
from airledger.schemas import (
    ARCHIVE_MONTH_SCHEMA,
    INT,
    LONG,
    MONTH_COLUMNS,
    READ_FAILURE_SCHEMA,
    STRING,
    build_schema,
)
from airledger.sources.archive import Archive, CsvArchive, Month
from airledger.storage.files import exists
from airledger.storage.snapshots import now_micros
from airledger.storage.warehouse import (
    CURRENT,
    MONTH_ROW_SCHEMA,
    UNREADABLE,
    WarehouseSnapshot,
    Warehouse,
    get_latest_commits,
    month_part,
)

logger = logging.getLogger(__name__)

LOAD_REPORT_SCHEMA = build_schema(
    src_month=INT, action=STRING, n_rows=LONG, run_total=LONG
)


@dataclass(frozen=True)
class LoadOptions:
    """Batching and error-handling options for a load.

    Months are added to a pass until its files total ``pass_bytes``, so an interruption loses about that
    much work, or one month. A table-backed archive has no file sizes and is read in one pass. A month with
    a corrupt file is left unchanged, unless ``skip_broken`` allows it to be committed without that file.
    """

    pass_bytes: int = 64 << 30
    skip_broken: bool = False


DEFAULT_LOAD_OPTIONS = LoadOptions()


class CorruptFilesError(OSError):
    """Raised when corrupt files, listed in ``failed_files``, block some months. All other months are committed."""


def _month_sort_key(month: Month) -> tuple:
    return month[0], month[1] is not None, month[1]


def collect_months(df: DataFrame) -> list[Month]:
    """Return the sorted, distinct archive months in a manifest or dataset. A null month sorts first in its year."""
    months = (
        df.select(*MONTH_COLUMNS)
        .filter(F.col("src_year").isNotNull())
        .distinct()
        .collect()
    )
    return sorted(map(tuple, months), key=_month_sort_key)


def get_other_months(months: Collection[Month]) -> set[Month]:
    """Return all other months in the same years as ``months``, to exclude from an archive listing."""
    return {(year, month) for year, _ in months for month in MONTHS} - set(months)


def carry_over_commit_metadata(snapshot: WarehouseSnapshot, month: Month) -> dict:
    """Return commit metadata for a month that changes without being relisted, preserving its ``listed_at`` watermark."""
    entry = snapshot.parts[month_part(month)]
    listed_at = entry.get("listed_at", entry["logged_at"])
    return {
        "listed_at": listed_at,
        "roster": entry.get("roster"),
        "held_back": snapshot.is_held_back(month),
    }


def filter_pending_folders(manifest: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return the manifest rows whose month has no commit in the load log."""
    return lookup(
        manifest,
        get_latest_commits(load_log).select(*MONTH_COLUMNS),
        MONTH_COLUMNS,
        "left_anti",
    )


def cross_join_months(stations: DataFrame, months: Collection[Month]) -> DataFrame:
    """Repeat each station row for every month, replacing ``location_id`` with the archive partition columns."""
    year_months = F.lit([list(month) for month in months]).cast("array<array<int>>")
    folders = stations.withColumnRenamed("location_id", "src_location_id").withColumn(
        "_month", F.explode(year_months)
    )
    return folders.withColumns(
        {name: F.col("_month")[i] for i, name in enumerate(MONTH_COLUMNS)}
    ).drop("_month")


def classify_rows(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Clean the output of ``read_or_report`` and add a ``kind`` column that separates valid rows from read failures."""
    has_error = F.col("error").isNotNull()
    classified_df = clean_except(raw_df, has_error, rules).withColumn(
        "kind", F.when(has_error, UNREADABLE).otherwise(CURRENT)
    )
    return classified_df.select(*MONTH_ROW_SCHEMA.names)


def write_months(
    warehouse: Warehouse,
    snapshot: WarehouseSnapshot,
    df: DataFrame,
    metadata_by_month: Mapping[Month, Mapping],
    skip_broken: bool = False,
    kinds: Sequence[str] = (CURRENT, UNREADABLE),
) -> dict[Month, int]:
    """Write ``df`` in one pass, commit each month with its metadata, and return valid row counts per committed month.

    Unless ``skip_broken`` is set, a month with corrupt files is held back: only its read failures are committed.
    """
    row_counts = {}
    with snapshot.replacing(
        [month_part(month, kind) for kind in kinds for month in metadata_by_month]
    ) as transaction:
        partition_counts = transaction.write_partitions("measurements", df)
        for month, metadata in metadata_by_month.items():
            if n_corrupt := partition_counts[month_part(month, UNREADABLE)]:
                logger.warning("%d files of %s-%s cannot be read", n_corrupt, *month)
            if n_corrupt and not skip_broken:
                warehouse.commit_month(
                    transaction, month, [UNREADABLE], {"held_back": True}
                )
            else:
                warehouse.commit_month(transaction, month, kinds, metadata)
                row_counts[month] = partition_counts[month_part(month)]
                logger.info(
                    "committed %s-%s with %d valid rows", *month, row_counts[month]
                )
    return row_counts


def require_committed(
    warehouse: Warehouse, months: Collection[Month], committed: Collection[Month]
) -> None:
    """Raise ``CorruptFilesError`` if ``write_months`` did not commit all of ``months``."""
    if uncommitted := [
        f"{year}-{month:02d}"
        for year, month in months
        if (year, month) not in committed
    ]:
        raise CorruptFilesError(
            f"{', '.join(uncommitted)} not stored: see the failed_files table of {warehouse.root}"
        )


def store_months(
    warehouse: Warehouse,
    raw_df: DataFrame,
    months: Sequence[Month],
    rules: Rules = DEFAULT_RULES,
) -> dict[Month, int]:
    """Clean ``raw_df`` and write it to the partitions for ``months`` in one pass. It must contain no other months."""
    rows = classify_rows(
        raw_df.withColumns(
            dict.fromkeys(READ_FAILURE_SCHEMA.names, F.lit(None).cast(STRING))
        ),
        rules,
    )
    return (
        write_months(warehouse, warehouse.snapshot(), rows, dict.fromkeys(months, {}))
        if months
        else {}
    )


def _plan_passes(manifest: DataFrame, pass_bytes: int) -> list[list[Month]]:
    """Group the manifest's months into passes in calendar order, computing all their sizes in one job."""
    size = F.sum("size_bytes" if "size_bytes" in manifest.columns else F.lit(0))
    passes, remaining_bytes = [], 0
    for year, month, n_bytes in sorted(
        manifest.dropna(subset="src_year").groupBy(*MONTH_COLUMNS).agg(size).collect()
    ):
        if remaining_bytes <= 0:
            passes.append([])
            remaining_bytes = pass_bytes
        passes[-1].append((year, month))
        remaining_bytes -= n_bytes
    return passes


def _load_manifest(
    warehouse: Warehouse,
    snapshot: WarehouseSnapshot,
    archive: Archive,
    manifest: DataFrame,
    monitors: DataFrame,
    listed_at: int,
    rules: Rules,
    options: LoadOptions,
) -> dict[Month, int]:
    passes = _plan_passes(manifest, options.pass_bytes)
    row_counts = {}
    if planned_months := [month for months in passes for month in months]:
        roster = warehouse.store_roster(
            cross_join_months(monitors.select("location_id").distinct(), planned_months)
        )
        for months in passes:
            rows = classify_rows(archive.read_or_report(manifest, months), rules)
            metadata_by_month = dict.fromkeys(
                months, {"listed_at": listed_at, "roster": roster}
            )
            row_counts |= write_months(
                warehouse, snapshot, rows, metadata_by_month, options.skip_broken
            )
    logger.info(
        "loaded %d valid rows in %d months", sum(row_counts.values()), len(row_counts)
    )
    require_committed(warehouse, planned_months, row_counts)
    return row_counts


def load_pending(
    warehouse: Warehouse,
    archive: Archive,
    monitors: DataFrame,
    year: int | None = None,
    rules: Rules = DEFAULT_RULES,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> dict[Month, int]:
    """Load the monitors' pending months for one year or all years, and return the valid row count per loaded month.

    A month is finished once it has a file, even one with no readings. Other months stay pending. Corrupt files
    raise ``CorruptFilesError``, but only after all of them are found and all unaffected months are committed.
    """
    snapshot = warehouse.snapshot()
    listed_at = now_micros()
    with scratch(warehouse.spark):
        manifest = archive.find(monitors, year, skip=snapshot.finished_months(year))
        return _load_manifest(
            warehouse, snapshot, archive, manifest, monitors, listed_at, rules, options
        )


def load_year(
    warehouse: Warehouse,
    archive: Archive,
    monitors: DataFrame,
    year: int,
    rules: Rules = DEFAULT_RULES,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> DataFrame:
    """Run ``load_pending`` for one year and return a report with a row for each of its twelve months.

    A month's ``action`` is ``loaded``, ``skipped`` (already finished) or ``no_input``.
    """
    finished_months = warehouse.finished_months()
    row_counts = load_pending(warehouse, archive, monitors, year, rules, options)
    actions = dict.fromkeys(finished_months, "skipped") | dict.fromkeys(
        row_counts, "loaded"
    )
    total = sum(row_counts.values())
    report = [
        (
            month,
            actions.get((year, month), "no_input"),
            row_counts.get((year, month), 0),
            total,
        )
        for month in MONTHS
    ]
    return create_small_df(warehouse.spark, report, LOAD_REPORT_SCHEMA)


def find_late_files(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return the data files that arrived after their finished month's last load, with its ``committed_at``."""
    with_commits = lookup(files, get_latest_commits(load_log), MONTH_COLUMNS, "inner")
    return with_commits.filter(F.col("last_modified") > F.col("listed_at")).drop(
        "listed_at"
    )


def count_late_rows(
    warehouse: Warehouse,
    archive: CsvArchive,
    monitors: DataFrame,
    year: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the valid rows in late-arriving files of finished months, as ``ignored_rows`` per ``src_month``."""
    late_files = find_late_files(
        archive.find(monitors, year), warehouse.snapshot().commits()
    )
    valid_df = filter_valid(
        archive.read(late_files, [(year, month) for month in MONTHS]), rules
    )
    return valid_df.groupBy("src_month").agg(F.count("*").alias("ignored_rows"))


def reload_stale(
    warehouse: Warehouse,
    archive: Archive,
    manifest: DataFrame,
    files: DataFrame,
    rules: Rules = DEFAULT_RULES,
    listed_at: datetime | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> DataFrame:
    """Reload the finished months that have late-arriving ``files``. Each month is replaced atomically.

    ``manifest`` is the result of ``archive.find`` at ``listed_at``; for a ``CsvArchive`` it is also ``files``.
    Returns the stale months with their previous ``committed_at``, ``n_new_files`` and new ``n_rows``.
    """
    snapshot = warehouse.snapshot()
    listed_at_micros = round(listed_at.timestamp() * 1e6) if listed_at else now_micros()
    late_files_by_month = find_late_files(files, snapshot.commits()).groupBy(
        *MONTH_COLUMNS, "committed_at"
    )
    stale_df = materialize(late_files_by_month.agg(F.count("*").alias("n_new_files")))
    monitors = manifest.select(F.col("src_location_id").alias("location_id"))
    stale_manifest = lookup(
        manifest, stale_df.select(*MONTH_COLUMNS), MONTH_COLUMNS, "left_semi"
    )
    row_counts = _load_manifest(
        warehouse,
        snapshot,
        archive,
        stale_manifest,
        monitors,
        listed_at_micros,
        rules,
        options,
    )
    # A table-backed archive has no rows for a month whose files are all empty, so commit it as empty here.
    if empty_months := {
        month: {"listed_at": listed_at_micros}
        for month in collect_months(stale_df)
        if month not in row_counts
    }:
        row_counts |= write_months(
            warehouse,
            snapshot,
            create_small_df(warehouse.spark, [], MONTH_ROW_SCHEMA),
            empty_months,
        )
    report_rows = [(*month, n_rows) for month, n_rows in row_counts.items()]
    return stale_df.join(
        create_small_df(
            warehouse.spark,
            report_rows,
            build_schema(ARCHIVE_MONTH_SCHEMA, n_rows=LONG),
        ),
        MONTH_COLUMNS,
    )


def verify_months(warehouse: Warehouse) -> DataFrame:
    """Reconcile each month's ``logged_rows`` from its last commit with the ``stored_rows`` visible to readers.

    ``status`` is ``ok``; ``differs`` if files were lost or added since the commit; ``unfinished`` if the
    load started but never committed; or ``not_counted`` if the commit was imported from an external log.
    """
    snapshot = warehouse.snapshot()
    non_empty_months = [
        month
        for month in snapshot.finished_months()
        if snapshot.n_rows(month_part(month))
    ]
    rows = snapshot.month_rows(
        [
            month
            for month in non_empty_months
            if exists(snapshot.spark, snapshot.folder(month_part(month)))
        ]
    )
    stored_counts = rows.groupBy(*MONTH_COLUMNS).agg(F.count("*").alias("stored_rows"))
    logged_counts = snapshot.commits().withColumnRenamed("n_rows", "logged_rows")
    status = (
        F.when(F.col("state").isNull(), "unfinished")
        .when(F.col("logged_rows").isNull(), "not_counted")
        .when(F.col("logged_rows") == F.col("stored_rows"), "ok")
        .otherwise("differs")
    )
    combined_df = warehouse.load_log().select(*MONTH_COLUMNS)
    for counts_df in (logged_counts, stored_counts):
        combined_df = combined_df.unionByName(counts_df, allowMissingColumns=True)
    aggregations = [
        F.max(name).alias(name) for name in ("state", "logged_rows", "stored_rows")
    ]
    summary_df = (
        combined_df.groupBy(*MONTH_COLUMNS)
        .agg(*aggregations)
        .fillna({"stored_rows": 0})
    )
    return summary_df.select(
        *MONTH_COLUMNS, "logged_rows", "stored_rows", status.alias("status")
    )
