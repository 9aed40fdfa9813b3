"""Sync finished months with the current set of monitor stations.

The incremental load never revisits a month, so a new monitor would not be backfilled and a former monitor
would keep its rows. Each month's roster, the list of stations it was loaded for, is committed together
with its rows. This makes the sync idempotent: a rerun, even after an interruption, does only the remaining work.
"""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.jobs.measurements import (
    carry_over_commit_metadata,
    cross_join_months,
    collect_months,
    get_other_months,
    require_committed,
    classify_rows,
    write_months,
)
from airledger.operators.joins import lookup
from airledger.rules import DEFAULT_RULES, MONTHS, Rules
from airledger.runtime import materialize, scratch
from airledger.schemas import ARCHIVE_PARTITION_COLUMNS
from airledger.sources.archive import Archive, Month
from airledger.storage.warehouse import (
    CURRENT,
    KINDS,
    WITHDRAWN,
    WarehouseSnapshot,
    Warehouse,
    month_part,
)

ADDED, KEPT = "added", "kept"


def _diff_monitor_folders(
    snapshot: WarehouseSnapshot, months: list[Month]
) -> DataFrame:
    """Return the ``change`` type of each folder that is on its month's roster or belongs to a current monitor."""
    by_station = (
        snapshot.read("stations").dropna(subset="location_id").groupBy("location_id")
    )
    monitor_flags = cross_join_months(
        by_station.agg((F.count_if("is_monitor") > 0).alias("is_monitor")), months
    )
    folders = (
        snapshot.rosters(months)
        .withColumn("loaded", F.lit(True))
        .join(monitor_flags, ARCHIVE_PARTITION_COLUMNS, "full")
    )
    change_type = (
        F.when(F.col("loaded").isNull(), ADDED)
        .when(~F.col("is_monitor"), WITHDRAWN)
        .otherwise(KEPT)
    )
    return folders.filter(F.col("loaded") | F.col("is_monitor")).select(
        *ARCHIVE_PARTITION_COLUMNS, change_type.alias("change")
    )


def _count_rows_per_folder(
    snapshot: WarehouseSnapshot, months: list[Month], count_column: str
) -> DataFrame:
    return (
        snapshot.month_rows(months)
        .groupBy(*ARCHIVE_PARTITION_COLUMNS)
        .agg(F.count("*").alias(count_column))
    )


def _select_retained_rows(
    stored_df: DataFrame, changed_folders: DataFrame
) -> DataFrame:
    """Return the rows of unchanged folders, plus the current rows of withdrawn folders with ``kind`` set to withdrawn.

    Any other rows of a changed folder predate its last change and are dropped as superseded.
    """
    is_newly_withdrawn = (F.col("change") == WITHDRAWN) & (F.col("kind") == CURRENT)
    retained_df = lookup(stored_df, changed_folders, ARCHIVE_PARTITION_COLUMNS).filter(
        F.col("change").isNull() | is_newly_withdrawn
    )
    return retained_df.withColumn("kind", F.coalesce("change", "kind")).drop("change")


def _list_added_folders(
    archive: Archive, added_folders: DataFrame, year: int | None, months: list[Month]
) -> DataFrame:
    """Return a manifest of only the added folders, which must all fall within ``months``."""
    stations = added_folders.select(
        F.col("src_location_id").alias("location_id")
    ).distinct()
    manifest = archive.find(stations, year, get_other_months(months))
    return materialize(
        lookup(manifest, added_folders, ARCHIVE_PARTITION_COLUMNS, "left_semi")
    )


def _build_commit_metadata(
    snapshot: WarehouseSnapshot, month: Month, roster: str
) -> dict:
    return carry_over_commit_metadata(snapshot, month) | {"roster": roster}


def sync_monitors(
    warehouse: Warehouse,
    archive: Archive,
    year: int | None = None,
    rules: Rules = DEFAULT_RULES,
    months_per_pass: int = 12,
    skip_broken: bool = False,
) -> DataFrame:
    """Sync the finished months of one year or all years with the stored stations table.

    A station is ``added`` if any of its rows flags it as a monitor and the month was not loaded for it;
    only these folders are listed and read. It is ``withdrawn`` if it has rows but none flags it as a monitor,
    and its measurements move to the ``withdrawn`` table. Others are ``kept``, even if missing from the table,
    since a fetch can be incomplete. A month is rewritten, without a shuffle, only if its rows may change.

    Returns each folder that has measurements before or after the sync, with ``change, rows_before, rows_after``.
    """
    snapshot = warehouse.snapshot()
    change_type = F.col("change")
    finished_months = sorted(
        month for month in snapshot.finished_months(year) if month[1] in MONTHS
    )
    # Skip months that exist only in an imported log, as they have no data in this warehouse.
    months = [
        month
        for month in finished_months
        if "copy" in snapshot.parts[month_part(month)]
    ]
    with scratch(warehouse.spark) as persist:
        counts_before = _count_rows_per_folder(snapshot, months, "rows_before")
        folders = persist(
            _diff_monitor_folders(snapshot, months).join(
                counts_before, ARCHIVE_PARTITION_COLUMNS, "left"
            )
        )
        changed_folders = folders.filter(change_type != KEPT).select(
            *ARCHIVE_PARTITION_COLUMNS, "change"
        )
        if affected_months := collect_months(changed_folders):
            added_folders = changed_folders.filter(change_type == ADDED).drop("change")
            manifest = _list_added_folders(
                archive, added_folders, year, affected_months
            )
            withdrawn_folders = folders.filter(
                (change_type == WITHDRAWN) & (F.col("rows_before") > 0)
            )
            months_to_rewrite = collect_months(
                manifest.unionByName(withdrawn_folders, allowMissingColumns=True)
            )
            roster, committed = (
                warehouse.store_roster(folders.filter(change_type != WITHDRAWN)),
                {},
            )
            for batch in batched(months_to_rewrite, months_per_pass):
                added_rows = lookup(
                    archive.read_or_report(manifest, batch),
                    added_folders,
                    ARCHIVE_PARTITION_COLUMNS,
                    "left_semi",
                )
                rows = _select_retained_rows(
                    snapshot.month_rows(batch, KINDS), changed_folders
                ).unionByName(classify_rows(added_rows, rules))
                metadata_by_month = {
                    month: _build_commit_metadata(snapshot, month, roster)
                    for month in batch
                }
                committed |= write_months(
                    warehouse, snapshot, rows, metadata_by_month, skip_broken, KINDS
                )
            if roster_updates := {
                month_part(month): _build_commit_metadata(snapshot, month, roster)
                for month in affected_months
                if month not in months_to_rewrite
            }:
                with snapshot.replacing(roster_updates) as transaction:
                    transaction.commit(roster_updates)
            require_committed(warehouse, months_to_rewrite, committed)
    report = folders.join(
        _count_rows_per_folder(warehouse.snapshot(), months, "rows_after"),
        ARCHIVE_PARTITION_COLUMNS,
        "left",
    )
    count_columns = ["rows_before", "rows_after"]
    return report.dropna("all", subset=count_columns).fillna(0, count_columns)
