"""Retry the files that were skipped when their month was committed.

A reload would list and decompress the whole month again, and only if a file is newer than the month's load.
A retry reads only the files in the ``failed_files`` table, so it also picks up a file that was restored with
its original modification time.
"""

import logging
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.jobs.measurements import (
    carry_over_commit_metadata,
    collect_months,
    get_other_months,
    classify_rows,
    write_months,
)
from airledger.rules import DEFAULT_RULES, MONTHS, Rules
from airledger.runtime import materialize, scratch, create_small_df
from airledger.schemas import INT, LONG, build_schema
from airledger.sources.archive import CsvArchive, Month, in_months
from airledger.storage.warehouse import (
    UNREADABLE,
    WarehouseSnapshot,
    Warehouse,
    month_part,
)

logger = logging.getLogger(__name__)

RETRY_REPORT_SCHEMA = build_schema(
    src_month=INT, files_mended=LONG, files_left=LONG, rows_added=LONG
)


def _find_months_with_skipped_files(
    snapshot: WarehouseSnapshot, year: int
) -> list[Month]:
    """Return the months that were committed without their failed files.

    Held-back months are excluded: they may still contain rows from earlier versions of those files,
    which a retry would duplicate.
    """
    failed_months = [
        (year, month)
        for month in MONTHS
        if snapshot.n_rows(month_part((year, month), UNREADABLE))
    ]
    for month in filter(snapshot.is_held_back, failed_months):
        logger.warning(
            "%d-%02d was held back by its broken files, so it needs a load or reload",
            *month,
        )
    return [month for month in failed_months if not snapshot.is_held_back(month)]


def _relist_failed_files(
    snapshot: WarehouseSnapshot, archive: CsvArchive, year: int, months: list[Month]
) -> DataFrame:
    """Return a manifest of the failed files that currently exist, listing only their stations and months."""
    failed_files = snapshot.month_rows(months, [UNREADABLE])
    stations = failed_files.select(
        F.col("src_location_id").alias("location_id")
    ).distinct()
    return materialize(
        archive.find(stations, year, get_other_months(months)).join(
            failed_files, "object_key", "left_semi"
        )
    )


def _build_retry_report(
    before: WarehouseSnapshot, after: WarehouseSnapshot, months: list[Month]
) -> DataFrame:
    def build_row(month: Month) -> tuple:
        failed_part = month_part(month, UNREADABLE)
        data_part = month_part(month)
        n_remaining = after.n_rows(failed_part)
        return (
            month[1],
            before.n_rows(failed_part) - n_remaining,
            n_remaining,
            after.n_rows(data_part) - before.n_rows(data_part),
        )

    return create_small_df(before.spark, map(build_row, months), RETRY_REPORT_SCHEMA)


def retry_failed_files(
    warehouse: Warehouse,
    archive: CsvArchive,
    year: int,
    rules: Rules = DEFAULT_RULES,
    months_per_pass: int = 12,
) -> DataFrame:
    """Load valid rows from a year's skipped files that are now readable, and report on each month with skipped files.

    A file's rows are added in the same commit that removes it from ``failed_files``, so the retry is
    idempotent, even after an interruption. Files that are still corrupt or are missing stay in that table.
    A month is rewritten only if one of its files is recovered, and its readings are not shuffled.
    """
    snapshot = warehouse.snapshot()
    if months := _find_months_with_skipped_files(snapshot, year):
        with scratch(warehouse.spark):
            manifest = _relist_failed_files(snapshot, archive, year, months)
            retried_rows = materialize(
                classify_rows(archive.read_or_report(manifest, months), rules)
            )
            recovered_files = manifest.join(
                retried_rows.filter(F.col("kind") == UNREADABLE),
                "object_key",
                "left_anti",
            )
            for batch in batched(collect_months(recovered_files), months_per_pass):
                missing_files = snapshot.month_rows(batch, [UNREADABLE]).join(
                    manifest, "object_key", "left_anti"
                )
                rows = (
                    snapshot.month_rows(batch)
                    .unionByName(missing_files)
                    .unionByName(retried_rows.filter(in_months(batch)))
                )
                metadata_by_month = {
                    month: carry_over_commit_metadata(snapshot, month)
                    for month in batch
                }
                write_months(
                    warehouse, snapshot, rows, metadata_by_month, skip_broken=True
                )
    return _build_retry_report(snapshot, warehouse.snapshot(), months)
