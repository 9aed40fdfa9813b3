"""Diff the warehouse against an earlier version, and roll back to it.

A rollback only points the manifest at that version's data, so its cost does not depend on table size.
It is an ordinary commit: it is atomic and can itself be rolled back.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from airledger.jobs.enriched_months import enrich_outdated
from airledger.operators.changes import row_changes_by_block
from airledger.schemas import MONTH_COLUMNS
from airledger.sources.archive import Month
from airledger.storage.twins import VersionUnavailableError
from airledger.storage.warehouse import (
    DIMENSION_SCHEMAS,
    KINDS,
    WarehouseSnapshot,
    Warehouse,
    month_part,
)

logger = logging.getLogger(__name__)


def count_changed_rows(
    before: WarehouseSnapshot,
    after: WarehouseSnapshot,
    table: str,
    group_by: Collection[str] = (),
) -> DataFrame:
    """Count a monthly table's row changes per archive month and ``group_by``, reading only the rewritten months."""
    parts = {*before.monthly_parts(table), *after.monthly_parts(table)}
    rewritten_parts = sorted(
        part for part in parts if before.writer(part) != after.writer(part)
    )
    before_df = before.read(table, rewritten_parts)
    after_df = after.read(table, rewritten_parts)
    station_column = (
        "location_id" if "location_id" in before_df.columns else "src_location_id"
    )
    return row_changes_by_block(
        before_df, after_df, [*MONTH_COLUMNS, *group_by], station_column
    )


def restore_all(warehouse: Warehouse, version: int) -> None:
    """Restore every table to ``version``. Months finished since then become pending again."""
    current = warehouse.snapshot()
    target = warehouse.snapshot(version)
    current.restore(target, {*current.parts, *target.parts})
    logger.info("restored version %d of %s", version, warehouse.root)


def restore_dimensions(warehouse: Warehouse, version: int) -> dict[Month, str]:
    """Atomically restore the three dimension tables to ``version``, keeping the measurements loaded since.

    Returns the months that were re-enriched as a result. If interrupted, repeat the call to resume.
    """
    current = warehouse.snapshot()
    target = warehouse.snapshot(version)
    if not DIMENSION_SCHEMAS.keys() & target.parts.keys():
        raise VersionUnavailableError(
            f"version {version} of {warehouse.root} has no dimensions"
        )
    current.restore(target, DIMENSION_SCHEMAS)
    return _refresh_enriched_months(warehouse)


def restore_months(
    warehouse: Warehouse, version: int, months: Collection[Month]
) -> dict[Month, str]:
    """Restore the measurements, withdrawn rows and failed files of ``months`` to ``version``.

    Their ``listed_at`` watermarks are restored too, so ``reload_stale`` picks up newer files again.
    Returns the months that were re-enriched as a result.
    """
    current = warehouse.snapshot()
    target = warehouse.snapshot(version)
    if unfinished := set(months) - target.finished_months():
        raise VersionUnavailableError(
            f"version {version} of {warehouse.root} has not finished {sorted(unfinished)}"
        )
    current.restore(
        target, [month_part(month, kind) for month in months for kind in KINDS]
    )
    return _refresh_enriched_months(warehouse)


def _refresh_enriched_months(warehouse: Warehouse) -> dict[Month, str]:
    snapshot = warehouse.snapshot()
    years = snapshot.enriched_years() & {year for year, _ in snapshot.finished_months()}
    return {
        month: reason
        for year in sorted(years)
        for month, reason in enrich_outdated(warehouse, year).items()
    }
