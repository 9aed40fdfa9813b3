"""Keep the enriched table's monthly partitions in sync with the measurements and dimensions.

Each enriched month records its lineage: the write that produced its measurements partition, and a stored
table of station attributes (``owners``), which is all that enrichment uses from the dimensions. Later runs
use this to detect outdated months and skip the rest.
"""

import logging
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame

from airledger.jobs.measurements import collect_months
from airledger.operators.enrichment import (
    add_station_attributes,
    find_changed_stations,
    build_station_attributes,
)
from airledger.runtime import materialize, scratch
from airledger.schemas import MEASUREMENT_SCHEMA, MONTH_COLUMNS
from airledger.sources.archive import Month
from airledger.storage.warehouse import (
    WarehouseSnapshot,
    Warehouse,
    enriched_part,
    month_part,
)

logger = logging.getLogger(__name__)

NOT_ENRICHED = "not_enriched"
MEASUREMENTS_CHANGED = "measurements_changed"
STATIONS_CHANGED = "stations_changed"


class YearNotLoaded(LookupError):
    """Raised when the warehouse has no committed month for the requested year."""


@dataclass(frozen=True)
class OutdatedMonths:
    """The reason each month needs enriching, and the name of an up-to-date station attributes table, if any."""

    reasons: dict[Month, str]
    owners: str | None = None


def _get_candidate_months(snapshot: WarehouseSnapshot, year: int) -> set[Month]:
    if not (committed_months := snapshot.finished_months(year)):
        raise YearNotLoaded(f"{snapshot.root} has no finished month of {year}")
    return committed_months | snapshot.enriched_months(year)


def _get_current_owners(snapshot: WarehouseSnapshot) -> DataFrame:
    return build_station_attributes(
        snapshot.read("stations"), snapshot.read("countries")
    )


def find_outdated(snapshot: WarehouseSnapshot, year: int) -> OutdatedMonths:
    """Find the months of a year whose enriched rows may be out of date with the source tables.

    A dimension refresh invalidates only the months with readings from a station whose attributes changed.
    Measurements are not scanned if no station changed; otherwise only their station ids are read.
    """
    reasons = {}
    months_by_owners = defaultdict(list)
    reusable_owners = None
    for month in _get_candidate_months(snapshot, year):
        lineage = snapshot.parts.get(enriched_part(month), {})
        if "owners" not in lineage:
            reasons[month] = NOT_ENRICHED
        elif lineage["source"] != snapshot.writer(month_part(month)):
            reasons[month] = MEASUREMENTS_CHANGED
        else:
            months_by_owners[lineage["owners"]].append(month)
    with scratch(snapshot.spark):
        for owners_name, months in months_by_owners.items():
            changed_stations = materialize(
                find_changed_stations(
                    snapshot.owners(owners_name), _get_current_owners(snapshot)
                )
            )
            if changed_stations.isEmpty():
                reusable_owners = owners_name
                continue
            # Deduplicate map-side first, so a high-volume station does not skew the join.
            station_months = (
                snapshot.month_rows(months)
                .select("location_id", *MONTH_COLUMNS)
                .distinct()
            )
            reasons |= dict.fromkeys(
                collect_months(
                    station_months.join(changed_stations, "location_id", "left_semi")
                ),
                STATIONS_CHANGED,
            )
    return OutdatedMonths(reasons, reusable_owners)


def _rewrite(
    warehouse: Warehouse,
    snapshot: WarehouseSnapshot,
    year: int,
    months: list[Month],
    owners_name: str | None = None,
) -> int:
    """Enrich ``months`` and mark the whole year as up to date. Returns the number of rows written."""
    owners_name = owners_name or warehouse.store_owners(_get_current_owners(snapshot))
    lineage = {
        month: {"source": snapshot.writer(month_part(month)), "owners": owners_name}
        for month in _get_candidate_months(snapshot, year)
    }
    enriched = add_station_attributes(
        snapshot.month_rows(months).select(*MEASUREMENT_SCHEMA.names),
        snapshot.owners(owners_name),
    )
    n_rows = warehouse.commit_enriched(snapshot, enriched, months, lineage)
    logger.info(
        "enriched %d rows in %d of %d months of %d",
        n_rows,
        len(months),
        len(lineage),
        year,
    )
    return n_rows


def enrich_year(warehouse: Warehouse, year: int) -> int:
    """Fully rebuild the year's enriched table from the stored measurements and dimensions. Returns its row count.

    If the year has no committed month, raises ``YearNotLoaded`` and leaves the enriched table unchanged.
    """
    snapshot = warehouse.snapshot()
    return _rewrite(
        warehouse, snapshot, year, list(_get_candidate_months(snapshot, year))
    )


def enrich_outdated(warehouse: Warehouse, year: int) -> dict[Month, str]:
    """Rewrite only the outdated months, producing the same table as ``enrich_year``. Returns the reason per month.

    The months are committed atomically, so readers never see a year that mixes two versions of the dimensions.
    """
    snapshot = warehouse.snapshot()
    outdated = find_outdated(snapshot, year)
    _rewrite(warehouse, snapshot, year, list(outdated.reasons), outdated.owners)
    return outdated.reasons
