"""The warehouse: five Parquet tables and their auxiliary tables, sharing one root and manifest (see ``snapshots``).

::

    countries/  stations/  sensors/                        fully overwritten in a single commit
    fetch_audit/  station_changes/                         results of the last refresh, even if it was rejected
    measurements/kind=K/src_year=Y/src_month=M/            one dataset per archive month and kind
    enriched/src_year=Y/src_month=M/                       a year's months are committed atomically
    owners/                                                the station attributes used to enrich each month
    rosters/                                               the stations that each month was loaded for
    commits/                                               manifest versions, which also serve as the commit log

``kind`` is ``current`` for active measurements, ``withdrawn`` for removed ones, or ``unreadable`` for failed files.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger import schemas
from airledger.rules import MONTHS
from airledger.runtime import create_small_df
from airledger.schemas import (
    ARCHIVE_PARTITION_SCHEMA,
    ARCHIVE_PARTITION_COLUMNS,
    LOAD_LOG_ENTRY_SCHEMA,
    LONG,
    MONTH_COLUMNS,
    STRING,
    build_schema,
)
from airledger.sources.archive import Month, in_months
from airledger.storage.snapshots import (
    COMMITTED,
    RESTORED,
    Replacement,
    Snapshot,
    history,
    part_name,
    part_values,
)

CURRENT, WITHDRAWN, UNREADABLE = KINDS = ("current", "withdrawn", "unreadable")
DEFAULT_RETENTION = timedelta(days=3)
MONTH_ROW_SCHEMA = build_schema(
    schemas.PARTITIONED_MEASUREMENT_SCHEMA, schemas.READ_FAILURE_SCHEMA, kind=STRING
)

DIMENSION_SCHEMAS = {
    "countries": schemas.COUNTRY_SCHEMA,
    "stations": schemas.STATION_SCHEMA,
    "sensors": schemas.SENSOR_SCHEMA,
}
_UNPARTITIONED_TABLE_SCHEMAS = DIMENSION_SCHEMAS | {
    "fetch_audit": schemas.FETCH_AUDIT_SCHEMA,
    "station_changes": schemas.STATION_CHANGES_SCHEMA,
}
_ENRICHED_SCHEMA = build_schema(
    schemas.ENRICHED_READING_SCHEMA, schemas.ARCHIVE_MONTH_SCHEMA
)
MONTHLY_TABLES = {
    "measurements": (
        part_name("measurements", kind=CURRENT),
        schemas.MEASUREMENT_SCHEMA,
    ),
    "withdrawn": (
        part_name("measurements", kind=WITHDRAWN),
        schemas.PARTITIONED_MEASUREMENT_SCHEMA,
    ),
    "failed_files": (
        part_name("measurements", kind=UNREADABLE),
        schemas.FAILED_FILE_SCHEMA,
    ),
    "enriched": ("enriched", _ENRICHED_SCHEMA),
}
_LOG_TIMESTAMP_COLUMNS = ["logged_at", "listed_at"]


def month_part(month: Month, kind: str = CURRENT) -> str:
    """Return the name of the measurements partition for a month and kind."""
    return part_name("measurements", kind=kind, src_year=month[0], src_month=month[1])


def enriched_part(month: Month) -> str:
    """Return the name of the enriched partition for a month."""
    return part_name("enriched", src_year=month[0], src_month=month[1])


def get_latest_commits(log_df: DataFrame) -> DataFrame:
    """Return the latest commit time and archive listing time for each committed month."""
    return (
        log_df.to(LOAD_LOG_ENTRY_SCHEMA)
        .filter(F.col("state") == COMMITTED)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.max("logged_at").alias("committed_at"),
            F.max(F.coalesce("listed_at", "logged_at")).alias("listed_at"),
        )
    )


def _to_load_log(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumns(
        {name: F.timestamp_micros(name) for name in _LOG_TIMESTAMP_COLUMNS}
    ).select(*LOAD_LOG_ENTRY_SCHEMA.names)


class WarehouseSnapshot(Snapshot):
    """A point-in-time view of the warehouse. Tables read from the same snapshot are mutually consistent."""

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or selected ``partitions`` of a monthly table. Unpartitioned tables must already exist."""
        if table in MONTHLY_TABLES:
            return self.read_parts(
                self.monthly_parts(table) if partitions is None else partitions,
                MONTHLY_TABLES[table][1],
            )
        return self.spark.read.schema(_UNPARTITIONED_TABLE_SCHEMAS[table]).parquet(
            self.folder(table)
        )

    def monthly_parts(self, table: str) -> list[str]:
        """List the committed partitions of a monthly table."""
        return sorted(self.parts_of(MONTHLY_TABLES[table][0]))

    def finished_months(self, year: int | None = None) -> set[Month]:
        """Return the committed months, optionally for one year. A directory alone may be left over from a failed write."""
        return self._months_under(part_name("measurements", kind=CURRENT), year)

    def is_held_back(self, month: Month) -> bool:
        """Return whether a month's failed files come from a run that did not commit its rows."""
        return self.parts.get(month_part(month, UNREADABLE), {}).get("held_back", False)

    def _months_under(self, table: str, year: int | None) -> set[Month]:
        partition_specs = map(part_values, self.parts_of(table))
        months = {
            tuple(spec[name] and int(spec[name]) for name in MONTH_COLUMNS)
            for spec in partition_specs
        }
        return {month for month in months if year in (None, month[0])}

    def commits(self) -> DataFrame:
        """Return the latest commit log entry for each committed month."""
        month_metadata = {
            month: self.parts[month_part(month)] for month in self.finished_months()
        }
        entries = [
            (*month, COMMITTED, *map(metadata.get, [*_LOG_TIMESTAMP_COLUMNS, "n_rows"]))
            for month, metadata in month_metadata.items()
        ]
        return _to_load_log(
            create_small_df(
                self.spark,
                entries,
                build_schema(LOAD_LOG_ENTRY_SCHEMA, logged_at=LONG, listed_at=LONG),
            )
        )

    def measurements(self, year: int | None = None) -> DataFrame:
        """Read the measurements of committed months, optionally for one year."""
        return self.read_parts(
            sorted(map(month_part, self.finished_months(year))),
            schemas.MEASUREMENT_SCHEMA,
        )

    def month_rows(
        self, months: Collection[Month], kinds: Collection[str] = (CURRENT,)
    ) -> DataFrame:
        """Read the given months with all stored columns, including the archive partition columns and ``kind``."""
        return self.read_parts(
            [month_part(month, kind) for month in months for kind in kinds],
            MONTH_ROW_SCHEMA,
        )

    def rosters(self, months: Collection[Month]) -> DataFrame:
        """Return the archive partitions that the given committed months were loaded for, including empty ones.

        For a month stored without a roster, the archive partitions are derived from its rows.
        """
        roster_paths = {
            month: self.parts[month_part(month)].get("roster") for month in months
        }
        roster_dfs = [
            self.month_rows([month for month in months if not roster_paths[month]])
            .select(*ARCHIVE_PARTITION_COLUMNS)
            .distinct()
        ]
        for relative_path in set(filter(None, roster_paths.values())):
            roster_df = self.spark.read.schema(ARCHIVE_PARTITION_SCHEMA).parquet(
                f"{self.root}/{relative_path}"
            )
            roster_dfs.append(
                roster_df.filter(
                    in_months(
                        [
                            month
                            for month in months
                            if roster_paths[month] == relative_path
                        ]
                    )
                )
            )
        return reduce(DataFrame.unionByName, roster_dfs)

    def enriched_years(self) -> set[int]:
        """Return the years covered by the enriched table, including empty ones."""
        return {year for year, _ in self.enriched_months()}

    def enriched_months(self, year: int | None = None) -> set[Month]:
        """Return the months covered by the enriched table, including empty ones, optionally for one year."""
        return self._months_under("enriched", year)

    def owners(self, relative_path: str) -> DataFrame:
        """Read the station attributes that ``store_owners`` wrote to ``relative_path``."""
        return self.spark.read.schema(schemas.STATION_ATTRIBUTES_SCHEMA).parquet(
            f"{self.root}/{relative_path}"
        )

    def enriched(self, year: int | None = None) -> DataFrame:
        """Read the enriched readings with their archive month, optionally for one year."""
        return self.read_parts(
            sorted(map(enriched_part, self.enriched_months(year))), _ENRICHED_SCHEMA
        )

    def row_counts(self, year: int) -> dict[str, int]:
        """Return the row counts of each dimension table and of the year's measurements and enriched readings."""
        return {table: self.n_rows(table) for table in DIMENSION_SCHEMAS} | {
            "measurements": sum(
                self.n_rows(month_part(month)) for month in self.finished_months(year)
            ),
            "enriched": sum(
                self.n_rows(enriched_part(month))
                for month in self.enriched_months(year)
            ),
        }


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``root``. Each read method takes its own ``snapshot``.

    Replaced rows are retained for at least the ``keep`` period, to support in-flight readers and rollbacks.
    """

    spark: SparkSession
    root: str
    keep: timedelta = DEFAULT_RETENTION

    def snapshot(self, version: int | None = None) -> WarehouseSnapshot:
        """Return a snapshot of all tables at the latest commit, or at one of the ``versions``."""
        return WarehouseSnapshot.take(self.spark, self.root, version, self.keep)

    def versions(self) -> DataFrame:
        """List each ``version`` that changed visible data, with its timestamp, state, ``tables`` and partition count."""
        commits_df = history(self.spark, self.root).filter(
            F.col("state").isin(COMMITTED, RESTORED)
        )
        return commits_df.groupBy("version", "state").agg(
            F.timestamp_micros(F.max("logged_at")).alias("logged_at"),
            F.array_sort(F.collect_set(F.substring_index("part", "/", 1))).alias(
                "tables"
            ),
            F.count("*").alias("n_parts"),
        )

    def path(self, table: str) -> str:
        """Return the current data directory of an unpartitioned table."""
        return self.snapshot().folder(table)

    def read(self, table: str) -> DataFrame:
        """Read one of the five main tables, or ``fetch_audit``, ``station_changes``, ``withdrawn`` or ``failed_files``."""
        return self.snapshot().read(table)

    def finished_months(self) -> set[Month]:
        """Return the committed months."""
        return self.snapshot().finished_months()

    def measurements(self, year: int | None = None) -> DataFrame:
        """Read the measurements of committed months, optionally for one year."""
        return self.snapshot().measurements(year)

    def enriched(self, year: int | None = None) -> DataFrame:
        """Read the enriched readings with their archive month, optionally for one year."""
        return self.snapshot().enriched(year)

    def load_log(self) -> DataFrame:
        """Return every ``started``, ``committed``, ``abandoned`` and ``restored`` event for each month."""
        events_df = history(self.spark, self.root).filter(
            F.col("part").startswith(part_name("measurements", kind=CURRENT))
        )
        month_cols = {
            name: F.regexp_extract("part", f"{name}=([^/]*)", 1).try_cast("int")
            for name in MONTH_COLUMNS
        }
        return _to_load_log(events_df.withColumns(month_cols))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table and read it back. Readers see the previous rows until the commit."""
        self.replace_together({table: df})
        return self.read(table)

    def replace_together(
        self,
        tables: Mapping[str, DataFrame],
        base_snapshot: WarehouseSnapshot | None = None,
        audit: Callable[[Mapping[str, DataFrame]], None] | None = None,
    ) -> None:
        """Write all the given unpartitioned tables, then commit them atomically against ``base_snapshot``.

        ``audit`` receives the staged tables before they are visible to readers. If it raises, they are never published.
        """
        with (base_snapshot or self.snapshot()).replacing(tables) as transaction:
            for table, df in tables.items():
                transaction.write(
                    table, df.select(*_UNPARTITIONED_TABLE_SCHEMAS[table].names)
                )
            if audit:
                readers = {
                    table: self.spark.read.schema(_UNPARTITIONED_TABLE_SCHEMAS[table])
                    for table in tables
                }
                audit(
                    {
                        table: reader.parquet(transaction.folder(table))
                        for table, reader in readers.items()
                    }
                )
            transaction.commit(dict.fromkeys(tables, {}))

    def replace_enriched(
        self,
        year: int,
        enriched_df: DataFrame,
        base_snapshot: WarehouseSnapshot | None = None,
    ) -> int:
        """Overwrite one year of the enriched table, committing against ``base_snapshot``, and return its row count."""
        base_snapshot = base_snapshot or self.snapshot()
        input_months = enriched_df.select("src_month").distinct().collect()
        months = base_snapshot.enriched_months(year) | {
            (year, month) for month in [*MONTHS, *[row[0] for row in input_months]]
        }
        output_df = enriched_df.withColumn("src_year", F.lit(year))
        return self.commit_enriched(
            base_snapshot, output_df, months, dict.fromkeys(months, {})
        )

    def commit_enriched(
        self,
        base_snapshot: WarehouseSnapshot,
        enriched_df: DataFrame,
        months: Collection[Month],
        month_metadata: Mapping[Month, Mapping],
    ) -> int:
        """Write ``months`` in one pass, commit every month in ``month_metadata``, and return the number of rows written."""
        partition_metadata = {
            enriched_part(month): metadata for month, metadata in month_metadata.items()
        }
        row_counts = {}
        with base_snapshot.replacing(partition_metadata) as transaction:
            if partitions := [enriched_part(month) for month in months]:
                row_counts = transaction.write_partitions(
                    "enriched", enriched_df.select(*_ENRICHED_SCHEMA.names), partitions
                )
            transaction.commit(partition_metadata)
        return sum(row_counts.values())

    def store_owners(self, station_attributes_df: DataFrame) -> str:
        """Write the station attributes used for enrichment, and return the relative path to record as ``owners`` metadata."""
        relative_path = f"owners/{uuid.uuid4().hex}"
        station_attributes_df.to(schemas.STATION_ATTRIBUTES_SCHEMA).write.parquet(
            f"{self.root}/{relative_path}"
        )
        return relative_path

    def commit_month(
        self,
        transaction: Replacement,
        month: Month,
        kinds: Collection[str],
        metadata: Mapping,
    ) -> None:
        """Atomically commit one month's partitions for the given kinds."""
        transaction.commit({month_part(month, kind): metadata for kind in kinds})

    def store_roster(self, archive_partitions_df: DataFrame) -> str:
        """Write the list of archive partitions being loaded, and return the relative path to record as ``roster`` metadata."""
        relative_path = f"rosters/{uuid.uuid4().hex}"
        archive_partitions_df.to(ARCHIVE_PARTITION_SCHEMA).write.parquet(
            f"{self.root}/{relative_path}"
        )
        return relative_path

    def import_log(self, log_df: DataFrame) -> None:
        """Register the committed months of an external load log in the manifest. Their data is not imported."""
        snapshot = self.snapshot()
        commits_df = get_latest_commits(log_df).select(
            *MONTH_COLUMNS, *map(F.unix_micros, ("committed_at", "listed_at"))
        )
        partition_metadata = {
            month_part(row[:2]): dict(zip(_LOG_TIMESTAMP_COLUMNS, row[2:], strict=True))
            for row in commits_df.collect()
        }
        if new_partitions := {
            partition: metadata
            for partition, metadata in partition_metadata.items()
            if partition not in snapshot.parts
        }:
            with snapshot.replacing(new_partitions) as transaction:
                transaction.commit(new_partitions)
