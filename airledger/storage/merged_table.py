"""Restartable upserts into a Parquet table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.functions.clock import utc_period
from airledger.operators.joins import split_by_keys
from airledger.schemas import STRING, build_schema
from airledger.storage.files import exists, write_text
from airledger.storage.parquet import rebalance_by_partition
from airledger.storage.twins import (
    ActiveCopies,
    load_latest_manifest,
    publish,
    read_parts,
    write_parts,
)

CURRENT = "current"
PART = "part"

# Called with (existing_df, changes_df).
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class MergedTable:
    """A table at ``path/current`` into which batches of changes are merged exactly once.

    A change affects only existing rows with the same ``key``, which is never null. The table is partitioned
    by ``time_column`` at the given ``grain``, or hash-partitioned by key into ``buckets`` partitions if there
    is no time column. A merge reads only the affected partitions and writes each of them once. ``extracts``
    maps names to filter conditions whose matching rows are materialized as separate tables at ``path/<name>``.

    The table and its extracts are updated atomically when a merge publishes its manifest (see ``twins``).
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    time_column: str | None = None
    grain: str = "month"
    extracts: Mapping[str, Column] = field(default_factory=dict)
    buckets: int = 8

    def read(self, name: str = CURRENT) -> DataFrame:
        """Read the table or one of its extracts."""
        return self._stored(
            name,
            load_latest_manifest(self.spark, self.path).get("tables", {}).get(name, {}),
        ).drop(PART)

    def read_parts_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` belong to."""
        active_copies = (
            load_latest_manifest(self.spark, self.path)
            .get("tables", {})
            .get(CURRENT, {})
        )
        partitions = {
            partition for (partition,) in df.select(self._part()).distinct().collect()
        }
        return self._stored(
            CURRENT,
            {
                partition: copy
                for partition, copy in active_copies.items()
                if partition in partitions
            },
        ).drop(PART)

    def merge(
        self,
        merge_id: str,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        affected_rows_fn: MergeFunction | None = None,
    ) -> None:
        """Merge ``changes_df`` into the existing rows using ``merge_fn``, unless ``merge_id`` was already applied.

        If a change can affect existing rows outside its own partition, ``affected_rows_fn`` selects those rows.
        """
        manifest = load_latest_manifest(self.spark, self.path)
        if manifest.get("merge") == merge_id or exists(
            self.spark, self._marker(merge_id)
        ):
            return
        tables = {
            name: manifest.get("tables", {}).get(name, {})
            for name in (CURRENT, *self.extracts)
        }
        affected_partitions, written_copies = self._write_current(
            tables[CURRENT], changes_df, merge_fn, affected_rows_fn
        )
        for name, active_copies in tables.items():
            new_copies = written_copies
            if name != CURRENT:
                extract_df = rebalance_by_partition(
                    self._stored(CURRENT, written_copies).filter(self.extracts[name]),
                    [PART],
                )
                new_copies = write_parts(
                    extract_df, f"{self.path}/{name}", PART, active_copies
                )
            tables[name] = {
                partition: copy
                for partition, copy in active_copies.items()
                if partition not in affected_partitions
            } | new_copies
        # The manifest records only the latest merge ID, so write a marker file for the previous one before replacing it.
        if "merge" in manifest:
            write_text(self.spark, self._marker(manifest["merge"]))
        publish(self.spark, self.path, manifest | {"merge": merge_id, "tables": tables})

    def _write_current(
        self,
        active_copies: ActiveCopies,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        affected_rows_fn: MergeFunction | None,
    ) -> tuple[set[str], ActiveCopies]:
        """Write the merged rows, and return the affected partitions and the new copies of the non-empty ones."""
        table_path = f"{self.path}/{CURRENT}"
        if not active_copies:
            return set(), write_parts(
                self._combined(self._stored(CURRENT, {}), changes_df, merge_fn),
                table_path,
                PART,
                active_copies,
            )
        should_unpersist = not changes_df.is_cached
        changes_df.persist()
        try:
            partitions_df = changes_df.select(self._part())
            if affected_rows_fn is not None:
                partitions_df = partitions_df.union(
                    affected_rows_fn(
                        self._stored(CURRENT, active_copies).drop(PART), changes_df
                    ).select(self._part())
                )
            # Safe to collect: the result is bounded by the number of calendar periods or hash buckets.
            affected_partitions = {
                partition for (partition,) in partitions_df.distinct().collect()
            }
            existing_df = self._stored(
                CURRENT,
                {
                    partition: copy
                    for partition, copy in active_copies.items()
                    if partition in affected_partitions
                },
            )
            return affected_partitions, write_parts(
                self._merged(existing_df, changes_df, merge_fn),
                table_path,
                PART,
                active_copies,
            )
        finally:
            if should_unpersist:
                changes_df.unpersist()

    def _merged(
        self, existing_df: DataFrame, changes_df: DataFrame, merge_fn: MergeFunction
    ) -> DataFrame:
        """Return the merged rows of the affected partitions, shuffling only existing rows that may match a changed key."""
        if (
            split := split_by_keys(existing_df, changes_df.select(*self.key).distinct())
        ) is None:
            return self._combined(existing_df, changes_df, merge_fn)
        matched_df, unmatched_df = split
        return unmatched_df.unionByName(
            self._combined(matched_df, changes_df, merge_fn)
        )

    def _combined(
        self, existing_df: DataFrame, changes_df: DataFrame, merge_fn: MergeFunction
    ) -> DataFrame:
        merged_df = merge_fn(existing_df.drop(PART), changes_df).select(
            *self.schema.names
        )
        return rebalance_by_partition(merged_df.withColumn(PART, self._part()), [PART])

    def _stored(self, name: str, copies: ActiveCopies) -> DataFrame:
        return read_parts(
            self.spark,
            f"{self.path}/{name}",
            build_schema(self.schema, part=STRING),
            PART,
            copies,
        )

    def _part(self) -> Column:
        if self.time_column is None:
            return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("string")
        return utc_period(self.time_column, self.grain)

    def _marker(self, merge_id: str) -> str:
        return f"{self.path}/applied/merge-{merge_id}"
