"""A measurement store with small daily appends and per-month compaction.

Every write goes to a new directory, and a manifest (see the ``twins`` module) lists each month's active
directories. Changes to a month are therefore atomic, and partial output from a failed job is never read.
"""

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import utc_date
from airledger.runtime import create_small_df
from airledger.schemas import (
    ARCHIVE_MONTH_SCHEMA,
    LONG,
    MEASUREMENT_SCHEMA,
    MONTH_COLUMNS,
    STRING,
    build_schema,
)
from airledger.storage.files import remove_folder
from airledger.storage.parquet import rebalance_by_partition
from airledger.storage.twins import load_latest_manifest, publish

logger = logging.getLogger(__name__)

_APPEND_PARTITION_SCHEMA = build_schema(month=STRING, delivered_on=STRING)
_SORT_COLUMNS = ["location_id", "datetime"]
_MAX_CONCURRENT_MONTHS = 6


class MonthlyAppendStore:
    """A month-partitioned measurement store at ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._made: set[str] = set()

    def append(self, measurements_df: DataFrame) -> None:
        """Append cleaned rows. Within a month, each UTC date of ``delivered_at`` is a separate append with its own files."""
        batch_dir = f"appends-{uuid.uuid4().hex}"
        month = F.format_string("%d-%02d", *MONTH_COLUMNS)
        df = measurements_df.withColumns(
            {"month": month, "delivered_on": utc_date("delivered_at").cast("string")}
        )
        df = rebalance_by_partition(
            df.select(*MEASUREMENT_SCHEMA.names, *_APPEND_PARTITION_SCHEMA.names),
            _APPEND_PARTITION_SCHEMA.names,
        )
        df.write.parquet(
            f"{self.path}/{batch_dir}", partitionBy=_APPEND_PARTITION_SCHEMA.names
        )
        written_df = self.spark.read.schema(df.schema).parquet(
            f"{self.path}/{batch_dir}"
        )
        appends_by_month = (
            written_df.groupBy(*MONTH_COLUMNS, *_APPEND_PARTITION_SCHEMA.names)
            .count()
            .groupBy(*MONTH_COLUMNS, "month")
        )
        manifest = load_latest_manifest(self.spark, self.path)
        months = manifest.setdefault("months", {})
        for *partition_key, month_label, n_appends, n_rows in appends_by_month.agg(
            F.count("*"), F.sum("count")
        ).collect():
            entry = months.setdefault(
                month_label,
                {"key": partition_key, "folders": [], "n_appends": 0, "n_rows": 0},
            )
            entry["folders"].append(folder := f"{batch_dir}/month={month_label}")
            entry["n_appends"] += n_appends
            entry["n_rows"] += n_rows
            self._made.add(folder)
        publish(self.spark, self.path, manifest)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        months = load_latest_manifest(self.spark, self.path).get("months", {})
        return self._read(
            [folder for entry in months.values() for folder in entry["folders"]]
        )

    def compact(self, file_rows: int = 1_000_000) -> DataFrame:
        """Compact each month that has appends and return its ``n_appends``.

        Output files hold at most ``file_rows`` rows and are range-partitioned by station and time, so a
        lookup opens few of them. The file count is at most twice the minimum. Replaced directories are
        deleted if this instance wrote them; otherwise they are retained and listed by ``retired``.
        """
        months = load_latest_manifest(self.spark, self.path).get("months", {})
        pending_months = {
            month_label: entry
            for month_label, entry in sorted(months.items())
            if entry["n_appends"]
        }
        pool = ThreadPoolExecutor(_MAX_CONCURRENT_MONTHS)
        try:
            rewrite = inheritable_thread_target(self.spark)(self._rewrite)
            futures = {
                month_label: pool.submit(rewrite, entry, file_rows)
                for month_label, entry in pending_months.items()
            }
            for month_label, future in futures.items():
                self._switch(month_label, future.result())
        finally:
            pool.shutdown(cancel_futures=True)
        report_rows = [
            (*entry["key"], entry["n_appends"]) for entry in pending_months.values()
        ]
        return create_small_df(
            self.spark, report_rows, build_schema(ARCHIVE_MONTH_SCHEMA, n_appends=LONG)
        )

    def retired(self) -> list[str]:
        """List directories from earlier runs replaced by compaction. New readers ignore them, so they may be deleted."""
        return [
            f"{self.path}/{folder}"
            for folder in load_latest_manifest(self.spark, self.path).get("retired", [])
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_small_df(self.spark, [], MEASUREMENT_SCHEMA)
        reader = self.spark.read.schema(MEASUREMENT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _rewrite(self, entry: dict, file_rows: int) -> str:
        folder = f"compacted-{uuid.uuid4().hex}"
        num_partitions = ceil(entry["n_rows"] / file_rows)
        # Salt with a row hash so the many rows with a null station and time can span range partitions.
        repartitioned_df = self._read(entry["folders"]).repartitionByRange(
            num_partitions, *_SORT_COLUMNS, F.xxhash64(*MEASUREMENT_SCHEMA.names)
        )
        repartitioned_df.sortWithinPartitions(*_SORT_COLUMNS).write.option(
            "maxRecordsPerFile", file_rows
        ).parquet(f"{self.path}/{folder}")
        self._made.add(folder)
        return folder

    def _switch(self, month_label: str, compacted_folder: str) -> None:
        manifest = load_latest_manifest(self.spark, self.path)
        replaced_folders = set(manifest["months"][month_label]["folders"])
        manifest["months"][month_label] |= {
            "folders": [compacted_folder],
            "n_appends": 0,
        }
        manifest["retired"] = manifest.get("retired", []) + sorted(
            replaced_folders - self._made
        )
        publish(self.spark, self.path, manifest)
        for owned_folder in self._made & replaced_folders:
            remove_folder(self.spark, f"{self.path}/{owned_folder}")
        for retired_folder in sorted(replaced_folders - self._made):
            logger.warning(
                "%s/%s is from an earlier run; it is no longer read and may be deleted",
                self.path,
                retired_folder,
            )
