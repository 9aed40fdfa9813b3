"""Tiered storage that limits growth by downsampling older readings into hourly and then daily summaries.

Each summary stores the count, sum, min and max of its readings, so counts, means and extremes remain
exact at any coarser grain. Each tier is partitioned by month (see ``snapshots``), and a run commits all
rewritten partitions atomically, so readers count each reading exactly once even if a run is interrupted.
"""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import (
    epoch_hour,
    hour_start,
    start_of_day,
    utc_date,
    utc_period,
)
from airledger.schemas import (
    CLEAN_READING_SCHEMA,
    DOUBLE,
    LONG,
    STRING,
    select_fields,
    build_schema,
)
from airledger.storage.files import remove_folder
from airledger.storage.snapshots import Snapshot, part_name, part_values

logger = logging.getLogger(__name__)

RAW, HOURLY, DAILY = "raw", "hourly", "daily"
SERIES_KEY = ["sensors_id", "parameter", "units"]

_READING_SCHEMA = build_schema(
    select_fields(
        CLEAN_READING_SCHEMA, "location_id", *SERIES_KEY, "datetime", "value"
    ),
    month=STRING,
)
_AGGREGATES_SCHEMA = build_schema(
    n_readings=LONG, total=DOUBLE, min_value=DOUBLE, max_value=DOUBLE
)
_SUMMARY_SCHEMA = build_schema(
    select_fields(_READING_SCHEMA, *SERIES_KEY, "datetime", "month"),
    build_schema(tier=STRING),
    _AGGREGATES_SCHEMA,
)


def _part(tier: str, month: str) -> str:
    return (
        part_name("readings", month=month)
        if tier == RAW
        else part_name("summaries", tier=tier, month=month)
    )


def _to_summary_rows(readings_df: DataFrame) -> DataFrame:
    aggregate_cols = dict.fromkeys(_AGGREGATES_SCHEMA.names, F.col("value")) | {
        "n_readings": F.lit(1).cast("long")
    }
    return readings_df.withColumns(aggregate_cols | {"tier": F.lit(RAW)}).select(
        *_SUMMARY_SCHEMA.names
    )


class TieredReadingStore:
    """A tiered store of readings at ``path``.

    Each partition records a lower bound on its dates as ``since``, so a run reads only the months due for a rollup.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._own_jobs: set[str] = set()

    def read(self) -> DataFrame:
        """Read all tiers as summary rows with a ``tier`` and a start ``datetime``. Each raw row covers one reading."""
        snapshot = Snapshot.take(self.spark, self.path)
        readings_df = snapshot.read_parts(
            snapshot.parts_of("readings"), _READING_SCHEMA
        )
        return _to_summary_rows(readings_df).unionByName(
            snapshot.read_parts(snapshot.parts_of("summaries"), _SUMMARY_SCHEMA)
        )

    def append(self, readings_df: DataFrame) -> None:
        """Append timestamped readings to the raw tier regardless of age. The next ``age`` run rolls up the old ones."""
        snapshot = Snapshot.take(self.spark, self.path)
        new_df = readings_df.withColumn(
            "month", utc_period("datetime", "month")
        ).select(*_READING_SCHEMA.names)
        if partition_metadata := {
            _part(RAW, month): {"since": month}
            for (month,) in new_df.select("month").distinct().collect()
        }:
            with snapshot.replacing(partition_metadata) as transaction:
                transaction.write_partitions(
                    "readings",
                    snapshot.read_parts(
                        partition_metadata, _READING_SCHEMA
                    ).unionByName(new_df),
                )
                transaction.commit(partition_metadata)
            self._clear_up(snapshot, partition_metadata, transaction.job)

    def age(self, daily_before: date, hourly_before: date) -> list[str]:
        """Roll up rows before ``daily_before`` by day, and remaining rows before ``hourly_before`` by hour.

        Both cutoffs are UTC dates. Superseded directories are deleted if this instance wrote them.
        Those from earlier runs are left in place and their paths are returned.
        """
        snapshot = Snapshot.take(self.spark, self.path)
        cutoffs = {
            RAW: str(max(daily_before, hourly_before)),
            HOURLY: str(daily_before),
            DAILY: "",
        }
        partition_bounds = [
            (part_values(partition), entry["since"])
            for partition, entry in snapshot.parts.items()
            if entry["n_rows"]
        ]
        if not (
            months := {
                spec["month"]
                for spec, lower_bound in partition_bounds
                if lower_bound < cutoffs[spec.get("tier", RAW)]
            }
        ):
            return []
        partition_metadata = {
            _part(tier, month): {"since": max(month, cutoffs[tier])}
            for tier in cutoffs
            for month in sorted(months)
        }
        readings_df = snapshot.read_parts(
            [_part(RAW, month) for month in months], _READING_SCHEMA
        )
        summaries_df = snapshot.read_parts(
            [_part(tier, month) for tier in (HOURLY, DAILY) for month in months],
            _SUMMARY_SCHEMA,
        )

        day = utc_date("datetime")
        # The month predicate lets the second scan prune partitions that are rolled up entirely.
        is_retained = (F.col("month") >= f"{cutoffs[RAW][:7]}-01") & (
            day >= max(daily_before, hourly_before)
        )
        is_daily = (day < daily_before) | (F.col("tier") == DAILY)
        period_cols = {
            "datetime": F.when(is_daily, start_of_day(day)).otherwise(
                hour_start(epoch_hour("datetime"))
            ),
            "tier": F.when(is_daily, DAILY).otherwise(HOURLY),
        }
        rollup_input_df = (
            _to_summary_rows(readings_df.filter(~is_retained))
            .unionByName(summaries_df)
            .withColumns(period_cols)
        )
        agg_exprs = (
            F.sum("n_readings"),
            F.sum("total"),
            F.min("min_value"),
            F.max("max_value"),
        )
        rollup_df = (
            rollup_input_df.groupBy(*SERIES_KEY, "datetime", "month", "tier")
            .agg(*agg_exprs)
            .toDF(*_SUMMARY_SCHEMA.names)
        )
        with snapshot.replacing(partition_metadata) as transaction:
            transaction.write_partitions("summaries", rollup_df)
            transaction.write_partitions("readings", readings_df.filter(is_retained))
            transaction.commit(partition_metadata)
        return self._clear_up(snapshot, partition_metadata, transaction.job)

    def _clear_up(
        self, previous_snapshot: Snapshot, partitions: Collection[str], job_id: str
    ) -> list[str]:
        self._own_jobs.add(job_id)
        stale_paths = {
            partition: previous_snapshot.folder(partition)
            for partition in partitions
            if previous_snapshot.n_rows(partition)
        }
        if owned_partitions := [
            partition
            for partition in stale_paths
            if previous_snapshot.parts[partition]["job"] in self._own_jobs
        ]:
            # Reserve the partitions so that no other job writes to a copy while it is being deleted.
            with Snapshot.take(self.spark, self.path).replacing(
                owned_partitions
            ) as reservation:
                for partition in owned_partitions:
                    if reservation.folder(partition) == stale_paths[partition]:
                        remove_folder(self.spark, stale_paths.pop(partition))
        for stale_path in stale_paths.values():
            logger.warning(
                "%s is from an earlier run; it is no longer read and may be deleted",
                stale_path,
            )
        return list(stale_paths.values())
