"""Incremental daily summary per station and pollutant, with support for late-arriving and corrected readings.

A correction can lower a maximum, so a day cannot be updated from its previous aggregates. The valid,
deduplicated readings are stored alongside the summary and used to recompute the days affected by each batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.clock import start_of_day, utc_date
from airledger.operators.cleaning import concentration_readings
from airledger.operators.joins import lookup, split_by_keys
from airledger.operators.versions import SENSOR_SERIES_KEYS, latest_per_timestamp
from airledger.runtime import materialize, scratch
from airledger.schemas import (
    DOUBLE,
    LONG,
    RAW_READING_SCHEMA,
    STRING,
    TIMESTAMP,
    select_fields,
    build_schema,
)
from airledger.storage.merged_table import MergedTable

_DAY_KEY = ["location_id", "parameter", "datetime"]
_READING_SCHEMA = build_schema(
    select_fields(
        RAW_READING_SCHEMA, *SENSOR_SERIES_KEYS, "datetime", "delivered_at", "value"
    ),
    datetime=TIMESTAMP,
)
_STATS_SCHEMA = build_schema(n_readings=LONG, mean_value=DOUBLE, max_value=DOUBLE)
_SUMMARY_SCHEMA = build_schema(
    select_fields(_READING_SCHEMA, *_DAY_KEY),
    _STATS_SCHEMA,
    previous_mean=DOUBLE,
    n_late_rows=LONG,
    merge_id=STRING,
)
_INITIAL_MERGE_ID = "first-load"


def _select_valid_readings(raw: DataFrame) -> DataFrame:
    return concentration_readings(raw.filter(F.col("sensors_id").isNotNull())).select(
        *_READING_SCHEMA.names
    )


def _truncate_to_day(readings: DataFrame) -> DataFrame:
    return readings.withColumn("datetime", start_of_day(utc_date("datetime")))


def _aggregate_stats(readings: DataFrame, keys: list[str]) -> DataFrame:
    aggregates = F.count("*"), F.avg("value"), F.max("value")
    return readings.groupBy(*keys).agg(*aggregates).toDF(*keys, *_STATS_SCHEMA.names)


def _upsert_readings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return latest_per_timestamp(stored.unionByName(incoming))


def _upsert_days(stored: DataFrame, fresh: DataFrame, merge_id: str) -> DataFrame:
    previous_means = stored.select(
        *_DAY_KEY, F.col("mean_value").alias("previous_mean")
    )
    updates = fresh.join(previous_means, _DAY_KEY, "left").withColumn(
        "merge_id", F.lit(merge_id)
    )
    return stored.join(fresh, _DAY_KEY, "left_anti").unionByName(updates)


class DailySummary:
    """Maintains the ``readings`` and ``days`` tables under ``path``, both partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.readings = MergedTable(
            spark,
            f"{path}/readings",
            _READING_SCHEMA,
            [*SENSOR_SERIES_KEYS, "datetime"],
            "datetime",
        )
        self.days = MergedTable(
            spark, f"{path}/days", _SUMMARY_SCHEMA, _DAY_KEY, "datetime"
        )

    def start(self, raw: DataFrame) -> None:
        """Run the initial load of the readings and their daily summary. Subsequent calls are no-ops."""
        self.readings.merge(
            _INITIAL_MERGE_ID, _select_valid_readings(raw), _upsert_readings
        )
        daily_stats = _aggregate_stats(
            _truncate_to_day(self.readings.read()), _DAY_KEY
        ).withColumn("n_late_rows", F.lit(0).cast("long"))
        self.days.merge(
            _INITIAL_MERGE_ID,
            daily_stats,
            partial(_upsert_days, merge_id=_INITIAL_MERGE_ID),
        )

    def refresh(self, raw: DataFrame, merge_id: str) -> None:
        """Upsert late-arriving rows and recompute the affected station days from their monthly partitions.

        If interrupted, rerun with the same rows. No reading is lost or duplicated, regardless of ``merge_id``.
        """
        with scratch(self.spark):
            late_readings = materialize(_select_valid_readings(raw))
            self.readings.merge(merge_id, late_readings, _upsert_readings)
            affected_days = materialize(
                _truncate_to_day(late_readings)
                .groupBy(*_DAY_KEY)
                .agg(F.count("*").alias("n_late_rows"))
            )
            readings = _truncate_to_day(self.readings.read_parts_of(affected_days))
            readings, *_ = split_by_keys(readings, affected_days.select(*_DAY_KEY)) or [
                readings
            ]
            daily_stats = _aggregate_stats(
                lookup(readings, affected_days, _DAY_KEY, "inner"),
                [*_DAY_KEY, "n_late_rows"],
            )
            self.days.merge(
                merge_id, daily_stats, partial(_upsert_days, merge_id=merge_id)
            )

    def read(self, merge_id: str) -> DataFrame:
        """Return the summary, with ``n_late_rows`` and ``previous_mean`` relative to the latest refresh, ``merge_id``."""
        is_updated = F.col("merge_id") == merge_id
        return self.days.read().select(
            "location_id",
            "parameter",
            utc_date("datetime").alias("reading_date"),
            *_STATS_SCHEMA.names,
            F.when(is_updated, F.col("previous_mean"))
            .otherwise(F.col("mean_value"))
            .alias("previous_mean"),
            F.when(is_updated, F.col("n_late_rows")).otherwise(0).alias("n_late_rows"),
        )
