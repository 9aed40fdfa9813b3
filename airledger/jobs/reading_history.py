"""SCD Type 2 history of readings: every version with its validity period.

Providers revise data they have already sent, so the current tables cannot reproduce an old report.
The history supports point-in-time queries that return the readings as they were known at any moment.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airledger.functions.clock import utc_date
from airledger.operators.cleaning import concentration_readings
from airledger.operators.joins import lookup
from airledger.operators.series import STATION_SERIES_KEYS
from airledger.operators.versions import SENSOR_SERIES_KEYS
from airledger.schemas import (
    CLEAN_READING_SCHEMA,
    DOUBLE,
    TIMESTAMP,
    select_fields,
    build_schema,
)
from airledger.storage.merged_table import MergedTable

_READING_KEY = [*SENSOR_SERIES_KEYS, "datetime"]
_VERSION_SCHEMA = build_schema(
    select_fields(CLEAN_READING_SCHEMA, *_READING_KEY, "value"),
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    latest_value=DOUBLE,
)


def _with_validity_periods(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge stored and delivered versions, and recompute ``valid_to`` and ``latest_value``.

    Each delivery of a reading is deduplicated to its maximum value, so a window partition has one row per delivery.
    """
    versions = delivered.unionByName(stored.select(*delivered.columns)).groupBy(
        *_READING_KEY, "valid_from"
    )
    newest_first = Window.partitionBy(*_READING_KEY).orderBy(F.desc("valid_from"))
    window_columns = {
        "valid_to": F.lag("valid_from").over(newest_first),
        "latest_value": F.first("value").over(newest_first),
    }
    return versions.agg(F.max("value").alias("value")).withColumns(window_columns)


def is_current_at(as_of: Column) -> Column:
    """Return whether a version's validity period contains ``as_of``."""
    return (F.col("valid_from") <= as_of) & (
        F.col("valid_to").isNull() | (as_of < F.col("valid_to"))
    )


class ReadingHistory:
    """Reading versions stored under ``path``, partitioned by the month of the reading."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark, path, _VERSION_SCHEMA, _READING_KEY, "datetime"
        )

    def record(self, raw_df: DataFrame) -> None:
        """Merge the concentration readings in ``raw_df``. Out-of-order or replayed rows create no duplicate versions."""
        readings = concentration_readings(
            raw_df.filter(F.col("sensors_id").isNotNull())
        )
        delivered = readings.select(
            *_READING_KEY, "value", F.col("delivered_at").alias("valid_from")
        )
        self._table.merge(uuid.uuid4().hex, delivered, _with_validity_periods)

    def read(self) -> DataFrame:
        """Return all versions, each with its reading's ``latest_value``. Current versions have a null ``valid_to``."""
        return self._table.read()

    def station_means(self, reports: DataFrame) -> DataFrame:
        """For each ``entry_id, year, month, known_at``, return that UTC month's station means as of ``known_at`` and now."""
        day, value = utc_date("datetime"), F.col("value")
        versions = self.read().withColumns({"year": F.year(day), "month": F.month(day)})
        was_current = is_current_at(F.col("known_at"))
        is_current = F.col("valid_to").isNull()
        per_series = lookup(versions, reports, ["year", "month"], "inner").groupBy(
            "entry_id", *STATION_SERIES_KEYS
        )
        return per_series.agg(
            F.count_if(was_current).alias("n_then"),
            F.avg(F.when(was_current, value)).alias("mean_then"),
            F.count_if(is_current).alias("n_now"),
            F.avg(F.when(is_current, value)).alias("mean_now"),
            F.count_if(was_current & (value != F.col("latest_value"))).alias(
                "n_revised"
            ),
        )
