"""Deduplication and upserts for readings and stations.

Deduplication uses a sort-based aggregation. Most readings have no duplicates, so they are repartitioned
first: a map-side partial aggregation would sort and spill each input split while barely reducing its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.clock import epoch_hour, utc_date
from airledger.operators.cleaning import filter_valid_time, filter_valid

READING_KEY = ["sensors_id", "datetime"]
SENSOR_SERIES_KEYS = ["location_id", "sensors_id", "parameter"]

# Columns used to choose between versions, in order of precedence.
READING_VERSION_COLUMNS = ["delivered_at", "value", "location_id", "parameter", "units"]
STATION_VERSION_COLUMNS = [
    "location_name",
    "country_code",
    "provider_name",
    "is_monitor",
    "lat",
    "lon",
]


def filter_keyed_readings(raw: DataFrame) -> DataFrame:
    """Keep valid rows that have a complete reading key: a sensor id and a timestamp."""
    return filter_valid_time(filter_valid(raw.filter(F.col("sensors_id").isNotNull())))


def latest_readings(raw: DataFrame) -> DataFrame:
    """Deduplicate by sensor and timestamp, adding ``n_copies``. Keep the latest delivery, then the largest value.

    Rows are partitioned by sensor and day. They share most fields, so shuffles and files compress far better.
    """
    partitioned = (
        filter_keyed_readings(raw)
        .withColumn("day", utc_date("datetime"))
        .repartition("sensors_id", "day")
    )
    latest = partitioned.groupBy(*READING_KEY, "day").agg(
        F.max(F.struct(*READING_VERSION_COLUMNS)).alias("winner"),
        F.count("*").alias("n_copies"),
    )
    return latest.select(*READING_KEY, "winner.*", "n_copies")


def latest_per_timestamp(readings: DataFrame) -> DataFrame:
    """Deduplicate timestamped rows like ``latest_readings``, with station and parameter also part of the key.

    Adds the epoch ``hour``. The result is partitioned by series and hour, so grouping by them needs no shuffle.
    """
    partition_keys = [*SENSOR_SERIES_KEYS, "hour"]
    latest = (
        readings.withColumn("hour", epoch_hour("datetime"))
        .repartition(*partition_keys)
        .groupBy(*partition_keys, "datetime")
    )
    latest = latest.agg(
        F.max(F.struct("delivered_at", "value")).alias("winner"),
        F.count("*").alias("n_copies"),
    )
    return latest.select(
        *SENSOR_SERIES_KEYS, "datetime", "winner.*", "n_copies", "hour"
    )


def deduplicate_stations(stations: DataFrame) -> DataFrame:
    """Keep one row per station id: the greatest by ``STATION_VERSION_COLUMNS``, with nulls sorting lowest."""
    keyed = stations.filter(F.col("location_id").isNotNull())
    deduplicated = keyed.groupBy("location_id").agg(
        F.max(F.struct(*STATION_VERSION_COLUMNS)).alias("winner")
    )
    return deduplicated.select("location_id", "winner.*")


def upsert_readings(stored: DataFrame, incoming: DataFrame, merge_id: str) -> DataFrame:
    """Upsert the output of ``latest_readings``. A stored reading is kept if it was delivered later."""
    old, new = F.col("old"), F.col("new")
    latest = F.greatest(old, new)
    joined = _join_stored_and_incoming(
        stored, incoming, READING_KEY, READING_VERSION_COLUMNS
    )
    return _merged(joined, latest, latest["value"] != old["value"], merge_id)


def upsert_station_rows(
    stored: DataFrame, incoming: DataFrame, merge_id: str
) -> DataFrame:
    """Upsert the output of ``deduplicate_stations``. Incoming attributes overwrite stored ones, even when null."""
    old, new = F.col("old"), F.col("new")
    joined = _join_stored_and_incoming(
        stored, incoming, ["location_id"], STATION_VERSION_COLUMNS
    )
    return _merged(joined, F.coalesce(new, old), new != old, merge_id)


def merge_change_type(merge_id: str, default: str) -> Column:
    """Return a stored row's change type for this merge, or ``default`` if the row was not in the merge's input."""
    return F.when(F.col("merge_id") == merge_id, F.col("change")).otherwise(default)


def _join_stored_and_incoming(
    stored: DataFrame,
    incoming: DataFrame,
    join_keys: list[str],
    version_columns: list[str],
) -> DataFrame:
    old = stored.select(
        *join_keys, F.struct(*version_columns).alias("old"), "change", "merge_id"
    )
    return old.join(
        incoming.select(*join_keys, F.struct(*version_columns).alias("new")),
        join_keys,
        "full",
    )


def _merged(
    joined: DataFrame, selected_version: Column, is_updated: Column, merge_id: str
) -> DataFrame:
    """Apply ``selected_version`` and record ``merge_id`` and ``change`` on rows whose key is in the incoming data."""
    has_incoming = F.col("new").isNotNull()
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
    )
    annotated = joined.withColumns(
        {
            "winner": selected_version,
            "change": F.when(has_incoming, change_type).otherwise(F.col("change")),
            "merge_id": F.when(has_incoming, merge_id).otherwise(F.col("merge_id")),
        }
    )
    return annotated.select("*", "winner.*").drop("old", "new", "winner")
