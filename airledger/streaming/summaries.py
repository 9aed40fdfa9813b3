"""Streaming jobs that maintain aggregate tables incrementally.

Each job aggregates a micro-batch to the schema of its target table and merges the result under
the batch ID. The merge is associative, so results do not depend on batch order or size.
``grain`` is the table's time partition granularity: choose roughly the time span of one batch.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_hour,
    hour_start,
    seconds_between,
    within_hours,
)
from airledger.functions.quality import lookup_by_parameter
from airledger.operators.cleaning import concentration_readings, sensor_readings
from airledger.operators.series import STATION_SERIES_KEYS, merge_sessions, sessionize
from airledger.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from airledger.storage.merged_table import MergeFunction, MergedTable
from airledger.storage.parquet import overwrite_table
from airledger.streaming.live_table import StreamingTable

# A reading above these thresholds, in µg/m³, is a breach.
ALERT_THRESHOLDS = {"pm10": 100.0, "no2": 200.0, "o3": 180.0}

_SERIES_KEY_SCHEMA = build_schema(location_id=LONG, parameter=STRING)


def _make_aggregate_merge(
    table: MergedTable, **agg_funcs: Callable[[str], Column]
) -> MergeFunction:
    """Build a merge function that groups by the table key and applies each column's aggregate function."""
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return (
        lambda existing_df, updates_df: existing_df.unionByName(updates_df)
        .groupBy(*table.key)
        .agg(*aggregates)
    )


def _create_streaming_table(
    stream_df: DataFrame,
    process_batch: Callable,
    folder: str,
    read_fn: Callable[[], DataFrame],
) -> StreamingTable:
    return StreamingTable(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        folder,
        read_fn,
    )


def _with_mean(summary_df: DataFrame) -> DataFrame:
    return summary_df.withColumn(
        "mean_value", F.col("total") / F.col("n_readings")
    ).drop("total")


def hourly_means(
    raw: DataFrame, folder: str, max_delay_hours: int = 72, grain: str = "week"
) -> StreamingTable:
    """Maintain the count, mean and maximum per station, pollutant and hour.

    Readings delivered more than ``max_delay_hours`` after their event time are written to ``folder/late`` instead.
    """
    schema = build_schema(
        _SERIES_KEY_SCHEMA,
        hour_start=TIMESTAMP,
        n_readings=LONG,
        total=DOUBLE,
        max_value=DOUBLE,
    )
    table = MergedTable(
        raw.sparkSession,
        folder,
        schema,
        [*STATION_SERIES_KEYS, "hour_start"],
        "hour_start",
        grain,
    )
    merge_fn = _make_aggregate_merge(
        table, n_readings=F.sum, total=F.sum, max_value=F.max
    )
    is_on_time = within_hours("datetime", "delivered_at", max_delay_hours)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Aggregate by hour in a single pass. Late readings are grouped by the full row, which preserves all their columns.
        hour_col = hour_start(epoch_hour("datetime")).alias("hour_start")
        late_record = F.when(~is_on_time, F.struct("*")).alias("late")
        aggregates = (
            F.count("*").alias("n_readings"),
            F.sum("value").alias("total"),
            F.max("value").alias("max_value"),
        )
        hourly_df = (
            batch_df.select(*STATION_SERIES_KEYS, hour_col, late_record, "value")
            .groupBy(*table.key, "late")
            .agg(*aggregates)
            .persist()
        )
        try:
            exploded_late_records = F.inline(
                F.array_repeat("late", F.col("n_readings").cast("int"))
            )
            overwrite_table(
                hourly_df.filter(F.col("late").isNotNull()).select(
                    exploded_late_records
                ),
                f"{folder}/late/batch={batch_id}",
            )
            table.merge(
                str(batch_id),
                hourly_df.filter(F.col("late").isNull()).drop("late"),
                merge_fn,
            )
        finally:
            hourly_df.unpersist()

    return _create_streaming_table(
        concentration_readings(raw),
        process_batch,
        folder,
        lambda: _with_mean(table.read()),
    )


def sliding_country_means(
    raw: DataFrame,
    station_countries: DataFrame,
    folder: str,
    hours: int = 24,
    step_hours: int = 6,
    grain: str = "month",
) -> StreamingTable:
    """Maintain the count and mean per country and pollutant over windows of ``hours`` that slide by ``step_hours``."""
    if hours % step_hours:
        raise ValueError("a window must last a whole number of steps")
    key_schema = build_schema(
        country_code=STRING, parameter=STRING, window_start=TIMESTAMP
    )
    schema = build_schema(key_schema, n_readings=LONG, total=DOUBLE)
    table = MergedTable(
        raw.sparkSession, folder, schema, key_schema.names, "window_start", grain
    )
    merge_fn = _make_aggregate_merge(table, n_readings=F.sum, total=F.sum)
    step_start = hour_start(
        F.floor(epoch_hour("datetime") / step_hours) * step_hours
    ).alias("step")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by station and step so that high-volume stations add few rows to the join and window expansion.
        step_totals_df = batch_df.groupBy(*STATION_SERIES_KEYS, step_start).agg(
            F.count("*").alias("n_readings"), F.sum("value").alias("total")
        )
        windowed_df = step_totals_df.join(station_countries, "location_id").withColumn(
            "window_start",
            F.window("step", f"{hours} hours", f"{step_hours} hours")["start"],
        )
        table.merge(str(batch_id), windowed_df.select(*schema.names), merge_fn)

    return _create_streaming_table(
        concentration_readings(raw),
        process_batch,
        folder,
        lambda: _with_mean(table.read()),
    )


def latest_per_sensor(raw: DataFrame, folder: str, buckets: int = 8) -> StreamingTable:
    """Maintain the latest reading per pollutant sensor, ordered by event time, then delivery time, then value."""
    reading_schema = build_schema(
        datetime=TIMESTAMP, delivered_at=TIMESTAMP, value=DOUBLE
    )
    schema = build_schema(
        build_schema(sensors_id=LONG), reading_schema, n_readings=LONG
    )
    table = MergedTable(
        raw.sparkSession, folder, schema, ["sensors_id"], buckets=buckets
    )

    def get_latest_readings(df: DataFrame) -> DataFrame:
        aggregates = F.max(F.struct(*reading_schema.names)).alias("newest"), F.sum(
            "n_readings"
        ).alias("n_readings")
        return (
            df.groupBy("sensors_id")
            .agg(*aggregates)
            .select("sensors_id", "newest.*", "n_readings")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = get_latest_readings(batch_df.withColumn("n_readings", F.lit(1)))
        table.merge(
            str(batch_id),
            updates_df,
            lambda existing_df, updates_df: get_latest_readings(
                existing_df.unionByName(updates_df)
            ),
        )

    return _create_streaming_table(
        sensor_readings(raw), process_batch, folder, table.read
    )


def threshold_alerts(
    raw: DataFrame,
    folder: str,
    thresholds: Mapping[str, float] = ALERT_THRESHOLDS,
    max_gap_hours: int = 2,
    min_hours: int = 2,
    grain: str = "month",
) -> StreamingTable:
    """Write one alert to ``folder/alerts`` for each session of breaches lasting at least ``min_hours``.

    Shorter sessions are also stored, because a late-arriving breach may extend a session or bridge two.
    Alerts superseded by the resulting session are removed in the same merge.
    """
    schema = build_schema(
        _SERIES_KEY_SCHEMA,
        first_time=TIMESTAMP,
        last_time=TIMESTAMP,
        n_readings=LONG,
        peak_value=DOUBLE,
    )
    is_sustained = (
        seconds_between("first_time", "last_time") >= min_hours * SECONDS_PER_HOUR
    )
    table = MergedTable(
        raw.sparkSession,
        folder,
        schema,
        STATION_SERIES_KEYS,
        "last_time",
        grain,
        {"alerts": is_sustained},
    )

    def merge_breach_sessions(
        existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        return merge_sessions(
            existing_df.unionByName(updates_df), STATION_SERIES_KEYS, max_gap_hours
        )

    def find_adjacent_sessions(
        existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        new_sessions_df = updates_df.select(
            *[F.col(name).alias(f"new_{name}") for name in updates_df.columns]
        )
        join_conditions = [
            F.col(key) == F.col(f"new_{key}") for key in STATION_SERIES_KEYS
        ] + [
            within_hours("last_time", "new_first_time", max_gap_hours),
            within_hours("new_last_time", "first_time", max_gap_hours),
        ]
        return existing_df.join(new_sessions_df, join_conditions, "left_semi")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            str(batch_id),
            sessionize(batch_df, STATION_SERIES_KEYS, max_gap_hours),
            merge_breach_sessions,
            find_adjacent_sessions,
        )

    breaches_df = concentration_readings(
        raw.filter(F.col("value") > lookup_by_parameter(thresholds)), list(thresholds)
    )
    return _create_streaming_table(
        breaches_df,
        process_batch,
        folder,
        lambda: table.read("alerts").withColumnRenamed("n_readings", "n_breaches"),
    )


def pm_consistency(raw: DataFrame, folder: str, grain: str = "week") -> StreamingTable:
    """Flag timestamps at which a station's maximum pm25 exceeds its maximum pm10, in ``folder/flags``.

    PM2.5 is a subset of PM10, so one of the two readings must be wrong. The flag is retracted
    if a high enough pm10 reading arrives later.
    """
    pm_parameters = ["pm25", "pm10"]
    schema = build_schema(
        location_id=LONG, datetime=TIMESTAMP, pm25=DOUBLE, pm10=DOUBLE
    )
    view_filters = {"flags": F.col("pm25") > F.col("pm10")}
    table = MergedTable(
        raw.sparkSession,
        folder,
        schema,
        ["location_id", "datetime"],
        "datetime",
        grain,
        view_filters,
    )
    merge_fn = _make_aggregate_merge(table, pm25=F.max, pm10=F.max)
    max_aggregates = [
        F.max(F.when(F.col("parameter") == name, F.col("value"))).alias(name)
        for name in pm_parameters
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Repartition first: with few readings per key, map-side aggregation would hold most of an input split in memory.
        repartitioned_df = batch_df.select(
            *table.key, "parameter", "value"
        ).repartition(*table.key)
        table.merge(
            str(batch_id),
            repartitioned_df.groupBy(*table.key).agg(*max_aggregates),
            merge_fn,
        )

    return _create_streaming_table(
        concentration_readings(raw, pm_parameters),
        process_batch,
        folder,
        lambda: table.read("flags"),
    )
