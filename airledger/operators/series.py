"""Time series operations per station or sensor.

Readings are always aggregated to clock hours or days first. This bounds each window partition
to at most one row per hour, regardless of how often a station reports.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.clock import (
    HOURS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_hour,
    hour_start,
    seconds_between,
    utc_date,
    utc_hour,
    within_hours,
)
from airledger.rules import MIN_HOURS_PER_DAY

STATION_SERIES_KEYS = ("location_id", "parameter")


def hourly_slots(
    readings: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    statistic: Callable[[Column], Column] = F.avg,
) -> DataFrame:
    """Return one row per series and ``reading_date``, with 24 hourly statistics in ``slots`` (null for empty hours).

    Most sensors report once an hour, so grouping by hour would shuffle as many rows as were read.
    A day is the finest grain at which partial aggregation reduces the shuffle.
    """
    with_slot = readings.withColumns(
        {"reading_date": utc_date("datetime"), "_slot": utc_hour("datetime")}
    )
    slots = [
        statistic(F.expr(f"if(_slot = {slot}, value, null)"))
        for slot in range(HOURS_PER_DAY)
    ]
    return with_slot.groupBy(*keys, "reading_date").agg(
        F.array(*slots).alias("slots"), *aggregates
    )


def _explode_hourly_slots(daily: DataFrame) -> DataFrame:
    """Explode ``slots`` into one row per non-null ``value``, with its ``slot`` and epoch ``hour``."""
    hourly = daily.select("*", F.posexplode("slots").alias("slot", "value")).filter(
        F.col("value").isNotNull()
    )
    return hourly.withColumn(
        "hour", F.unix_date("reading_date").cast("long") * HOURS_PER_DAY + F.col("slot")
    )


def hourly_means(
    readings: DataFrame, keys: Sequence[str] = STATION_SERIES_KEYS
) -> DataFrame:
    """Return the mean ``value`` per series and epoch ``hour``, with its ``reading_date``.

    The output is already partitioned by series and date, so grouping it by day needs no further shuffle.
    """
    return _explode_hourly_slots(hourly_slots(readings, keys)).select(
        *keys, "reading_date", "hour", "value"
    )


def hourly_matrix(
    readings: DataFrame, parameters: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Pivot to one row per station and epoch ``hour``, with each parameter's mean in a column named after it."""
    means = [
        F.avg(F.when(F.col("parameter") == name, F.col("value"))).alias(name)
        for name in parameters
    ]
    return readings.groupBy("location_id", epoch_hour("datetime").alias("hour")).agg(
        *means, *aggregates
    )


def complete_days(
    hourly: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ``hourly_means`` output to ``day_mean``, keeping days with enough hours to compare against a limit."""
    by_day = hourly.groupBy(*keys, "reading_date")
    means = by_day.agg(
        F.count("*").alias("n_hours"), F.avg("value").alias("day_mean"), *aggregates
    )
    return means.filter(F.col("n_hours") >= MIN_HOURS_PER_DAY)


def consecutive_runs(
    df: DataFrame, keys: Sequence[str], index: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate each maximal run of rows with consecutive integer ``index`` values (gaps and islands)."""
    run_id = index - F.row_number().over(Window.partitionBy(*keys).orderBy(index))
    return (
        df.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*aggregates)
        .drop("_run")
    )


def find_constant_runs(
    readings: DataFrame, keys: Sequence[str], min_hours: int
) -> DataFrame:
    """Return each run of at least ``min_hours`` consecutive hours in which all readings have the same ``value``."""
    daily = hourly_slots(
        readings,
        keys,
        statistic=lambda value: F.when(F.min(value) == F.max(value), F.min(value)),
    )
    hourly = _explode_hourly_slots(daily)
    if min_hours > 1:
        # Nearly every hour differs from both adjacent hours and can be filtered out before the next shuffle.
        slot = F.col("slot")
        matches_adjacent = F.col("value").isin(
            F.get("slots", slot - 1), F.get("slots", slot + 1)
        )
        hourly = hourly.filter(matches_adjacent | slot.isin(0, HOURS_PER_DAY - 1))
    runs = consecutive_runs(
        hourly,
        [*keys, "value"],
        F.col("hour"),
        hour_start(F.min("hour")).alias("first_hour"),
        hour_start(F.max("hour")).alias("last_hour"),
        F.count("*").alias("n_hours"),
    )
    return runs.filter(F.col("n_hours") >= min_hours).select(
        *keys, "first_hour", "last_hour", "n_hours", "value"
    )


def fill_gaps(hourly: DataFrame, keys: Sequence[str], max_hours: int) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_hours`` missing hours, flagging new rows as ``filled``."""
    window = Window.partitionBy(*keys).orderBy("hour")
    deltas = hourly.withColumns(
        {
            "_span": F.lead("hour").over(window) - F.col("hour"),
            "_rise": F.lead("value").over(window) - F.col("value"),
        }
    )
    hours_to_fill = F.when(
        F.col("_span") <= max_hours + 1, F.col("_span") - 1
    ).otherwise(0)
    step = F.col("_step")
    return deltas.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), hours_to_fill))
    ).select(
        *keys,
        (F.col("hour") + step).alias("hour"),
        (
            F.col("value")
            + F.when(step > 0, F.col("_rise") * step / F.col("_span")).otherwise(0)
        ).alias("value"),
        (step > 0).alias("filled"),
    )


def _aggregate_time_buckets(
    readings: DataFrame, keys: Sequence[str], bucket_hours: int, *aggregates: Column
) -> DataFrame:
    """Return the first and last timestamp per time bucket. Any gap within a bucket is shorter than ``bucket_hours``."""
    bucket = F.floor(epoch_hour("datetime") / bucket_hours).alias("_block")
    time_bounds = [
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
    ]
    return readings.groupBy(*keys, bucket).agg(*time_bounds, *aggregates).drop("_block")


def find_gaps(readings: DataFrame, keys: Sequence[str], min_hours: int) -> DataFrame:
    """Return each gap of at least ``min_hours`` between consecutive timestamps in a series."""
    last_seen = F.lag("last_time").over(Window.partitionBy(*keys).orderBy("first_time"))
    gaps = _aggregate_time_buckets(readings, keys, min_hours).select(
        *keys, last_seen.alias("last_seen"), F.col("first_time").alias("back_at")
    )
    with_duration = gaps.withColumn(
        "gap_seconds", seconds_between("last_seen", "back_at")
    )
    return with_duration.filter(F.col("gap_seconds") >= min_hours * SECONDS_PER_HOUR)


def sessionize(
    readings: DataFrame, keys: Sequence[str], max_gap_hours: int
) -> DataFrame:
    """Group readings at most ``max_gap_hours`` apart into sessions, each with its reading count and peak value."""
    aggregates = [F.count("*").alias("n_readings"), F.max("value").alias("peak_value")]
    return merge_sessions(
        _aggregate_time_buckets(readings, keys, max_gap_hours, *aggregates),
        keys,
        max_gap_hours,
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], max_gap_hours: int
) -> DataFrame:
    """Merge sessions that overlap or are at most ``max_gap_hours`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.coalesce(
        within_hours(max_previous_end, "first_time", max_gap_hours), F.lit(False)
    )
    return (
        sessions.withColumn("_starts", ~is_continuation)
        .withColumn("_spell", F.count_if("_starts").over(window))
        .groupBy(*keys, "_spell")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_readings").alias("n_readings"),
            F.max("peak_value").alias("peak_value"),
        )
        .drop("_spell")
    )
