"""Exact medians and other order statistics, for groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import lookup_groups
from airledger.runtime import materialize

# Maps each output column name to a function that computes a 1-based rank from the group size.
Ranks = Mapping[str, Callable[[Column], Column]]

GROUP_SIZE_COLUMN = "group_size"

MEDIAN_RANKS: Ranks = {
    "_lower": lambda size: F.floor((size + 1) / 2),
    "_upper": lambda size: F.floor(size / 2) + 1,
}


def percentile_rank(percent: int) -> Callable[[Column], Column]:
    """Return a function for the nearest-rank position, ``ceil(size * percent / 100)``, using integer arithmetic."""
    return lambda size: F.call_function("div", size * percent + 99, F.lit(100))


def _with_range_offsets(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the group size and each range's row offset within its group. The window runs over range totals only."""
    group_window = Window.partitionBy(*keys)
    offset = F.sum("_count").over(group_window.orderBy("_range")) - F.col("_count")
    return totals.withColumns(
        {GROUP_SIZE_COLUMN: F.sum("_count").over(group_window), "_before": offset}
    )


def order_statistics_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Ranks,
    range_width: int | None = None,
) -> DataFrame:
    """Compute order statistics from a table of ``keys``, ``value_col`` and ``count``, without collecting any group.

    Values are range-partitioned; integer values can instead be bucketed more cheaply by a fixed
    ``range_width``. Per-range totals identify the range containing each rank, and only those
    ranges are searched. Also returns ``group_size``.
    """
    if range_width is None:
        ranges = materialize(
            counts.repartitionByRange(*keys, value_col).withColumn(
                "_range", F.spark_partition_id()
            )
        )
    else:
        ranges = counts.withColumn("_range", F.floor(F.col(value_col) / range_width))
    offsets = _with_range_offsets(
        ranges.groupBy(*keys, "_range").agg(F.sum("count").alias("_count")), keys
    )
    positions = {
        name: rank_fn(F.col(GROUP_SIZE_COLUMN)) for name, rank_fn in ranks.items()
    }
    contains_rank = reduce(
        or_,
        [
            (pos - F.col("_before")).between(1, F.col("_count"))
            for pos in positions.values()
        ],
    )
    candidates = lookup_groups(
        ranges, materialize(offsets.filter(contains_rank)), [*keys, "_range"]
    )
    cumulative_count = F.col("_before") + F.sum("count").over(
        Window.partitionBy(*keys, "_range").orderBy(value_col)
    )
    return (
        candidates.withColumn("_reached", cumulative_count)
        .groupBy(*keys, GROUP_SIZE_COLUMN)
        .agg(
            *[
                F.min(F.when(F.col("_reached") >= pos, F.col(value_col))).alias(name)
                for name, pos in positions.items()
            ]
        )
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Ranks,
    *aggregates: Column,
    crowded: bool
) -> DataFrame:
    """Return ``group_size``, the value at each rank and any additional aggregates per group.

    ``value_col`` must not contain nulls. A rank beyond the group size yields null. ``crowded`` comes from
    ``apply_by_skew``: only groups known to be small are collected into an array and sorted.
    """
    if crowded:
        stats = order_statistics_from_counts(
            df.groupBy(*keys, value_col).count(), keys, value_col, ranks
        )
        return (
            lookup_groups(stats, df.groupBy(*keys).agg(*aggregates), keys)
            if aggregates
            else stats
        )
    collected = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value_col)).alias("_sorted"), *aggregates
    )
    size = F.size("_sorted").cast("long")
    rank_values = {
        name: F.try_element_at("_sorted", rank_fn(size).cast("int"))
        for name, rank_fn in ranks.items()
    }
    return collected.withColumns({GROUP_SIZE_COLUMN: size, **rank_values}).drop(
        "_sorted"
    )


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *aggregates: Column,
    crowded: bool
) -> DataFrame:
    """Return ``group_size``, the median (mean of the two middle values) and any additional aggregates per group."""
    bounds = order_statistics(
        df, keys, value_col, MEDIAN_RANKS, *aggregates, crowded=crowded
    )
    return bounds.withColumn(output_col, (F.col("_lower") + F.col("_upper")) / 2).drop(
        *MEDIAN_RANKS
    )


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    crowded: bool
) -> DataFrame:
    """Add the group's median and ``group_size`` to each of its rows."""
    if crowded:
        return lookup_groups(
            df.drop(GROUP_SIZE_COLUMN),
            group_medians(df, keys, value_col, output_col, crowded=True),
            keys,
        )
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            output_col: F.median(value_col).over(window),
            GROUP_SIZE_COLUMN: F.count("*").over(window),
        }
    )


def with_rank(df: DataFrame, keys: Sequence[str], *order_by: Column | str) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group and ``group_size``, without sorting a group in one task.

    Rows that tie on ``order_by`` land in the same partition, so end it with a tie-breaker column.
    """
    ranges = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offsets = _with_range_offsets(
        ranges.groupBy(*keys, "_range").agg(F.count("*").alias("_count")), keys
    )
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    return lookup_groups(ranges, offsets, [*keys, "_range"]).select(
        *df.columns, rank.alias("rank"), GROUP_SIZE_COLUMN
    )
