"""Outlier detection based on each series' own distribution, unlike the fixed thresholds used in cleaning."""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import lookup_groups
from airledger.operators.quantiles import GROUP_SIZE_COLUMN, with_median
from airledger.runtime import materialize

# Differences below this are treated as floating-point error.
TOLERANCE = 1e-9


def find_spikes(
    rows: DataFrame,
    keys: Sequence[str],
    mad_threshold: float,
    min_rows: int,
    *,
    crowded: bool
) -> DataFrame:
    """Return rows more than ``mad_threshold`` median absolute deviations above their group's ``median_value``."""
    rows_with_median = with_median(rows, keys, "value", "median_value", crowded=crowded)
    residual = F.col("value") - F.col("median_value")
    deviations = rows_with_median.filter(
        F.col(GROUP_SIZE_COLUMN) >= min_rows
    ).withColumn("_deviation", F.abs(residual))
    rows_with_mad = with_median(deviations, keys, "_deviation", "mad", crowded=crowded)
    is_spike = (F.col("mad") > TOLERANCE) & (
        residual > mad_threshold * F.col("mad") + TOLERANCE
    )
    return rows_with_mad.filter(is_spike).drop(GROUP_SIZE_COLUMN, "_deviation")


def sigma_clip(
    rows: DataFrame,
    keys: Sequence[str],
    sigmas: float,
    max_passes: int,
    *,
    crowded: bool
) -> DataFrame:
    """Sigma-clip each group and return its ``n_readings``, ``n_kept``, ``baseline`` and ``highest_kept``.

    Each pass permanently removes values more than ``sigmas`` standard deviations from the mean of
    the remaining values. ``sigmas`` must be at least 1, which guarantees that some value remains.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping inside one standard deviation could remove every value"
        )
    clip_fn = _clip_by_bounds if crowded else _clip_in_arrays
    return clip_fn(rows.select(*keys, "value"), keys, sigmas, max_passes)


def _apply_to_sum(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the sum of an array. The sum is evaluated once, however often ``func`` references it."""
    return F.aggregate(values, F.lit(0.0), add, func)


def _clip_once(values: Column, sigmas: float) -> Column:
    size = F.size(values)

    def clip_around_mean(total: Column) -> Column:
        def abs_deviation(value: Column) -> Column:
            return F.abs(value - total / size)

        def filter_inliers(sum_squares: Column) -> Column:
            return F.filter(
                values,
                lambda value: abs_deviation(value)
                <= sigmas * F.sqrt(sum_squares / size) + TOLERANCE,
            )

        return _apply_to_sum(
            F.transform(
                values, lambda value: abs_deviation(value) * abs_deviation(value)
            ),
            filter_inliers,
        )

    return _apply_to_sum(values, clip_around_mean)


def _clip_in_arrays(
    rows: DataFrame, keys: Sequence[str], sigmas: float, max_passes: int
) -> DataFrame:
    """Collect each group's values into an array with a single shuffle, then run all passes on that array."""

    def clip_unless_converged(state: Column, _pass: Column) -> Column:
        inliers = state["kept"]
        next_state = F.struct(
            _clip_once(inliers, sigmas).alias("kept"),
            F.size(inliers).alias("size_before"),
        )
        return F.when(F.size(inliers) == state["size_before"], state).otherwise(
            next_state
        )

    initial_state = F.struct(
        F.col("values").alias("kept"), F.lit(-1).alias("size_before")
    )
    clipped = F.aggregate(
        F.array_repeat(F.lit(0), max_passes), initial_state, clip_unless_converged
    )["kept"]
    groups = (
        rows.groupBy(*keys)
        .agg(F.collect_list("value").alias("values"))
        .withColumn("kept", clipped)
    )
    return groups.select(
        *keys,
        F.size("values").cast("long").alias("n_readings"),
        F.size("kept").cast("long").alias("n_kept"),
        _apply_to_sum(F.col("kept"), lambda total: total / F.size("kept")).alias(
            "baseline"
        ),
        F.array_max("kept").alias("highest_kept"),
    )


def _clip_by_bounds(
    rows: DataFrame, keys: Sequence[str], sigmas: float, max_passes: int
) -> DataFrame:
    """Clip by narrowing each group's bounds in one scan per pass, since the inliers always form an interval."""
    rows = materialize(rows)
    value = F.col("value")
    bounds = rows.groupBy(*keys).agg(
        F.count("*").alias("n_readings"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
    )

    def filter_by_bounds(group_bounds: DataFrame) -> DataFrame:
        return lookup_groups(rows, group_bounds, keys).filter(
            value.between(F.col("_low"), F.col("_high"))
        )

    max_deviation = sigmas * F.stddev_pop(value) + TOLERANCE
    low = F.avg(value) - max_deviation
    high = F.avg(value) + max_deviation
    for _ in range(max_passes):
        next_bounds = (
            filter_by_bounds(bounds)
            .groupBy(*keys, "n_readings")
            .agg(
                F.greatest(F.min(value), low).alias("_low"),
                F.least(F.max(value), high).alias("_high"),
                ((F.min(value) < low) | (F.max(value) > high)).alias("_clipped"),
            )
        )
        bounds = materialize(next_bounds)
        if bounds.filter("_clipped").isEmpty():
            break
    inliers = filter_by_bounds(bounds).groupBy(*keys, "n_readings")
    return inliers.agg(
        F.count("*").alias("n_kept"),
        F.avg(value).alias("baseline"),
        F.max(value).alias("highest_kept"),
    )
