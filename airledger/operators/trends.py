"""Outlier-robust trend estimation using the Theil-Sen slope and Kendall's rank statistic."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.schemas import DOUBLE, LONG, select_fields, build_schema

_DAYS_PER_YEAR = 365.25
# Smaller differences between means are floating-point noise caused by summation order.
_TIE_TOLERANCE = 1e-9


def _sen_slope_and_kendall_s(days: np.ndarray, values: np.ndarray) -> tuple[float, int]:
    """Return the median pairwise slope per day and Kendall's S. ``days`` must be strictly increasing."""
    slopes = np.empty(len(days) * (len(days) - 1) // 2)
    offset = 0
    kendall_s = 0
    for lag in range(1, len(days)):
        diffs = values[lag:] - values[:-lag]
        diffs[np.abs(diffs) <= _TIE_TOLERANCE] = 0
        slopes[offset : offset + len(diffs)] = diffs / (days[lag:] - days[:-lag])
        offset += len(diffs)
        kendall_s += int(np.sign(diffs).sum())
    return float(np.median(slopes, overwrite_input=True)), kendall_s


def daily_trends(
    daily_means: DataFrame, keys: Sequence[str], min_days: int = 3
) -> DataFrame:
    """Compute ``n_days, slope_per_year, kendall_s, tau`` for each ``reading_date, day_mean`` series.

    Series shorter than ``min_days`` are dropped. A series has at most one point per day, so it is
    collected into a single row and its pairs are never exploded into rows. Each pair takes 8 bytes
    of task memory, about 50 MB in total for ten full years.
    """
    points = F.array_sort(
        F.collect_list(F.struct(F.unix_date("reading_date").alias("day"), "day_mean"))
    )
    series = daily_means.groupBy(*keys).agg(
        F.count("*").alias("n_days"), points.alias("points")
    )
    series = series.filter(F.col("n_days") >= max(min_days, 2))
    schema = build_schema(
        select_fields(series.schema, *keys, "n_days"),
        slope_per_year=DOUBLE,
        kendall_s=LONG,
    )

    def estimate_trends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            estimates = [
                _sen_slope_and_kendall_s(*map(np.asarray, row.values.flatten()))
                for row in batch["points"]
            ]
            slopes = pa.array(
                [slope * _DAYS_PER_YEAR for slope, _ in estimates], pa.float64()
            )
            kendall_s = pa.array([s for _, s in estimates], pa.int64())
            yield pa.record_batch(
                [*batch.columns[:-1], slopes, kendall_s], schema.names
            )

    n_pairs = F.col("n_days") * (F.col("n_days") - 1) / 2
    return series.mapInArrow(estimate_trends, schema).withColumn(
        "tau", F.col("kendall_s") / n_pairs
    )
