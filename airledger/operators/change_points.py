"""Change point detection for daily series by optimal partitioning (Jackson et al., 2005)."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_segment_starts(
    values: np.ndarray, min_length: int, penalty: float
) -> np.ndarray:
    """Return the start index of each value's segment in the minimum-cost segmentation.

    The cost is the sum of squared deviations from the segment means, plus ``penalty`` per change point.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(values - values.mean())])
    indices = np.arange(len(values) + 1)
    min_cost = np.where(indices == 0, 0, np.inf)
    last_start = np.zeros(len(indices), int)
    for end in indices[min_length:]:
        # The sum of squared values is the same for every segmentation, so it is omitted from the cost.
        candidates = slice(end - min_length + 1)
        costs = (
            min_cost[candidates]
            + penalty
            - (prefix_sums[end] - prefix_sums[candidates]) ** 2
            / (end - indices[candidates])
        )
        last_start[end] = costs.argmin()
        min_cost[end] = costs[last_start[end]]
    starts = np.zeros(len(values), np.int32)
    end = len(values)
    while end:
        starts[last_start[end] : end] = last_start[end]
        end = last_start[end]
    return starts


def segment_series(
    daily_df: DataFrame, keys: Sequence[str], min_days: int, penalty: float
) -> DataFrame:
    """Segment each series of ``reading_date, level`` rows, adding ``period_start`` and ``period_mean``.

    Levels are compared as ``ln(1 + level)``, so changes are relative. Gaps between days are ignored.
    Each series is collected into a single array, whose size is bounded by the number of calendar days.
    """

    @F.pandas_udf("array<int>")
    def segment_starts_udf(series: pd.Series) -> pd.Series:
        return series.map(
            lambda levels: find_segment_starts(np.log1p(levels), min_days, penalty)
        )

    series_df = daily_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("reading_date", "level"))).alias("days")
    )
    exploded_df = series_df.select(
        *keys,
        F.posexplode(
            F.arrays_zip("days", segment_starts_udf("days.level").alias("start"))
        )
    )
    segmented_df = exploded_df.select(
        *keys, "col.days.reading_date", "col.days.level", "col.start"
    )
    segment_window = Window.partitionBy(*keys, "start")
    segment_stats = {
        "period_start": F.min("reading_date").over(segment_window),
        "period_mean": F.avg("level").over(segment_window),
    }
    return segmented_df.withColumns(segment_stats).drop("start")
