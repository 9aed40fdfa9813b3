"""Exact distances between two distributions, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import lookup_groups
from airledger.runtime import materialize


def distribution_distances(
    counts: DataFrame, keys: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Return the sample sizes, ``ks_distance`` and ``area_distance`` for each group that has both samples.

    In ``counts``, ``left_col`` and ``right_col`` hold the frequency of ``value`` in each sample; a
    value may span several rows. The distances are the maximum difference between the two empirical
    CDFs (Kolmogorov-Smirnov) and the area between them (Wasserstein).

    Values are range-partitioned so that no task has to process a whole group. Per-range aggregates
    provide each range's cumulative sum offsets and the first value of the next range.
    """
    value = F.col("value")
    count_cols = (left_col, right_col)
    range_keys = [*keys, "_range"]
    ranges = materialize(
        counts.repartitionByRange(*keys, value).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals = ranges.groupBy(*range_keys).agg(
        F.min(value).alias("_first"), *[F.sum(c).alias(c) for c in count_cols]
    )
    group_window = Window.partitionBy(*keys)
    offsets = totals.select(
        *range_keys,
        F.lead("_first").over(group_window.orderBy("_range")).alias("_next"),
        *[
            (F.sum(c).over(group_window.orderBy("_range")) - F.col(c)).alias(
                f"{c}_before"
            )
            for c in count_cols
        ],
        *[F.sum(c).over(group_window).alias(f"{c}_size") for c in count_cols],
    )
    valid_offsets = materialize(
        offsets.filter(F.least(f"{left_col}_size", f"{right_col}_size") > 0)
    )
    range_window = Window.partitionBy(*range_keys).orderBy(value)
    cdfs = [
        (F.col(f"{c}_before") + F.sum(c).over(range_window)) / F.col(f"{c}_size")
        for c in count_cols
    ]
    cdf_steps = lookup_groups(ranges, valid_offsets, range_keys).withColumns(
        {
            "_gap": F.abs(cdfs[0] - cdfs[1]),
            "_width": F.coalesce(F.lead(value).over(range_window), "_next", value)
            - value,
        }
    )
    return cdf_steps.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in count_cols],
        F.max("_gap").alias("ks_distance"),
        F.sum(F.col("_gap") * F.col("_width")).alias("area_distance"),
    )
