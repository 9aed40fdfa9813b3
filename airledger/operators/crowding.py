"""Handle data skew by keeping very large groups out of single tasks.

A window or ``collect_list`` is the cheapest way to process a group, but it moves the whole group to
one task. ``apply_by_skew`` counts rows per key first, and routes only the oversized groups through
a second code path that distributes them across the cluster. Both paths give exact results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import lookup_groups
from airledger.runtime import MAX_GROUP_ROWS, materialize, get_size_limit

_MAX_SKEWED_KEYS = 100


def apply_by_skew(
    df: DataFrame, key: str, transform: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """Apply ``transform(subset_df, is_skewed)`` to the non-skewed and skewed values of ``key`` and union the results.

    ``key`` may be coarser than the grouping used by ``transform``, which keeps the count cheap.
    """
    max_group_rows = get_size_limit(df.sparkSession, MAX_GROUP_ROWS)
    skewed_keys_df = (
        df.groupBy(key).count().filter(F.col("count") > max_group_rows).select(key)
    )
    skewed_keys = [value for (value,) in skewed_keys_df.take(_MAX_SKEWED_KEYS + 1)]
    if not skewed_keys:
        return transform(df, False)
    if len(skewed_keys) <= _MAX_SKEWED_KEYS:
        # A literal filter is pushed down to the scan, which can then skip the other subset's row groups.
        in_skewed_keys = F.col(key).isin(
            [value for value in skewed_keys if value is not None]
        )
        is_skewed = (
            (F.col(key).isNull() | in_skewed_keys)
            if None in skewed_keys
            else (F.col(key).isNotNull() & in_skewed_keys)
        )
        subsets = df.filter(~is_skewed), df.filter(is_skewed)
    else:
        skewed_keys_df = materialize(skewed_keys_df)
        subsets = [
            lookup_groups(df, skewed_keys_df, [key], how)
            for how in ("left_anti", "left_semi")
        ]
    return transform(subsets[0], False).unionByName(transform(subsets[1], True))
