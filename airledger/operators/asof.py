"""As-of join: match each row to the latest observation at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.clock import HOURS_PER_DAY, epoch_hour, within_hours
from airledger.operators.joins import lookup
from airledger.runtime import materialize


def asof_join(
    df: DataFrame,
    observations_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    max_age_hours: int,
    *,
    crowded: bool,
) -> DataFrame:
    """Add the latest observation's ``datetime`` and ``value`` as ``<output_col>_time`` and ``<output_col>``.

    Timestamp ties resolve to the highest value. Rows with no observation in the last ``max_age_hours``
    get nulls. Rows and observations are unioned and forward-filled, so a row never matches more than
    one observation. ``crowded`` is the skew flag passed by ``apply_by_skew``.
    """
    # Partition into time buckets. An observation near the end of a bucket is replicated into the next.
    hour = epoch_hour("datetime")
    bucket_hours = max(max_age_hours, HOURS_PER_DAY)
    bucket = F.floor(hour / bucket_hours)
    last_bucket = F.floor((hour + max_age_hours) / bucket_hours)
    right_df = observations_df.groupBy(*keys, "datetime").agg(
        F.max("value").alias("_observed")
    )
    right_df = right_df.withColumn("_block", F.explode(F.sequence(bucket, last_bucket)))

    # For skewed keys, forward-fill only the distinct timestamps and join the result back to the rows.
    left_df = df.select(*keys, "datetime").distinct() if crowded else df
    filled_df = _forward_fill(
        left_df.withColumn("_block", bucket),
        right_df,
        [*keys, "_block"],
        output_col,
        max_age_hours,
    )
    filled_df = filled_df.drop("_block")
    return (
        lookup(
            df, materialize(filled_df.dropna(subset=output_col)), [*keys, "datetime"]
        )
        if crowded
        else filled_df
    )


def _forward_fill(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    max_age_hours: int,
) -> DataFrame:
    observed = F.col("_observed")
    time_window = Window.partitionBy(*keys).orderBy(
        "datetime", observed.asc_nulls_last()
    )
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = left_df.unionByName(right_df, allowMissingColumns=True).withColumns(
        {
            "_time": F.last(
                F.when(observed.isNotNull(), F.col("datetime")), ignorenulls=True
            ).over(running_window),
            "_value": F.last(observed, ignorenulls=True).over(running_window),
        }
    )
    is_fresh = within_hours("_time", "datetime", max_age_hours)
    return filled_df.filter(observed.isNull()).select(
        *left_df.columns,
        F.when(is_fresh, F.col("_time")).alias(f"{output_col}_time"),
        F.when(is_fresh, F.col("_value")).alias(output_col),
    )
