"""Deterministic stratified sampling with a fixed sample size per stratum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _exponential_sort_key(row_hash: Column, draw_index: Column) -> Column:
    """Return an exponentially distributed value that depends only on the row hash and the draw index."""
    return -F.log(
        (F.shiftrightunsigned(F.xxhash64(row_hash, draw_index), 11) + 1) / 2.0**53
    )


def stratified_sample(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows per stratum, or all if it has fewer, adding ``stratum_rows`` and ``weight``.

    Each row gets a hash-based exponential sort key and each stratum keeps the smallest, so the sample
    is unaffected by input order or task retries. Duplicate rows are collapsed to a count: among ``c``
    copies, the ``i``-th smallest key is the previous one plus a new exponential draw divided by
    ``c - i + 1``, and only the first ``sample_size`` of them can be selected.
    """
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    copies = F.col("_copies")
    row_hash = F.xxhash64(*df.columns, F.lit(seed))
    nth_sort_key = F.aggregate(
        F.sequence(F.lit(1), F.col("_nth")),
        F.lit(0.0),
        lambda acc, i: acc + _exponential_sort_key(row_hash, i) / (copies - i + 1),
    )
    candidates = row_counts.withColumn(
        "_nth",
        F.explode(
            F.sequence(F.lit(1), F.least(copies, F.lit(sample_size)).cast("int"))
        ),
    )
    keyed = candidates.withColumn(
        "_wait",
        F.when(copies == 1, _exponential_sort_key(row_hash, F.lit(1))).otherwise(
            nth_sort_key
        ),
    )
    # Spark keeps only the top ``sample_size`` rows per stratum in each task before shuffling for this window.
    row_num = F.row_number().over(
        Window.partitionBy(*keys).orderBy("_wait", *df.columns)
    )
    sampled = (
        keyed.withColumn("_place", row_num)
        .filter(F.col("_place") <= sample_size)
        .select(*df.columns)
    )
    stratum_sizes = row_counts.groupBy(F.struct(*keys).alias("_stratum")).agg(
        F.sum(copies).alias("stratum_rows")
    )
    with_sizes = (
        sampled.withColumn("_stratum", F.struct(*keys))
        .join(stratum_sizes, "_stratum")
        .drop("_stratum")
    )
    return with_sizes.withColumn(
        "weight", F.col("stratum_rows") / F.least("stratum_rows", F.lit(sample_size))
    )
