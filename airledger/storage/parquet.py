"""Utilities for reading and overwriting plain Parquet tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.runtime import create_small_df
from airledger.storage.files import exists

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES_PER_TASK = 32


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType, base_path: str | None = None
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist.

    ``path`` may be a single partition of ``base_path``.
    """
    if not exists(spark, path):
        return create_small_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base_path or path)
        .parquet(path)
        .select(*schema.names)
    )


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small output files. Spark splits oversized partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task keep one file open per output partition, unless the session already configures this.

    By default a task first sorts its rows by partition, which buffers them uncompressed in memory and then spills.
    A task that exceeds the open file limit falls back to sorting its remaining rows.
    """
    if spark.conf.get(_OPEN_FILES, None) is None:
        spark.conf.set(_OPEN_FILES, str(_OPEN_FILES_PER_TASK))


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table and read it back. The schema is preserved even if the table is empty."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return read_or_empty(df.sparkSession, path, df.schema)


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that gets its row count after the write, without a second scan."""
    observation = Observation()
    return (
        df.observe(observation, F.count("*").alias("n_rows")),
        lambda: observation.get["n_rows"],
    )
