"""Atomic partition replacement for Parquet tables, using double buffering.

Each partition, ``column=value``, has up to two copies, ``copy=0`` and ``copy=1``, and a manifest records
which is active. A writer fills the inactive copies and then publishes a new manifest. As a result, a failed
write leaves the table intact, a partition can be computed from its own active copy, and storage is
limited to two copies per partition.

Each manifest version is a separate file in ``commits``, created atomically and only once. This provides
optimistic concurrency control: if two writers start from the same version, the second commit is rejected.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airledger.runtime import create_small_df
from airledger.storage.files import (
    create_text_if_absent,
    exists,
    find_last_filename,
    read_text,
)
from airledger.storage.parquet import enable_concurrent_writers

# Maps each partition value, as a string, to its active copy.
ActiveCopies = Mapping[str, int]


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has modified the data being replaced. None of the rejected write is visible."""


class VersionUnavailableError(LookupError):
    """Raised when the requested version or its data is not available."""


def get_commits_path(table_path: str) -> str:
    """Return the directory that holds the manifest versions."""
    return f"{table_path}/commits"


def load_latest_manifest(spark: SparkSession, table_path: str) -> dict:
    """Load the latest manifest under ``table_path``. Its ``version`` is 0 if none has been published."""
    filename = find_last_filename(spark, get_commits_path(table_path), ".json")
    return (
        json.loads(read_text(spark, f"{get_commits_path(table_path)}/{filename}"))
        if filename
        else {"version": 0}
    )


def load_manifest_version(spark: SparkSession, table_path: str, version: int) -> dict:
    """Load a specific version of the manifest under ``table_path``."""
    if not exists(spark, manifest_path := _get_version_path(table_path, version)):
        raise VersionUnavailableError(f"{table_path} has no version {version}")
    return json.loads(read_text(spark, manifest_path))


def _get_version_path(table_path: str, version: int) -> str:
    return f"{get_commits_path(table_path)}/{version:012d}.json"


def publish(spark: SparkSession, table_path: str, manifest: dict) -> dict:
    """Commit an updated manifest as the version after the one it was loaded from, and return the new manifest."""
    new_manifest = manifest | {"version": manifest["version"] + 1}
    if not create_text_if_absent(
        spark,
        _get_version_path(table_path, new_manifest["version"]),
        json.dumps(new_manifest),
    ):
        raise ConcurrentWriteError(
            f"{table_path} has changed since its version {manifest['version']} was read"
        )
    return new_manifest


def get_inactive_copy(active_copies: ActiveCopies, partition: str) -> int:
    """Return the copy of a partition that is not visible to readers of the current manifest."""
    return 1 - active_copies.get(partition, 1)


def get_copy_path(
    table_path: str, partition_column: str, partition: str, copy: int
) -> str:
    """Return the path of one copy of a partition."""
    return f"{table_path}/{partition_column}={partition}/copy={copy}"


def read_parts(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    partition_column: str,
    copies: ActiveCopies,
) -> DataFrame:
    """Read the given partition copies. ``schema`` must include ``partition_column``."""
    if not copies:
        return create_small_df(spark, [], schema)
    copy_paths = [
        get_copy_path(table_path, partition_column, partition, copy)
        for partition, copy in copies.items()
    ]
    return (
        spark.read.schema(schema)
        .option("basePath", table_path)
        .parquet(*copy_paths)
        .select(*schema.names)
    )


def write_parts(
    df: DataFrame, table_path: str, partition_column: str, active_copies: ActiveCopies
) -> dict[str, int]:
    """Write each non-empty partition to its inactive copy, and return the copies written.

    ``partition_column`` must be a string column.
    """
    copy_col = (
        F.col(partition_column)
        .isin(
            [
                partition
                for partition in active_copies
                if get_inactive_copy(active_copies, partition)
            ]
        )
        .cast("int")
    )
    enable_concurrent_writers(df.sparkSession)
    observation = Observation()
    observed_df = df.withColumn("copy", copy_col).observe(
        observation, F.collect_set(partition_column).alias("parts")
    )
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(table_path, partitionBy=[partition_column, "copy"])
    return {
        partition: get_inactive_copy(active_copies, partition)
        for partition in observation.get["parts"]
    }
