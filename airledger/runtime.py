"""Spark session utilities: size limits and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.storage.files import remove_folder

SHARED_FOLDER = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = "spark.airledger.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.airledger.maxGroupRows"

_DEFAULT_LIMITS = {MAX_BROADCAST_BYTES: 64 * 1024 * 1024, MAX_GROUP_ROWS: 1_000_000}

# Directories created by ``materialize`` in the innermost ``scratch`` block.
_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return a size limit from the session config. Limits affect the query plan, never the results."""
    return int(spark.conf.get(name, str(_DEFAULT_LIMITS[name])))


@contextmanager
def session_default(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER, None) or context.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {SHARED_FOLDER} to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it also
    gives the optimizer accurate size statistics and allows column pruning downstream.
    """
    return _write_and_read_back(df, _scratch_folders.get())


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the tables that ``materialize`` wrote inside this block.

    Results needed afterwards must be persisted before exit. For that, the block yields a variant of
    ``materialize`` whose output is scoped to the enclosing block, or is retained if there is none.
    """
    parent_paths = _scratch_folders.get()
    tracked_paths = []
    token = _scratch_folders.set(tracked_paths)
    try:
        yield lambda df: _write_and_read_back(df, parent_paths)
    finally:
        _scratch_folders.reset(token)
        for path in tracked_paths:
            remove_folder(spark, path)


def _write_and_read_back(df: DataFrame, tracked_paths: list[str] | None) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    if tracked_paths is not None:
        tracked_paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a run report, without requiring a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
