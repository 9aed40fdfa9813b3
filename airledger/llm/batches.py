"""Utilities for running NumPy code over text columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2**20
_TRANSFER_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 6 * 2**20


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def runs(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into consecutive ``(start, end)`` ranges, each smaller than ``limit`` excluding its last item."""
    if not len(sizes):
        return []
    start_offsets = np.cumsum(sizes) - sizes
    return list(
        pairwise(
            [
                0,
                *(np.flatnonzero(np.diff(start_offsets // limit)) + 1).tolist(),
                len(sizes),
            ]
        )
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by slicing ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing the bytes of ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of an array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an array that has no nulls to Python strings, replacing invalid UTF-8 with U+FFFD."""
    try:
        return texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    except pa.ArrowException:
        return [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``limit`` bytes or list elements of ``column`` each. Values are never split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy() + 1
        for start, end in runs(sizes, limit):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks, so their allocators would otherwise retain peak memory from earlier jobs.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches that Spark sends to Python at a few MiB, unless the session already sets a limit.

    Spark's default suits short rows. With long text, the JVM and Python would each hold several 64 MiB copies off-heap.
    """
    if spark.conf.get(_TRANSFER_LIMIT, None) is None:
        spark.conf.set(_TRANSFER_LIMIT, str(_TRANSFER_BYTES))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema.names)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_texts(
    df: DataFrame,
    passthrough_columns: Sequence[str | Column],
    inputs: Sequence[Column],
    result_ddl: str,
    compute: Callable[..., Sequence],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return ``passthrough_columns`` followed by the computed columns in ``result_ddl``, without a shuffle.

    ``compute`` receives one Arrow array per input and returns one column per result field. The first input, a text
    or list column, determines the batch size. A result column replaces a passthrough column of the same name.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_schema = arrow_schema(result_ddl)
    candidates = zip(
        passthrough_columns, df.select(*passthrough_columns).schema, strict=True
    )
    retained = [
        (column, field)
        for column, field in candidates
        if field.name.lower() not in result_schema.names
    ]
    retained_fields = [field for _, field in retained]
    n_retained = len(retained_fields)
    output_names = [field.name for field in retained_fields] + result_schema.names
    input_df = df.select(*[column for column, _ in retained], *inputs)
    input_df = input_df.toDF(*[f"c{i}" for i in range(n_retained + len(inputs))])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, f"c{n_retained}", batch_bytes):
            results = to_record_batch(
                compute(*batch.columns[n_retained:]), result_schema
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:n_retained], *results.columns], output_names
            )

    return input_df.mapInArrow(
        process_batches,
        StructType(retained_fields + StructType.fromDDL(result_ddl).fields),
    )
