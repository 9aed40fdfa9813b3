"""Readers for the readings archive, stored as a directory tree of gzip CSV files or as a table.

A load first calls ``find`` to build a manifest of the input for the requested stations, then calls
``read`` to load selected months from that manifest.
"""

import gzip
import io
import math
import zlib
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, chain, islice
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from airledger.functions.archive_keys import RECORDS_FOLDER, station_prefix, year_prefix
from airledger.operators.enrichment import filter_by_station_folders
from airledger.rules import MONTHS
from airledger.runtime import materialize, session_default
from airledger.schemas import (
    ARCHIVE_OBJECT_SCHEMA,
    CSV_READING_SCHEMA,
    ARCHIVE_PARTITION_COLUMNS,
    MONTH_COLUMNS,
    RAW_READING_SCHEMA,
    READ_FAILURE_SCHEMA,
    STRING,
    select_fields,
    build_schema,
)
from airledger.sources.csv_lines import (
    PARSER_OPTIONS,
    filter_data_files,
    parse_lines,
    split_lines,
)

# A (year, month) pair. Rows with a null month form a separate partition, with month ``None``.
Month = tuple[int, int | None]

_ORIGIN = [*ARCHIVE_PARTITION_COLUMNS, "delivered_at"]
_BLOCK = build_schema(READ_FAILURE_SCHEMA, text=STRING)

# Errors from a corrupt or missing file. Others may be transient, so they fail the task and Spark retries it.
_DAMAGE = (gzip.BadGzipFile, EOFError, zlib.error, FileNotFoundError)

_GZIP_MAGIC = b"\x1f\x8b"
_REQUESTS_PER_TASK = 8
_FIRST_READ_BYTES = 64 << 10
_BLOCK_BYTES = 1 << 20
_BATCH_BYTES = 16 << 20
_LISTING_BATCH_ROWS = 10_000

# Target compressed bytes per task. Each file also counts a fixed open cost towards the target.
_BYTES_PER_TASK = 64 << 20
_OPEN_COST_BYTES = 16 << 10
_STATIONS_PER_TASK = 1000

# Cap the task count to avoid overloading Spark's scheduler. Beyond the cap, tasks get larger instead.
_MAX_TASKS = 100_000

# Spark uses one listing task per directory, and packs few files into a split however small they are.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
_SPLITS_PER_TASK = 32

# Make Spark's CSV source return unsplit lines. The delimiters are Unicode noncharacters, not expected in text.
_WHOLE_LINES = {
    "sep": "\ufdd0\ufdd1\ufdd2",
    "quote": "\ufdd3",
    "nullValue": "",
    "maxColumns": "100",
}
# Options that control record boundaries or drop records, and so cannot be applied line by line.
_RECORD_OPTIONS = {"multiline", "mode"}


class Archive(Protocol):
    """Source of raw readings for a load."""

    def find(
        self,
        station_ids: DataFrame,
        year: int | None = None,
        skip: Collection[Month] = (),
    ) -> DataFrame:
        """Build a manifest of the stations' input by partition, for one year or all, excluding ``skip`` months."""

    def read(self, manifest: DataFrame, months: Sequence[Month]) -> DataFrame:
        """Read the given months of the manifest: the nine CSV fields, partition columns and ``delivered_at``."""

    def read_or_report(self, manifest: DataFrame, months: Sequence[Month]) -> DataFrame:
        """Like ``read``, but report each unreadable file as one row with its partition, ``object_key`` and ``error``."""


def in_months(months: Collection[Month]) -> Column:
    """Build a predicate matching ``src_year`` and ``src_month`` to ``months`` that allows partition pruning."""
    predicate = F.lit(False)
    for year in sorted({year for year, _ in months}):
        month_predicate = F.col("src_month").isin(
            [m for y, m in months if y == year and m is not None]
        )
        if (year, None) in months:
            month_predicate |= F.col("src_month").isNull()
        predicate |= (F.col("src_year") == year) & month_predicate
    return predicate


@dataclass(frozen=True)
class TableArchive:
    """An archive backed by a table of raw readings and their partition columns."""

    rows: DataFrame

    def find(
        self,
        station_ids: DataFrame,
        year: int | None = None,
        skip: Collection[Month] = (),
    ) -> DataFrame:
        """Return a manifest with one row per non-empty partition."""
        readings_df = (
            self.rows if year is None else self.rows.where(F.col("src_year") == year)
        )
        partitions_df = (
            readings_df.select(*ARCHIVE_PARTITION_COLUMNS)
            .where(F.col("src_month").between(1, 12) & ~in_months(skip))
            .distinct()
        )
        return materialize(filter_by_station_folders(partitions_df, station_ids))

    def read(self, manifest: DataFrame, months: Sequence[Month]) -> DataFrame:
        """Return the readings for the manifest's stations in the given months."""
        month_filter = in_months(months)
        stations_df = (
            manifest.where(month_filter)
            .select(F.col("src_location_id").alias("location_id"))
            .distinct()
        )
        return filter_by_station_folders(
            self.rows.where(month_filter), stations_df
        ).select(*RAW_READING_SCHEMA.names)

    def read_or_report(self, manifest: DataFrame, months: Sequence[Month]) -> DataFrame:
        """Return the readings with null failure columns, since a table has no unreadable files to report."""
        return self.read(manifest, months).withColumns(
            dict.fromkeys(READ_FAILURE_SCHEMA.names, F.lit(None).cast(STRING))
        )


@dataclass(frozen=True)
class CsvArchive:
    """An archive of gzip CSV files under ``root``: an absolute path, or a URI such as ``s3://bucket``.

    There is about one small file per station per day, far too many for a file index on the driver.
    Instead, executors list the station directories, the manifest stays a DataFrame, and executors
    decompress its files. Spark then splits and parses the text, passing ``options`` to its CSV parser.
    """

    root: str
    anonymous: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def list_objects(
        self,
        station_ids: DataFrame,
        year: int | None = None,
        skip: Collection[Month] = (),
    ) -> DataFrame:
        """List all objects under the station directories, ignoring stations that have none.

        Month directories in ``skip`` are not listed, nor is a year directory whose months are all skipped.
        """
        station_id = F.col("location_id")
        prefix = (
            station_prefix(station_id)
            if year is None
            else year_prefix(station_id, F.lit(year))
        )
        prefixes_df = station_ids.select(prefix.alias("prefix")).distinct()
        num_tasks = _choose_task_count(
            station_ids.sparkSession, station_ids.count() / _STATIONS_PER_TASK
        )
        list_prefixes = partial(
            _list_prefixes, self.root, self.anonymous, _get_month_folders(skip)
        )
        return prefixes_df.repartition(num_tasks, "prefix").mapInArrow(
            list_prefixes, ARCHIVE_OBJECT_SCHEMA
        )

    def find(
        self,
        station_ids: DataFrame,
        year: int | None = None,
        skip: Collection[Month] = (),
    ) -> DataFrame:
        """Return a manifest with one row per data file, materialized so later steps all see the same files."""
        return materialize(
            filter_data_files(self.list_objects(station_ids, year, skip))
        )

    def read(self, manifest: DataFrame, months: Sequence[Month]) -> DataFrame:
        """Read the manifest's files for the given months, skipping each file's header."""
        return self._lines(manifest, months, strict=True).drop(
            *READ_FAILURE_SCHEMA.names
        )

    def read_or_report(self, manifest: DataFrame, months: Sequence[Month]) -> DataFrame:
        """Like ``read``, but a truncated, corrupt or missing file yields only an error row, never partial data."""
        return self._lines(manifest, months, strict=False)

    def _lines(
        self, manifest: DataFrame, months: Sequence[Month], strict: bool
    ) -> DataFrame:
        files_df = manifest.where(in_months(months)).withColumnRenamed(
            "last_modified", "delivered_at"
        )
        file_size = F.col("size_bytes")
        month_stats = (
            files_df.groupBy(*MONTH_COLUMNS)
            .agg(F.sum(file_size + _OPEN_COST_BYTES), F.max(file_size))
            .collect()
        )
        weights = {(year, month): weight for year, month, weight, _ in month_stats}
        num_tasks = _choose_task_count(
            manifest.sparkSession, sum(weights.values()) / _BYTES_PER_TASK
        )
        task_id = _assign_task_id(weights, num_tasks)

        def decompress_files(file_filter: Column) -> DataFrame:
            repartitioned_df = (
                files_df.where(file_filter)
                .select("object_key", *_ORIGIN)
                .repartitionById(num_tasks, task_id)
            )
            read_files = partial(_read_files, self.root, self.anonymous, strict)
            return repartitioned_df.mapInArrow(
                read_files,
                build_schema(select_fields(RAW_READING_SCHEMA, *_ORIGIN), _BLOCK),
            )

        blocks_df = decompress_files(file_size <= _BYTES_PER_TASK)
        if any(max_file_size > _BYTES_PER_TASK for *_, max_file_size in month_stats):
            # Gzip is not splittable, so repartition the blocks of large files to parse them in parallel.
            blocks_df = blocks_df.union(
                decompress_files(file_size > _BYTES_PER_TASK).repartition(
                    num_tasks, F.xxhash64("text")
                )
            )
        return parse_lines(
            split_lines(blocks_df, F.col("text")),
            *_ORIGIN,
            *READ_FAILURE_SCHEMA.names,
            options=self.options,
        )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader for new files of any age. By default Spark ignores those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def scan_csv_tree(
    spark: SparkSession, root: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read raw readings from all data files under ``root`` using Spark's built-in CSV source.

    This suits a drop folder, or a file system that only Hadoop supports. It indexes every file up
    front, so use ``CsvArchive`` for the full archive.
    """
    with session_default(
        spark,
        _LISTING_TASKS,
        _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    ):
        return _load_csv_tree(spark.read, root, options)


def stream_csv_tree(
    spark: SparkSession, root: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream raw readings from files arriving in a drop folder, parsed as in ``scan_csv_tree``."""
    return _load_csv_tree(create_file_stream_reader(spark), root, options)


def _load_csv_tree(
    reader: DataFrameReader | DataStreamReader,
    root: str,
    options: Mapping[str, str] | None,
) -> DataFrame:
    """Load the CSV files, using the source only to skip headers and split lines where ``options`` allow.

    The source creates a parser per file, and one wide enough for malformed lines costs more than reading
    a small file. Parsing the lines afterwards needs only one such parser per task.
    """
    parse_by_line = not _RECORD_OPTIONS & {name.lower() for name in options or {}}
    reader = reader.options(**{**PARSER_OPTIONS, **(options or {})})
    reader = (
        reader.schema("line string").options(**_WHOLE_LINES)
        if parse_by_line
        else reader.schema(CSV_READING_SCHEMA)
    )
    metadata_columns = {
        "object_key": F.regexp_extract(
            "_metadata.file_path", f"/({RECORDS_FOLDER}/[^/]*/[^/]*/[^/]*/[^/]*)$", 1
        ),
        "delivered_at": F.col("_metadata.file_modification_time"),
    }
    df = filter_data_files(
        reader.csv(root, header=True, recursiveFileLookup=True).withColumns(
            metadata_columns
        )
    )
    if not df.isStreaming:
        df = df.coalesce(
            _choose_task_count(
                df.sparkSession, df.rdd.getNumPartitions() / _SPLITS_PER_TASK
            )
        )
    return (parse_lines(df, *_ORIGIN, options=options) if parse_by_line else df).select(
        *RAW_READING_SCHEMA.names
    )


def _choose_task_count(spark: SparkSession, wanted: float) -> int:
    return max(
        spark.sparkContext.defaultParallelism, min(math.ceil(wanted), _MAX_TASKS)
    )


def _assign_task_id(weights: Mapping[Month, int], num_tasks: int) -> Column:
    """Assign each month a contiguous task range proportional to its size, and hash its files across it.

    Each task then handles few months and writes few files. Hashing avoids skew from a busy station's large files.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64("object_key"), 32) / 2**32
    total_weight = sum(weights.values())
    offset = 0
    positions = []
    for month, weight in sorted(weights.items()):
        positions.append(
            F.when(in_months([month]), (offset + hash_fraction * weight) / total_weight)
        )
        offset += weight
    return (F.coalesce(*positions, F.lit(0.0)) * num_tasks).cast("int")


def open_folder(uri: str, anonymous: bool = False) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to an Arrow file system and the directory's path within it."""
    scheme, _, rest = uri.rstrip("/").partition(":")
    if scheme in ("s3", "s3a"):
        path = rest.lstrip("/")
        return (
            fs.S3FileSystem(
                anonymous=anonymous, region=fs.resolve_s3_region(path.partition("/")[0])
            ),
            path,
        )
    if scheme == "file":
        # As in Spark, the path is taken literally and needs no percent-encoding.
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(uri.rstrip("/"))


def _prefetch(fetch: Callable, keys: pa.Array) -> Iterator:
    """Yield ``fetch`` results for ``keys`` in order. Calls are I/O-bound, so they run concurrently."""
    with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
        for chunk in batched(keys.to_pylist(), 4 * _REQUESTS_PER_TASK):
            yield from pool.map(fetch, chunk)


def _get_month_folders(months: Collection[Month]) -> frozenset[str]:
    """Return the station-relative directories of ``months`` and of any years they fully cover."""
    full_year_dirs = {
        f"year={year:04d}"
        for year, _ in months
        if all((year, month) in months for month in MONTHS)
    }
    return frozenset(
        full_year_dirs
        | {f"year={year:04d}/month={month:02d}" for year, month in months if month}
    )


def _list_folder(
    filesystem: fs.FileSystem, folder: str, skipped: frozenset[str]
) -> list[fs.FileInfo]:
    """List files under ``folder``, excluding ``skipped`` paths. Use one recursive listing if none is below it."""
    if folder in skipped:
        return []
    recursive = not any(path.startswith(f"{folder}/") for path in skipped)
    entries = filesystem.get_file_info(
        fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
    )
    subdir_listings = (
        []
        if recursive
        else [
            _list_folder(filesystem, info.path, skipped)
            for info in entries
            if not info.is_file
        ]
    )
    return [info for info in chain(entries, *subdir_listings) if info.is_file]


def _list_prefixes(
    root: str,
    anonymous: bool,
    skipped: frozenset[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """List the objects under each ``prefix``. Runs on executors."""
    filesystem, base_path = open_folder(root, anonymous)
    schema = to_arrow_schema(ARCHIVE_OBJECT_SCHEMA)

    def list_prefix(prefix: str) -> list[fs.FileInfo]:
        station_dir = f"{base_path}/{prefix.partition('year=')[0]}"
        return _list_folder(
            filesystem,
            f"{base_path}/{prefix.rstrip('/')}",
            frozenset(station_dir + name for name in skipped),
        )

    listings = (
        listing
        for batch in batches
        for listing in _prefetch(list_prefix, batch["prefix"])
    )
    objects = (
        (info.path[len(base_path) + 1 :], info.size, info.mtime)
        for info in chain.from_iterable(listings)
    )
    for rows in batched(objects, _LISTING_BATCH_ROWS):
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def _read_files(
    root: str, anonymous: bool, strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each file as ``text`` blocks, or its ``object_key`` and ``error`` if unreadable. Runs on executors."""
    filesystem, base_path = open_folder(root, anonymous)

    def open_file(key: str) -> io.BufferedReader:
        reader = io.BufferedReader(
            filesystem.open_input_stream(f"{base_path}/{key}", compression=None),
            _FIRST_READ_BYTES,
        )
        reader.peek()
        return reader

    def try_open_file(key: str) -> tuple[str, io.BufferedReader | None]:
        try:
            return key, open_file(key)
        except FileNotFoundError:
            return key, None

    def read_blocks(key: str, reader: io.BufferedReader | None) -> Iterator[tuple]:
        try:
            blocks = _iter_text_blocks(key, reader or open_file(key))
            # A file is only known to be valid once fully read. Files too large to buffer are read twice.
            buffered_blocks = list(islice(blocks, _BATCH_BYTES // _BLOCK_BYTES))
            is_large = sum(map(len, blocks)) > 0
        except _DAMAGE as error:
            if strict:
                raise OSError(f"cannot read {key}") from error
            # Use a placeholder line of empty fields so the error row survives parsing.
            return iter([(key, f"{type(error).__name__}: {error}", ",")])
        return (
            (None, None, text)
            for text in (
                _iter_text_blocks(key, open_file(key)) if is_large else buffered_blocks
            )
        )

    def build_output_batch(
        batch: pa.RecordBatch, blocks: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*blocks, strict=True)
        metadata_columns = batch.select(_ORIGIN).take(list(row_indices)).columns
        return pa.record_batch(
            [*metadata_columns, *[pa.array(c, pa.string()) for c in columns]],
            _ORIGIN + _BLOCK.names,
        )

    for batch in batches:
        pending_blocks, pending_size = [], 0
        for row_index, (key, reader) in enumerate(
            _prefetch(try_open_file, batch["object_key"])
        ):
            for block in read_blocks(key, reader):
                pending_blocks.append((row_index, *block))
                pending_size += len(block[-1])
                if pending_size >= _BATCH_BYTES:
                    yield build_output_batch(batch, pending_blocks)
                    pending_blocks, pending_size = [], 0
        if pending_blocks:
            yield build_output_batch(batch, pending_blocks)


def _iter_text_blocks(key: str, reader: io.BufferedReader) -> Iterator[str]:
    """Yield a file's text after the header in blocks of complete lines, so files of any size can be read."""
    with reader:
        is_gzipped = key.endswith(".gz") or reader.peek().startswith(_GZIP_MAGIC)
        stream = gzip.GzipFile(fileobj=reader) if is_gzipped else reader
        next((line for line in stream if line.strip()), None)
        while block := stream.read(_BLOCK_BYTES):
            yield (block + stream.readline()).decode("utf-8", errors="replace")
