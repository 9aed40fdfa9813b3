"""Joins between a large, possibly skewed fact table and a dimension table of unknown size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from airledger.runtime import MAX_BROADCAST_BYTES, get_size_limit

_BYTES_PER_FIELD = 16
_MAX_HOT_KEYS = 1000
_STREAM_SALTS = 32
_MAX_SIZE_CACHE_ENTRIES = 1000
_BITS_PER_KEY = 3

_size_cache: dict[tuple, int] = {}


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        payload_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, AtomicType):
        payload_bytes = F.lit(0)
    else:
        payload_bytes = F.octet_length(F.to_json(field.name))
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + _BYTES_PER_FIELD


def _measure_size_bytes(df: DataFrame) -> int:
    """Return the size of ``df`` in bytes. Caching by plan and input files is safe, as rewritten files get new names."""
    files = df.inputFiles()
    cache_key = df.semanticHash(), df.schema.simpleString(), hash(frozenset(files))
    if (size := _size_cache.get(cache_key)) is None:
        size = df.agg(F.sum(sum(map(_estimate_field_bytes, df.schema)))).first()[0] or 0
        if len(_size_cache) >= _MAX_SIZE_CACHE_ENTRIES:
            _size_cache.clear()
        if files:
            _size_cache[cache_key] = size
    return size


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within the session's broadcast limit."""
    limit = get_size_limit(df.sparkSession, MAX_BROADCAST_BYTES)
    return limit >= 0 and _measure_size_bytes(df) <= limit


def align_key_types(
    dimension: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the dimension's join keys to the fact table's types. Keys that fail the cast become null and never match."""
    fact_schema = facts.schema
    dimension_schema = dimension.schema
    casts = {
        key: F.col(key).try_cast(fact_schema[key].dataType)
        for key in keys
        if fact_schema[key].dataType.simpleString()
        != dimension_schema[key].dataType.simpleString()
    }
    return dimension.withColumns(casts) if casts else dimension


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys``, broadcasting ``dimension`` if it fits and using a salted join otherwise.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    dimension = align_key_types(dimension, facts, keys)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(keys), how)
    return salted_join(facts, dimension, keys, how)


def lookup_groups(
    facts: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe ``lookup`` against an aggregated table, where null is a valid group key."""
    key_struct = F.struct(*keys)
    joined = lookup(
        facts.withColumn("_key", key_struct),
        groups.withColumn("_key", key_struct).drop(*keys),
        ["_key"],
        how,
    )
    return joined.drop("_key")


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Split ``df`` into possible matches and definite non-matches of the distinct ``keys``, without shuffling it.

    If ``keys`` is too large to broadcast, use a Bloom filter sized to the broadcast limit. A false positive
    lets through all rows of that key. Return ``None`` if the limit does not allow any broadcast.
    """
    key_cols = keys.columns
    keys = align_key_types(keys, df, keys.columns)
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), key_cols, "left_semi"), df.join(
            F.broadcast(keys), key_cols, "left_anti"
        )
    if (
        num_blocks := get_size_limit(df.sparkSession, MAX_BROADCAST_BYTES)
        // (2 * _BYTES_PER_FIELD)
    ) < 1:
        return None
    key_hash = F.xxhash64(*key_cols)
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bitmask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, position) for position in bit_positions],
    )
    block_id = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_blocks))
    bloom = keys.groupBy(block_id.alias("_cell")).agg(F.bit_or(bitmask).alias("_bits"))
    may_match = (block_id == F.col("_cell")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom), may_match, "left_semi"), df.join(
        F.broadcast(bloom), may_match, "left_anti"
    )


def _find_hot_key_hashes(
    facts: DataFrame, key_hash: Column, num_partitions: int
) -> list[int]:
    """Return the hashes of keys, including null, that have more rows than the average partition."""
    top_k = F.call_function("approx_top_k", key_hash, F.lit(_MAX_HOT_KEYS))
    total_rows, frequent_keys = facts.agg(F.count("*"), top_k).first()
    return [
        entry["item"]
        for entry in frequent_keys
        if entry["count"] * num_partitions > total_rows
    ]


def salted_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Shuffle join that salts hot keys to spread them over many tasks and replicates their dimension rows.

    The salt is the row hash plus the input partition ID. The hash spreads a key that is concentrated
    in a few files, and the partition ID separates duplicate rows. Unlike a random salt, it is
    deterministic when a task is retried after executor loss.
    Hot keys cannot be detected up front in a stream, so all of its keys get a small number of salts.
    """
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if facts.isStreaming:
        is_hot = F.lit(True)
        num_salts = min(num_salts, _STREAM_SALTS)
    else:
        key_hash = F.xxhash64(*keys)
        is_hot = key_hash.isin(_find_hot_key_hashes(facts, key_hash, num_salts))
    hashable_cols = [
        f"`{name}`"
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.pmod(
        F.hash(*hashable_cols).cast("long") + F.spark_partition_id(), F.lit(num_salts)
    )
    salted = facts.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated = dimension.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
