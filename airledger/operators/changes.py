"""Diff two snapshots of a table.

The snapshots are unioned and aggregated rather than joined. This makes the comparison null-safe, counts
duplicate rows instead of fanning them out, and lets partial aggregation reduce hot keys before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.operators.joins import lookup
from airledger.runtime import materialize

_COUNT_COLUMNS = ("n_before", "n_after", "n_removed", "n_added")


@dataclass(frozen=True)
class MonitorLossLimit:
    """Maximum monitor loss per country and refresh: the fraction ``share`` or the count ``spared``, whichever is larger."""

    share: float = 0.5
    spared: int = 2

    def exceeded(self, n_lost: Column, n_before: Column) -> Column:
        """Return whether losing ``n_lost`` of ``n_before`` monitors exceeds the limit."""
        return (n_lost > self.spared) & (n_lost > n_before * self.share)


def _union_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    return before_df.withColumn("_later", F.lit(False)).unionByName(
        after_df.withColumn("_later", F.lit(True))
    )


def _row_hash_columns(columns: Sequence[str]) -> list[Column]:
    # xxhash64 skips nulls, so without null flags a value could shift to the next column undetected.
    hash_inputs = [*columns, *[F.col(name).isNull() for name in columns]]
    return [
        F.xxhash64(F.lit(hash_col), *hash_inputs).alias(hash_col)
        for hash_col in ("_high", "_low")
    ]


def row_changes_by_block(
    before_df: DataFrame, after_df: DataFrame, group_cols: Sequence[str], block_col: str
) -> DataFrame:
    """Compute ``row_changes`` when changes are concentrated in a few values of ``block_col``, such as a few stations.

    Each block of a group is first compared by row count and by checksums of its row hashes, which are
    aggregated map-side. Only the rows of blocks that differ are shuffled.
    """
    is_after, (hash_high, hash_low) = F.col("_later"), map(F.col, ("_high", "_low"))
    block_key = F.xxhash64(*group_cols, block_col).alias("_block")
    hashed_df = _union_snapshots(before_df, after_df).select(
        *group_cols, block_key, is_after, *_row_hash_columns(before_df.columns)
    )
    # Split the hash into 32-bit chunks so they can be summed without overflow.
    hash_chunks = [
        chunk
        for half in (hash_high, hash_low)
        for chunk in (F.shiftright(half, 32), half.bitwiseAND(2**32 - 1) - 2**31)
    ]
    checksum_mismatches = [
        F.sum(F.when(is_after, chunk).otherwise(-chunk)) != 0 for chunk in hash_chunks
    ]
    n_before = F.count_if(~is_after)
    n_after = F.count_if(is_after)
    is_changed = reduce(or_, checksum_mismatches, n_before != n_after).alias("differs")
    blocks_df = materialize(
        hashed_df.groupBy(*group_cols, "_block").agg(
            n_before.alias("n_before"), n_after.alias("n_after"), is_changed
        )
    )
    changed_blocks_df = blocks_df.filter("differs").select("_block").distinct()
    filtered_dfs = [
        lookup(df.select("*", block_key), changed_blocks_df, ["_block"], "left_semi")
        for df in (before_df, after_df)
    ]
    counts = row_changes(*[df.drop("_block") for df in filtered_dfs], group_cols).drop(
        "n_before", "n_after"
    )
    counts = blocks_df.unionByName(counts, allowMissingColumns=True).groupBy(
        *group_cols
    )
    return counts.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS]
    )


def row_changes(
    before_df: DataFrame, after_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the row counts ``n_before``, ``n_after``, ``n_removed`` and ``n_added`` per group.

    An updated row counts as one removal and one addition. Rows are compared by a 128-bit hash, which is
    shuffled in place of the full row.
    """
    is_after = F.col("_later")
    n_before = F.col("was")
    n_after = F.col("now")
    hash_counts = _union_snapshots(before_df, after_df).groupBy(
        *group_cols, *_row_hash_columns(before_df.columns)
    )
    hash_counts = hash_counts.agg(
        F.count_if(~is_after).alias("was"), F.count_if(is_after).alias("now")
    )
    return hash_counts.groupBy(*group_cols).agg(
        F.sum(n_before).alias("n_before"),
        F.sum(n_after).alias("n_after"),
        F.sum(n_before - F.least(n_before, n_after)).alias("n_removed"),
        F.sum(n_after - F.least(n_before, n_after)).alias("n_added"),
    )


def station_changes(
    before_df: DataFrame,
    after_df: DataFrame,
    limit: MonitorLossLimit = MonitorLossLimit(),
) -> DataFrame:
    """Diff two station snapshots per ``country_code``, flagging excessive monitor loss as ``suspect``.

    A station counts once for each country that lists it, and is a monitor there if any record marks it as one.
    A monitor is lost if the country no longer lists it or it is no longer a monitor. Records without an id are dropped.
    """
    is_after = F.col("_later")
    is_monitor = F.coalesce("is_monitor", F.lit(False))
    records_df = _union_snapshots(before_df, after_df).dropna(subset="location_id")
    stations_df = records_df.groupBy("country_code", "location_id").agg(
        F.bool_or(~is_after).alias("was_listed"),
        F.bool_or(is_after).alias("is_listed"),
        F.bool_or(~is_after & is_monitor).alias("was_monitor"),
        F.bool_or(is_after & is_monitor).alias("is_monitor"),
    )
    countries_df = stations_df.groupBy("country_code").agg(
        F.count_if("was_listed").alias("n_before"),
        F.count_if("is_listed").alias("n_after"),
        F.count_if(~F.col("is_listed")).alias("n_vanished"),
        F.count_if(~F.col("was_listed")).alias("n_new"),
        F.count_if("was_monitor").alias("monitors_before"),
        F.count_if(F.col("was_monitor") & ~F.col("is_monitor")).alias("monitors_lost"),
    )
    # Stations are fetched per country, so those without a country cannot indicate a failed fetch.
    exceeds_limit = limit.exceeded(F.col("monitors_lost"), F.col("monitors_before"))
    return countries_df.withColumn(
        "suspect", F.col("country_code").isNotNull() & exceeds_limit
    )
