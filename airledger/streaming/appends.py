"""Append-only streaming tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.clock import utc_period
from airledger.operators.cleaning import clean
from airledger.operators.enrichment import enrich, filter_by_station_folders
from airledger.operators.joins import fits_broadcast
from airledger.operators.versions import READING_KEY, filter_keyed_readings
from airledger.rules import DEFAULT_RULES, Rules
from airledger.schemas import MONTH_COLUMNS
from airledger.storage.parquet import (
    rebalance_by_partition,
    read_or_empty,
    enable_concurrent_writers,
)
from airledger.streaming.live_table import StreamingTable


def _append_by_month(stream_df: DataFrame, folder: str) -> StreamingTable:
    """Build a table partitioned by month. The file sink logs each batch's files, so replays do not create duplicates."""
    path = f"{folder}/current"
    enable_concurrent_writers(stream_df.sparkSession)
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*MONTH_COLUMNS)
    )
    return StreamingTable(
        stream_df.sparkSession,
        writer,
        folder,
        lambda: read_or_empty(stream_df.sparkSession, path, stream_df.schema),
    )


def ingest(
    raw: DataFrame, monitors_df: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> StreamingTable:
    """Build a table of the monitors' cleaned readings, partitioned by archive month.

    Late-arriving files are appended to existing partitions.
    """
    return _append_by_month(
        clean(filter_by_station_folders(raw, monitors_df), rules), folder
    )


def enriched(
    raw: DataFrame,
    stations_df: DataFrame,
    countries_df: DataFrame,
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> StreamingTable:
    """Build a table of all cleaned readings joined to the station and country dimensions as of stream start."""
    return _append_by_month(
        enrich(clean(raw, rules), stations_df, countries_df), folder
    )


def without_repeats(raw: DataFrame, folder: str, grain: str = "week") -> StreamingTable:
    """Build a table deduplicated by sensor, timestamp and value, however far apart the duplicates arrive.

    Each micro-batch appends only rows that are not already in the table. This also makes it idempotent:
    rows written before an interruption are not written again on retry.
    """
    spark = raw.sparkSession
    path = f"{folder}/current"
    dedup_key = [*READING_KEY, "value"]
    readings_df = filter_keyed_readings(raw).select(
        *dedup_key,
        "location_id",
        "parameter",
        utc_period("datetime", grain).alias("period"),
    )

    def append_new_rows(batch_df: DataFrame, _batch_id: int) -> None:
        grouped_df = batch_df.groupBy(*dedup_key, "period").agg(
            F.max(F.struct("location_id", "parameter")).alias("copy")
        )
        deduplicated_df = grouped_df.select(*dedup_key, "copy.*", "period").persist()
        try:
            periods = [
                period
                for (period,) in deduplicated_df.select("period").distinct().collect()
            ]
            existing_df = read_or_empty(spark, path, readings_df.schema).filter(
                F.col("period").isin(periods)
            )
            if fits_broadcast(keys_df := deduplicated_df.select(*dedup_key)):
                # Prefilter with a broadcast semi join on a small batch's keys to avoid shuffling the table.
                existing_df = existing_df.join(
                    F.broadcast(keys_df), dedup_key, "left_semi"
                )
            new_df = deduplicated_df.join(existing_df, dedup_key, "left_anti")
            rebalance_by_partition(new_df, ["period"]).write.mode("append").parquet(
                path, partitionBy="period"
            )
        finally:
            deduplicated_df.unpersist()

    writer = readings_df.writeStream.foreachBatch(append_new_rows)
    return StreamingTable(
        spark,
        writer,
        folder,
        lambda: read_or_empty(spark, path, readings_df.schema).drop("period"),
    )
