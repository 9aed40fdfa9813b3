"""A wrapper that pairs a streaming writer with its output table."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airledger.storage.files import exists, read_text, write_text


@dataclass(frozen=True)
class StreamingTable:
    """A table stored under ``folder`` together with its streaming query's checkpoint.

    Micro-batches are identified by batch ID, which resets with a new checkpoint. The table therefore
    records its query ID and rejects any other query, to avoid skipping or duplicating batches.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def follow(self, interval: str = "5 minutes") -> StreamingQuery:
        """Process new files at the given trigger interval until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options) -> StreamingQuery:
        checkpoint_path = f"{self.folder}/checkpoint"
        query_id_path = f"{self.folder}/_STREAM"
        stored_query_id = (
            read_text(self.spark, query_id_path)
            if exists(self.spark, query_id_path)
            else ""
        )
        if stored_query_id and stored_query_id != self._stream_id(checkpoint_path):
            raise RuntimeError(
                f"{self.folder} belongs to stream {stored_query_id}: restore its checkpoint or use a new folder"
            )
        query = (
            self.writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )
        if not stored_query_id:
            write_text(self.spark, query_id_path, str(query.id))
        return query

    def _stream_id(self, checkpoint_path: str) -> str | None:
        metadata_path = f"{checkpoint_path}/metadata"
        return (
            json.loads(read_text(self.spark, metadata_path))["id"]
            if exists(self.spark, metadata_path)
            else None
        )
