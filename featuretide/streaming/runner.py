"""Base class for configuring and starting streaming queries."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from featuretide.functions.instants import format_interval
from featuretide.session import get_shuffle_partitions
from featuretide.sources.folders import Folder
from featuretide.sources.stored import StoredTable
from featuretide.streaming.backlog import BacklogProcessor, BatchHandler
from featuretide.workspace import scratch_scope

# RocksDB keeps state off the JVM heap, and changelog checkpointing uploads only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob:
    """A job that stores its checkpoint, state and output in `folder`. Restart with the same folder to resume.

    With a trigger `interval`, the job runs until stopped; otherwise it processes the available data and exits.
    `definition` holds the settings that the state depends on, which must not change between restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: timedelta | None = None,
        **definition: object,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.interval = interval
        self._definition = json.dumps(definition, default=str, sort_keys=True)

    def _start_batches(
        self, stream_df: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and a label that is stable across retries."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, f"batch-{batch_id}")

        return self._start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def _start_in_order(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        time_cols: Sequence[str] = ("arrived_at",),
    ) -> StreamingQuery:
        """Like `_start_batches`, but in arrival order, given by each row's first non-null value in `time_cols`."""

        def process_chunk(chunk_df: DataFrame, label: str) -> None:
            with scratch_scope(self.spark):
                handler(chunk_df, label)

        backlog = BacklogProcessor(
            self.spark, f"{self.folder}/backlog", F.coalesce(*time_cols), process_chunk
        )
        return self._start_batches(stream_df, backlog.work_through)

    def _start_updates(
        self, aggregated_df: DataFrame, table: StoredTable, write_batch: BatchHandler
    ) -> StreamingQuery:
        """Run a streaming aggregation in update mode, writing the changed rows to `table` with `write_batch`."""

        def process_batch(updates_df: DataFrame, label: str) -> None:
            if label in table.labels():
                # The batch is already written, but Spark only commits its state if the batch is consumed.
                updates_df.write.format("noop").mode("append").save()
            else:
                write_batch(updates_df, label)

        return self._start_batches(aggregated_df, process_batch, output_mode="update")

    def _start_file_sink(
        self, stream_df: DataFrame, path: str, *partition_by: str
    ) -> StreamingQuery:
        """Append the stream to Parquet files. The sink's metadata log guarantees exactly-once output."""
        writer = stream_df.writeStream.format("parquet").option("path", path)
        return self._start(
            writer.partitionBy(*partition_by) if partition_by else writer
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        defaults = {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark)),
        }
        checkpoint_path = f"{self.folder}/checkpoint"
        definition_file = Folder(self.spark, f"{self.folder}/definition.json")
        saved_definition = definition_file.read_text()
        if saved_definition:
            self._check_resumable(saved_definition, checkpoint_path)
        with _use_default_settings(self.spark, defaults):
            query = writer.option("checkpointLocation", checkpoint_path).start()
        if not saved_definition:
            definition_file.write_text(self._definition)
        return query

    def _check_resumable(self, saved_definition: str, checkpoint_path: str) -> None:
        if saved_definition != self._definition:
            raise ValueError(
                f"{self.folder} was started with {saved_definition}, not {self._definition}"
            )
        # Without the checkpoint, batch IDs would restart at 0 and new batches would be skipped as already written.
        if not Folder(self.spark, checkpoint_path).exists():
            raise ValueError(
                f"{self.folder} has lost its checkpoint; start again in a new folder"
            )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` to unset keys. A query copies the session config at startup, so it retains them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
