"""A common interface for Kafka and file-backed message topics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.session import get_shuffle_partitions
from featuretide.sources.inputs import MESSAGE_ARRIVAL_ORDER
from featuretide.sources.stored import SnapshotTable, StreamableTable

MESSAGE_SCHEMA = "message_id bigint, shard_no int, arrived_at timestamp, message_key string, payload string"

# The default names of the event, metadata and feature topics.
TOPIC_NAMES = ("user-events", "content-metadata", "feature-store")

# Maximum messages per micro-batch when reading a Kafka backlog, to limit reprocessing after a restart.
MESSAGES_PER_BATCH = 100_000_000

_MAX_SHARDS = 1 << 16


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all available messages as a batch with `MESSAGE_SCHEMA`."""

    def stream_from_earliest(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""

    def stream_from_latest(self, consumer: str) -> DataFrame:
        """Stream messages that arrive after `consumer` first starts. Restarts resume from the last position."""

    def publish(
        self,
        messages: DataFrame,
        label: str | None = None,
        order: Sequence[str] = MESSAGE_ARRIVAL_ORDER,
    ) -> None:
        """Publish each row's `payload` and optional `message_key`, sorted by `order` within each key."""


class FolderTopic:
    """A topic backed by Parquet files. Publishing is idempotent per label."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._log = StreamableTable(spark, f"{path}/messages", MESSAGE_SCHEMA)

    def publish(
        self,
        messages: DataFrame,
        label: str | None = None,
        order: Sequence[str] = MESSAGE_ARRIVAL_ORDER,
    ) -> None:
        """Publish messages, assigning a new `arrived_at` and `message_id` unless `order` is the arrival order.

        With arrival order and no label, already published messages are skipped, so a growing log can be republished.
        """
        messages = _ensure_message_key(messages)
        if tuple(order) != MESSAGE_ARRIVAL_ORDER:
            arrival_columns = {
                "arrived_at": F.current_timestamp(),
                "message_id": F.monotonically_increasing_id(),
            }
            messages = _partition_and_sort_by_key(messages, order).withColumns(
                arrival_columns
            )
        elif label is None:
            published_df = self.read().select(*MESSAGE_ARRIVAL_ORDER)
            messages = messages.join(
                published_df.hint("merge"), list(MESSAGE_ARRIVAL_ORDER), "left_anti"
            )
        if "shard_no" not in messages.columns:
            messages = messages.withColumn("shard_no", F.lit(0))
        self._log.append(messages, label)

    def read(self) -> DataFrame:
        return self._log.read()

    def stream_from_earliest(self) -> DataFrame:
        return self._log.stream()

    def stream_from_latest(self, consumer: str) -> DataFrame:
        position_table = SnapshotTable(self.spark, f"{self.path}/consumers/{consumer}")
        position_df = self.spark.range(1, numPartitions=1).select(
            F.lit(self._log.position()).alias("position")
        )
        [(start_position,)] = position_table.replace(position_df, "start").collect()
        return self._log.stream(start_position)


class KafkaTopic:
    """A Kafka topic. Requires spark-sql-kafka. Delivery is at-least-once: a retried micro-batch may be sent twice."""

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        # Without `minPartitions`, a single task would read and decode each Kafka partition, regardless of size.
        min_partitions = str(get_shuffle_partitions(spark))
        self.options = {
            "kafka.bootstrap.servers": brokers,
            "minPartitions": min_partitions,
            **(options or {}),
        }

    def publish(
        self,
        messages: DataFrame,
        label: str | None = None,
        order: Sequence[str] = MESSAGE_ARRIVAL_ORDER,
    ) -> None:
        ordered_df = (
            _partition_and_sort_by_key(messages, order)
            if "message_key" in messages.columns
            else _ensure_message_key(messages)
        )
        records = ordered_df.select(
            F.col("message_key").alias("key"), F.col("payload").alias("value")
        )
        records.write.save(format="kafka", topic=self.name, **self.options)

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", subscribe=self.name, **self.options)
        )

    def stream_from_earliest(self) -> DataFrame:
        return self._stream(startingOffsets="earliest")

    def stream_from_latest(self, consumer: str) -> DataFrame:
        return self._stream(startingOffsets="latest", groupIdPrefix=consumer)

    def _stream(self, **options: str) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH),
            **options,
            **self.options,
        }
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", subscribe=self.name, **options)
        )


class Topics(NamedTuple):
    """The input and output topics of the feature job."""

    events: Topic
    metadata: Topic
    features: Topic

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, names: Sequence[str] = TOPIC_NAMES
    ) -> Topics:
        return cls(*(FolderTopic(spark, f"{folder}/{name}") for name in names))

    @classmethod
    def on_kafka(
        cls,
        spark: SparkSession,
        brokers: str,
        names: Sequence[str] = TOPIC_NAMES,
        options: Mapping[str, str] | None = None,
    ) -> Topics:
        return cls(*(KafkaTopic(spark, brokers, name, options) for name in names))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to `MESSAGE_SCHEMA`. The topic should use `LogAppendTime` timestamps."""
    return records.select(
        (F.col("offset") * _MAX_SHARDS + F.col("partition")).alias("message_id"),
        F.col("partition").alias("shard_no"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
    )


def _ensure_message_key(messages: DataFrame) -> DataFrame:
    if "message_key" in messages.columns:
        return messages
    return messages.withColumn("message_key", F.lit(None).cast("string"))


def _partition_and_sort_by_key(messages: DataFrame, order: Sequence[str]) -> DataFrame:
    """Partition by key and sort by `order`. Kafka preserves send order per key, so each key needs a single task."""
    return messages.repartition("message_key").sortWithinPartitions(*order)
