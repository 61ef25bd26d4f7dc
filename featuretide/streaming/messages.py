"""Union the event and metadata streams so that a single checkpoint covers both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.operators.decoding import (
    BadTime,
    accepted,
    decode_events,
    decode_versions,
    filter_rejected,
)
from featuretide.sources.stored import AppendTable

EVENTS = "events"
METADATA = "metadata"


def merge_streams(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Union both streams, tagging each row with its source `topic`."""
    return events.withColumn("topic", F.lit(EVENTS)).unionByName(
        metadata.withColumn("topic", F.lit(METADATA)), allowMissingColumns=True
    )


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch from `merge_streams` into events and metadata."""
    return batch.filter(F.col("topic") == EVENTS), batch.filter(
        F.col("topic") == METADATA
    )


def decode_and_merge_topics(
    event_messages: DataFrame,
    metadata_messages: DataFrame,
    bad_time: BadTime = BadTime.ARRIVAL,
    strict: bool = False,
) -> DataFrame:
    """Decode and merge the raw topics. Only the content ID and category are needed from the metadata."""
    events = decode_events(event_messages, bad_time, strict).drop("message_key")
    versions = decode_versions(metadata_messages).drop(
        "shard_no", "message_key", "creator_id", "publish_timestamp"
    )
    return drop_valid_payloads(merge_streams(events, versions))


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out valid messages' payloads to keep cached micro-batches small. Only the quarantine needs payloads."""
    return decoded.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


class Quarantine(AppendTable):
    """Dead-letter table of a streaming job's invalid messages, with their raw payload and rejection reason."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "topic string, message_id bigint, arrived_at timestamp, reason string, payload string"
        super().__init__(spark, path, schema)

    def sift(self, decoded: DataFrame, label: str) -> DataFrame:
        """Quarantine a micro-batch's invalid messages and return the valid ones."""
        self.append(filter_rejected(decoded), label)
        return accepted(decoded)
