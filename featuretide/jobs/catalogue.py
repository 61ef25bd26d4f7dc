"""Jobs that publish, compact and store the content catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.jobs.ingest import (
    DeadLetterTable,
    write_landing_zone,
    quarantine_null_keys,
)
from featuretide.jobs.merging import merge_messages, initialize_table
from featuretide.operators.decoding import decode_metadata
from featuretide.operators.encoding import encode_metadata
from featuretide.operators.metadata import compact_messages, get_current_versions
from featuretide.sources.inputs import METADATA_MESSAGES
from featuretide.sources.stored import KeyedTable, SnapshotTable
from featuretide.sources.topics import Topic


def publish_catalogue(metadata: DataFrame, topic: Topic, output_dir: str) -> None:
    """Publish every metadata version as a keyed message, preserving arrival order."""
    messages = encode_metadata(quarantine_null_keys(metadata, "content_id", output_dir))
    topic.publish(messages.withColumnRenamed("version_id", "message_id"))


def compact_topic(messages: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest message per key to `output_dir`/compacted, leaving the source unchanged."""
    compacted = compact_messages(
        quarantine_null_keys(messages, "message_key", output_dir)
    )
    return SnapshotTable(messages.sparkSession, f"{output_dir}/compacted").replace(
        compacted
    )


class ContentLookup:
    """A persistent lookup table of each content item's current category and creator."""

    SCHEMA = (
        "content_id string, category string, creator_id string, updated_at timestamp, change_kind string, "
        "deleted boolean"
    )

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._folder = output_dir
        self._table = KeyedTable(
            spark, f"{output_dir}/lookup", self.SCHEMA, ["content_id"]
        )
        self.quarantine = DeadLetterTable(
            spark, f"{output_dir}/quarantine", METADATA_MESSAGES.schema
        )

    def start_from(self, metadata: DataFrame) -> None:
        """Initialize the table with the latest version of each item, unless the table already exists."""
        current = get_current_versions(metadata, "category", "creator_id", "arrived_at")
        initialize_table(self._table, current.withColumn("deleted", F.lit(False)))

    def apply(self, messages: DataFrame) -> DataFrame:
        """Merge inserts, updates and deletes by `message_key`, and return the quarantined messages."""
        reason = F.when(F.col("message_key").isNull(), "no_key").otherwise(
            F.col("reason")
        )
        decoded = decode_metadata(messages).withColumns(
            {"content_id": F.col("message_key"), "reason": reason}
        )
        landed = write_landing_zone(decoded, f"{self._folder}/messages")
        merge_messages(self._table, landed.accepted)
        return self.quarantine.upsert(landed.quarantined)

    def read(self) -> DataFrame:
        """Return the active items. Deletes are soft, so re-adding an item counts as an update."""
        return self._table.read().filter(~F.col("deleted")).drop("deleted")
