"""Feature store maintenance and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.functions.instants import parse_any_zone
from featuretide.jobs.ingest import (
    DeadLetterTable,
    write_landing_zone,
    quarantine_null_keys,
)
from featuretide.jobs.merging import merge_messages, initialize_table
from featuretide.operators.decoding import decode_features
from featuretide.operators.encoding import encode_features
from featuretide.operators.features import FEATURE_KEY
from featuretide.operators.joins import join_on
from featuretide.operators.serving import (
    build_feature_vectors,
    filter_keyed_records,
    get_latest_values,
)
from featuretide.sources.inputs import FEATURE_MESSAGES
from featuretide.sources.stored import KeyedTable, SnapshotTable
from featuretide.sources.topics import Topic


def compact_store(records: DataFrame, folder: str) -> DataFrame:
    """Write the latest record per key to `folder`/compacted and return compaction statistics per feature."""
    latest = get_latest_values(
        quarantine_null_keys(records, "entity_id", folder)
    ).select(*records.columns)
    compacted = SnapshotTable(records.sparkSession, f"{folder}/compacted").replace(
        latest
    )
    stats_before = records.groupBy("feature_name").agg(
        F.count("*").alias("records_before"),
        F.count_if(F.col("entity_id").isNull()).alias("keyless"),
    )
    stats_after = compacted.groupBy("feature_name").agg(
        F.count("*").alias("records_after"),
        F.min("arrived_at").alias("oldest_kept"),
        F.max("arrived_at").alias("newest_kept"),
    )
    return (
        join_on(stats_before, stats_after, ["feature_name"], "left", match_nulls=True)
        .fillna(0, "records_after")
        .withColumn(
            "superseded",
            F.col("records_before") - F.col("keyless") - F.col("records_after"),
        )
        .select(
            *stats_before.columns,
            "superseded",
            "records_after",
            "oldest_kept",
            "newest_kept",
        )
    )


def publish_records(records: DataFrame, topic: Topic) -> None:
    """Publish each record that has an entity ID as a keyed message, normalizing the `computed_at` format."""
    normalized = filter_keyed_records(records).withColumn(
        "computed_at", parse_any_zone(F.col("computed_at"))
    )
    topic.publish(
        encode_features(normalized).withColumnRenamed("record_id", "message_id")
    )


def export_vectors(records: DataFrame, path: str) -> DataFrame:
    """Overwrite the snapshot at `path` with one typed row per entity, sorted by entity ID within each file."""
    vectors = build_feature_vectors(records).sortWithinPartitions("entity_id")
    return SnapshotTable(records.sparkSession, path).replace(vectors)


class LatestValues:
    """A stored table with the latest value per entity and feature."""

    SCHEMA = (
        "entity_id string, feature_name string, feature_value string, previous_value string, "
        "computed_at timestamp, updated_at timestamp, change_kind string"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._table = KeyedTable(spark, f"{folder}/latest", self.SCHEMA, FEATURE_KEY)
        self.quarantine = DeadLetterTable(
            spark, f"{folder}/quarantine", FEATURE_MESSAGES.schema
        )

    def start_from(self, records: DataFrame) -> None:
        """Seed the table with the latest log record per key. No-op if the table already exists."""
        latest = get_latest_values(records).withColumns(
            {
                "previous_value": F.col("feature_value"),
                "computed_at": parse_any_zone(F.col("computed_at")),
            }
        )
        initialize_table(self._table, latest)

    def apply(self, messages: DataFrame) -> DataFrame:
        """Upsert valid feature messages and return the quarantined ones. `previous_value` keeps its initial value."""
        landed = write_landing_zone(
            decode_features(messages), f"{self._folder}/messages"
        )
        merge_messages(self._table, landed.accepted, unchanged=["previous_value"])
        return self.quarantine.upsert(landed.quarantined)

    def read(self) -> DataFrame:
        return self._table.read()
