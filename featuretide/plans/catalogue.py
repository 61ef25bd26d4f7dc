"""Content catalogue queries: the metadata topic, lookup tables and event join coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.jobs.catalogue import ContentLookup, compact_topic, publish_catalogue
from featuretide.operators.metadata import (
    get_current_versions,
    compute_join_coverage,
    build_version_history,
)
from featuretide.sources.inputs import CONTENT_METADATA, METADATA_MESSAGES, USER_EVENTS
from featuretide.sources.topics import Topics
from featuretide.workspace import new_scratch_path


def publish_content_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the catalogue as JSON messages keyed by content id, and return them as read back from the topic."""
    output_path = output_dir or new_scratch_path(spark, "topics")
    topic = Topics.in_folder(spark, output_path).metadata
    publish_catalogue(CONTENT_METADATA.read(spark, data_dir), topic, output_path)
    fields = ("category", "creator_id", "publish_timestamp")
    return topic.read().select(
        F.col("message_id").alias("version_id"),
        "message_key",
        "payload",
        F.json_tuple("payload", *fields).alias(*fields),
    )


def metadata_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of each item."""
    columns = ("version_id", "category", "creator_id", "publish_timestamp")
    return get_current_versions(CONTENT_METADATA.read(spark, data_dir), *columns)


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each published version (SCD Type 2)."""
    return build_version_history(CONTENT_METADATA.read(spark, data_dir))


def metadata_topic_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of the raw metadata topic: the latest message per key, excluding deleted keys."""
    return compact_topic(
        METADATA_MESSAGES.read(spark, data_dir),
        output_dir or new_scratch_path(spark, "compacted"),
    )


def metadata_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the current catalogue, and merge the topic's inserts, updates and deletes into it."""
    lookup = ContentLookup(spark, output_dir or new_scratch_path(spark, "lookup"))
    lookup.start_from(CONTENT_METADATA.read(spark, data_dir))
    lookup.apply(METADATA_MESSAGES.read(spark, data_dir))
    return lookup.read()


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per item, whether the affinity join drops, buffers or duplicates its events."""
    return compute_join_coverage(
        USER_EVENTS.read(spark, data_dir), CONTENT_METADATA.read(spark, data_dir)
    )
