"""Queries that decode and validate the raw topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featuretide.jobs.ingest import write_landing_zone, validate_events
from featuretide.operators import decoding
from featuretide.operators.decoding import BadTime
from featuretide.sources.inputs import (
    EVENT_MESSAGES,
    FEATURE_MESSAGES,
    METADATA_MESSAGES,
)
from featuretide.workspace import new_scratch_path


def ingest_event_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bad_time: BadTime = BadTime.ARRIVAL,
) -> DataFrame:
    """Write the event topic as typed events, quarantining invalid messages."""
    decoded = decoding.decode_events(EVENT_MESSAGES.read(spark, data_dir), bad_time)
    return write_landing_zone(
        decoded, output_dir or new_scratch_path(spark, "events")
    ).accepted.select(*decoding.EVENT_COLUMNS)


def event_message_rejects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the event messages that the feature job rejects, with the reason; if `strict`, raise instead."""
    return validate_events(
        EVENT_MESSAGES.read(spark, data_dir),
        output_dir or new_scratch_path(spark, "rejects"),
        strict,
    )


def event_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the event payloads to detect producer schema drift."""
    return decoding.profile_event_payloads(EVENT_MESSAGES.read(spark, data_dir))


def ingest_metadata_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the metadata topic as typed content versions, quarantining invalid messages."""
    decoded = decoding.decode_versions(METADATA_MESSAGES.read(spark, data_dir))
    return write_landing_zone(
        decoded, output_dir or new_scratch_path(spark, "versions")
    ).accepted.select(*decoding.METADATA_COLUMNS)


def ingest_feature_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write typed feature records, quarantine invalid messages, and return every message's validation result."""
    decoded = decoding.decode_features(FEATURE_MESSAGES.read(spark, data_dir))
    accepted, quarantined = write_landing_zone(
        decoded, output_dir or new_scratch_path(spark, "records")
    )
    return (
        accepted.unionByName(quarantined, allowMissingColumns=True)
        .select(
            "message_id",
            "entity_id",
            "feature_name",
            "feature_value",
            "numeric_value",
            "computed_at",
            "reason",
        )
        .withColumnRenamed("reason", "reject_reason")
    )
