"""Decode raw topic messages into typed rows.

Each decoder preserves all input rows and columns, and adds the typed fields plus a rejection `reason`,
which is null for valid messages. The decoders support both batch and streaming DataFrames.
"""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretide.functions.decimals import plain_decimal, whole_part
from featuretide.functions.instants import (
    MILLISECOND,
    floor_timestamp,
    parse_any_zone,
    parse_strict_utc,
)
from featuretide.functions.strict_json import explode_members, is_json, parse_objects

REQUIRED_EVENT_KEYS = ("user_id", "content_id", "event_type")
EVENT_KEYS = (*REQUIRED_EVENT_KEYS, "dwell_time_ms", "timestamp")
METADATA_KEYS = ("content_id", "category", "creator_id", "publish_timestamp")
FEATURE_KEYS = ("entity_id", "feature_name", "feature_value", "computed_at")

EVENT_COLUMNS = (
    "message_id",
    "arrived_at",
    *REQUIRED_EVENT_KEYS,
    "dwell_time_ms",
    "event_time",
    "time_fallback",
)
METADATA_COLUMNS = ("message_id", "arrived_at", *METADATA_KEYS)


class BadTime(StrEnum):
    """How to handle an event with a missing or unparseable timestamp."""

    # Fall back to the arrival time, which is deterministic on replay.
    ARRIVAL = "arrival"
    # Use processing time. This does not advance the watermark; otherwise one such event would close every window in a replay.
    NOW = "now"
    # Reject the event, so it cannot advance the watermark.
    REJECT = "reject"


def decode_events(
    messages: DataFrame, bad_time: BadTime = BadTime.ARRIVAL, strict: bool = False
) -> DataFrame:
    """Decode event messages.

    Only the IDs and event type are required, and they accept any JSON value. A missing or mistyped dwell
    time defaults to 0. An invalid timestamp is handled according to `bad_time` and flagged in `time_fallback`.
    With `strict`, the first invalid message fails the job.
    """
    bad_time = BadTime(bad_time)
    payload = F.col("payload")
    payload_time = F.col("_stated_time")
    parsed_df, document = parse_objects(messages, payload, EVENT_KEYS)

    reason = F.when(payload.isNull(), "no_payload").when(
        ~document.is_valid, _non_object_reason(payload)
    )
    for key in REQUIRED_EVENT_KEYS:
        reason = reason.when(document[key].is_missing, f"missing_{key}")
    if bad_time is BadTime.REJECT:
        reason = reason.when(payload_time.isNull(), "bad_timestamp")
    if strict:
        error_expr = F.raise_error(
            F.format_string("event message %d is unusable: %s", "message_id", reason)
        )
        reason = F.when(reason.isNotNull(), error_expr.cast("string"))

    dwell = document["dwell_time_ms"]
    fallback_time = (
        F.current_timestamp() if bad_time is BadTime.NOW else F.col("arrived_at")
    )
    return parsed_df.withColumns(
        {
            "_dwell": dwell.scalar_text,
            "_stated_time": parse_strict_utc(document["timestamp"].string),
        }
    ).select(
        *messages.columns,
        *(document[key].scalar_text.alias(key) for key in REQUIRED_EVENT_KEYS),
        F.coalesce(
            whole_part(F.col("_dwell")), dwell.is_true.cast("long"), F.lit(0)
        ).alias("dwell_time_ms"),
        F.coalesce(floor_timestamp(payload_time, MILLISECOND), fallback_time).alias(
            "event_time"
        ),
        payload_time.isNull().alias("time_fallback"),
        reason.alias("reason"),
    )


def decode_metadata(messages: DataFrame) -> DataFrame:
    """Decode metadata messages. A null payload is a valid tombstone, flagged in `deleted`."""
    payload = F.col("payload")
    parsed_df, document = parse_objects(messages, payload, METADATA_KEYS)
    return parsed_df.select(
        *messages.columns,
        *(
            document[key].compact_text.alias(key)
            for key in ("content_id", "category", "creator_id")
        ),
        parse_strict_utc(document["publish_timestamp"].string).alias(
            "publish_timestamp"
        ),
        payload.isNull().alias("deleted"),
        F.when(
            payload.isNotNull() & ~document.is_valid, _non_object_reason(payload)
        ).alias("reason"),
    )


def decode_versions(messages: DataFrame) -> DataFrame:
    """Decode the metadata topic as a version history, ignoring tombstones."""
    return decode_metadata(messages.filter(F.col("payload").isNotNull())).drop(
        "deleted"
    )


def decode_features(messages: DataFrame) -> DataFrame:
    """Decode feature messages. `computed_at` may be ISO 8601 or 'YYYY-MM-DD HH:MM:SS.fff' in UTC."""
    parsed_df, document = parse_objects(messages, F.col("payload"), FEATURE_KEYS)
    typed_df = parsed_df.withColumns(
        {
            "entity_id": document["entity_id"].string,
            "feature_name": document["feature_name"].compact_text,
            "feature_value": document["feature_value"].compact_text,
            "computed_at": document["computed_at"].string,
        }
    ).withColumn("computed_at", parse_any_zone(F.col("computed_at")))
    reason = (
        F.when(~document.is_valid, "malformed")
        .when(F.col("entity_id").isNull(), "no_entity")
        .when(F.col("computed_at").isNull(), "bad_computed_at")
    )
    numeric_value = plain_decimal(F.col("feature_value")).alias("numeric_value")
    return typed_df.select(
        *messages.columns, *FEATURE_KEYS, numeric_value, reason.alias("reason")
    )


def decode_dump(dump: DataFrame) -> DataFrame:
    """Parse the timestamps of a nightly dump. A valid row requires a user ID and a parseable timestamp."""
    reason = F.when(F.col("user_id").isNull(), "no_user").when(
        F.col("event_time").isNull(), "bad_time"
    )
    return dump.withColumn("event_time", parse_any_zone(F.col("event_ts"))).withColumn(
        "reason", reason
    )


def accepted(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(F.col("reason").isNotNull())


def profile_event_payloads(messages: DataFrame) -> DataFrame:
    """Count messages by top-level key and JSON type. Absent expected keys are reported as 'missing'."""
    members, key, value = explode_members(
        messages, F.col("payload"), expected=EVENT_KEYS
    )
    json_type = F.coalesce(value.json_type, F.lit("missing"))
    return members.groupBy(key.alias("field_name"), json_type.alias("json_type")).agg(
        F.count("*").alias("messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def _non_object_reason(payload: Column) -> Column:
    return F.when(is_json(payload), "not_object").otherwise("malformed")
