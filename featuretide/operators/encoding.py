"""Encode typed rows as keyed JSON messages. Each encoder adds `message_key` and `payload`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.functions.instants import format_iso
from featuretide.functions.strict_json import write_object


def encode_features(records: DataFrame) -> DataFrame:
    """Encode records keyed by entity and feature, so log compaction keeps one value each. `computed_at` is a timestamp."""
    key_fields = {
        "entity_id": F.col("entity_id"),
        "feature_name": F.col("feature_name"),
    }
    payload = write_object(
        **key_fields,
        feature_value=F.col("feature_value"),
        computed_at=format_iso("computed_at"),
    )
    return records.withColumns(
        {"message_key": write_object(**key_fields), "payload": payload}
    )


def encode_metadata(versions: DataFrame) -> DataFrame:
    """Encode metadata keyed by content ID, so log compaction keeps each item's current version."""
    payload = write_object(
        content_id=F.col("content_id"),
        category=F.col("category"),
        creator_id=F.col("creator_id"),
        publish_timestamp=format_iso("publish_timestamp", pad_whole_seconds=False),
    )
    return versions.withColumns(
        {"message_key": F.col("content_id"), "payload": payload}
    )
