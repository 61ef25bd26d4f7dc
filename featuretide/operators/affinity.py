"""Category affinity: the number of events per user and content category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretide.operators.joins import join_lookup
from featuretide.operators.metadata import (
    get_current_attribute,
    with_category_at_event_time,
)
from featuretide.operators.running import running_count, with_running_aggregates
from featuretide.workspace import materialize

AFFINITY_PREFIX = "affinity_"
AFFINITY_KEY = ("user_id", "category")


def count_interactions(events: DataFrame) -> DataFrame:
    """Count the `events` per user and item."""
    valid_events = events.dropna(subset=["user_id", "content_id"])
    return valid_events.groupBy("user_id", "content_id").agg(
        F.count("*").alias("events")
    )


def count_versions(metadata: DataFrame) -> DataFrame:
    """Count the `versions` per item and category."""
    versions = metadata.filter(F.col("content_id").isNotNull())
    return versions.groupBy("content_id", "category").agg(
        F.count("*").alias("versions")
    )


def count_matches(joined: DataFrame) -> DataFrame:
    """Compute affinity from interactions joined to versions, multiplying counts to avoid enumerating the pairs."""
    return joined.groupBy(*AFFINITY_KEY).agg(
        F.sum(F.col("events") * F.col("versions")).alias("affinity")
    )


def compute_affinity_over_all_versions(
    events: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Compute affinity as the streaming job does: each event matches every published version of its item."""
    interactions = count_interactions(events)
    versions = count_versions(metadata)
    return count_matches(
        join_lookup(
            interactions, versions, ["content_id"], skewed_lookup=True, skew_like=events
        )
    )


def with_current_category(
    events: DataFrame, metadata: DataFrame, *keep: str, keep_null: bool = False
) -> DataFrame:
    """Return the user, the `keep` columns and the current category of each event that has a user and a category."""
    valid_events = events.dropna(subset=["user_id", "content_id"]).select(
        "event_id", "user_id", "content_id", *keep
    )
    return join_lookup(
        valid_events,
        get_current_attribute(metadata, "category", keep_null),
        ["content_id"],
    )


def compute_affinity_by_current_version(
    events: DataFrame, metadata: DataFrame, keep_null: bool = False
) -> DataFrame:
    """Compute affinity with each event counted once, so that republishing an item does not inflate the counts."""
    categorised = with_current_category(events, metadata, keep_null=keep_null)
    return categorised.groupBy(*AFFINITY_KEY).agg(F.count("*").alias("affinity"))


def compute_affinity_at_event_time(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute affinity using the item version that was valid at each event's time."""
    valid_events = events.dropna(subset=["user_id", "content_id"])
    categorised = with_category_at_event_time(valid_events, metadata).filter(
        "has_version"
    )
    return categorised.groupBy(*AFFINITY_KEY).agg(F.count("*").alias("affinity"))


def to_feature_records(affinity: DataFrame, *keep: Column | str) -> DataFrame:
    """Convert affinity counts to the feature store schema. A null category gives a null feature name."""
    return affinity.select(
        *keep,
        F.col("user_id").alias("entity_id"),
        F.concat(F.lit(AFFINITY_PREFIX), "category").alias("feature_name"),
        F.col("affinity").cast("string").alias("feature_value"),
    )


def build_affinity_changelog(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build the changelog that a record-at-a-time join would emit: an insert, then an update per further match."""
    valid_events = events.dropna(subset=["user_id", "content_id"])
    versions = metadata.filter(F.col("content_id").isNotNull())
    matches = join_lookup(
        valid_events.select("event_id", "user_id", "content_id", "arrived_at"),
        versions.select(
            "version_id",
            "content_id",
            "category",
            F.col("arrived_at").alias("known_at"),
        ),
        ["content_id"],
        skewed_lookup=True,
    ).select(
        "event_id",
        "version_id",
        F.greatest("arrived_at", "known_at").alias("joined_at"),
        *AFFINITY_KEY,
    )
    order_cols = ("joined_at", "event_id", "version_id")
    counts = with_running_aggregates(
        materialize(matches), AFFINITY_KEY, order_cols, affinity=running_count()
    )
    change_kind = F.when(F.col("feature_value") == "1", "INSERT").otherwise(
        "UPDATE_AFTER"
    )
    return to_feature_records(counts, "event_id", "version_id", "joined_at").withColumn(
        "change_kind", change_kind
    )
