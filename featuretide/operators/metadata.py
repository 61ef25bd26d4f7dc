"""Current, historical and point-in-time views of the content metadata log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.operators.asof import join_asof
from featuretide.operators.joins import join_lookup
from featuretide.operators.ranking import latest_per_key
from featuretide.operators.running import running_last, with_running_aggregates
from featuretide.sources.inputs import (
    EVENT_ARRIVAL_ORDER,
    MESSAGE_ARRIVAL_ORDER,
    VERSION_ARRIVAL_ORDER,
)

PUBLICATION_ORDER = ("publish_timestamp", *VERSION_ARRIVAL_ORDER)


def get_current_versions(metadata: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each item's latest version by arrival, as in log compaction, plus a `versions` count."""
    required_cols = dict.fromkeys(["content_id", *columns, *VERSION_ARRIVAL_ORDER])
    keyed = metadata.filter(F.col("content_id").isNotNull()).select(*required_cols)
    latest = latest_per_key(
        keyed, ["content_id"], VERSION_ARRIVAL_ORDER, versions=F.count("*")
    )
    return latest.select("content_id", *columns, "versions")


def get_current_attribute(
    metadata: DataFrame, column: str, keep_null: bool = False
) -> DataFrame:
    """Return a lookup table from `content_id` to one column of its current version."""
    lookup = get_current_versions(metadata, column).drop("versions")
    return lookup if keep_null else lookup.filter(F.col(column).isNotNull())


def build_version_history(metadata: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of published versions over [valid_from, valid_to). Ties keep the latest arrival."""
    published = metadata.dropna(subset=["content_id", "publish_timestamp"])
    next_publish_time = running_last(F.col("publish_timestamp"), include_current=False)
    return (
        with_running_aggregates(
            published,
            ["content_id"],
            PUBLICATION_ORDER,
            backwards=True,
            valid_to=next_publish_time,
        )
        .withColumnRenamed("publish_timestamp", "valid_from")
        .filter(~F.col("valid_to").eqNullSafe(F.col("valid_from")))
        .select(
            "content_id",
            "valid_from",
            "valid_to",
            "version_id",
            "category",
            "creator_id",
        )
    )


def compact_messages(messages: DataFrame) -> DataFrame:
    """Keep the latest message per key unless it is a tombstone. `superseded` counts the key's earlier messages."""
    keyed = messages.filter(F.col("message_key").isNotNull())
    latest = latest_per_key(
        keyed, ["message_key"], MESSAGE_ARRIVAL_ORDER, superseded=F.count("*") - 1
    )
    return latest.filter(F.col("payload").isNotNull())


def with_category_at_event_time(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the `category` as of event time (inclusive) and a `has_version` flag. Drop events with no event time."""
    published = metadata.filter(F.col("publish_timestamp").isNotNull())
    timestamped = events.filter(F.col("event_time").isNotNull())
    joined = join_asof(
        timestamped,
        published,
        "content_id",
        ("event_time", "event_id"),
        PUBLICATION_ORDER,
        ["category"],
    )
    return joined.select(
        *events.columns,
        "version.category",
        F.col("version").isNotNull().alias("has_version"),
    )


def with_version_at_arrival(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the latest content version received as of each event's arrival time."""
    value_cols = ["version_id", "category", "creator_id"]
    joined = join_asof(
        events,
        metadata,
        "content_id",
        EVENT_ARRIVAL_ORDER,
        VERSION_ARRIVAL_ORDER,
        value_cols,
    )
    return joined.select(*events.columns, "version.*")


def compute_join_coverage(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """For each item with events, report whether the affinity join drops, delays or duplicates them."""
    metadata_stats = (
        metadata.filter(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(
            F.count("*").alias("metadata_rows"),
            F.count_distinct("category").alias("categories"),
            F.min("arrived_at").alias("known_from"),
        )
    )
    keyed = events.filter(F.col("content_id").isNotNull()).select(
        "content_id", *EVENT_ARRIVAL_ORDER
    )
    awaits_metadata = F.col("known_from").isNull() | (
        F.col("arrived_at") < F.col("known_from")
    )
    version_count = F.col("metadata_rows")
    return (
        join_lookup(keyed, metadata_stats, ["content_id"], "left")
        .fillna(0, ["metadata_rows", "categories"])
        .groupBy("content_id", "metadata_rows", "categories")
        .agg(
            F.count("*").alias("events"),
            F.count_if(awaits_metadata).alias("waiting_events"),
        )
        .select(
            "content_id",
            "events",
            "metadata_rows",
            "categories",
            "waiting_events",
            (F.col("events") * version_count).alias("joined_pairs"),
            F.when(version_count == 0, "missing")
            .when(version_count == 1, "single")
            .otherwise("republished")
            .alias("status"),
        )
    )
