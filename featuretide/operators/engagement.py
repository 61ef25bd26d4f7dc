"""Engagement rollups by window, category and creator, and audience size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.functions.decimals import array_sum
from featuretide.functions.instants import floor_timestamp, utc_date
from featuretide.operators.features import (
    WINDOW_COLUMNS,
    get_branches,
    content_branch,
    event_sums,
    merged_sums,
    union_all,
    with_rates,
)
from featuretide.operators.metadata import get_current_attribute
from featuretide.operators.ranking import top_n_per_key

# An audience sketch retains the 2^13 smallest user hashes: exact up to that cardinality, about 1% error above it.
AUDIENCE_SKETCH_BITS = 13


def rank_trending_content(
    events: DataFrame, top_n: int = 10, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Return the top N items per window by likes and shares, breaking ties by most views, then by content ID."""
    engaged_content = (
        content_branch(config).counts(events).filter(F.col("engagements") > 0)
    )
    sort_order = [F.desc("engagements"), F.desc("views"), F.asc("content_id")]
    top_content = top_n_per_key(engaged_content, ["window_start"], sort_order, top_n)
    return with_rates(
        top_content.select(
            "window_start", "place", "content_id", "views", "engagements"
        ),
        "engagement_rate",
    )


def compute_engagement_per_category(
    events: DataFrame, metadata: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute the sliding-window engagement rate per current category, excluding items without metadata."""
    branch = content_branch(config)
    event_count = events.count()
    # Co-partition with the window aggregates so the join does not shuffle them again.
    categories = branch.by_entity(
        get_current_attribute(metadata, "category", keep_null=True), event_count
    )
    # Pre-aggregate per item so a hot item contributes only one row per window to the join.
    categorised_counts = branch.counts(events, event_count=event_count).join(
        categories, "content_id"
    )
    totals = categorised_counts.groupBy("category", *WINDOW_COLUMNS).agg(
        F.count("*").alias("contents"), *merged_sums(*branch.sums)
    )
    return with_rates(totals, *branch.features)


def compute_engagement_per_creator(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute each creator's daily engagement rate and average dwell time over the items currently attributed to them."""
    sum_cols = ("total_events", "views", "engagements", "total_dwell_ms")
    totals = (
        events.filter(content_branch().takes_event)
        .groupBy("content_id", utc_date("event_time").alias("event_date"))
        .agg(*event_sums(*sum_cols))
        .join(get_current_attribute(metadata, "creator_id"), "content_id")
        .groupBy("creator_id", "event_date")
        .agg(*merged_sums(*sum_cols))
    )
    return with_rates(totals, "engagement_rate", "avg_dwell_time").drop(
        "total_dwell_ms"
    )


def estimate_audience_per_window(
    events: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Estimate the distinct user count per item and window by merging per-pane sketches.

    Theta sketches are used because, unlike HyperLogLog, their estimates do not depend on row order.
    """
    branch = content_branch(config)
    # Hash the ID first, because the sketch ignores empty strings.
    sketch_agg = F.theta_sketch_agg(F.xxhash64("user_id"), AUDIENCE_SKETCH_BITS)
    panes = (
        events.filter(branch.takes_event & F.col("user_id").isNotNull())
        .groupBy(
            "content_id",
            floor_timestamp("event_time", branch.windows.slide).alias("pane_start"),
        )
        .agg(F.count("*").alias("events"), sketch_agg.alias("sketch"))
    )
    sketches = F.col("sketch")
    merged_sketch = F.reduce(
        F.slice(sketches, 2, branch.windows.overlap),
        sketches[0],
        lambda acc, sketch: F.theta_union(acc, sketch, AUDIENCE_SKETCH_BITS),
    )
    return branch.gather_panes(panes, "events", "sketch").select(
        "content_id",
        *WINDOW_COLUMNS,
        array_sum("events").alias("events"),
        F.theta_sketch_estimate(merged_sketch).alias("audience"),
    )


def find_hot_entities(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the users and items that account for at least `min_share` of all events.

    `freqItems` returns at most 2 / `min_share` candidates per entity type, with no false negatives. Only
    those candidates are then counted, so the other IDs are never shuffled.
    """
    event_count = events.count()
    [candidates] = events.freqItems(
        [branch.entity for branch in get_branches()], min_share / 2
    ).collect()
    counts = union_all(
        events.filter(F.col(branch.entity).isin(candidate_ids))
        .groupBy(
            F.lit(branch.name).alias("entity_kind"),
            F.col(branch.entity).alias("entity_id"),
        )
        .agg(F.count("*").alias("events"))
        for branch, candidate_ids in zip(get_branches(), candidates)
    )
    return counts.withColumn(
        "share", F.try_divide("events", F.lit(event_count))
    ).filter(F.col("share") >= min_share)
