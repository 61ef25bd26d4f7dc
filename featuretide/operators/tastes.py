"""User preferences derived from category affinity: top categories, intent shifts and recommendations.

All functions use each item's current category and exclude items without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretide.functions.instants import HOUR, floor_timestamp
from featuretide.operators.affinity import (
    AFFINITY_KEY,
    compute_affinity_by_current_version,
    with_current_category,
)
from featuretide.operators.features import event_sums, merged_sums
from featuretide.operators.joins import join_lookup
from featuretide.operators.metadata import get_current_attribute
from featuretide.operators.ranking import top_n_unseen, top_n_per_key
from featuretide.operators.running import running_count, with_running_aggregates
from featuretide.workspace import materialize


def build_taste_profiles(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute each user's affinity per category, their total `events`, and each category's `share` of that total."""
    # Each user has one row per category here, regardless of event volume.
    return (
        compute_affinity_by_current_version(events, metadata)
        .withColumn("events", F.sum("affinity").over(Window.partitionBy("user_id")))
        .withColumn("share", F.col("affinity") / F.col("events"))
    )


def rank_top_categories(
    events: DataFrame, metadata: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each user's top categories by affinity, with their share of the user's activity as `score`."""
    order_by = [F.desc("affinity"), F.asc("category")]
    top_categories = top_n_per_key(
        build_taste_profiles(events, metadata), ["user_id"], order_by, top_n
    )
    return top_categories.select(
        "user_id", "place", "category", "affinity", F.col("share").alias("score")
    )


def detect_intent_shifts(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compare each user's top category in each hour with their top category across all earlier hours."""
    categorised = with_current_category(
        events.filter(F.col("event_time").isNotNull()), metadata, "event_time"
    )
    hourly_top = (
        categorised.groupBy(
            *AFFINITY_KEY, floor_timestamp("event_time", HOUR).alias("window_start")
        )
        .count()
        .repartition("user_id")
        .withColumn(
            "so_far",
            F.sum("count").over(
                Window.partitionBy(*AFFINITY_KEY).orderBy("window_start")
            ),
        )
        .groupBy("user_id", "window_start")
        .agg(
            _top_category("count").alias("hour"),
            _top_category("so_far").alias("best_so_far"),
        )
    )
    # Running totals never decrease, so the highest total so far belongs to the current top category.
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return hourly_top.withColumn(
        "usual", F.min("best_so_far").over(history_window)
    ).select(
        "user_id",
        "window_start",
        F.col("hour.category").alias("hour_category"),
        (-F.col("hour.negated")).alias("hour_affinity"),
        F.col("usual.category").alias("usual_category"),
        (-F.col("usual.negated")).alias("usual_affinity"),
        F.coalesce(
            F.col("usual.category") != F.col("hour.category"), F.lit(False)
        ).alias("shifted"),
    )


def recommend_unseen_in_top_category(
    events: DataFrame, metadata: DataFrame, top_n: int = 10
) -> DataFrame:
    """Recommend the highest-engagement items in each user's top category, excluding items they have interacted with."""
    items = materialize(get_current_attribute(metadata, "category"))
    interactions = materialize(
        events.filter(F.col("content_id").isNotNull())
        .groupBy("user_id", "content_id")
        .agg(*event_sums("total_events", "engagements"))
    )
    seen = interactions.filter(F.col("user_id").isNotNull())
    top_categories = (
        join_lookup(seen, items, ["content_id"])
        .groupBy(*AFFINITY_KEY)
        .agg(*merged_sums("total_events"))
        .groupBy("user_id")
        .agg(_top_category("total_events")["category"].alias("category"))
    )
    scored = (
        items.join(
            interactions.groupBy("content_id").agg(*merged_sums("engagements")),
            "content_id",
            "left",
        )
        .fillna(0, "engagements")
        .withColumn("negated", -F.col("engagements"))
    )
    rankings = with_running_aggregates(
        materialize(scored),
        ["category"],
        ["negated", "content_id"],
        chart_rank=running_count(),
    )
    recommendations = top_n_unseen(
        materialize(rankings), materialize(top_categories), seen, "category", top_n
    )
    return recommendations.select(
        "user_id", "place", "content_id", "category", "engagements"
    )


def _top_category(count_col: str) -> Column:
    """Return an aggregate that selects the category with the highest `count_col`, breaking ties by ascending name."""
    return F.min(F.struct((-F.col(count_col)).alias("negated"), "category"))
