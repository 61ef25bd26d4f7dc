"""Engagement queries for items, categories and creators, plus hot key detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.operators import engagement
from featuretide.sources.inputs import USER_EVENTS, read_archive


def trending_content(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Return the ten items with the most likes and shares in each sliding window."""
    return engagement.rank_trending_content(
        USER_EVENTS.read(spark, data_dir), config=config
    )


def category_engagement_sliding(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute the engagement rate per category and sliding window."""
    return engagement.compute_engagement_per_category(
        *read_archive(spark, data_dir), config
    )


def creator_engagement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each creator's daily engagement rate and average dwell time."""
    return engagement.compute_engagement_per_creator(*read_archive(spark, data_dir))


def content_audience_approx(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct users per item and sliding window."""
    return engagement.estimate_audience_per_window(
        USER_EVENTS.read(spark, data_dir), config
    )


def hot_entities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and items that each account for at least 1% of all events."""
    return engagement.find_hot_entities(USER_EVENTS.read(spark, data_dir))
