"""Queries for category affinity and the results derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featuretide.operators import affinity, tastes
from featuretide.sources.inputs import read_archive


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and category, joining every published version of each item."""
    return affinity.compute_affinity_over_all_versions(*read_archive(spark, data_dir))


def category_affinity_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and category, using each item's current version."""
    return affinity.compute_affinity_by_current_version(
        *read_archive(spark, data_dir), keep_null=True
    )


def category_affinity_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per user and category, using the item version valid at event time."""
    return affinity.compute_affinity_at_event_time(*read_archive(spark, data_dir))


def affinity_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the changelog of affinity feature values, with one row per join match."""
    return affinity.build_affinity_changelog(*read_archive(spark, data_dir))


def user_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three categories by affinity."""
    return tastes.rank_top_categories(*read_archive(spark, data_dir))


def user_intent_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top category per hour, flagged where it differs from their historical top category."""
    return tastes.detect_intent_shifts(*read_archive(spark, data_dir))


def affinity_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten unseen items with the most engagements in each user's top category."""
    return tastes.recommend_unseen_in_top_category(*read_archive(spark, data_dir))
