"""Batch feature queries, which never drop late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.jobs.backfill import backfill, reconcile_late_events
from featuretide.jobs.click_rate import NightlyClickRates, write_click_rate_report
from featuretide.jobs.panes import ContentPanes
from featuretide.operators.features import (
    FEATURE_COLUMNS,
    content_branch,
    compute_daily_user_features,
    user_branch,
)
from featuretide.operators.point_in_time import (
    compute_point_in_time_features,
    compute_staleness_per_hour,
)
from featuretide.sources.inputs import (
    DAILY_DUMP,
    EVENT_MESSAGES,
    METADATA_MESSAGES,
    USER_EVENTS,
    read_archive,
)
from featuretide.sources.topics import Topics
from featuretide.streaming.feature_job import FeatureJob
from featuretide.workspace import new_scratch_path


def feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Recompute all four features from the archive and write them to a single feature store."""
    events, metadata = read_archive(spark, data_dir)
    return backfill(
        events, metadata, output_dir or new_scratch_path(spark, "backfill"), config
    ).select(*FEATURE_COLUMNS)


def feature_backfill_from_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Rebuild the feature job's store and state in batch from the raw topics, so that the job can resume from them.

    Late events are included. Returns the stored features and the partial values of windows that are still open.
    """
    job = FeatureJob(
        spark, output_dir or new_scratch_path(spark, "feature-job"), config
    )
    job.rebuild(
        EVENT_MESSAGES.read(spark, data_dir), METADATA_MESSAGES.read(spark, data_dir)
    )
    return (
        job.store.final_values()
        .select(*FEATURE_COLUMNS)
        .unionByName(job.windows.still_open())
    )


def late_event_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Write corrections for the late events the stream dropped, and publish those that affect served values."""
    output_path = output_dir or new_scratch_path(spark, "corrections")
    topic = Topics.in_folder(spark, f"{output_path}/topics").features
    return reconcile_late_events(
        USER_EVENTS.read(spark, data_dir), f"{output_path}/records", topic, config
    ).drop("computed_at")


def user_features_tumbling(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Each user's click rate and average dwell time per hour."""
    return user_branch(config).values(USER_EVENTS.read(spark, data_dir))


def user_features_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's click rate and average dwell time per UTC day."""
    return compute_daily_user_features(USER_EVENTS.read(spark, data_dir))


def content_features_sliding(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute each item's engagement rate over 15-minute windows that slide every 5 minutes."""
    return content_branch(config).values(USER_EVENTS.read(spark, data_dir))


def content_features_pane_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Add each day's arrivals to stored pane counts, and derive the sliding engagement rates from them."""
    panes = ContentPanes(spark, output_dir or new_scratch_path(spark, "panes"), config)
    panes.load(USER_EVENTS.read(spark, data_dir))
    return panes.windows()


def batch_click_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Write the end-of-day report of each user's hourly click rate over all dumps."""
    output_path = output_dir or new_scratch_path(spark, "click-rates")
    return write_click_rate_report(
        DAILY_DUMP.read(spark, data_dir), output_path, config
    )


def click_rate_nightly_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the daily dumps into stored hourly click rates, and return the changes per dump."""
    rates = NightlyClickRates(spark, output_dir or new_scratch_path(spark, "nightly"))
    rates.merge(DAILY_DUMP.read(spark, data_dir))
    return rates.changes()


def features_at_event_time(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Build point-in-time training data: each event with the four feature values as of just before it."""
    events, metadata = read_archive(spark, data_dir)
    return compute_point_in_time_features(events, metadata, config=config)


def nightly_staleness_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the staleness and values of click rates refreshed nightly with those refreshed hourly."""
    return compute_staleness_per_hour(USER_EVENTS.read(spark, data_dir))
