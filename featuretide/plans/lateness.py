"""Watermark analysis of the archive: late events, their impact on features, and watermark lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.operators import divergence, lateness, progress
from featuretide.operators.features import (
    content_branch,
    user_branch,
    compute_window_features,
)
from featuretide.operators.watermarks import (
    compute_slowest_shard_closings,
    with_closed_until,
)
from featuretide.sources.inputs import USER_EVENTS


def user_features_late_drop(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute hourly user features with streaming semantics, dropping events that arrive after their window closes."""
    annotated_events = with_closed_until(USER_EVENTS.read(spark, data_dir), config)
    return user_branch(config).values(annotated_events, drop_late=True)


def content_features_late_drop(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute sliding content features with streaming semantics; a late event may miss only some windows."""
    annotated_events = with_closed_until(USER_EVENTS.read(spark, data_dir), config)
    return content_branch(config).values(annotated_events, drop_late=True)


def features_by_slowest_shard(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute windowed features with streaming semantics, closing windows on the minimum shard watermark."""
    events = USER_EVENTS.read(spark, data_dir)
    annotated_events = with_closed_until(
        events, config, compute_slowest_shard_closings(events, config)
    )
    return compute_window_features(annotated_events, config, drop_late=True)


def shard_drop_comparison(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Count the events dropped per shard under a global watermark and under the minimum shard watermark."""
    return lateness.count_drops_per_shard(USER_EVENTS.read(spark, data_dir), config)


def batch_stream_divergence(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compare each user's hourly click rate between batch and streaming."""
    return divergence.compute_click_rate_divergence(
        USER_EVENTS.read(spark, data_dir), config
    )


def feature_skew_summary(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Report the frequency and magnitude of batch/streaming skew per feature and day."""
    return divergence.compute_daily_skew(USER_EVENTS.read(spark, data_dir), config)


def late_event_audit(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """List every event that arrived behind the watermark, and which of its windows had closed."""
    return lateness.find_late_events(USER_EVENTS.read(spark, data_dir), config)


def late_drop_counts(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Count the late events dropped from the user and content windows per hour."""
    return lateness.count_hourly_drops(USER_EVENTS.read(spark, data_dir), config)


def watermark_delay_sweep(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Count the events that each candidate watermark delay would drop."""
    return lateness.count_drops_per_delay(
        USER_EVENTS.read(spark, data_dir), config=config
    )


def window_close_latency(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Report each window's close time, latency from window end to close, and completeness."""
    return lateness.compute_window_close_times(
        USER_EVENTS.read(spark, data_dir), config
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of delays from event time to broker arrival, per day and shard."""
    return lateness.compute_delay_distribution(USER_EVENTS.read(spark, data_dir))


def watermark_progress(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute the watermark and its lag per minute."""
    return progress.compute_watermark_per_minute(
        USER_EVENTS.read(spark, data_dir), config
    )


def shard_low_watermark(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Return the minimum shard watermark and the slowest shard per minute."""
    return progress.compute_watermarks_across_shards(
        USER_EVENTS.read(spark, data_dir), config
    )


def watermark_lag_quantiles(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute the approximate median and 99th percentile of the watermark lag per hour."""
    return progress.compute_hourly_lag_quantiles(
        USER_EVENTS.read(spark, data_dir), config
    )
