"""Entry points that run the streaming jobs until their input tables are fully consumed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.functions.instants import SECOND
from featuretide.models.clicks import train_if_missing
from featuretide.operators.affinity import to_feature_records
from featuretide.operators.decoding import FEATURE_KEYS, BadTime, decode_features
from featuretide.operators.features import (
    FEATURE_COLUMNS,
    FeatureBranch,
    content_branch,
    user_branch,
)
from featuretide.plans.models import DEFAULT_CUTOFF
from featuretide.sources.inputs import (
    CONTENT_METADATA,
    DAILY_DUMP,
    EVENT_MESSAGES,
    FEATURE_MESSAGES,
    FEATURE_RECORDS,
    LOOKUP_REQUESTS,
    MESSAGE_ARRIVAL_ORDER,
    METADATA_MESSAGES,
    USER_EVENTS,
    read_archive,
)
from featuretide.sources.topics import Topics
from featuretide.streaming.affinity import AffinityJob, BootstrappedAffinityJob
from featuretide.streaming.board import BaselineComparisonJob, FeatureBoardJob
from featuretide.streaming.click_scoring import ClickScoringJob
from featuretide.streaming.events import ArchiveJob, EnrichmentJob, DeduplicationJob
from featuretide.streaming.feature_job import FeatureJob
from featuretide.streaming.ops_metrics import OpsMetricsJob
from featuretide.streaming.point_lookup import PointLookupJob
from featuretide.streaming.replay import replay_with_restart, run_live
from featuretide.streaming.stall_monitor import StallMonitorJob
from featuretide.streaming.windows import ClosedWindowJob, RevisedWindowJob
from featuretide.workspace import materialize, new_scratch_path


def feature_job_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
    bad_time: BadTime = BadTime.ARRIVAL,
    strict: bool = False,
) -> DataFrame:
    """Run the feature job over the raw event and metadata topics, and return the store's final values."""
    job = FeatureJob(
        spark,
        output_dir or new_scratch_path(spark, "feature-job"),
        config,
        bad_time=bad_time,
        strict=strict,
    )
    job.start(
        EVENT_MESSAGES.stream(spark, data_dir),
        METADATA_MESSAGES.stream(spark, data_dir),
    ).awaitTermination()
    return job.store.final_values().select(*FEATURE_COLUMNS)


def feature_job_by_slowest_shard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Run the feature job using the minimum watermark across event topic shards, and return its final values."""
    shards = materialize(
        EVENT_MESSAGES.read(spark, data_dir).select("shard_no").distinct()
    )
    job = FeatureJob(
        spark,
        output_dir or new_scratch_path(spark, "feature-job"),
        config,
        shards=shards,
    )
    job.start(
        EVENT_MESSAGES.stream(spark, data_dir),
        METADATA_MESSAGES.stream(spark, data_dir),
    ).awaitTermination()
    return job.store.final_values().select(*FEATURE_COLUMNS)


def feature_job_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Stop the feature job with messages in flight, resume it, and return the latest values."""
    events = EVENT_MESSAGES.read(spark, data_dir)
    metadata = METADATA_MESSAGES.read(spark, data_dir)
    job = replay_with_restart(
        events, metadata, output_dir or new_scratch_path(spark, "feature-job"), config
    )
    return job.store.latest.read().drop("computed_at")


def feature_job_on_broker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    brokers: str | None = None,
    steps: int = 1,
) -> DataFrame:
    """Replay the logs through a topic-to-topic feature job in wall-clock time, and return the published features.

    Topics use Kafka if `brokers` is set and are file-backed otherwise. Metadata is published before the job
    starts and events afterwards, in `steps` batches, so the run depends on both topics' starting offsets.
    """
    job_dir = output_dir or new_scratch_path(spark, "feature-job")
    topics = (
        Topics.on_kafka(spark, brokers)
        if brokers
        else Topics.in_folder(spark, f"{job_dir}/topics")
    )
    topics.metadata.publish(METADATA_MESSAGES.read(spark, data_dir), "catalogue")
    job = FeatureJob(
        spark, job_dir, interval=SECOND / 4, sink=topics.features, bad_time=BadTime.NOW
    )
    run_live(job, topics, {topics.events: EVENT_MESSAGES.read(spark, data_dir)}, steps)
    return decode_features(topics.features.read()).select("message_key", *FEATURE_KEYS)


def live_progress_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Replay the event log into a running feature job, and return its watermark, lag and dropped-event metrics."""
    job_dir = output_dir or new_scratch_path(spark, "feature-job")
    topics = Topics.in_folder(spark, f"{job_dir}/topics")
    job = FeatureJob(spark, job_dir, config, interval=SECOND / 4)
    run_live(
        job, topics, {topics.events: EVENT_MESSAGES.read(spark, data_dir)}, steps=2
    )
    return job.windows.progress.read()


def stream_user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Stream each user's hourly features, written once when the watermark closes the window."""
    return _run_window_job(spark, data_dir, output_dir, user_branch(config), config)


def stream_content_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Stream each item's sliding-window engagement rate, written once when the watermark closes the window."""
    return _run_window_job(spark, data_dir, output_dir, content_branch(config), config)


def stream_user_features_revised(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Stream each user's hourly features, emitting early results and updating them as more events arrive."""
    job = RevisedWindowJob(
        spark, output_dir or new_scratch_path(spark, "revised"), user_branch(config)
    )
    job.start(USER_EVENTS.stream(spark, data_dir, any_order=True)).awaitTermination()
    return job.table.read()


def stream_category_affinity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the event and metadata streams, and maintain running counts per user and category."""
    job = AffinityJob(spark, output_dir or new_scratch_path(spark, "affinity"))
    events, metadata = (
        table.stream(spark, data_dir, any_order=True)
        for table in (USER_EVENTS, CONTENT_METADATA)
    )
    job.start(events, metadata).awaitTermination()
    return to_feature_records(job.counts.totals.read())


def affinity_bootstrap_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill affinity counts from the archive, then update them incrementally from the raw topics."""
    job = BootstrappedAffinityJob(
        spark, output_dir or new_scratch_path(spark, "affinity")
    )
    job.load_archive(*read_archive(spark, data_dir))
    events, metadata = (
        table.stream(spark, data_dir, any_order=True)
        for table in (EVENT_MESSAGES, METADATA_MESSAGES)
    )
    job.start(events, metadata).awaitTermination()
    return job.read()


def stream_feature_board(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the feature topic into a dashboard table of latest values and their freshness."""
    job = FeatureBoardJob(spark, output_dir or new_scratch_path(spark, "board"))
    job.start(
        FEATURE_MESSAGES.stream(spark, data_dir, any_order=True)
    ).awaitTermination()
    return job.board.read().drop(*MESSAGE_ARRIVAL_ORDER)


def stream_ops_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Record the cumulative count of dropped late events and the watermark lag every two seconds."""
    job = OpsMetricsJob(spark, output_dir or new_scratch_path(spark, "metrics"), config)
    job.start(USER_EVENTS.stream(spark, data_dir)).awaitTermination()
    return job.metrics.read()


def stream_stall_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Record the slowest shard's watermark lag every two seconds, even while the stream is idle."""
    job = StallMonitorJob(
        spark, output_dir or new_scratch_path(spark, "stalls"), config.watermark_delay
    )
    job.start(
        USER_EVENTS.stream(spark, data_dir), USER_EVENTS.read(spark, data_dir)
    ).awaitTermination()
    return job.read()


def stream_point_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the feature log as a table, and serve each incoming request with a point lookup by entity."""
    job = PointLookupJob(spark, output_dir or new_scratch_path(spark, "lookups"))
    job.start(
        FEATURE_RECORDS.stream(spark, data_dir), LOOKUP_REQUESTS.stream(spark, data_dir)
    ).awaitTermination()
    return job.read()


def stream_click_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming events from the cutoff onward using a saved click model and point-in-time features.

    `model_dir` points to a model saved by `click_model`. If none exists, one is first trained on pre-cutoff events.
    """
    job_dir = output_dir or new_scratch_path(spark, "scores")
    model_dir = model_dir or f"{job_dir}/model"
    train_if_missing(*read_archive(spark, data_dir), cutoff, model_dir)
    job = ClickScoringJob(spark, job_dir, model_dir, score_from=cutoff)
    job.start(
        USER_EVENTS.stream(spark, data_dir),
        lambda: CONTENT_METADATA.read(spark, data_dir),
    ).awaitTermination()
    return job.scores.read()


def stream_event_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the raw event stream to daily dumps, and return an hourly summary."""
    job = ArchiveJob(spark, output_dir or new_scratch_path(spark, "archive"))
    job.start(EVENT_MESSAGES.stream(spark, data_dir, any_order=True)).awaitTermination()
    return job.summary()


def stream_event_retry_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate producer retries, keeping the first arrival of each event."""
    job = DeduplicationJob(
        spark, output_dir or new_scratch_path(spark, "first-arrivals")
    )
    job.start(USER_EVENTS.stream(spark, data_dir)).awaitTermination()
    return job.first_arrivals.read().drop("event_date")


def stream_event_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each event with the content's category and creator as of the event's arrival time."""
    job = EnrichmentJob(spark, output_dir or new_scratch_path(spark, "enriched"))
    events = USER_EVENTS.stream(spark, data_dir, any_order=True)
    job.start(events, lambda: CONTENT_METADATA.read(spark, data_dir)).awaitTermination()
    return job.enriched.read()


def stream_baseline_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each live click rate with the user's baseline from the daily dumps, writing to a side output."""
    job = BaselineComparisonJob(
        spark, output_dir or new_scratch_path(spark, "comparisons")
    )
    job.refresh_baselines(DAILY_DUMP.read(spark, data_dir))
    job.start(
        FEATURE_RECORDS.stream(spark, data_dir, any_order=True)
    ).awaitTermination()
    return job.comparisons.read()


def _run_window_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    branch: FeatureBranch,
    config: FeatureConfig,
) -> DataFrame:
    job = ClosedWindowJob(
        spark,
        output_dir or new_scratch_path(spark, branch.name),
        branch,
        config.watermark_delay,
    )
    job.start(USER_EVENTS.stream(spark, data_dir)).awaitTermination()
    return job.windows()
