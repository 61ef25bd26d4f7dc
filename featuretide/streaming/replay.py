"""Replay archived messages through the feature job to reprocess them or test failure recovery."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.sources.topics import Topic, Topics
from featuretide.streaming.feature_job import FeatureJob


def publish_in_batches(
    messages_by_topic: Mapping[Topic, DataFrame], num_batches: int
) -> Iterator[int]:
    """Publish archived messages unchanged in `num_batches` arrival-time ranges, yielding after each batch.

    The ranges split the first topic's messages roughly evenly. The caller lets the consumer catch up between batches.
    """
    arrival_micros = F.unix_micros("arrived_at")
    quantiles = [step / num_batches for step in range(1, num_batches)]
    [(split_points,)] = (
        next(iter(messages_by_topic.values()))
        .agg(F.percentile_approx(arrival_micros, [*quantiles, 1.0]))
        .collect()
    )
    bounds = [None, *(split_points or [0] * num_batches)[:-1], None]
    for step in range(num_batches):
        for topic, messages in messages_by_topic.items():
            if bounds[step] is not None:
                messages = messages.filter(
                    F.col("arrived_at") > F.timestamp_micros(F.lit(bounds[step]))
                )
            if bounds[step + 1] is not None:
                messages = messages.filter(
                    F.col("arrived_at") <= F.timestamp_micros(F.lit(bounds[step + 1]))
                )
            topic.publish(messages, f"delivery-{step + 1}-of-{num_batches}")
        yield step


class PlannedStop(Exception):
    """Raised to simulate a job failure during a micro-batch."""


class _StoppingFeatureJob(FeatureJob):
    """Simulates the worst-case failure: after a batch's output is written but before its checkpoint is committed."""

    def process(self, batch: DataFrame, label: str) -> None:
        super().process(batch, label)
        raise PlannedStop(label)


def replay_with_restart(
    event_messages: DataFrame,
    metadata_messages: DataFrame,
    folder: str,
    config: FeatureConfig = DEFAULTS,
    steps: int = 2,
    stop_at: int = 0,
) -> FeatureJob:
    """Replay the messages in `steps` batches, restarting the job for each, and return the last job.

    The run for batch `stop_at` fails before committing its offsets, so the next run reads its messages again.
    """
    if not 0 <= stop_at < steps - 1:
        raise ValueError("the stop must come before the last delivery")
    spark = event_messages.sparkSession
    topics = Topics.in_folder(spark, f"{folder}/topics")
    for step in publish_in_batches(
        {topics.events: event_messages, topics.metadata: metadata_messages}, steps
    ):
        job = (_StoppingFeatureJob if step == stop_at else FeatureJob)(
            spark, folder, config
        )
        try:
            job.start(
                topics.events.stream_from_earliest(),
                topics.metadata.stream_from_earliest(),
            ).awaitTermination()
        except StreamingQueryException as exc:
            if PlannedStop.__name__ not in str(exc):
                raise
    return job


def run_live(
    job: FeatureJob,
    topics: Topics,
    messages_by_topic: Mapping[Topic, DataFrame],
    steps: int,
) -> None:
    """Keep `job` subscribed to `topics` while the messages are published, and stop it once it has caught up."""
    query = job.subscribe(topics.events, topics.metadata)
    try:
        query.processAllAvailable()
        for _ in publish_in_batches(messages_by_topic, steps):
            query.processAllAvailable()
    finally:
        query.stop()
