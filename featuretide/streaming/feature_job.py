"""Streaming job that computes all four features from raw event and metadata messages."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.operators.affinity import to_feature_records
from featuretide.operators.decoding import BadTime
from featuretide.sources.inputs import MESSAGE_ARRIVAL_ORDER
from featuretide.sources.stored import SnapshotTable
from featuretide.sources.topics import Topic
from featuretide.streaming.affinity import AffinityCounts
from featuretide.streaming.feature_store import FeatureStore
from featuretide.streaming.messages import (
    Quarantine,
    decode_and_merge_topics,
    split_batch,
)
from featuretide.streaming.open_windows import WindowStateStore
from featuretide.streaming.runner import StreamingJob
from featuretide.workspace import cached, materialize, scratch_scope, run_concurrently

REBUILD_LABEL = "rebuild"


class FeatureJob(StreamingJob):
    """Emits each window once, when it closes, and affinity counts whenever they change.

    Processing is idempotent: writes are tagged with the micro-batch label and reads use the state before
    that label, so a retried batch is counted exactly once, regardless of where it failed.

    `sink` is an optional topic that also receives the records. `bad_time` is the policy for events without a
    parseable timestamp. With `strict`, an invalid event fails the job instead of being quarantined.

    By default any event can advance the watermark. If `shards` lists the event topic's shards in a `shard_no`
    column, the watermark follows the slowest one, so a stalled shard delays features instead of losing events.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: FeatureConfig = DEFAULTS,
        interval: timedelta | None = None,
        sink: Topic | None = None,
        bad_time: BadTime = BadTime.ARRIVAL,
        strict: bool = False,
        shards: DataFrame | None = None,
    ) -> None:
        super().__init__(
            spark, folder, interval, waits_for_shards=shards is not None, **vars(config)
        )
        self.store = FeatureStore(spark, f"{folder}/store", sink)
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")
        self.windows = WindowStateStore(spark, f"{folder}/windows", config, shards)
        self.affinity = AffinityCounts(spark, f"{folder}/affinity")
        self._rebuilt_from = SnapshotTable(
            spark,
            f"{folder}/rebuilt_from",
            "topic string, arrived_at timestamp, message_id bigint",
        )
        self._bad_time = bad_time
        self._strict = strict

    def rebuild(self, event_messages: DataFrame, metadata_messages: DataFrame) -> None:
        """Rebuild the feature store and all state in a new folder by batch-processing the topics' history.

        No events are dropped as late. The job can then consume the same topics from the earliest offset and
        skips exactly these messages. An interrupted rebuild can be retried with the same messages.
        """
        if self.store.log.labels() - {REBUILD_LABEL}:
            raise ValueError(
                f"{self.folder} has been streamed into; rebuild into a new folder"
            )
        with scratch_scope(self.spark):
            decoded = materialize(
                decode_and_merge_topics(
                    event_messages, metadata_messages, self._bad_time, self._strict
                )
            )
            if (
                self._rebuilt_from.replace(decoded, REBUILD_LABEL).count()
                != decoded.count()
            ):
                raise ValueError(
                    f"{self.folder} holds a rebuild from other messages; rebuild into a new folder"
                )
            self.store.record(
                self._features(decoded, REBUILD_LABEL, drop_late=False), REBUILD_LABEL
            )
        self.store.serve(REBUILD_LABEL)

    def start(
        self, event_messages: DataFrame, metadata_messages: DataFrame
    ) -> StreamingQuery:
        """Start the query on the raw event and metadata streams."""
        if self._rebuilt_from.labels() and not self.store.latest.labels():
            raise ValueError(
                f"the rebuild in {self.folder} was interrupted; repeat it first"
            )
        decoded = decode_and_merge_topics(
            event_messages, metadata_messages, self._bad_time, self._strict
        )
        return self._start_in_order(decoded, self.process)

    def subscribe(
        self, events_topic: Topic, metadata_topic: Topic, consumer: str = "feature-job"
    ) -> StreamingQuery:
        """Consume events from the latest offset (the earliest after a rebuild) and metadata from the earliest.

        The full catalogue is needed because new events can reference old content.
        """
        if self._rebuilt_from.labels():
            return self.start(
                events_topic.stream_from_earliest(),
                metadata_topic.stream_from_earliest(),
            )
        return self.start(
            events_topic.stream_from_latest(consumer),
            metadata_topic.stream_from_earliest(),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        """Process a micro-batch of decoded messages, skipping the computation if its records are already logged."""
        if label not in self.store.log.labels():
            with cached(batch):
                features = self._features(self._without_rebuilt(batch), label)
            self.store.record(features, label)
        self.store.serve(label)

    def _features(
        self, batch: DataFrame, label: str, drop_late: bool = True
    ) -> DataFrame:
        events, metadata = split_batch(self.quarantine.sift(batch, label))
        events = events.withColumnRenamed("message_id", "event_id")
        advances_watermark = (
            ~F.col("time_fallback") if self._bad_time == BadTime.NOW else None
        )
        windowed, affinity = run_concurrently(
            self.spark,
            lambda: self.windows.advance(events, label, advances_watermark, drop_late),
            lambda: to_feature_records(self.affinity.advance(events, metadata, label)),
        )
        return windowed.unionByName(affinity, allowMissingColumns=True)

    def _without_rebuilt(self, batch: DataFrame) -> DataFrame:
        """Drop messages already processed by a rebuild. Only batches overlapping it in time need the anti-join."""
        if (
            self._rebuilt_until is None
            or batch.filter(
                F.unix_micros("arrived_at") <= self._rebuilt_until
            ).isEmpty()
        ):
            return batch
        return materialize(self._matched_with_rebuild(batch, "left_anti"))

    def _matched_with_rebuild(self, messages: DataFrame, how: str) -> DataFrame:
        return messages.join(
            self._rebuilt_from.read().hint("merge"),
            ["topic", *MESSAGE_ARRIVAL_ORDER],
            how,
        )

    @cached_property
    def _rebuilt_until(self) -> int | None:
        if not self._rebuilt_from.labels():
            return None
        [(max_arrival_micros,)] = (
            self._rebuilt_from.read().agg(F.unix_micros(F.max("arrived_at"))).collect()
        )
        return max_arrival_micros
