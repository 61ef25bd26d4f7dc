"""Category affinity over two streams, where metadata may arrive long after the events it describes.

Spark's stream-stream join would keep every event in state indefinitely, skew a hot item's events into one task,
and cannot feed an update-mode aggregation. Instead, the counts are updated incrementally in each micro-batch:

    delta = new events x all metadata  +  previous events x new metadata

The state holds counts per (user, item) and per (item, category), both bucketed by item, and the totals,
bucketed by user. Each micro-batch reads only the buckets for its own items and users.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featuretide.operators.affinity import (
    AFFINITY_KEY,
    count_interactions,
    count_matches,
    count_versions,
)
from featuretide.operators.features import merged_sums, union_all
from featuretide.operators.joins import join_on, join_many_to_many
from featuretide.sources.stored import CounterTable, KeyedTable, SnapshotTable
from featuretide.streaming.messages import (
    Quarantine,
    decode_and_merge_topics,
    merge_streams,
    split_batch,
)
from featuretide.streaming.runner import StreamingJob
from featuretide.workspace import cached, scratch_scope, run_concurrently

ARCHIVE_LABEL = "archive"


class AffinityCounts:
    """Persistent state for the incremental join, with the results stored in `totals`."""

    INTERACTIONS = "content_id string, user_id string, events bigint"
    VERSIONS = "content_id string, category string, versions bigint"
    TOTALS = "user_id string, category string, affinity bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._interactions = CounterTable(
            spark,
            f"{folder}/interactions",
            self.INTERACTIONS,
            ["content_id", "user_id"],
        )
        self._versions = CounterTable(
            spark, f"{folder}/versions", self.VERSIONS, ["content_id", "category"]
        )
        self.totals = KeyedTable(spark, f"{folder}/totals", self.TOTALS, AFFINITY_KEY)

    def advance(self, events: DataFrame, metadata: DataFrame, label: str) -> DataFrame:
        """Update the counts with new events and metadata, and return the changed totals. Idempotent per label."""
        spark = events.sparkSession
        new_interactions, new_versions = run_concurrently(
            spark,
            lambda: self._interactions.upsert(count_interactions(events), label),
            lambda: self._versions.upsert(count_versions(metadata), label),
        )
        versions = self._versions.read_unmerged(keys_of=new_interactions)
        previous_interactions = self._interactions.read_unmerged(
            before=label, keys_of=new_versions
        )
        matches = run_concurrently(
            spark,
            lambda: join_many_to_many(new_interactions, versions, ["content_id"]),
            lambda: join_many_to_many(
                previous_interactions, new_versions, ["content_id"]
            ),
        )
        with cached(count_matches(union_all(matches))) as delta_df:
            previous_totals = self.totals.read(before=label, keys_of=delta_df)
            updated_totals = (
                delta_df.unionByName(previous_totals)
                .groupBy(*AFFINITY_KEY)
                .agg(*merged_sums("affinity"))
            )
            return self.totals.upsert(updated_totals, label)


class AffinityJob(StreamingJob):
    """Maintains affinity counts from streams of decoded events and metadata."""

    def __init__(
        self, spark: SparkSession, folder: str, interval: timedelta | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self.counts = AffinityCounts(spark, f"{folder}/affinity")

    def start(self, events: DataFrame, metadata: DataFrame) -> StreamingQuery:
        merged_df = merge_streams(
            events.select("user_id", "content_id"),
            metadata.select("content_id", "category"),
        )
        return self._start_batches(
            merged_df,
            lambda batch, label: self.counts.advance(*split_batch(batch), label),
        )


class BootstrappedAffinityJob(StreamingJob):
    """Maintains affinity counts from the raw topics, starting from a backfill of the archive."""

    def __init__(
        self, spark: SparkSession, folder: str, interval: timedelta | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self.counts = AffinityCounts(spark, f"{folder}/affinity")
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")
        self._archived = SnapshotTable(
            spark,
            f"{folder}/archived",
            "user_id string, category string, archive_affinity bigint",
        )

    def load_archive(self, events: DataFrame, metadata: DataFrame) -> None:
        """Backfill the initial state from the archive. Does nothing if the archive is already loaded."""
        if ARCHIVE_LABEL not in self._archived.labels():
            with scratch_scope(self.spark):
                totals = self.counts.advance(events, metadata, ARCHIVE_LABEL)
            self._archived.replace(
                totals.withColumnRenamed("affinity", "archive_affinity"), ARCHIVE_LABEL
            )

    def start(
        self, event_messages: DataFrame, metadata_messages: DataFrame
    ) -> StreamingQuery:
        if ARCHIVE_LABEL not in self._archived.labels():
            raise RuntimeError("load the archive before starting the streams")
        return self._start_batches(
            decode_and_merge_topics(event_messages, metadata_messages), self._process
        )

    def read(self) -> DataFrame:
        """Return each affinity total alongside the archive's contribution to it."""
        joined_df = join_on(
            self.counts.totals.read(),
            self._archived.read(),
            AFFINITY_KEY,
            "left",
            match_nulls=True,
        )
        return joined_df.fillna(0, "archive_affinity").select(
            *AFFINITY_KEY, "archive_affinity", "affinity"
        )

    def _process(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            self.counts.advance(*split_batch(self.quarantine.sift(batch, label)), label)
