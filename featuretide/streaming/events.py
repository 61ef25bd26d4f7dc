"""Streaming jobs that archive, deduplicate or enrich events."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featuretide.functions.instants import HOUR, floor_timestamp, format_iso, utc_date
from featuretide.jobs.ingest import LandedOutput, with_outcome
from featuretide.operators.decoding import decode_events
from featuretide.operators.features import event_sums
from featuretide.operators.joins import is_small, join_lookup
from featuretide.operators.metadata import with_version_at_arrival
from featuretide.operators.watermarks import first_arrival
from featuretide.sources.inputs import EVENT_ARRIVAL_ORDER
from featuretide.sources.stored import AppendTable
from featuretide.streaming.runner import StreamingJob
from featuretide.workspace import materialize


class ArchiveJob(StreamingJob):
    """Archives raw messages as typed events partitioned by UTC arrival date, and quarantines invalid messages."""

    SCHEMA = (
        "message_id bigint, shard_no int, arrived_at timestamp, processed_at timestamp, user_id string, "
        "content_id string, event_type string, dwell_time_ms bigint, event_time timestamp, time_fallback boolean, "
        "reason string, payload string, outcome string, dump_date date"
    )

    def start(self, messages: DataFrame) -> StreamingQuery:
        events = with_outcome(decode_events(messages)).withColumns(
            {"processed_at": F.current_timestamp(), "dump_date": utc_date("arrived_at")}
        )
        return self._start_file_sink(
            events, f"{self.folder}/dumps", "outcome", "dump_date"
        )

    def read(self) -> LandedOutput:
        return LandedOutput.from_stored(
            self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/dumps")
        )

    def events(self) -> DataFrame:
        """Return the archived events with the `user_events` and `daily_dump` columns that batch operators expect."""
        accepted = self.read().accepted.withColumnRenamed("message_id", "event_id")
        return accepted.withColumn("event_ts", format_iso("event_time"))

    def summary(self) -> DataFrame:
        """Aggregate the archived events by dump date and event-time hour."""
        hourly_groups = self.events().groupBy(
            "dump_date", floor_timestamp("event_time", HOUR).alias("event_hour")
        )
        return hourly_groups.agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_if("time_fallback").alias("fallback_events"),
            *event_sums("total_dwell_ms"),
        ).withColumn("total_dwell_ms", F.col("total_dwell_ms").try_cast("long"))


class DeduplicationJob(StreamingJob):
    """Deduplicates events by keeping the first arrival, regardless of how late a duplicate arrives.

    Each event is a key in Spark's on-disk state store, so a micro-batch costs one lookup per event,
    independent of the history size. Keys are never evicted.
    """

    IDENTITY = ("event_time", "user_id", "content_id", "event_type", "dwell_time_ms")
    SCHEMA = (
        "event_id bigint, arrived_at timestamp, user_id string, content_id string, event_type string, "
        "dwell_time_ms bigint, event_time timestamp, event_date date"
    )

    def __init__(
        self, spark: SparkSession, folder: str, interval: timedelta | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self.first_arrivals = AppendTable(spark, f"{folder}/events", self.SCHEMA)

    def start(self, events: DataFrame) -> StreamingQuery:
        # `dropDuplicates` would keep an arbitrary row within a micro-batch, not the first arrival. `read_at` is the
        # micro-batch timestamp, so an event is new if all its occurrences so far share the same value.
        grouped = events.withColumn("read_at", F.current_timestamp()).groupBy(
            *self.IDENTITY
        )
        updates = grouped.agg(
            first_arrival().alias("first"),
            (F.min("read_at") == F.max("read_at")).alias("is_new"),
        )
        return self._start_updates(updates, self.first_arrivals, self._append_new)

    def _append_new(self, updates: DataFrame, label: str) -> None:
        new_events = updates.filter("is_new").select(
            "first.*", *self.IDENTITY, utc_date("event_time").alias("event_date")
        )
        self.first_arrivals.append(new_events, label, partition_by=["event_date"])


def enrich_batch(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Apply `with_version_at_arrival`, pre-filtering a large catalogue to the batch's content IDs to reduce shuffle."""
    if not is_small(versions):
        content_ids = materialize(events.select("content_id").distinct())
        versions = materialize(
            join_lookup(versions, content_ids, ["content_id"], "left_semi")
        )
    return with_version_at_arrival(events, versions)


class EnrichmentJob(StreamingJob):
    """Enriches each event with its content's category and creator as of the event's arrival time."""

    SCHEMA = (
        "event_id bigint, user_id string, content_id string, proctime timestamp, version_id bigint, "
        "category string, creator_id string"
    )

    def __init__(
        self, spark: SparkSession, folder: str, interval: timedelta | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self.enriched = AppendTable(spark, f"{folder}/enriched", self.SCHEMA)

    def start(
        self, events: DataFrame, read_metadata: Callable[[], DataFrame]
    ) -> StreamingQuery:
        """Start the query. `read_metadata` is called per micro-batch to pick up newly published versions."""

        def process_batch(batch: DataFrame, label: str) -> None:
            enriched = enrich_batch(batch, read_metadata())
            self.enriched.append(
                enriched.withColumnRenamed("arrived_at", "proctime"), label
            )

        return self._start_batches(
            events.select(*EVENT_ARRIVAL_ORDER, "user_id", "content_id"), process_batch
        )
