"""Reports low watermark lag at every poll, so that an idle topic or a stalled shard shows up as increasing lag."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featuretide.config import DEFAULTS
from featuretide.functions.instants import (
    SECOND,
    floor_divide,
    lag_millis,
    to_micros,
    millis_between,
    shift_timestamp,
)
from featuretide.sources.stored import AppendTable, SnapshotTable
from featuretide.streaming.runner import StreamingJob
from featuretide.workspace import cached, materialize

# Long idle periods are forward-filled in chunks of this many polls to distribute the work across tasks.
POLLS_PER_STRETCH = 100_000


class StallMonitorJob(StreamingJob):
    """Appends one record per poll to `metrics`, including polls with no new events.

    A poll covers the events that arrived before it and is appended once the clock passes its timestamp. By default,
    the clock is the latest arrival time, so replays are reproducible. With `real_clock`, events are stamped with
    processing time, and a heartbeat keeps the job reporting while the topic is idle.

    For each shard, the state holds one row aggregating all reported polls and one row for the open poll.
    """

    METRICS = "polled_at timestamp, new_events bigint, silent_ms bigint, low_watermark timestamp, watermark_lag_ms bigint"
    STATE = "shard_no int, poll bigint, events bigint, arrived_at timestamp, event_time timestamp"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        delay: timedelta = DEFAULTS.watermark_delay,
        poll_every: timedelta = 2 * SECOND,
        interval: timedelta | None = None,
        real_clock: bool = False,
    ) -> None:
        super().__init__(
            spark,
            folder,
            interval,
            delay=delay,
            poll_every=poll_every,
            real_clock=real_clock,
        )
        self.metrics = AppendTable(spark, f"{folder}/metrics", self.METRICS)
        self._state = SnapshotTable(spark, f"{folder}/shards", self.STATE)
        self._delay = delay
        self._poll_micros = to_micros(poll_every)
        self._real_clock = real_clock

    def start(self, events: DataFrame, log: DataFrame | None = None) -> StreamingQuery:
        """Start the monitoring query.

        A shard is tracked from its first event, or from the start if it appears in `log`, a batch view of the topic.
        """
        events = events.select("shard_no", "arrived_at", "event_time")
        if self._real_clock:
            # Heartbeat rows have a null shard_no.
            heartbeats = self.spark.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
            )
            events = events.unionByName(heartbeats.select(), allowMissingColumns=True)
            events = events.withColumn("arrived_at", F.current_timestamp())
        shards = (
            self._state.read().limit(0)
            if log is None
            else materialize(log.select("shard_no").distinct())
        )
        return self._start_in_order(
            events,
            lambda batch_df, batch_label: self._process(batch_df, shards, batch_label),
        )

    def read(self) -> DataFrame:
        """Return the metrics of completed polls, plus partial metrics for the open poll."""
        state = self._state.read()
        [(open_poll,)] = state.agg(F.max("poll")).collect()
        return self.metrics.read().unionByName(
            self._records(state, open_poll or 0, open_poll or 0)
        )

    def _process(
        self, batch_df: DataFrame, shards: DataFrame, batch_label: str
    ) -> None:
        state = self._state.read(before=batch_label)
        # Late events whose poll has already been appended count toward the open poll.
        [(prev_open_poll,)] = state.agg(F.max("poll")).collect()
        poll = F.greatest(
            floor_divide(F.unix_micros("arrived_at"), self._poll_micros) + 1,
            F.lit(prev_open_poll),
        )
        combined = batch_df.withColumns({"poll": poll, "events": F.lit(1)}).unionByName(
            state
        )
        with cached(
            _aggregate_by_shard_and_poll(
                combined.unionByName(shards, allowMissingColumns=True)
            )
        ) as summaries:
            [(first_poll, open_poll)] = summaries.agg(
                F.min("poll"), F.max("poll")
            ).collect()
            if first_poll is not None:
                self.metrics.append(
                    self._records(summaries, first_poll, open_poll - 1), batch_label
                )
                poll_if_open = F.when(F.col("poll") == open_poll, F.col("poll"))
                self._state.replace(
                    _aggregate_by_shard_and_poll(
                        summaries.withColumn("poll", poll_if_open)
                    ),
                    batch_label,
                )

    def _records(self, summaries: DataFrame, first: int, last: int) -> DataFrame:
        """Compute one metrics record for each poll number from `first` to `last`, inclusive."""
        polled_at = F.timestamp_micros(F.col("number") * self._poll_micros)
        all_shards_have_event_time = F.count("event_time") == F.count("*")
        low_watermark = F.when(
            all_shards_have_event_time,
            shift_timestamp(F.min("event_time"), -self._delay),
        )
        by_poll = _forward_fill_shard_times(
            summaries.filter("shard_no IS NOT NULL"), first, last
        ).groupBy("number")
        return by_poll.agg(
            polled_at.alias("polled_at"),
            F.sum(
                F.when(F.col("poll") == F.col("number"), F.col("events")).otherwise(0)
            ).alias("new_events"),
            millis_between(F.max("arrived_at"), polled_at).alias("silent_ms"),
            low_watermark.alias("low_watermark"),
            lag_millis(low_watermark, polled_at).alias("watermark_lag_ms"),
        ).drop("number")


def _aggregate_by_shard_and_poll(rows: DataFrame) -> DataFrame:
    max_timestamps = (F.max(name).alias(name) for name in ("arrived_at", "event_time"))
    return rows.groupBy("shard_no", "poll").agg(
        F.sum("events").alias("events"), *max_timestamps
    )


def _forward_fill_shard_times(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """Return each shard's latest arrival and event times as of each poll `number`.

    A row with a null `poll` holds the shard's aggregated history.
    """

    def explode_range(start: Column, end: Column, step: int) -> Column:
        return F.explode(F.when(start <= end, F.sequence(start, end, F.lit(step))))

    # Each row covers all polls until the shard's next row. A shard's first row also covers the preceding polls.
    shard_window = Window.partitionBy("shard_no").orderBy("poll")
    range_start = F.when(F.row_number().over(shard_window) > 1, F.col("poll"))
    ranges = summaries.withColumns(
        {
            "since": F.greatest(range_start, F.lit(first)),
            "until": F.least(F.lead("poll").over(shard_window) - 1, F.lit(last)),
            **{
                name: F.max(name).over(shard_window)
                for name in ("arrived_at", "event_time")
            },
        }
    )
    chunks = ranges.withColumn(
        "since", explode_range(F.col("since"), F.col("until"), POLLS_PER_STRETCH)
    ).repartition("since")
    chunk_end = F.least("until", F.col("since") + POLLS_PER_STRETCH - 1)
    has_started = F.col("poll").isNull() | (F.col("number") >= F.col("poll"))
    timestamp_cols = {
        name: F.when(has_started, F.col(name)) for name in ("arrived_at", "event_time")
    }
    return chunks.withColumn(
        "number", explode_range(F.col("since"), chunk_end, 1)
    ).withColumns(timestamp_cols)
