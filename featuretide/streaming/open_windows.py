"""Stateful window aggregation across micro-batches, using a per-event watermark."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.functions.instants import (
    floor_timestamp,
    lag_millis,
    to_micros,
    micros_between,
    shift_timestamp,
)
from featuretide.operators.features import FeatureBranch, get_branches, union_all
from featuretide.operators.watermarks import (
    is_dropped,
    count_missed_windows,
    compute_slowest_shard_closings,
    compute_window_closings,
    with_closed_until,
)
from featuretide.sources.inputs import EVENT_ARRIVAL_ORDER
from featuretide.sources.stored import CounterTable, KeyedTable, SnapshotTable
from featuretide.workspace import run_concurrently


def high_water_marks(df: DataFrame, *counter_columns: str) -> dict[str, Column]:
    """Return the current `watermark` and `counter_columns` as literals. They never decrease, so the maximum is used."""
    # Collect timestamps as integers, because a Python datetime would be converted through the local time zone.
    [(watermark, *counters)] = df.agg(
        F.unix_micros(F.max("watermark")), *map(F.max, counter_columns)
    ).collect()
    return {
        "watermark": F.timestamp_micros(F.lit(watermark).cast("long")),
        **{
            name: F.lit(count or 0).cast("long")
            for name, count in zip(counter_columns, counters)
        },
    }


def with_batch_closed_until(
    events: DataFrame,
    previous_watermark: Column,
    config: FeatureConfig,
    closings: DataFrame | None = None,
) -> DataFrame:
    """Apply `with_closed_until` to a micro-batch, using the previous batch's watermark as a lower bound."""
    annotated_events = with_closed_until(events, config, closings)
    return annotated_events.withColumn(
        "closed_until", F.greatest("closed_until", previous_watermark)
    )


class ShardEventTimes:
    """Tracks the maximum event time per shard in `newest`, so the watermark can follow the slowest shard.

    Each `shard_no` in `expected` holds back the watermark from the start; other shards do so from their first event.
    """

    def __init__(
        self, spark: SparkSession, path: str, expected: DataFrame, config: FeatureConfig
    ) -> None:
        self.newest = SnapshotTable(spark, path, "shard_no int, event_time timestamp")
        self._expected = expected.select(F.col("shard_no").cast("int"))
        self._config = config

    def advance(self, events: DataFrame, label: str) -> tuple[DataFrame, Column]:
        """Update shard state and return the micro-batch's window closings and the event time all shards have reached."""
        # Each shard's previous state is represented as an event with a null arrival time, so it sorts before the batch.
        previous_state = self.newest.read(before=label).unionByName(
            self._expected, allowMissingColumns=True
        )
        shard_events = events.select(
            *previous_state.columns, *EVENT_ARRIVAL_ORDER
        ).unionByName(previous_state, allowMissingColumns=True)
        max_event_times, closings = run_concurrently(
            events.sparkSession,
            lambda: self.newest.replace(
                shard_events.groupBy("shard_no").agg(
                    F.max("event_time").alias("event_time")
                ),
                label,
            ),
            lambda: compute_slowest_shard_closings(shard_events, self._config),
        )
        all_shards_reported = F.count("event_time") == F.count("*")
        return (
            closings,
            max_event_times.agg(
                F.when(all_shards_reported, F.min("event_time"))
            ).scalar(),
        )


class PaneStateStore:
    """Stores one branch's partial sums, keyed by pane, entity and the number of windows the events `missed`.

    Each micro-batch writes only its own sums, and only the panes of closing windows are read. Compaction
    evicts panes whose windows have all closed.
    """

    def __init__(self, spark: SparkSession, path: str, branch: FeatureBranch) -> None:
        self.branch = branch
        keys = ("pane_start", branch.entity, "missed")
        sum_fields = ", ".join(
            f"{name} {'decimal(38,0)' if name == 'total_dwell_ms' else 'bigint'}"
            for name in branch.sums
        )
        schema = (
            f"pane_start timestamp, {branch.entity} string, missed int, {sum_fields}"
        )
        self.table = CounterTable(spark, path, schema, keys)

    def add(
        self, annotated_events: DataFrame, label: str, previous_watermark: Column
    ) -> DataFrame:
        """Add a micro-batch's events to the pane sums. Idempotent per label."""
        windows = self.branch.windows
        missed_windows = count_missed_windows(windows, "closed_until")
        panes = self.branch.panes(
            annotated_events.filter(missed_windows < windows.overlap),
            missed_windows.alias("missed"),
        )
        return self.table.upsert(
            panes,
            label,
            expired=shift_timestamp("pane_start", windows.size) <= previous_watermark,
        )

    def counts_between(
        self, previous_watermark: Column, watermark: Column
    ) -> DataFrame:
        """Return the sums of windows closed by `watermark` but not by `previous_watermark`, which may be null."""
        windows = self.branch.windows
        pane_start = F.col("pane_start")
        window_end = F.col("window_end")
        first_start = shift_timestamp(
            floor_timestamp(previous_watermark, windows.slide),
            windows.slide - windows.size,
        )
        last_end = floor_timestamp(watermark, windows.slide)
        panes = self.table.read_unmerged().filter(
            (first_start.isNull() | (pane_start >= first_start))
            & (pane_start < last_end)
        )
        is_newly_closed = (
            first_start.isNull() | (F.col("window_start") >= first_start)
        ) & (window_end <= last_end)
        is_on_time = micros_between(pane_start, window_end) > F.col("missed").cast(
            "long"
        ) * to_micros(windows.slide)
        return self.branch.merge_panes(
            panes, panes.count(), is_newly_closed & is_on_time
        )


class WindowStateStore:
    """Stores the open-window state of both branches, plus one `progress` row per micro-batch.

    Only pane sums and the watermark carry over between micro-batches. Results are independent of batch
    boundaries as long as batches are in arrival order. With `shards`, the watermark follows the slowest shard.
    """

    PROGRESS = (
        "batch string, recorded_at timestamp, events bigint, watermark timestamp, watermark_lag_ms bigint, "
        "user_late_dropped bigint, content_late_dropped bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: FeatureConfig = DEFAULTS,
        shards: DataFrame | None = None,
    ) -> None:
        self._config = config
        self._shard_times = (
            None
            if shards is None
            else ShardEventTimes(spark, f"{folder}/shards", shards, config)
        )
        self._counters = {
            f"{branch.name}_late_dropped": branch for branch in get_branches(config)
        }
        self.panes = [
            PaneStateStore(spark, f"{folder}/{branch.name}", branch)
            for branch in get_branches(config)
        ]
        self.progress = KeyedTable(
            spark, f"{folder}/progress", self.PROGRESS, ["batch"]
        )

    def advance(
        self,
        events: DataFrame,
        label: str,
        advances_watermark: Column | None = None,
        drop_late: bool = True,
    ) -> DataFrame:
        """Aggregate a micro-batch with `count` and return the features of the windows it closed."""
        return self._records_between(
            *self.count(events, label, advances_watermark, drop_late)
        )

    def still_open(self) -> DataFrame:
        """Return the partial feature values of windows that are still open."""
        max_watermark = F.timestamp_micros(F.lit(2**62))
        return self._records_between(
            high_water_marks(self.progress.read_unmerged())["watermark"], max_watermark
        )

    def lag_now(self) -> DataFrame:
        """Return the watermark and its current lag behind wall-clock time, whether or not the job is running."""
        latest_watermark = self.progress.read_unmerged().agg(
            F.max("watermark").alias("watermark")
        )
        return latest_watermark.withColumn(
            "watermark_lag_ms", lag_millis("watermark", F.current_timestamp())
        )

    def count(
        self,
        events: DataFrame,
        label: str,
        advances_watermark: Column | None = None,
        drop_late: bool = True,
    ) -> tuple[Column, Column]:
        """Aggregate a micro-batch into state and return the watermark before and after it. Idempotent per label.

        If `advances_watermark` is given, only matching events advance the watermark. If `drop_late` is false,
        the watermark advances only at the end of the batch.
        """
        previous_state = high_water_marks(
            self.progress.read_unmerged(before=label), *self._counters
        )
        event_time = (
            F.col("event_time")
            if advances_watermark is None
            else F.when(advances_watermark, F.col("event_time"))
        )
        watermark_events = events.withColumn("event_time", event_time)
        if self._shard_times is None:
            closings = compute_window_closings(watermark_events, self._config)
            stream_time = F.max(event_time)
        else:
            closings, stream_time = self._shard_times.advance(watermark_events, label)
        annotated_events = with_batch_closed_until(
            events,
            previous_state["watermark"],
            self._config,
            closings if drop_late else closings.limit(0),
        )
        current_watermark, *_ = run_concurrently(
            events.sparkSession,
            partial(
                self._record_progress,
                annotated_events,
                stream_time,
                label,
                previous_state,
            ),
            *(
                partial(
                    pane_store.add, annotated_events, label, previous_state["watermark"]
                )
                for pane_store in self.panes
            ),
        )
        return previous_state["watermark"], current_watermark

    def _records_between(
        self, previous_watermark: Column, watermark: Column
    ) -> DataFrame:
        return union_all(
            pane_store.branch.records(
                pane_store.counts_between(previous_watermark, watermark)
            )
            for pane_store in self.panes
        )

    def _record_progress(
        self,
        annotated_events: DataFrame,
        stream_time: Column,
        label: str,
        previous_state: Mapping[str, Column],
    ) -> Column:
        """Upsert the micro-batch's `progress` row and return the updated watermark."""
        watermark = F.greatest(
            shift_timestamp(stream_time, -self._config.watermark_delay),
            previous_state["watermark"],
        )
        progress = annotated_events.agg(
            F.lit(label).alias("batch"),
            F.current_timestamp().alias("recorded_at"),
            F.count("*").alias("events"),
            watermark.alias("watermark"),
            lag_millis(watermark, F.current_timestamp()).alias("watermark_lag_ms"),
            *(
                (F.count_if(is_dropped(branch)) + previous_state[name]).alias(name)
                for name, branch in self._counters.items()
            ),
        )
        return high_water_marks(self.progress.upsert(progress, label))["watermark"]
