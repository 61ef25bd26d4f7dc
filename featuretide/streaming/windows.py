"""Streaming window aggregations for a feature branch, using Spark's built-in watermark and state store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featuretide.config import DEFAULTS
from featuretide.functions.instants import format_interval, shift_timestamp
from featuretide.operators.features import WINDOW_COLUMNS, FeatureBranch, with_rates
from featuretide.sources.stored import KeyedTable
from featuretide.streaming.runner import StreamingJob


def epoch_offset(branch: FeatureBranch) -> timedelta:
    """Return a window-aligned offset of about 10,000 years, as Spark's initial watermark drops pre-1970 events."""
    return timedelta(days=3_650_000) // branch.windows.size * branch.windows.size


def _watermarked_counts(
    events: DataFrame, branch: FeatureBranch, delay: timedelta
) -> DataFrame:
    """Sum by entity and window. Timestamps are shifted by `epoch_offset` for watermarking, then shifted back."""
    shifted_df = events.filter(branch.takes_event).withColumn(
        "event_time", shift_timestamp("event_time", epoch_offset(branch))
    )
    counts_df = branch.counts(
        shifted_df.withWatermark("event_time", format_interval(delay))
    )
    return counts_df.withColumns(
        {
            bound: shift_timestamp(bound, -epoch_offset(branch))
            for bound in WINDOW_COLUMNS
        }
    )


def _window_schema(branch: FeatureBranch) -> str:
    return ", ".join(
        [
            *(f"{name} timestamp" for name in WINDOW_COLUMNS),
            *(f"{name} bigint" for name in branch.sums),
        ]
    )


class ClosedWindowJob(StreamingJob):
    """Appends one record per feature when the watermark closes a window, then evicts the window's state.

    The watermark only advances between micro-batches, so a late event may still count if it arrives before then.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        branch: FeatureBranch,
        delay: timedelta = DEFAULTS.watermark_delay,
        interval: timedelta | None = None,
    ) -> None:
        super().__init__(
            spark,
            folder,
            interval,
            branch=branch.name,
            windows=branch.windows,
            delay=delay,
        )
        self.branch = branch
        self.delay = delay

    def start(self, events: DataFrame) -> StreamingQuery:
        records_df = self.branch.records(
            _watermarked_counts(events, self.branch, self.delay), *self.branch.sums
        )
        return self._start_file_sink(
            records_df.withColumn("computed_at", F.current_timestamp()),
            f"{self.folder}/records",
        )

    def records(self) -> DataFrame:
        """Read the feature records, including their window bounds and underlying sums."""
        schema = "entity_id string, feature_name string, feature_value string, computed_at timestamp"
        return self.spark.read.schema(
            f"{schema}, {_window_schema(self.branch)}"
        ).parquet(f"{self.folder}/records")

    def windows(self) -> DataFrame:
        """Pivot the feature records into one row per entity and window."""
        branch = self.branch
        group_cols = [
            F.col("entity_id").alias(branch.entity),
            *WINDOW_COLUMNS,
            *branch.sums,
        ]
        feature_cols = {
            name: F.when(F.col("feature_name") == name, F.col("feature_value"))
            for name in branch.features
        }
        if len(feature_cols) == 1:
            return self.records().select(
                *group_cols, *(col.alias(name) for name, col in feature_cols.items())
            )
        return (
            self.records()
            .groupBy(*group_cols)
            .agg(*(F.max(col).alias(name) for name, col in feature_cols.items()))
        )


class RevisedWindowJob(StreamingJob):
    """Upserts a window's features whenever an event changes them, so the table converges to the batch result.

    Window state is retained indefinitely unless `horizon` sets the maximum allowed lateness.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        branch: FeatureBranch,
        horizon: timedelta | None = None,
        interval: timedelta | None = None,
    ) -> None:
        super().__init__(
            spark,
            folder,
            interval,
            branch=branch.name,
            windows=branch.windows,
            horizon=horizon,
        )
        self.branch = branch
        self.horizon = horizon
        feature_schema = ", ".join(f"{name} string" for name in branch.features)
        schema = f"{branch.entity} string, {_window_schema(branch)}, {feature_schema}"
        self.table = KeyedTable(
            spark, f"{folder}/windows", schema, [branch.entity, "window_start"]
        )

    def start(self, events: DataFrame) -> StreamingQuery:
        branch, horizon = self.branch, self.horizon
        counts_df = (
            branch.counts(events)
            if horizon is None
            else _watermarked_counts(events, branch, horizon)
        )
        return self._start_updates(
            with_rates(counts_df, *branch.features), self.table, self.table.upsert
        )
