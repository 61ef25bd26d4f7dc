"""Windowed feature definitions shared by all batch and streaming jobs.

Each feature is the ratio of two sums over an entity's events in a window. Sums are additive, so partial
aggregates from different tasks, panes, days or micro-batches can be merged before the final division.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig, Windows
from featuretide.functions.decimals import format_ratio
from featuretide.functions.instants import (
    floor_timestamp,
    format_interval,
    to_micros,
    shift_timestamp,
    utc_date,
)
from featuretide.session import repartition_for_row_count

WINDOW_COLUMNS = ("window_start", "window_end")
FEATURE_KEY = ("entity_id", "feature_name")
FEATURE_COLUMNS = (*FEATURE_KEY, *WINDOW_COLUMNS, "feature_value")

# Aggregate expressions over a group of events. Producers may send any 64-bit dwell time, so its quotient
# and remainder by 10^9 are summed separately. This avoids overflow and is faster than summing decimals.
SUM_EXPRESSIONS = {
    "total_events": "count(*)",
    "clicks": "count_if(event_type <=> 'click')",
    "views": "count_if(event_type <=> 'view')",
    "engagements": "count_if(event_type <=> 'like' or event_type <=> 'share')",
    "total_dwell_ms": (
        "cast(sum(coalesce(dwell_time_ms, 0) div 1000000000) as decimal(19, 0)) * 1000000000"
        " + sum(coalesce(dwell_time_ms, 0) % 1000000000)"
    ),
}

# Each feature's numerator and denominator.
RATIO_FEATURES = {
    "click_rate": ("clicks", "total_events"),
    "avg_dwell_time": ("total_dwell_ms", "total_events"),
    "engagement_rate": ("engagements", "views"),
}


def event_sums(*names: str) -> list[Column]:
    """Return aggregate expressions that compute the named sums from events."""
    return [F.expr(f"{SUM_EXPRESSIONS[name]} as {name}") for name in names]


def merged_sums(*names: str) -> list[Column]:
    """Return aggregate expressions that merge the named partial sums."""
    return [F.sum(name).alias(name) for name in names]


def with_rates(counts: DataFrame, *features: str) -> DataFrame:
    """Add the named features as strings with two decimal places, computed from the sums in `counts`."""
    columns = {
        name: format_ratio(*map(F.col, RATIO_FEATURES[name])) for name in features
    }
    if "total_dwell_ms" in counts.columns:
        columns["total_dwell_ms"] = F.col("total_dwell_ms").try_cast("long")
    return counts.withColumns(columns)


def explode_panes_to_windows(panes: DataFrame, windows: Windows) -> DataFrame:
    """Explode each row into one row per window containing its `pane_start`."""
    latest_start = floor_timestamp("pane_start", windows.slide)
    window_starts = F.array(
        *(
            shift_timestamp(latest_start, -step * windows.slide)
            for step in range(windows.overlap)
        )
    )
    exploded_panes = panes.withColumn("window_start", F.explode(window_starts))
    return exploded_panes.withColumn(
        "window_end", shift_timestamp("window_start", windows.size)
    )


def is_window_open(window_end: Column) -> Column:
    """Check whether a window was still open when the event arrived. Apply `with_closed_until` first."""
    return F.col("closed_until").isNull() | (window_end > F.col("closed_until"))


@dataclass(frozen=True)
class FeatureBranch:
    """Feature definitions for one entity type. Events with a null entity ID or event time are skipped."""

    name: str
    entity: str
    windows: Windows
    sums: tuple[str, ...]
    features: tuple[str, ...]

    @property
    def takes_event(self) -> Column:
        return F.col(self.entity).isNotNull() & F.col("event_time").isNotNull()

    @property
    def ratios(self) -> Mapping[str, tuple[str, str]]:
        return {name: RATIO_FEATURES[name] for name in self.features}

    def panes(self, events: DataFrame, *extra_group_cols: Column | str) -> DataFrame:
        """Aggregate events per entity and pane, the interval between consecutive window starts."""
        pane_start = floor_timestamp("event_time", self.windows.slide).alias(
            "pane_start"
        )
        return (
            events.filter(self.takes_event)
            .groupBy(self.entity, pane_start, *extra_group_cols)
            .agg(*event_sums(*self.sums))
        )

    def by_entity(self, df: DataFrame, max_pane_rows: int) -> DataFrame:
        """Repartition `df` by entity, with enough partitions for `max_pane_rows` rows exploded into windows."""
        return repartition_for_row_count(
            df, self.entity, max_pane_rows * self.windows.overlap
        )

    def spread(self, panes: DataFrame, max_pane_rows: int) -> DataFrame:
        """Explode panes into their windows, partitioned so that grouping by entity needs no further shuffle.

        Repartitioning before the explode shuffles each pane once. Even a hot entity has only a few rows per pane.
        `max_pane_rows` is an upper bound on the rows in `panes`, such as the event count. It only sizes the partitions.
        """
        return explode_panes_to_windows(
            self.by_entity(panes, max_pane_rows), self.windows
        )

    def counts(
        self, events: DataFrame, drop_late: bool = False, event_count: int | None = None
    ) -> DataFrame:
        """Aggregate events per entity and window. `drop_late` excludes events from windows closed before they arrived.

        For sliding windows, batch input is counted first to size the partitions, unless `event_count` is given.
        """
        if events.isStreaming:
            return self._streaming_counts(events)
        if self.windows.overlap == 1:
            if drop_late:
                events = events.filter(
                    is_window_open(
                        shift_timestamp(
                            floor_timestamp("event_time", self.windows.size),
                            self.windows.size,
                        )
                    )
                )
            panes = self.panes(events).withColumnRenamed("pane_start", "window_start")
            window_end = shift_timestamp("window_start", self.windows.size).alias(
                "window_end"
            )
            return panes.select(self.entity, "window_start", window_end, *self.sums)
        max_pane_rows = events.count() if event_count is None else event_count
        if drop_late:
            return self.merge_panes(
                self.panes(events, "closed_until"),
                max_pane_rows,
                is_window_open(F.col("window_end")),
            )
        return self.merge_panes(self.panes(events), max_pane_rows)

    def merge_panes(
        self, panes: DataFrame, max_pane_rows: int, window_filter: Column | None = None
    ) -> DataFrame:
        """Merge pane sums per entity and window. `window_filter` optionally limits the windows a row contributes to."""
        exploded_panes = self.spread(panes, max_pane_rows)
        if window_filter is not None:
            exploded_panes = exploded_panes.filter(window_filter)
        return exploded_panes.groupBy(self.entity, *WINDOW_COLUMNS).agg(
            *merged_sums(*self.sums)
        )

    def gather_panes(self, panes: DataFrame, *value_cols: str) -> DataFrame:
        """Collect each of `value_cols` into an array per entity and window, with one element per pane row.

        Intended for sketches and sets, which Spark aggregates slowly when most groups are tiny. Each entity must
        have at most a few rows per pane. Each window is emitted from the last pane row it contains.
        """
        window_spec = Window.partitionBy(self.entity).orderBy(
            F.unix_micros("pane_start")
        )
        lookback_frame = window_spec.rangeBetween(
            -to_micros(self.windows.size - self.windows.slide), 0
        )
        pane_struct = F.struct(*dict.fromkeys(["pane_start", *value_cols]))
        panes_with_lookback = panes.select(
            self.entity,
            "pane_start",
            F.lead("pane_start").over(window_spec).alias("next_start"),
            F.collect_list(pane_struct).over(lookback_frame).alias("recent"),
        )
        return (
            explode_panes_to_windows(panes_with_lookback, self.windows)
            .filter(
                F.col("next_start").isNull()
                | (F.col("next_start") >= F.col("window_end"))
            )
            .withColumn(
                "held",
                F.filter(
                    "recent", lambda pane: pane["pane_start"] >= F.col("window_start")
                ),
            )
            .select(
                self.entity,
                *WINDOW_COLUMNS,
                *(F.col("held")[name].alias(name) for name in value_cols),
            )
        )

    def values(self, events: DataFrame, drop_late: bool = False) -> DataFrame:
        """Return one row per entity and window, with the features and their underlying sums."""
        return with_rates(self.counts(events, drop_late), *self.features)

    def records(self, counts: DataFrame, *extra_cols: str) -> DataFrame:
        """Convert `counts` to feature store format, one row per entity, window and feature, retaining `extra_cols`."""
        feature_structs = (
            F.struct(
                F.lit(name).alias("feature_name"), F.col(name).alias("feature_value")
            )
            for name in self.features
        )
        rates = with_rates(counts, *self.features).withColumnRenamed(
            self.entity, "entity_id"
        )
        return rates.select("*", F.inline(F.array(*feature_structs))).select(
            *FEATURE_COLUMNS, *extra_cols
        )

    def _streaming_counts(self, events: DataFrame) -> DataFrame:
        # Spark only closes windows and evicts their state when grouping by `window`.
        window = F.window(
            "event_time",
            format_interval(self.windows.size),
            format_interval(self.windows.slide),
        )
        counts = (
            events.filter(self.takes_event)
            .groupBy(self.entity, window)
            .agg(*event_sums(*self.sums))
        )
        bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
            "window_end"
        )
        return counts.select(self.entity, *bounds, *self.sums)


def user_branch(config: FeatureConfig = DEFAULTS) -> FeatureBranch:
    sum_cols = ("total_events", "clicks", "total_dwell_ms")
    return FeatureBranch(
        "user",
        "user_id",
        config.user_windows,
        sum_cols,
        ("click_rate", "avg_dwell_time"),
    )


def content_branch(config: FeatureConfig = DEFAULTS) -> FeatureBranch:
    return FeatureBranch(
        "content",
        "content_id",
        config.content_windows,
        ("views", "engagements"),
        ("engagement_rate",),
    )


def click_branch(config: FeatureConfig = DEFAULTS) -> FeatureBranch:
    """Return the user branch for events without a dwell time."""
    return FeatureBranch(
        "user",
        "user_id",
        config.user_windows,
        ("total_events", "clicks"),
        ("click_rate",),
    )


def get_branches(
    config: FeatureConfig = DEFAULTS,
) -> tuple[FeatureBranch, FeatureBranch]:
    return user_branch(config), content_branch(config)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def compute_window_features(
    events: DataFrame, config: FeatureConfig = DEFAULTS, drop_late: bool = False
) -> DataFrame:
    """Compute all windowed features in feature store format."""
    return union_all(
        branch.records(branch.counts(events, drop_late))
        for branch in get_branches(config)
    )


def compute_daily_user_features(events: DataFrame) -> DataFrame:
    """Compute each user's features per UTC day from hourly sums, rather than by averaging hourly rates."""
    branch = user_branch()
    daily_totals = (
        branch.counts(events)
        .groupBy("user_id", utc_date("window_start").alias("event_date"))
        .agg(F.count("*").cast("int").alias("active_hours"), *merged_sums(*branch.sums))
    )
    return with_rates(daily_totals, *branch.features)
