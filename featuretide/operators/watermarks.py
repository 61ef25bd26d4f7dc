"""Per-event watermarks for an event log.

An event's watermark is the maximum event time among all earlier arrivals, minus the delay. The event is
dropped from each of its windows that ends at or before that watermark. Spark's built-in watermark advances only
between micro-batches, so what it drops depends on batch boundaries. These operators are independent of batching.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig, Windows
from featuretide.functions.instants import (
    floor_divide,
    floor_timestamp,
    to_micros,
    shift_timestamp,
)
from featuretide.operators.features import FeatureBranch
from featuretide.operators.joins import join_lookup
from featuretide.operators.running import running_max, with_running_aggregates
from featuretide.sources.inputs import EVENT_ARRIVAL_ORDER
from featuretide.workspace import materialize


def time_step_window(step: Column | str) -> WindowSpec:
    """Return an unpartitioned window spec for a table of time steps (e.g. minutes) not sized by event volume."""
    return Window.orderBy(step)


def first_arrival() -> Column:
    """Return the aggregate min(struct(arrived_at, event_id)), with null arrival times ordered first.

    Spark uses a sort aggregate for min over structs. Packing the pair into one decimal allows a hash aggregate.
    """
    packed = F.expr(
        f"cast(unix_micros(arrived_at) as decimal(19, 0)) * {2**64} + event_id"
    )
    event_id = (
        F.min(packed) - F.unix_micros(F.min("arrived_at")) * F.expr(str(2**64))
    ).cast("long")
    no_null_arrivals = F.count("arrived_at") == F.count("*")
    arrival_fields = zip(EVENT_ARRIVAL_ORDER, [F.min("arrived_at"), event_id])
    return F.struct(
        *(F.when(no_null_arrivals, value).alias(name) for name, value in arrival_fields)
    )


def with_watermark(events: DataFrame, delay: timedelta) -> DataFrame:
    """Add each event's `watermark`, null until an event with an event time has arrived. Shuffles the events once."""
    watermark = running_max(
        shift_timestamp("event_time", -delay), include_current=False
    )
    return with_running_aggregates(events, [], EVENT_ARRIVAL_ORDER, watermark=watermark)


def count_missed_windows(windows: Windows, watermark: Column | str) -> Column:
    """Count the windows containing `event_time` that end at or before `watermark`."""
    slide = to_micros(windows.slide)
    elapsed_slides = floor_divide(F.unix_micros(watermark), slide) - floor_divide(
        F.unix_micros("event_time"), slide
    )
    return F.least(F.greatest(elapsed_slides, F.lit(0)), F.lit(windows.overlap)).cast(
        "int"
    )


def compute_window_closings(
    events: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute the `closings` of the windows containing each non-empty pane. Output size scales only with time range.

    A closing is a `window_end` and its `closer`: the `arrived_at` and `event_id` of the first event whose
    event time is at or after that end plus the delay. Windows that never close are omitted.
    """
    # Put arrivals and window ends on one timeline. A window is closed by the first arrival at or beyond its end.
    arrival = F.struct(
        F.col("closes_until").alias("window_end"),
        "arrival",
        F.lit(False).alias("is_end"),
    )
    timestamped_events = events.filter(F.col("event_time").isNotNull())
    timeline = _with_window_ends(
        _get_first_arrivals(timestamped_events, config), config, arrival
    )
    return _collect_closings_per_pane(
        timeline, F.min("arrival").over(time_step_window(F.desc("window_end")))
    )


def compute_slowest_shard_closings(
    events: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute closings like `compute_window_closings`, but using the minimum of the per-shard watermarks.

    A stalled shard then delays the windows instead of having its events dropped. The closer is the event that
    advances the last shard's watermark to the window end; a shard that never reaches it keeps the window open.
    """
    shard_window_desc = Window.partitionBy("shard_no").orderBy(
        F.desc(F.unix_micros("closes_until"))
    )
    shard_steps = _get_first_arrivals(events, config, "shard_no").withColumns(
        {
            "first": F.min(
                F.when(F.col("closes_until").isNotNull(), F.col("arrival"))
            ).over(
                shard_window_desc.rangeBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "beyond": F.min("arrival").over(
                shard_window_desc.rangeBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    # No window closes before each shard's first timestamped event. Windows ending after a shard's watermark
    # step also require the first arrival that advances the shard past that step.
    required_arrivals = (
        F.struct(
            min_window_end.alias("window_end"),
            arrival.alias("arrival"),
            F.lit(False).alias("is_end"),
        )
        for min_window_end, arrival in (
            (F.lit(None), F.col("first")),
            (
                shift_timestamp("closes_until", config.pane),
                F.nvl2("closes_until", "beyond", "first"),
            ),
        )
    )
    timeline = (
        _with_window_ends(shard_steps, config, *required_arrivals)
        .groupBy("pane_start", "window_end", "is_end")
        .agg(
            F.max(
                F.struct(
                    (~F.col("is_end") & F.isnull("arrival")).alias("never"), "arrival"
                )
            ).alias("wait")
        )
    )
    return _collect_closings_per_pane(
        timeline, F.max("wait").over(time_step_window("window_end"))["arrival"]
    )


def with_closed_until(
    events: DataFrame,
    config: FeatureConfig = DEFAULTS,
    closings: DataFrame | None = None,
) -> DataFrame:
    """Add `closed_until`, the latest end among the event's windows that closed before it arrived.

    This identifies the same missed windows as the per-event watermark, without shuffling the events.
    """
    closings = compute_window_closings(events, config) if closings is None else closings
    events_with_pane = events.withColumn(
        "pane_start", floor_timestamp("event_time", config.pane)
    )
    pane_closings = (
        F.get("closings", index)
        for index in range(config.user_windows.overlap + config.content_windows.overlap)
    )
    closed_ends = (
        F.when(
            closing["closer"] < F.struct(*EVENT_ARRIVAL_ORDER), closing["window_end"]
        )
        for closing in pane_closings
    )
    joined = join_lookup(events_with_pane, closings, ["pane_start"], "left")
    return joined.select(
        *events.columns, F.greatest(*closed_ends).alias("closed_until")
    )


def is_dropped(branch: FeatureBranch, closed_until_col: str = "closed_until") -> Column:
    """Return whether an event belongs to the branch and missed all its windows, based on `closed_until_col`."""
    return branch.takes_event & (
        count_missed_windows(branch.windows, closed_until_col) == branch.windows.overlap
    )


def _get_first_arrivals(
    events: DataFrame, config: FeatureConfig, *extra_keys: str
) -> DataFrame:
    """Return the first `arrival` per pane, `closes_until` (the latest window end an event closes) and `extra_keys`."""
    pane_start = floor_timestamp("event_time", config.pane).alias("pane_start")
    closes_until = floor_timestamp(
        shift_timestamp("event_time", -config.watermark_delay), config.pane
    ).alias("closes_until")
    return events.groupBy(pane_start, closes_until, *extra_keys).agg(
        first_arrival().alias("arrival")
    )


def _with_window_ends(
    panes: DataFrame, config: FeatureConfig, *arrival_structs: Column
) -> DataFrame:
    """Explode each pane into one row per arrival struct and one for the end of each window containing the pane."""
    window_ends = (
        F.struct(
            shift_timestamp(
                floor_timestamp("pane_start", windows.slide), step * windows.slide
            ).alias("window_end"),
            F.lit(None).alias("arrival"),
            F.lit(True).alias("is_end"),
        )
        for windows in (config.user_windows, config.content_windows)
        for step in range(1, windows.overlap + 1)
    )
    return panes.select("pane_start", F.inline(F.array(*arrival_structs, *window_ends)))


def _collect_closings_per_pane(
    timeline: DataFrame, closing_arrival: Column
) -> DataFrame:
    closed_windows = timeline.withColumn("closer", closing_arrival).filter(
        F.col("is_end") & F.col("closer").isNotNull()
    )
    closings = F.collect_set(F.struct("window_end", "closer")).alias("closings")
    return materialize(closed_windows.groupBy("pane_start").agg(closings))
