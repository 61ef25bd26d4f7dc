"""Reports on late events, drop counts and the impact of alternative watermark delays."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.functions.instants import (
    HOUR,
    SECOND,
    floor_timestamp,
    to_micros,
    micros_between,
    millis_between,
    shift_timestamp,
    utc_date,
)
from featuretide.operators.features import (
    WINDOW_COLUMNS,
    get_branches,
    explode_panes_to_windows,
    union_all,
    is_window_open,
)
from featuretide.operators.watermarks import (
    is_dropped,
    count_missed_windows,
    compute_slowest_shard_closings,
    compute_window_closings,
    with_closed_until,
    with_watermark,
)

CANDIDATE_DELAY_SECONDS = (0, 10, 30, 60, 90, 300, 3600)

# Inclusive upper bound of each delay band.
DELAY_BANDS = {"to_30s": 30 * SECOND, "to_90s": 90 * SECOND, "to_1h": HOUR}


def find_late_events(events: DataFrame, config: FeatureConfig = DEFAULTS) -> DataFrame:
    """Find the events that arrived behind the watermark, and report which of their windows had closed."""
    return (
        with_watermark(events, config.watermark_delay)
        .filter(F.col("event_time") < F.col("watermark"))
        .select(
            "event_id",
            "event_time",
            "watermark",
            millis_between("event_time", "watermark").alias("behind_ms"),
            (count_missed_windows(config.user_windows, "watermark") > 0).alias(
                "user_window_closed"
            ),
            count_missed_windows(config.content_windows, "watermark").alias(
                "content_windows_closed"
            ),
        )
    )


def count_hourly_drops(
    events: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Count the events dropped from all or only some of their windows, per branch and arrival hour."""
    # Precompute the flags so the watermark step shuffles two booleans instead of two IDs.
    flagged_events = events.withColumns(
        {f"in_{branch.name}": branch.takes_event for branch in get_branches(config)}
    )
    branch_structs = (
        F.struct(
            F.lit(branch.name).alias("branch"),
            F.col(f"in_{branch.name}").alias("taken"),
            count_missed_windows(branch.windows, "watermark").alias("missed"),
            F.lit(branch.windows.overlap).alias("windows"),
        )
        for branch in get_branches(config)
    )
    missed_windows = F.col("missed")
    total_windows = F.col("windows")
    return (
        with_watermark(flagged_events, config.watermark_delay)
        .select(
            "arrived_at", "event_time", "watermark", F.inline(F.array(*branch_structs))
        )
        .filter("taken")
        .groupBy("branch", floor_timestamp("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("event_time") < F.col("watermark")).alias(
                "behind_watermark"
            ),
            F.count_if(missed_windows == total_windows).alias("dropped"),
            F.count_if((missed_windows > 0) & (missed_windows < total_windows)).alias(
                "partly_dropped"
            ),
        )
        .withColumn(
            "dropped_so_far",
            F.sum("dropped").over(Window.partitionBy("branch").orderBy("arrival_hour")),
        )
    )


def count_drops_per_delay(
    events: DataFrame,
    delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Count the events that each candidate watermark delay would drop, evaluating all candidates in one pass."""
    overlap = config.content_windows.overlap
    delay_metrics = []
    for seconds in delay_seconds:
        watermark = shift_timestamp("watermark", -seconds * SECOND)
        hourly_missed = count_missed_windows(config.user_windows, watermark)
        sliding_missed = count_missed_windows(config.content_windows, watermark)
        delay_metrics.append(
            F.struct(
                F.lit(seconds).alias("delay_seconds"),
                F.count("*").alias("events"),
                F.count_if(F.col("event_time") < watermark).alias("behind_watermark"),
                F.count_if(hourly_missed == config.user_windows.overlap).alias(
                    "hourly_dropped"
                ),
                F.count_if(sliding_missed == overlap).alias("sliding_dropped"),
                F.count_if(sliding_missed.between(1, overlap - 1)).alias(
                    "sliding_partly_dropped"
                ),
            )
        )
    watermarked_events = with_watermark(
        events.filter(F.col("event_time").isNotNull()), timedelta(0)
    )
    return watermarked_events.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def count_drops_per_shard(
    events: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Count dropped events per branch and shard, under a shared watermark and under the slowest shard's watermark."""
    shared_watermark_df = with_closed_until(events, config).withColumnRenamed(
        "closed_until", "shared"
    )
    annotated_events = with_closed_until(
        shared_watermark_df, config, compute_slowest_shard_closings(events, config)
    )
    branch_metrics = (
        F.struct(
            F.lit(branch.name).alias("branch"),
            F.count_if(branch.takes_event).alias("events"),
            F.count_if(is_dropped(branch, "shared")).alias("dropped_by_shared"),
            F.count_if(is_dropped(branch)).alias("dropped_by_slowest"),
        )
        for branch in get_branches(config)
    )
    shard_counts = annotated_events.groupBy("shard_no").agg(
        F.array(*branch_metrics).alias("outcomes")
    )
    return shard_counts.select("shard_no", F.inline("outcomes")).filter(
        F.col("events") > 0
    )


def compute_window_close_times(
    events: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute each window's close time and count its events that arrived before and after it closed."""
    timestamped_events = events.filter(F.col("event_time").isNotNull()).select(
        "event_id", "arrived_at", "event_time"
    )
    closings = compute_window_closings(timestamped_events, config)
    panes = (
        with_closed_until(timestamped_events, config, closings)
        .groupBy(
            floor_timestamp("event_time", config.pane).alias("pane_start"),
            "closed_until",
        )
        .count()
    )
    windows_by_kind = {
        "tumbling": config.user_windows,
        "sliding": config.content_windows,
    }
    exploded_panes = union_all(
        explode_panes_to_windows(panes, windows).withColumn("window_kind", F.lit(kind))
        for kind, windows in windows_by_kind.items()
    )
    on_time_count = F.sum(
        F.when(is_window_open(F.col("window_end")), F.col("count")).otherwise(0)
    )
    close_times = (
        closings.select(F.inline("closings"))
        .groupBy("window_end")
        .agg(F.min("closer.arrived_at").alias("closed_at"))
    )
    return (
        exploded_panes.groupBy("window_kind", *WINDOW_COLUMNS)
        .agg(
            on_time_count.alias("counted_events"),
            (F.sum("count") - on_time_count).alias("late_events"),
        )
        .join(close_times, "window_end", "left")
        .withColumn("wait_ms", millis_between("window_end", "closed_at"))
        .select(
            "window_kind",
            *WINDOW_COLUMNS,
            "closed_at",
            "wait_ms",
            "counted_events",
            "late_events",
        )
    )


def compute_delay_distribution(events: DataFrame) -> DataFrame:
    """Compute the distribution of delay from event time to broker arrival, per arrival date and shard."""
    delay_micros = micros_between("event_time", "arrived_at")
    band = F.when(delay_micros.isNull(), "unknown").when(delay_micros < 0, "ahead")
    for name, upper_bound in DELAY_BANDS.items():
        band = band.when(delay_micros <= to_micros(upper_bound), name)
    return (
        events.withColumns(
            {
                "arrival_date": utc_date("arrived_at"),
                "delay_band": band.otherwise("over_1h"),
            }
        )
        .groupBy("arrival_date", "shard_no", "delay_band")
        .agg(F.count("*").alias("events"))
        .withColumn(
            "share",
            F.col("events")
            / F.sum("events").over(Window.partitionBy("arrival_date", "shard_no")),
        )
    )
