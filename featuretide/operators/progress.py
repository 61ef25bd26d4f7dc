"""Watermark progress reports, using broker arrival time as processing time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.functions.instants import (
    HOUR,
    MINUTE,
    floor_timestamp,
    lag_millis,
    millis_between,
    shift_timestamp,
)
from featuretide.operators.quantiles import approximate_quantiles
from featuretide.operators.watermarks import time_step_window, with_watermark
from featuretide.workspace import materialize


def compute_watermark_per_minute(
    events: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute the watermark at the end of each minute with arrivals, and its lag, both signed and clamped at 0."""
    per_minute = events.groupBy(
        floor_timestamp("arrived_at", MINUTE).alias("arrival_minute")
    ).agg(
        F.count("*").alias("events"),
        shift_timestamp(F.max("event_time"), -config.watermark_delay).alias(
            "watermark"
        ),
    )
    minute_end = shift_timestamp("arrival_minute", MINUTE)
    return per_minute.withColumn(
        "watermark", F.max("watermark").over(time_step_window("arrival_minute"))
    ).withColumns(
        {
            "raw_lag_ms": millis_between("watermark", minute_end),
            "lag_ms": lag_millis("watermark", minute_end),
        }
    )


def compute_watermarks_across_shards(
    events: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute the minimum and maximum shard watermarks and the slowest shard for each minute with arrivals.

    An idle shard keeps its last watermark. The low watermark is null until every shard has a watermark.
    """
    shard_watermarks = materialize(
        events.groupBy(
            "shard_no", floor_timestamp("arrived_at", MINUTE).alias("arrival_minute")
        ).agg(
            shift_timestamp(F.max("event_time"), -config.watermark_delay).alias(
                "watermark"
            )
        )
    )
    minute_window = time_step_window("arrival_minute")
    steps = (
        shard_watermarks.select("arrival_minute")
        .distinct()
        .withColumns(
            {
                "own_step": F.row_number().over(minute_window),
                "last_step": F.count("*").over(
                    minute_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )
    # Forward-fill each shard's watermark up to its next row. Minutes before its first row get a null watermark.
    shard_window = Window.partitionBy("shard_no").orderBy("own_step")
    first_step = F.when(F.lag("own_step").over(shard_window).isNull(), 1).otherwise(
        F.col("own_step")
    )
    final_step = F.coalesce(F.lead("own_step").over(shard_window) - 1, "last_step")
    forward_filled = (
        shard_watermarks.join(steps, "arrival_minute")
        .withColumns(
            {
                "watermark": F.max("watermark").over(shard_window),
                "step": F.sequence(first_step, final_step),
            }
        )
        .withColumn("step", F.explode("step"))
        .withColumn(
            "watermark", F.when(F.col("step") >= F.col("own_step"), F.col("watermark"))
        )
    )
    per_minute = forward_filled.groupBy("step").agg(
        F.max(
            F.when(F.col("step") == F.col("own_step"), F.col("arrival_minute"))
        ).alias("arrival_minute"),
        F.min(F.struct("watermark", "shard_no")).alias("slowest"),
        F.max("watermark").alias("high_watermark"),
    )
    return per_minute.select(
        "arrival_minute",
        F.col("slowest.watermark").alias("low_watermark"),
        "high_watermark",
        F.col("slowest.shard_no").alias("slowest_shard"),
        millis_between("slowest.watermark", "high_watermark").alias("held_back_ms"),
    )


def compute_hourly_lag_quantiles(
    events: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute the approximate p50 and p99 of the watermark lag at event arrival, per arrival hour."""
    return (
        with_watermark(events, config.watermark_delay)
        .withColumn("lag_ms", lag_millis("watermark", "arrived_at"))
        .groupBy(floor_timestamp("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            F.count("*").alias("events"),
            *approximate_quantiles("lag_ms", p50_lag_ms=0.5, p99_lag_ms=0.99),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )
