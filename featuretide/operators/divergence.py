"""Training-serving skew: compare streaming features, which drop late events, with batch features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.functions.decimals import plain_decimal, rounded_ratio
from featuretide.functions.instants import to_micros, utc_date
from featuretide.operators.features import (
    FEATURE_COLUMNS,
    RATIO_FEATURES,
    WINDOW_COLUMNS,
    FeatureBranch,
    get_branches,
    click_branch,
    event_sums,
    union_all,
    is_window_open,
)
from featuretide.operators.joins import join_lookup
from featuretide.operators.watermarks import with_closed_until


def compute_click_rate_divergence(
    events: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Each user's click rate per window on both sides, and whether it is 'equal', 'differs' or is 'missing'."""
    rates = _aggregate_batch_and_stream(
        click_branch(config), with_closed_until(events, config), events.count()
    ).withColumns(
        {mode: _feature_value(mode, "click_rate") for mode in ("batch", "stream")}
    )
    difference = (F.col("stream") - F.col("batch")).cast("decimal(5,2)")
    return rates.select(
        "user_id",
        "window_start",
        F.col("batch_total_events").alias("batch_events"),
        F.coalesce("stream_total_events", F.lit(0)).alias("stream_events"),
        F.col("batch").cast("string").alias("batch_click_rate"),
        F.col("stream").cast("string").alias("stream_click_rate"),
        difference.alias("difference"),
        F.when(difference.isNull(), "missing")
        .when(difference == 0, "equal")
        .otherwise("differs")
        .alias("status"),
    )


def compute_daily_skew(
    events: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute the count and magnitude of mismatches between streaming and batch values per feature and day."""
    annotated_events = with_closed_until(events, config)
    event_count = events.count()
    abs_diff = F.col("gap")
    return (
        union_all(
            _compute_branch_diffs(branch, annotated_events, event_count)
            for branch in get_branches(config)
        )
        .groupBy("feature_name", "window_date")
        .agg(
            F.count("*").alias("batch_values"),
            F.count_if(abs_diff.isNull()).alias("missing_values"),
            F.count_if(abs_diff != 0).alias("differing_values"),
            F.avg(abs_diff).alias("mean_abs_difference"),
            F.max(abs_diff).alias("max_abs_difference"),
        )
    )


def compute_corrections(
    events: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Return batch records that are missing or incorrect in the stream, each with the `stream_value` it replaces.

    `is_newest` flags each entity's latest window closed by the watermark, whose value should be served.
    """
    watermark_expr = F.unix_micros(F.max("event_time")) - to_micros(
        config.watermark_delay
    )
    [(watermark, event_count)] = events.agg(watermark_expr, F.count("*")).collect()
    is_closed = F.unix_micros("window_end") <= F.lit(watermark)
    annotated_events = with_closed_until(events, config)
    corrections = union_all(
        _compute_branch_corrections(branch, annotated_events, event_count, is_closed)
        for branch in get_branches(config)
    )
    return corrections.select(*FEATURE_COLUMNS, "stream_value", "is_newest")


def compute_click_baselines(dump: DataFrame) -> DataFrame:
    """Compute each user's baseline click rate over all their rows in the dumps."""
    counts = (
        dump.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*event_sums("total_events", "clicks"))
    )
    return counts.select(
        F.col("user_id").alias("entity_id"),
        F.col("total_events").alias("baseline_events"),
        (F.col("clicks") / F.col("total_events")).alias("baseline_value"),
    )


def extract_live_click_rates(records: DataFrame) -> DataFrame:
    """Extract the click-rate records from a feature log and parse their values as numbers."""
    click_rates = records.filter(
        (F.col("feature_name") == "click_rate") & F.col("entity_id").isNotNull()
    )
    return click_rates.select(
        "record_id",
        "entity_id",
        plain_decimal(F.col("feature_value")).alias("live_value"),
    )


def compare_to_baselines(live_rates: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compare each rate from `extract_live_click_rates` with the user's row from `compute_click_baselines`, if any."""
    return join_lookup(live_rates, baselines, ["entity_id"], "left").select(
        *live_rates.columns,
        F.coalesce("baseline_events", F.lit(0)).alias("baseline_events"),
        "baseline_value",
        (F.col("live_value") - F.col("baseline_value")).alias("difference"),
    )


def _aggregate_batch_and_stream(
    branch: FeatureBranch, annotated_events: DataFrame, event_count: int
) -> DataFrame:
    """Compute a branch's sums over all events and over on-time events in one aggregation, avoiding a join."""
    is_on_time = is_window_open(F.col("window_end"))
    return (
        branch.spread(branch.panes(annotated_events, "closed_until"), event_count)
        .groupBy(branch.entity, *WINDOW_COLUMNS)
        .agg(
            *(F.sum(name).alias(f"batch_{name}") for name in branch.sums),
            *(
                F.sum(F.when(is_on_time, F.col(name))).alias(f"stream_{name}")
                for name in branch.sums
            ),
        )
    )


def _feature_value(mode: str, feature: str) -> Column:
    numerator, denominator = RATIO_FEATURES[feature]
    return rounded_ratio(F.col(f"{mode}_{numerator}"), F.col(f"{mode}_{denominator}"))


def _stream_matches_batch(branch: FeatureBranch) -> Column:
    """Check whether the streaming and batch sums match. Most windows do, so their comparison skips the division."""
    batch_sums, stream_sums = (
        F.struct(*(f"{mode}_{name}" for name in branch.sums))
        for mode in ("batch", "stream")
    )
    return batch_sums == stream_sums


def _compute_branch_diffs(
    branch: FeatureBranch, annotated_events: DataFrame, event_count: int
) -> DataFrame:
    def build_diff_struct(feature: str) -> Column:
        abs_diff = F.abs(
            _feature_value("stream", feature) - _feature_value("batch", feature)
        ).cast("double")
        return F.struct(
            F.lit(feature).alias("feature_name"),
            F.when(_stream_matches_batch(branch), 0.0).otherwise(abs_diff).alias("gap"),
        )

    diffs = F.inline(F.array(*map(build_diff_struct, branch.features)))
    return _aggregate_batch_and_stream(branch, annotated_events, event_count).select(
        utc_date("window_start").alias("window_date"), diffs
    )


def _compute_branch_corrections(
    branch: FeatureBranch,
    annotated_events: DataFrame,
    event_count: int,
    is_closed: Column,
) -> DataFrame:
    feature_structs = (
        F.struct(
            F.lit(feature).alias("feature_name"),
            _feature_value("stream", feature).cast("string").alias("stream_value"),
            _feature_value("batch", feature).cast("string").alias("feature_value"),
        )
        for feature in branch.features
    )
    # After aggregation, each entity has one row per window regardless of its event count.
    latest_closed_start = F.max(F.when(is_closed, F.col("window_start"))).over(
        Window.partitionBy(branch.entity)
    )
    return (
        _aggregate_batch_and_stream(branch, annotated_events, event_count)
        .withColumn("is_newest", F.col("window_start") == latest_closed_start)
        .filter(~_stream_matches_batch(branch))
        .select(
            F.col(branch.entity).alias("entity_id"),
            *WINDOW_COLUMNS,
            "is_newest",
            F.inline(F.array(*feature_structs)),
        )
        .filter(~F.col("stream_value").eqNullSafe(F.col("feature_value")))
    )
