"""Point-in-time features, computed as of each event to prevent data leakage in training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.functions.decimals import ratio
from featuretide.functions.instants import (
    DAY,
    HOUR,
    SECOND,
    floor_timestamp,
    to_micros,
    micros_between,
    shift_timestamp,
)
from featuretide.operators.features import (
    FeatureBranch,
    get_branches,
    click_branch,
    content_branch,
    event_sums,
    user_branch,
)
from featuretide.operators.hot_keys import with_time_slices
from featuretide.operators.joins import join_salted
from featuretide.operators.metadata import with_category_at_event_time
from featuretide.workspace import materialize


def compute_point_in_time_features(
    events: DataFrame,
    metadata: DataFrame,
    *passthrough_cols: str,
    config: FeatureConfig = DEFAULTS,
) -> DataFrame:
    """Compute the four features of each timestamped event from strictly earlier events, keeping `passthrough_cols`."""
    required_cols = dict.fromkeys(
        ["event_id", "user_id", "content_id", "event_time", *passthrough_cols]
    )
    timestamped = events.filter(F.col("event_time").isNotNull()).select(*required_cols)
    sliced = with_time_slices(timestamped, ["user_id"], "event_time", "event_id")
    categorised = materialize(
        with_category_at_event_time(sliced, metadata).drop("has_version")
    )

    item_branch = content_branch(config)
    pane_start = floor_timestamp("event_time", item_branch.windows.slide)
    enriched = join_salted(
        _with_user_features(categorised, events, user_branch(config)).withColumn(
            "pane_start", pane_start
        ),
        _get_last_completed_windows(item_branch, events),
        ["content_id", "pane_start"],
        "left",
        skew_like=events.withColumn("pane_start", pane_start),
    )
    window_cols = (
        name
        for branch in get_branches(config)
        for name in (f"{branch.name}_window_end", *branch.features)
    )
    return enriched.select(
        "event_id", *passthrough_cols, *window_cols, "category", "affinity"
    )


def compute_served_click_rates(events: DataFrame) -> DataFrame:
    """Compute the click rate served per user and hour under hourly and nightly refresh schedules.

    All events for a user and hour share the same two rates, so they are aggregated. `fresh` and `nightly`
    are nullable structs of `click_rate` and `window_end`. `elapsed_micros` sums the events' offsets from
    the start of the hour.
    """
    event_hour = floor_timestamp("event_time", HOUR)
    hourly_totals = (
        events.filter(click_branch().takes_event)
        .groupBy("user_id", event_hour.alias("event_hour"))
        .agg(
            *event_sums("total_events", "clicks"),
            F.sum(micros_between(event_hour, "event_time").cast("double")).alias(
                "elapsed_micros"
            ),
        )
    )
    rate = F.struct(
        shift_timestamp("event_hour", HOUR).alias("window_end"),
        (F.col("clicks") / F.col("total_events")).alias("click_rate"),
    )
    # Each user has at most one row per hour, regardless of event volume.
    user_window = Window.partitionBy("user_id").orderBy("event_hour")
    day_window = Window.partitionBy(
        "user_id", floor_timestamp("event_hour", DAY)
    ).orderBy("event_hour")
    return hourly_totals.withColumn("fresh", F.lag(rate).over(user_window)).withColumn(
        "nightly", F.first("fresh").over(day_window)
    )


def compute_staleness_per_hour(events: DataFrame) -> DataFrame:
    """Compare the age and value of the nightly and hourly click rates for each hour."""
    event_count = F.col("total_events")
    has_rate = {refresh: F.col(refresh).isNotNull() for refresh in ("fresh", "nightly")}
    has_both = has_rate["fresh"] & has_rate["nightly"]

    def mean_per_event(total: Column) -> Column:
        return F.sum(F.when(has_both, total)) / F.sum(F.when(has_both, event_count))

    def total_age(refresh: str) -> Column:
        return micros_between(f"{refresh}.window_end", "event_hour").cast(
            "double"
        ) * event_count + F.col("elapsed_micros")

    rate_diff = F.abs(F.col("fresh.click_rate") - F.col("nightly.click_rate"))
    return (
        compute_served_click_rates(events)
        .groupBy("event_hour")
        .agg(
            F.sum(event_count).alias("events"),
            *(
                F.sum(F.when(has_rate[refresh], event_count).otherwise(0)).alias(
                    f"with_{refresh}"
                )
                for refresh in has_rate
            ),
            *(
                (mean_per_event(total_age(refresh)) / to_micros(SECOND)).alias(
                    f"{refresh}_age_seconds"
                )
                for refresh in has_rate
            ),
            mean_per_event(rate_diff * event_count).alias("mean_abs_difference"),
        )
    )


def _with_user_features(
    categorised: DataFrame, events: DataFrame, branch: FeatureBranch
) -> DataFrame:
    """Add the user's last completed window and cumulative affinity, shuffling the events once.

    Events are bucketed by user, category, pane, time slice and salt. Prior totals are computed from bucket
    counts, so each event only needs its rank within its own bucket.
    """
    bucket_keys = ("user_id", "category_key", "pane_start", "slice", "salt")
    bucketed = categorised.withColumns(
        {
            # Use a non-null join key so events without a category still match their user's window.
            "category_key": F.coalesce(F.concat(F.lit("="), "category"), F.lit("")),
            "pane_start": floor_timestamp("event_time", branch.windows.slide),
        }
    )
    # Pane and slice both increase with time, so their sum orders the buckets. Buckets for the same timestamp tie.
    history_window = Window.partitionBy("user_id", "category_key").orderBy(
        F.unix_micros("pane_start") + F.col("slice")
    )
    bucket_stats = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumn(
            "before",
            F.sum("count").over(
                history_window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .join(
            _get_last_completed_windows(branch, events).hint("merge"),
            ["user_id", "pane_start"],
            "left",
        )
    )
    affinity = F.coalesce("before", F.lit(0)) + F.col("rank") - 1
    return (
        bucketed.withColumn(
            "rank",
            F.rank().over(Window.partitionBy(*bucket_keys).orderBy("event_time")),
        )
        .join(bucket_stats.hint("merge"), list(bucket_keys), "left")
        .withColumn(
            "affinity",
            F.when(
                F.col("user_id").isNotNull() & F.col("category").isNotNull(), affinity
            ),
        )
        .drop("category_key", "pane_start", "slice", "salt", "count", "before", "rank")
    )


def _get_last_completed_windows(branch: FeatureBranch, events: DataFrame) -> DataFrame:
    """For each entity and non-empty pane, return the entity's last completed window as of the pane start."""
    window_size = branch.windows.size
    entity_window = Window.partitionBy(branch.entity).orderBy("pane_start")
    pane = F.struct("pane_start", *branch.sums)
    lagged_panes = {
        f"back_{offset}": F.lag(pane, offset).over(entity_window)
        for offset in range(1, branch.windows.overlap + 1)
    }
    # Use the last window containing the entity's previous pane or, if it is still open, the one ending at `pane_start`.
    window_end = F.when(
        F.isnotnull("back_1"),
        F.least("pane_start", shift_timestamp("back_1.pane_start", window_size)),
    )

    def sum_panes(name: str) -> Column:
        panes = map(F.col, lagged_panes)
        return sum(
            F.when(
                prev["pane_start"] >= shift_timestamp("window_end", -window_size),
                prev[name],
            ).otherwise(0)
            for prev in panes
        )

    rates = (
        F.when(
            F.isnotnull("window_end"),
            ratio(sum_panes(numerator), sum_panes(denominator)),
        ).alias(name)
        for name, (numerator, denominator) in branch.ratios.items()
    )
    return (
        branch.panes(events)
        .withColumns(lagged_panes)
        .withColumn("window_end", window_end)
        .select(
            branch.entity,
            "pane_start",
            F.col("window_end").alias(f"{branch.name}_window_end"),
            *rates,
        )
    )
