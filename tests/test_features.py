"""Tests for feature definitions and watermark semantics, using cases small enough to verify by hand."""

import random
from bisect import bisect_left
from datetime import timedelta

import pytest

from featuretide import FeatureConfig, Windows
from featuretide.operators.affinity import (
    compute_affinity_at_event_time,
    compute_affinity_by_current_version,
    compute_affinity_over_all_versions,
)
from featuretide.operators.features import content_branch, user_branch
from featuretide.operators.point_in_time import compute_point_in_time_features
from featuretide.operators.watermarks import (
    is_dropped,
    count_missed_windows,
    compute_slowest_shard_closings,
    with_closed_until,
    with_watermark,
)
from featuretide.sources.inputs import CONTENT_METADATA, USER_EVENTS
from tests.support import assert_same_rows, parse_utc, create_df, collect_tuples


def events(spark, *rows):
    """Create events for one user and item from (time, type) or (time, type, dwell time) tuples in arrival order."""
    event_rows = [
        (
            event_id,
            0,
            parse_utc("20:00:00"),
            "u",
            "c",
            event_type,
            dwell[0] if dwell else None,
            parse_utc(time),
        )
        for event_id, (time, event_type, *dwell) in enumerate(rows)
    ]
    return create_df(spark, USER_EVENTS.schema, event_rows)


def create_versions_df(spark, *rows):
    """Create metadata versions for the item in `events` from (publication time, category) tuples in arrival order."""
    version_rows = [
        (i, parse_utc("20:00:00"), "c", category, "k", parse_utc(time))
        for i, (time, category) in enumerate(rows)
    ]
    return create_df(spark, CONTENT_METADATA.schema, version_rows)


@pytest.mark.parametrize(
    ("newest", "on_time"), [("11:00:29.999999", (4, "0.50")), ("11:00:30", (3, "0.33"))]
)
def test_late_click_counts_in_batch_but_stream_drops_it_after_window_closes(
    spark, newest, on_time
):
    ordered_events = [
        ("10:05:00", "view"),
        ("10:15:00", "click"),
        ("10:25:00", "view"),
        (newest, "view"),
    ]
    events_df = events(spark, *ordered_events, ("10:45:00", "click"))
    columns = ("window_start", "total_events", "click_rate")
    assert collect_tuples(user_branch().values(events_df), *columns)[0] == (
        parse_utc("10:00:00"),
        4,
        "0.50",
    )
    stream_df = user_branch().values(with_closed_until(events_df), drop_late=True)
    assert collect_tuples(stream_df, *columns)[0] == (parse_utc("10:00:00"), *on_time)


def test_late_event_is_dropped_only_from_closed_sliding_windows(spark):
    events_df = events(spark, ("10:10:30", "click"), ("10:01:00", "view"))
    windows_df = content_branch().values(with_closed_until(events_df), drop_late=True)
    assert collect_tuples(
        windows_df.filter("views > 0"), "window_start", "window_end"
    ) == [(parse_utc("10:00:00"), parse_utc("10:15:00"))]


def test_event_with_null_dwell_time_counts_in_average(spark):
    events_df = events(
        spark,
        ("10:00:00", "view", 1000),
        ("10:00:01", None, None),
        ("10:00:02", "Click", -1),
    )
    assert collect_tuples(
        user_branch().values(events_df), "total_events", "clicks", "avg_dwell_time"
    ) == [(3, 0, "333.00")]


def test_average_dwell_time_is_computed_when_sum_overflows_int64(spark):
    events_df = events(
        spark, ("10:00:00", "view", 2**63 - 1), ("10:00:01", "view", 2**63 - 2)
    )
    assert collect_tuples(
        user_branch().values(events_df), "total_dwell_ms", "avg_dwell_time"
    ) == [(None, f"{2**63 - 2}.50")]


@pytest.mark.parametrize(
    ("kinds", "rate"),
    [
        (["like", "share", "like", "view", "view"], "1.50"),
        (["like"], "0.00"),
        (["click"], "0.00"),
    ],
)
def test_engagement_rate_is_likes_and_shares_per_view_in_each_sliding_window(
    spark, kinds, rate
):
    windows_df = content_branch().values(
        events(spark, *(("10:05:00", event_type) for event_type in kinds))
    )
    starts = [parse_utc("09:55:00"), parse_utc("10:00:00"), parse_utc("10:05:00")]
    assert collect_tuples(windows_df, "window_start", "engagement_rate") == [
        (start, rate) for start in starts
    ]


def test_affinity_variants_for_republished_item(spark):
    events_df = events(
        spark, ("08:00:00", "view"), ("10:00:00", "view"), ("12:00:00", "view")
    )
    versions_df = create_versions_df(
        spark, ("09:00:00", "news"), ("12:00:00", "comedy"), ("09:00:00", "news")
    )
    assert collect_tuples(
        compute_affinity_over_all_versions(events_df, versions_df)
    ) == [("u", "comedy", 3), ("u", "news", 6)]
    assert collect_tuples(
        compute_affinity_by_current_version(events_df, versions_df)
    ) == [("u", "news", 3)]
    assert collect_tuples(compute_affinity_at_event_time(events_df, versions_df)) == [
        ("u", "comedy", 1),
        ("u", "news", 1),
    ]


def test_point_in_time_features_exclude_events_with_same_timestamp(spark):
    events_df = events(
        spark, ("10:59:59", "click"), ("11:00:00", "view"), ("11:00:00", "view")
    )
    features_df = compute_point_in_time_features(
        events_df, create_versions_df(spark, ("09:00:00", "news"))
    )
    assert collect_tuples(features_df, "event_id", "click_rate", "affinity") == [
        (0, None, 0),
        (1, 1.0, 1),
        (2, 1.0, 1),
    ]


def test_watermark_and_closed_until_agree_on_lateness_with_custom_config(
    spark, odd_tables
):
    minute = timedelta(minutes=1)
    config = FeatureConfig(
        Windows.tumbling(18 * minute), Windows(16 * minute, 4 * minute), 1.5 * minute
    )
    events_df = USER_EVENTS.read(spark, odd_tables)

    def select_missed_counts(df, cutoff_col):
        windows = {"user": config.user_windows, "content": config.content_windows}
        return df.select(
            "event_id",
            *(
                count_missed_windows(windows[name], cutoff_col).alias(name)
                for name in windows
            ),
        )

    by_watermark_df = select_missed_counts(
        with_watermark(events_df, config.watermark_delay), "watermark"
    )
    assert_same_rows(
        select_missed_counts(with_closed_until(events_df, config), "closed_until"),
        by_watermark_df,
    )
    assert by_watermark_df.select("content").distinct().count() == 5


@pytest.mark.parametrize(
    ("stalled_time", "dropped"), [("10:20:00", []), (None, []), ("11:00:30", [(3,)])]
)
def test_window_stays_open_until_slowest_shard_watermark_passes(
    spark, stalled_time, dropped
):
    arrivals = [(1, stalled_time), (0, "10:10:00"), (0, "11:30:00"), (1, "10:50:00")]
    rows = [
        (
            event_id,
            shard,
            parse_utc("20:00:00"),
            "u",
            "c",
            "view",
            1,
            time and parse_utc(time),
        )
        for event_id, (shard, time) in enumerate(arrivals)
    ]
    events_df = create_df(spark, USER_EVENTS.schema, rows)
    by_slowest_shard_df = with_closed_until(
        events_df, closings=compute_slowest_shard_closings(events_df)
    )
    assert (
        collect_tuples(
            by_slowest_shard_df.filter(is_dropped(user_branch())), "event_id"
        )
        == dropped
    )
    assert (3,) in collect_tuples(
        with_closed_until(events_df).filter(is_dropped(user_branch())), "event_id"
    )


def test_point_in_time_affinity_is_exact_with_skewed_timestamps(spark):
    rng = random.Random(0)
    minutes = [
        rng.choice([100, rng.randrange(240), rng.randrange(240)]) for _ in range(3000)
    ]
    events_df = events(
        spark,
        *((f"{10 + minute // 60}:{minute % 60:02}:00", "view") for minute in minutes),
    )
    features_df = compute_point_in_time_features(
        events_df, create_versions_df(spark, ("09:00:00", "news"))
    )
    sorted_minutes = sorted(minutes)
    assert collect_tuples(features_df, "event_id", "affinity") == [
        (n, bisect_left(sorted_minutes, m)) for n, m in enumerate(minutes)
    ]


def test_invalid_windows_and_delays_are_rejected():
    with pytest.raises(ValueError, match="multiple of slide"):
        Windows(timedelta(minutes=15), timedelta(minutes=4))
    with pytest.raises(ValueError, match="must not be negative"):
        FeatureConfig(watermark_delay=timedelta(seconds=-1))
