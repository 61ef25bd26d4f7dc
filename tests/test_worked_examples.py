"""Tests for reports on small inputs with hand-computed expected results."""

from featuretide.plans import affinity, catalogue, engagement, lateness, store
from featuretide.sources.inputs import CONTENT_METADATA, FEATURE_RECORDS, USER_EVENTS
from tests.support import append_parquet_file, parse_utc, collect_tuples


def add_events(data_dir, *rows):
    """Append events from (event time, overrides) rows. The default is a view of 'c' by 'u' on shard 0 with no delay."""
    events = []
    for event_id, (time, overrides) in enumerate(rows):
        shard, arrived_at, item, event_type = (
            {"shard": 0, "arrives": time, "item": "c", "kind": "view"} | overrides
        ).values()
        events.append(
            (
                event_id,
                shard,
                parse_utc(arrived_at),
                "u",
                item,
                event_type,
                1,
                parse_utc(time),
            )
        )
    append_parquet_file(data_dir, USER_EVENTS, events)


def add_versions(data_dir, *rows):
    """Append metadata versions from (content ID, category, publish time, arrival time) rows."""
    versions = [
        (i, parse_utc(arrived_at), *fields, "k", parse_utc(published_at))
        for i, (*fields, published_at, arrived_at) in enumerate(rows)
    ]
    append_parquet_file(data_dir, CONTENT_METADATA, versions)


def add_records(data_dir, feature_name, *rows):
    """Append feature records from (value, computation time) rows, arriving one per minute from 10:00."""
    records = [
        (i, parse_utc(f"10:0{i}:00"), "u", feature_name, value, f"2025-03-09T{time}Z")
        for i, (value, time) in enumerate(rows)
    ]
    append_parquet_file(data_dir, FEATURE_RECORDS, records)


def test_intent_shifts_when_hourly_top_category_differs_from_historical_top(
    spark, tmp_path
):
    add_versions(
        tmp_path,
        ("n", "news", "08:00:00", "08:00:00"),
        ("s", "sport", "08:00:00", "08:00:00"),
    )
    views = [
        ("09:10:00", "s"),
        ("09:20:00", "n"),
        ("10:10:00", "s"),
        ("10:20:00", "s"),
        ("13:00:00", "s"),
    ]
    add_events(tmp_path, *((time, {"item": item}) for time, item in views))
    assert collect_tuples(affinity.user_intent_shift(spark, str(tmp_path))) == [
        ("u", parse_utc("09:00:00"), "news", 1, None, None, False),
        ("u", parse_utc("10:00:00"), "sport", 2, "news", 1, True),
        ("u", parse_utc("13:00:00"), "sport", 1, "sport", 3, False),
    ]


def test_trending_items_rank_by_engagements_then_views_then_id(spark, tmp_path):
    item_events = {
        "a": ["like"],
        "B": ["share"],
        "c": ["like", "view", "view", "view"],
        "d": ["like", "share"],
        "e": ["view"],
    }
    add_events(
        tmp_path,
        *(
            ("10:04:59", {"item": item, "kind": event_type})
            for item in item_events
            for event_type in item_events[item]
        ),
    )
    ranking = [
        (1, "d", 0, 2, "0.00"),
        (2, "c", 3, 1, "0.33"),
        (3, "B", 0, 1, "0.00"),
        (4, "a", 0, 1, "0.00"),
    ]
    expected = [
        (parse_utc(start), *entry)
        for start in ("09:50:00", "09:55:00", "10:00:00")
        for entry in ranking
    ]
    assert collect_tuples(engagement.trending_content(spark, str(tmp_path))) == expected


def test_reverting_to_earlier_value_starts_new_validity_period(spark, tmp_path):
    add_records(
        tmp_path,
        "click_rate",
        *((value, "09:00:00") for value in ("0.50", "0.50", "0.5", None, None, "0.50")),
    )
    history_df = store.feature_value_history(spark, str(tmp_path)).drop(
        "entity_id", "feature_name"
    )
    assert collect_tuples(history_df) == [
        (0, "0.50", parse_utc("10:00:00"), parse_utc("10:02:00"), 2),
        (2, "0.5", parse_utc("10:02:00"), parse_utc("10:03:00"), 1),
        (3, None, parse_utc("10:03:00"), parse_utc("10:05:00"), 2),
        (5, "0.50", parse_utc("10:05:00"), None, 1),
    ]


def test_metadata_history_orders_by_publish_time_and_breaks_ties_by_latest_arrival(
    spark, tmp_path
):
    versions = [
        ("b", "09:00:00", "09:00:01"),
        ("a", "08:00:00", "09:30:00"),
        (None, "09:00:00", "09:40:00"),
    ]
    add_versions(tmp_path, *(("c", *version) for version in versions))
    assert collect_tuples(catalogue.metadata_history(spark, str(tmp_path))) == [
        ("c", parse_utc("08:00:00"), parse_utc("09:00:00"), 1, "a", "k"),
        ("c", parse_utc("09:00:00"), None, 2, None, "k"),
    ]


def test_metadata_coverage_counts_unmatched_events_early_events_and_join_fanout(
    spark, tmp_path
):
    versions = [
        ("one", None, "09:00:00"),
        ("two", "a", "10:00:00"),
        ("two", "a", "11:00:00"),
    ]
    add_versions(
        tmp_path, *((item, category, time, time) for item, category, time in versions)
    )
    views = [
        ("10:00:00", "none"),
        ("10:00:00", "one"),
        ("09:59:59", "two"),
        ("10:00:00", "two"),
        ("12:00:00", "two"),
    ]
    add_events(tmp_path, *((time, {"item": item}) for time, item in views))
    assert collect_tuples(catalogue.metadata_coverage(spark, str(tmp_path))) == [
        ("none", 1, 0, 0, 1, 0, "missing"),
        ("one", 1, 1, 0, 0, 1, "single"),
        ("two", 3, 2, 1, 1, 6, "republished"),
    ]


def test_hourly_window_closes_on_first_event_thirty_seconds_past_window_end(
    spark, tmp_path
):
    arrivals = [
        ("10:30:00", "10:30:00"),
        ("11:00:29", "11:00:29"),
        ("11:00:30", "11:00:42"),
        ("10:59:00", "11:01:00"),
    ]
    add_events(
        tmp_path, *((time, {"arrives": arrived_at}) for time, arrived_at in arrivals)
    )
    hourly_df = lateness.window_close_latency(spark, str(tmp_path)).filter(
        "window_kind = 'tumbling'"
    )
    assert collect_tuples(hourly_df.drop("window_kind", "window_end")) == [
        (parse_utc("10:00:00"), parse_utc("11:00:42"), 42_000, 1, 1),
        (parse_utc("11:00:00"), None, None, 2, 0),
    ]


def test_slowest_shard_sets_low_watermark(spark, tmp_path):
    add_events(tmp_path, ("10:00:40", {}), ("10:01:40", {"shard": 1}), ("10:05:40", {}))
    assert collect_tuples(lateness.shard_low_watermark(spark, str(tmp_path))) == [
        (parse_utc("10:00:00"), None, parse_utc("10:00:10"), 1, None),
        (
            parse_utc("10:01:00"),
            parse_utc("10:00:10"),
            parse_utc("10:01:10"),
            0,
            60_000,
        ),
        (
            parse_utc("10:05:00"),
            parse_utc("10:01:10"),
            parse_utc("10:05:10"),
            1,
            240_000,
        ),
    ]


def test_redelivered_record_does_not_overwrite_newer_value(spark, tmp_path):
    add_records(
        tmp_path,
        "click_rate",
        ("0.10", "08:00:00"),
        ("0.20", "09:00:00"),
        ("0.10", "08:00:00"),
    )
    latest_df = store.feature_store_newest(spark, str(tmp_path))
    assert collect_tuples(latest_df) == [
        ("u", "click_rate", 1, "0.20", parse_utc("09:00:00"), 2, 3_600_000)
    ]


def test_delivery_audit_accounts_for_every_update(spark, tmp_path):
    values = ["1", "2", "2", "NaN", "1", "5", str(2**63 - 1), str(2**63), None]
    add_records(tmp_path, "affinity_news", *((value, "09:00:00") for value in values))
    audit_df = store.feature_delivery_audit(spark, str(tmp_path))
    assert collect_tuples(
        audit_df, "updates", "repeats", "fallbacks", "jumps", "unreadable"
    ) == [(9, 1, 1, 2, 3)]
