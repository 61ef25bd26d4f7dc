"""Tests that merging panes into windows scales task count, not task size, with input size and preserves results."""

import random
import re
from datetime import timedelta

import pytest

from featuretide.jobs.backfill import compute_all_features
from featuretide.operators.divergence import compute_corrections
from featuretide.plans import (
    engagement,
    engagement_sql,
    features_sql,
    lateness,
    lateness_sql,
)
from featuretide.session import ROWS_PER_TASK_SETTING
from featuretide.sources.inputs import CONTENT_METADATA, USER_EVENTS, read_archive
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    parse_utc,
    get_physical_plan,
    settings,
)

START = parse_utc("00:00:00")


@pytest.fixture(params=[6, 18])
def tasks(request):
    return request.param


@pytest.fixture
def archive(spark, tmp_path, tasks):
    """Yield a data directory whose events (some late) fill `tasks` tasks when expanded into three windows each."""
    rng = random.Random(0)
    num_events = 100 * tasks
    events = []
    for event_id in range(num_events):
        arrived_at = START + timedelta(hours=3) * event_id / num_events
        event_time = arrived_at - timedelta(minutes=rng.choice([0, 0, 0, 7, 70]))
        user_id, content_id = (
            f"{prefix}{rng.randrange(num_events // 10)}" for prefix in "uc"
        )
        events.append(
            (
                event_id,
                0,
                arrived_at,
                user_id,
                content_id,
                rng.choice(["view", "like", "click"]),
                event_id,
                event_time,
            )
        )
    versions = [
        (i, START, f"c{i}", rng.choice(["news", None]), "k", START)
        for i in range(num_events // 12)
    ]
    append_parquet_file(tmp_path, USER_EVENTS, events)
    append_parquet_file(tmp_path, CONTENT_METADATA, versions)
    with settings(spark, {ROWS_PER_TASK_SETTING: "300"}):
        yield str(tmp_path)


def get_item_shuffle_partition_counts(df):
    """Return the partition count of each shuffle in the physical plan that is keyed only on `content_id`."""
    return list(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(content_id#\d+, (\d+)\)",
                get_physical_plan(df),
            ),
        )
    )


def test_corrections_task_count_scales_with_event_count(spark, archive, tasks):
    corrected_df = compute_corrections(USER_EVENTS.read(spark, archive))
    assert get_item_shuffle_partition_counts(corrected_df) == [tasks]
    assert_matches_sql(corrected_df, archive, features_sql.CORRECTED_FEATURES)


def test_backfill_task_count_scales_with_event_count(spark, archive, tasks):
    features_df = compute_all_features(*read_archive(spark, archive))
    assert get_item_shuffle_partition_counts(features_df) == [tasks]
    assert_matches_sql(features_df, archive, features_sql.ALL_FEATURES)


def test_skew_summary_task_count_scales_with_event_count(spark, archive, tasks):
    summary_df = lateness.feature_skew_summary(spark, archive)
    assert get_item_shuffle_partition_counts(summary_df) == [tasks]
    assert_matches_sql(summary_df, archive, lateness_sql.DAILY_SKEW)


def test_category_join_reuses_window_partitioning(spark, archive, tasks, no_broadcasts):
    with settings(spark, {"spark.sql.shuffle.partitions": "10"}):
        rates_df = engagement.category_engagement_sliding(spark, archive)
        # One shuffle each for the panes, the current categories, and the metadata versions they are selected from.
        assert get_item_shuffle_partition_counts(rates_df) == [tasks, tasks, 10]
        assert_matches_sql(rates_df, archive, engagement_sql.ENGAGEMENT_PER_CATEGORY)
