"""Tests that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from featuretide.operators.engagement import estimate_audience_per_window
from featuretide.plans import (
    engagement,
    engagement_sql,
    lateness,
    lateness_sql,
    store,
    store_sql,
)
from tests.support import assert_matches_sql, parse_utc, run_sql, sorted_rows

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["medium_sample", "odd_tables"]
)


def sorted_values_per_group(data_dir, sql):
    """Return the sorted values of the query's last column, grouped by the other columns."""
    groups = defaultdict(list)
    for row in sorted_rows(run_sql(data_dir, sql)):
        groups[row[:-1]].append(row[-1])
    return {group: sorted(values) for group, values in groups.items()}


def assert_near_quantile(estimate, values, quantile):
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


@parametrize_datasets
def test_lag_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lags_by_hour = sorted_values_per_group(data_dir, lateness_sql.LAG_PER_EVENT)
    rows = sorted_rows(lateness.watermark_lag_quantiles(spark, data_dir))
    assert len(rows) == len(lags_by_hour)
    for hour, event_count, p50, p99, max_lag in rows:
        values = lags_by_hour[hour,]
        assert (event_count, max_lag) == (len(values), values[-1])
        assert_near_quantile(p50, values, 0.5)
        assert_near_quantile(p99, values, 0.99)


@parametrize_datasets
def test_value_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values_by_group = sorted_values_per_group(data_dir, store_sql.NUMERIC_VALUES)
    rows = sorted_rows(store.feature_value_quantiles(spark, data_dir))
    assert len(rows) == len(values_by_group)
    for name, day, count, min_value, *estimates, max_value in rows:
        values = values_by_group[name, day]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(estimate, values, quantile)


@parametrize_datasets
def test_small_audience_estimates_are_exact(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        engagement.content_audience_approx(spark, data_dir),
        data_dir,
        engagement_sql.EXACT_AUDIENCE,
    )


def test_large_audience_estimate_is_within_five_percent_and_ignores_duplicates(spark):
    events_df = spark.range(100_000).select(
        F.col("id").cast("string").alias("user_id"),
        F.lit("c").alias("content_id"),
        F.lit(parse_utc("10:00:00")).alias("event_time"),
    )
    [estimate] = {
        row.audience for row in estimate_audience_per_window(events_df).collect()
    }
    [estimate_with_duplicates] = {
        row.audience
        for row in estimate_audience_per_window(
            events_df.union(events_df).repartition(3)
        ).collect()
    }
    assert estimate == estimate_with_duplicates == pytest.approx(100_000, rel=0.05)
