"""Tests that skew-aware operators match brute-force results and distribute hot keys across tasks."""

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from featuretide.operators.asof import SHORT_HISTORY_THRESHOLD, join_asof, merge_asof
from featuretide.operators.hot_keys import (
    MAX_SPLITS,
    SAMPLES_PER_SPLIT,
    find_hot_keys,
    with_time_slices,
)
from featuretide.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_lookup,
    join_many_to_many,
)
from featuretide.operators.quantiles import exact_percentiles
from featuretide.operators.ranking import top_n_unseen
from featuretide.operators.running import (
    running_count,
    running_last,
    running_max,
    running_sum,
    with_running_aggregates,
)
from tests.support import (
    parse_utc,
    create_df,
    largest_partition_share,
    get_physical_plan,
    records,
    settings,
    collect_tuples,
)

START = parse_utc("00:00:00")
LOG = "key string, time timestamp, id bigint, value bigint"


def generate_skewed_log(num_rows, seed=0):
    """Generate rows where about 50% share a hot key, 20% have a null key and, independently, 50% share a timestamp."""
    rng = random.Random(seed)
    keys = ["hot"] * 50 + [None] * 20 + [f"key{i}" for i in range(30)]
    return [
        (
            rng.choice(keys),
            START + timedelta(seconds=rng.choice([500, rng.randrange(1000)])),
            row_id,
            rng.randrange(-50, 50) if rng.random() < 0.02 else None,
        )
        for row_id in rng.sample(range(-num_rows, num_rows), num_rows)
    ]


@pytest.mark.parametrize(
    ("keys", "backwards"), [(["key"], False), (["key"], True), ([], False)]
)
def test_running_aggregates_match_sequential_scan(spark, keys, backwards):
    rows = generate_skewed_log(3000)
    value_col = F.col("value")
    result = with_running_aggregates(
        create_df(spark, LOG, rows),
        keys,
        ["time", "id"],
        backwards=backwards,
        place=running_count(),
        total=running_sum(value_col),
        best_before=running_max(value_col, include_current=False),
        last=running_last(value_col),
    )

    expected = []
    row_counts = Counter()
    values_by_group = defaultdict(list)
    for key, _, row_id, value in sorted(
        rows, key=lambda row: row[1:3], reverse=backwards
    ):
        group = key if keys else None
        values = values_by_group[group]
        previous_max = max(values, default=None)
        values += [] if value is None else [value]
        row_counts[group] += 1
        total, last = (sum(values), values[-1]) if values else (None, None)
        expected.append((row_id, row_counts[group], total, previous_max, last))
    assert collect_tuples(
        result, "id", "place", "total", "best_before", "last"
    ) == sorted(expected)


def test_running_last_forward_fills_across_all_null_splits(spark):
    rows = [
        ("hot", START, row_id, 7 if row_id == 100 else None) for row_id in range(2000)
    ]
    result = with_running_aggregates(
        create_df(spark, LOG, rows), ["key"], ["id"], last=running_last(F.col("value"))
    )
    assert collect_tuples(result, "id", "last") == [
        (row_id, 7 if row_id >= 100 else None) for row_id in range(2000)
    ]


def test_hot_key_with_hot_timestamp_is_spread_across_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        result = with_running_aggregates(
            create_df(spark, LOG, generate_skewed_log(20_000)),
            ["key"],
            ["time", "id"],
            place=running_count(),
        )
        assert largest_partition_share(spark, result) < 0.12


def test_time_slices_preserve_order_and_salt_hot_timestamps(spark):
    sliced = with_time_slices(
        create_df(spark, LOG, generate_skewed_log(20_000)), ["key"], "time", "id"
    )
    sizes = [
        size
        for (size,) in collect_tuples(
            sliced.groupBy("key", "slice", "salt").count(), "count"
        )
    ]
    assert max(sizes) < 0.06 * sum(sizes)

    hot_key_rows = sliced.filter("key = 'hot'")
    times, slices = zip(
        *collect_tuples(hot_key_rows.select("time", "slice").distinct())
    )
    assert len(times) == len(set(times))
    assert list(slices) == sorted(slices)
    slice_stats = hot_key_rows.groupBy("slice").agg(
        F.count_distinct("salt").alias("salts"), F.count_distinct("time").alias("times")
    )
    assert slice_stats.filter("salts > 1 and times > 1").isEmpty()


def test_uniform_and_empty_tables_have_no_hot_keys(spark):
    assert find_hot_keys(spark.range(5000), ["id"]) == {}
    assert find_hot_keys(spark.range(0), ["id"]) == {}


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts = create_df(spark, LOG, generate_skewed_log(1000))
    lookup = create_df(
        spark,
        "key string, name string",
        [("hot", "a"), ("hot", "b"), ("key1", "c"), (None, "d")],
    )
    joined = join_lookup(facts, lookup, ["key"], how)
    assert "_fact_salt" in get_physical_plan(joined)
    assert collect_tuples(joined) == collect_tuples(facts.join(lookup, "key", how))


@pytest.mark.usefixtures("no_broadcasts")
def test_join_key_skewed_on_both_sides_is_spread_across_partitions(spark):
    facts = create_df(spark, LOG, generate_skewed_log(1500)).select("key", "id")
    lookup = create_df(spark, LOG, generate_skewed_log(400, seed=1)).select(
        "key", F.col("id").alias("other")
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined = join_lookup(facts, lookup, ["key"], skewed_lookup=True)
        assert largest_partition_share(spark, joined) < 0.2
        assert (
            joined.distinct().count()
            == joined.count()
            == facts.join(lookup, "key").count()
        )


def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(spark):
    facts = spark.range(100)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        for length, strategy in ((10, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
            lookup = facts.withColumn("text", F.repeat(F.lit("x"), length))
            assert strategy in get_physical_plan(join_lookup(facts, lookup, ["id"]))


def test_inner_join_broadcasts_whichever_side_is_small(spark):
    small_df = spark.range(10)
    large_df = spark.range(10_000)
    cases = [
        (small_df, large_df, "BroadcastHashJoin"),
        (large_df, small_df, "BroadcastHashJoin"),
        (large_df, large_df, "SortMergeJoin"),
    ]
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        for left, right, strategy in cases:
            joined = join_many_to_many(left, right, ["id"])
            assert strategy in get_physical_plan(joined)
            assert joined.count() == min(left.count(), right.count())


@pytest.mark.usefixtures("no_broadcasts")
def test_large_inputs_are_scanned_only_for_sizing_and_sampling_before_join(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    left, right = (
        spark.range(num_rows).mapInArrow(count_rows_read, "id bigint")
        for num_rows in (2000, 3000)
    )
    joined = join_many_to_many(left, right, ["id"])
    assert rows_read.value == 2 * (2000 + 3000)
    assert joined.count() == 2000


@pytest.mark.parametrize("is_broadcast", [True, False])
@pytest.mark.parametrize(
    "version_count", [SHORT_HISTORY_THRESHOLD, 10 * SHORT_HISTORY_THRESHOLD]
)
def test_asof_join_finds_latest_version_with_and_without_broadcast(
    spark, version_count, is_broadcast
):
    probes = generate_skewed_log(600)
    versions = generate_skewed_log(version_count, seed=1)
    with settings(spark, {} if is_broadcast else {BROADCAST_LIMIT_SETTING: "0"}):
        joined = join_asof(
            create_df(spark, LOG, probes),
            create_df(spark, LOG, versions),
            "key",
            ["time", "id"],
            ["time", "id"],
            ["id"],
        )
    assert (
        bool(re.search("BroadcastHashJoin.*_until", get_physical_plan(joined)))
        == is_broadcast
    )

    def get_latest_version_id(key, time):
        candidates = (
            row[1:3]
            for row in versions
            if key is not None and row[0] == key and row[1] <= time
        )
        return max(candidates, default=(None, None))[1]

    actual = {
        row["id"]: row["version"] and row["version"]["id"] for row in records(joined)
    }
    assert joined.count() == len(probes)
    assert actual == {
        probe_id: get_latest_version_id(key, time) for key, time, probe_id, _ in probes
    }


@pytest.mark.parametrize("version_order", [["at", "id"], ["at", "at", "id"]])
def test_codegen_stays_within_jit_method_limit_at_max_splits(
    spark, capsys, version_order
):
    df = spark.range(MAX_SPLITS * SAMPLES_PER_SPLIT).selectExpr(
        "sign(id) as key", "timestamp_micros(id) as at", "id"
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "8000", "spark.sql.adaptive.enabled": "false"},
    ):
        merge_asof(df, df, ["key"], ["at", "id"], version_order, ["id"]).explain(
            "codegen"
        )
    method_bytes = map(
        int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    )
    # The JIT limit is 8,000 bytes. Leave headroom for a real query's scan and projections, which share the method.
    assert max(method_bytes) < 5000


def test_exact_percentiles_use_nearest_rank(spark):
    rows = [("a", value, 1) for value in range(1, 202)] + [
        (None, 5, 99),
        (None, 6, 1),
        (None, None, 500),
    ]
    histogram = create_df(spark, "key string, value bigint, count bigint", rows)
    percentiles = exact_percentiles(
        histogram, ["key"], "value", p50=50, p99=99, top=100
    )
    assert collect_tuples(percentiles) == [("a", 101, 199, 201), (None, 5, 5, 6)]


def test_top_n_unseen_skips_any_number_of_seen_items(spark):
    items = [f"item{rank}" for rank in range(1, 201)]
    seen_items = {
        "new": [],
        "gaps": items[:100:2],
        "most": items[:198],
        "all": items,
        "elsewhere": ["unlisted"],
    }
    ranking_rows = [(0, item, rank) for rank, item in enumerate(items, 1)]
    recommendations = top_n_unseen(
        create_df(
            spark, "chart int, content_id string, chart_rank bigint", ranking_rows
        ),
        create_df(
            spark, "user_id string, chart int", [(user, 0) for user in seen_items]
        ),
        create_df(
            spark,
            "user_id string, content_id string",
            [(user, item) for user in seen_items for item in seen_items[user]],
        ),
        "chart",
        places=3,
    )
    unseen_items = {
        user: [item for item in items if item not in seen_items[user]][:3]
        for user in seen_items
    }
    expected = [
        (user, rank, item)
        for user in unseen_items
        for rank, item in enumerate(unseen_items[user], 1)
    ]
    assert collect_tuples(recommendations, "user_id", "place", "content_id") == sorted(
        expected
    )
