"""Model tests: invariants, comparisons with brute-force results and evaluation on held-out events."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from featuretide.models.clicks import build_click_examples, score_clicks
from featuretide.models.logistic import LogisticModel
from featuretide.models.segments import segment_users, assign_initial_segments
from featuretide.plans import affinity_sql, features_sql, models
from featuretide.sources.inputs import CONTENT_METADATA, USER_EVENTS, read_archive
from featuretide.sources.stored import SnapshotTable
from tests.support import (
    assert_same_rows,
    parse_utc,
    create_df,
    records,
    run_sql,
    collect_tuples,
)

CUTOFF = models.DEFAULT_CUTOFF
parametrize_datasets = pytest.mark.parametrize(
    "tables", ["medium_sample", "odd_tables"]
)


def mean_log_loss(clicked, probability):
    return -np.mean(np.log(np.where(clicked, probability, 1 - probability)))


@parametrize_datasets
def test_segments_converge_and_distances_match_centroids(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    counts = (
        run_sql(data_dir, affinity_sql.AFFINITY_BY_CURRENT_VERSION).to_pandas().dropna()
    )
    counts = counts.pivot(
        index="user_id", columns="category", values="affinity"
    ).fillna(0)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    members = (
        models.affinity_segments(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("user_id")
    )
    assert sorted(members.index) == sorted(profiles.index)
    members = members.loc[profiles.index]

    centroids = profiles.groupby(members.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(8))
    assert list(members.events) == list(counts.sum(axis=1))
    assert members.distance.to_numpy() == pytest.approx(
        distances[range(len(members)), members.segment], abs=1e-7
    )
    assert np.mean(members.distance - distances.min(axis=1) <= 1e-6) >= 0.99
    for segment, category, weight in collect_tuples(
        SnapshotTable(spark, str(tmp_path)).read()
    ):
        assert weight == pytest.approx(centroids.loc[segment, category])


def test_few_distinct_profiles_get_one_segment_each(spark):
    items_by_user = {
        "one": ["a"],
        "one again": ["a", "a"],
        "other": ["b"],
        "mixed": ["a", "b"],
        "mixed again": ["b", "a"] * 2,
    }
    pairs = [(user, item) for user in items_by_user for item in items_by_user[user]]
    events = create_df(
        spark,
        USER_EVENTS.schema,
        [(0, 0, parse_utc("10:00:00"), *pair, "view", 1, None) for pair in pairs],
    )
    metadata = create_df(
        spark,
        CONTENT_METADATA.schema,
        [(0, parse_utc("09:00:00"), item, item, "k", None) for item in "ab"],
    )
    members = segment_users(events, metadata).members
    segments = dict(collect_tuples(members, "user_id", "segment"))
    assert (
        len({segments["one"], segments["other"], segments["mixed"]})
        == len(set(segments.values()))
        == 3
    )
    assert (segments["one"], segments["mixed"]) == (
        segments["one again"],
        segments["mixed again"],
    )
    assert members.where("distance > 1e-9").count() == 0


def test_initial_segments_account_for_rare_categories(spark):
    common_rows = [
        (f"generalist {n}", f"common {category}", 1 / 80)
        for n in range(3)
        for category in range(80)
    ]
    rare_rows = [(f"specialist {n}", f"rare {n}", 1.0) for n in range(2)]
    profiles = spark.createDataFrame(
        [*common_rows, *rare_rows], "user_id string, category string, share double"
    )
    segments = [
        segment for _, segment in collect_tuples(assign_initial_segments(profiles, 3))
    ]
    assert len(set(segments[:3])) == 1
    assert len(set(segments)) == 3


def test_saved_click_model_beats_click_rate_baseline_on_holdout(
    spark, medium_sample, tmp_path
):
    result = models.click_model(spark, medium_sample, str(tmp_path))
    predictions = result.toPandas()
    train_events = USER_EVENTS.read(spark, medium_sample).where(
        F.col("event_time") < CUTOFF
    )
    [(click_rate,)] = train_events.agg(
        F.avg(F.col("event_type").eqNullSafe("click").cast("int"))
    ).collect()
    assert predictions.probability.between(0, 1, inclusive="neither").all()
    assert mean_log_loss(predictions.clicked, predictions.probability) < mean_log_loss(
        predictions.clicked, click_rate
    )

    test_examples = build_click_examples(*read_archive(spark, medium_sample)).where(
        F.col("event_time") >= CUTOFF
    )
    assert_same_rows(
        score_clicks(test_examples, LogisticModel.load(spark, str(tmp_path))).select(
            *result.columns
        ),
        result,
    )


def test_click_model_predicts_one_half_without_training_data(spark, odd_tables):
    predictions = models.click_model(
        spark, odd_tables, cutoff=parse_utc("2020-01-01 00:00:00")
    )
    assert collect_tuples(predictions.select("probability").distinct()) == [(0.5,)]


def fit_logistic_regression(features, clicked):
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probability = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T @ (features * (probability * (1 - probability))[:, None])
        weights += np.linalg.solve(hessian, features.T @ (clicked - probability))
    return weights


@parametrize_datasets
def test_fresh_vs_nightly_matches_fit_on_unaggregated_events(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = run_sql(data_dir, features_sql.EVENTS_WITH_SERVED_CLICK_RATES).to_pandas()
    clicked = (events.event_type == "click").to_numpy()
    is_train = (events.event_time < CUTOFF.replace(tzinfo=None)).to_numpy()

    results = collect_tuples(models.click_model_fresh_vs_nightly(spark, data_dir))
    assert [row[0] for row in results] == ["constant", "fresh", "nightly"]
    for variant, train_count, test_count, log_loss in results:
        rate_features = (
            []
            if variant == "constant"
            else [events[variant].fillna(0), events[variant].isna()]
        )
        features = np.column_stack([np.ones(len(events)), *rate_features]).astype(float)
        probability = 1 / (
            1
            + np.exp(
                -features[~is_train]
                @ fit_logistic_regression(features[is_train], clicked[is_train])
            )
        )
        assert (train_count, test_count) == (is_train.sum(), (~is_train).sum())
        assert log_loss == pytest.approx(
            mean_log_loss(clicked[~is_train], probability), rel=1e-7
        )


def split_user_items_at_cutoff(spark, data_dir):
    """Split each user's items into train (before the cutoff) and test (at or after it) sets."""
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    for event in records(
        USER_EVENTS.read(spark, data_dir)
        .select("user_id", "content_id", "event_time")
        .dropna()
    ):
        (train_items if event["event_time"] < CUTOFF else test_items)[
            event["user_id"]
        ].add(event["content_id"])
    return train_items, test_items


def get_validated_recommendations(spark, data_dir, seen_items):
    """Return each user's recommendations, asserting they are complete, unseen, unique and sorted by descending score."""
    all_items = set().union(*seen_items.values())
    rows_by_user = defaultdict(list)
    for user, *row in collect_tuples(models.learned_recommendations(spark, data_dir)):
        rows_by_user[user].append(row)
    assert rows_by_user.keys() <= seen_items.keys()

    recommendations = {}
    for user in seen_items:
        ranks, recommendations[user], scores = (
            [row[column] for row in rows_by_user[user]] for column in range(3)
        )
        assert ranks == list(range(1, min(10, len(all_items - seen_items[user])) + 1))
        assert len(set(recommendations[user]) & (all_items - seen_items[user])) == len(
            ranks
        )
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)
    return recommendations


def test_recommendations_are_full_length_unless_unseen_items_are_exhausted(
    spark, odd_tables
):
    get_validated_recommendations(
        spark, odd_tables, split_user_items_at_cutoff(spark, odd_tables)[0]
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_sample):
    train_items, test_items = split_user_items_at_cutoff(spark, medium_sample)
    user_counts = Counter(item for items in train_items.values() for item in items)
    ranked_items = sorted(user_counts, key=lambda item: (-user_counts[item], item))
    baseline = {
        user: [item for item in ranked_items if item not in train_items[user]][:10]
        for user in train_items
    }

    def count_users_with_hits(recommendations):
        return sum(
            not test_items[user].isdisjoint(items)
            for user, items in recommendations.items()
        )

    assert count_users_with_hits(
        get_validated_recommendations(spark, medium_sample, train_items)
    ) > count_users_with_hits(baseline)
