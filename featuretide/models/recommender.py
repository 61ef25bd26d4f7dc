"""Collaborative filtering recommendations from user-item interactions.

Each item is initialized with a random vector. Alternately averaging over users and their items cancels the
noise and yields an embedding per user (Chen et al., "Fast and Accurate Network Embeddings via Very
Sparse Random Projection", 2019). Users with similar embeddings form a cohort, and an item's score is the
fraction of the cohort that has interacted with it.

Each step is a join or an aggregation over the observed pairs. No user is scored against every item,
yet the result is the model's exact top N among all the items that the user has not seen.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.models.clusters import cluster_users
from featuretide.operators.joins import join_lookup
from featuretide.operators.ranking import top_n_unseen
from featuretide.operators.running import running_count, with_running_aggregates
from featuretide.workspace import materialize

EMBEDDING_COLUMNS = tuple(f"axis_{bit}" for bit in range(16))
COHORT_ITERATIONS = 10


def recommend(
    events: DataFrame, top_n: int = 10, n_cohorts: int = 16, iterations: int = 2
) -> DataFrame:
    """Recommend the `top_n` unseen items for each user in `events`, chosen from the items in `events`.

    Each iteration propagates embeddings from users to items and back, which costs two joins over all pairs. More
    `iterations` cancel more noise but smooth out fine-grained preferences.
    """
    seen = materialize(events.select("user_id", "content_id").dropna().distinct())
    if seen.isEmpty():
        return seen.select(
            "user_id", F.lit(1).alias("place"), "content_id", F.lit(0.0).alias("score")
        )
    embeddings = _compute_user_embeddings(seen, iterations)
    users = materialize(
        cluster_users(
            _center_and_normalize(embeddings), n_cohorts, "cohort", COHORT_ITERATIONS
        )
    )
    recommendations = top_n_unseen(
        materialize(_rank_items_by_cohort(seen, users)), users, seen, "cohort", top_n
    )
    return recommendations.select("user_id", "place", "content_id", "score")


def _compute_user_embeddings(seen: DataFrame, iterations: int) -> DataFrame:
    def average_by(df: DataFrame, key: str) -> DataFrame:
        return materialize(
            df.groupBy(key).agg(
                *(F.avg(axis).alias(axis) for axis in EMBEDDING_COLUMNS)
            )
        )

    signs = {
        axis: F.getbit(F.xxhash64("content_id"), F.lit(bit)) * 2 - 1
        for bit, axis in enumerate(EMBEDDING_COLUMNS)
    }
    users = average_by(seen.withColumns(signs), "user_id")
    for _ in range(iterations):
        items = average_by(join_lookup(seen, users, ["user_id"]), "content_id")
        users = average_by(join_lookup(seen, items, ["content_id"]), "user_id")
    return users


def _center_and_normalize(embeddings: DataFrame) -> DataFrame:
    """Subtract the mean from each user's embedding and return the L2-normalized vector as `features`."""
    [means] = embeddings.agg(*map(F.avg, EMBEDDING_COLUMNS)).collect()
    deviations = [F.col(axis) - mean for axis, mean in zip(EMBEDDING_COLUMNS, means)]
    norm = F.sqrt(sum(x * x for x in deviations)) + math.ulp(1.0)
    unit_vector = array_to_vector(F.array(*(x / norm for x in deviations)))
    return embeddings.select("user_id", unit_vector.alias("features"))


def _rank_items_by_cohort(seen: DataFrame, user_cohorts: DataFrame) -> DataFrame:
    """Rank all items within each cohort. Global popularity breaks ties and orders items the cohort has not seen."""
    cohort_sizes = dict(user_cohorts.groupBy("cohort").count().collect())
    global_count = F.count("*")
    entries = []
    for cohort, size in cohort_sizes.items():
        member_count = F.count_if(F.col("cohort") == cohort)
        score = (member_count + global_count / (sum(cohort_sizes.values()) + 1)) / (
            size + 1
        )
        entries.append(
            F.struct(
                F.lit(cohort).alias("cohort"),
                (-member_count).alias("fewer_members"),
                (-global_count).alias("fewer_users"),
                score.alias("score"),
            )
        )
    items = (
        join_lookup(seen, user_cohorts, ["user_id"])
        .groupBy("content_id")
        .agg(F.array(*entries).alias("entries"))
    )
    scored = materialize(items.select("content_id", F.inline("entries")))
    order_cols = ["fewer_members", "fewer_users", "content_id"]
    ranked = with_running_aggregates(
        scored, ["cohort"], order_cols, chart_rank=running_count()
    )
    return ranked.select("cohort", "chart_rank", "content_id", "score")
