"""Per-group selection of the latest row, the top N rows and the top N unseen items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretide.operators.joins import join_lookup
from featuretide.operators.running import running_count, with_running_aggregates
from featuretide.workspace import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key, including nulls, plus any `aggregates` over all rows for that key.

    Uses an aggregation instead of a window, so each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    grouped = df.groupBy(*keys).agg(
        latest, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return grouped.select(*keys, "_last.*", *aggregates)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], places: int
) -> DataFrame:
    """Return the top `places` rows per key, with their rank in `place`.

    Spark applies the limit in each task before the shuffle, so few rows are shuffled even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= places)


def top_n_unseen(
    rankings: DataFrame,
    user_groups: DataFrame,
    seen: DataFrame,
    group_col: str,
    places: int,
) -> DataFrame:
    """Return the top `places` unseen items in each user's group, with their rank in `place`.

    `rankings` ranks `content_id` within `group_col` by `chart_rank` 1, 2, 3, ...; `user_groups` maps each
    `user_id` to one group; `seen` holds distinct pairs of `user_id` and `content_id`.

    Avoids joining users to every item in their group. If a user's i-th seen item has rank r, then r - i unseen
    items precede it, and it shifts the rank for every later output position by one. Counting these shifts
    gives the exact rank for each position, regardless of how many items the user has seen.
    """
    seen_with_group = materialize(
        join_lookup(seen.select("user_id", "content_id"), user_groups, ["user_id"])
    )
    ranks = rankings.select(group_col, "content_id", "chart_rank")
    seen_ranks = join_lookup(seen_with_group, ranks, [group_col, "content_id"]).drop(
        "content_id"
    )
    numbered = with_running_aggregates(
        materialize(seen_ranks), ["user_id"], ["chart_rank"], nth=running_count()
    )
    gaps = numbered.select(
        "user_id", group_col, (F.col("chart_rank") - F.col("nth")).alias("unseen_above")
    )

    rank_exprs = (
        F.count_if(F.col("unseen_above") < position) + position
        for position in range(1, places + 1)
    )
    target_ranks = (
        user_groups.unionByName(
            gaps.filter(F.col("unseen_above") < places), allowMissingColumns=True
        )
        .groupBy("user_id", group_col)
        .agg(F.array(*rank_exprs).alias("ranks"))
    )
    exploded_ranks = materialize(target_ranks).select(
        "user_id", group_col, F.posexplode("ranks").alias("place", "chart_rank")
    )
    return join_lookup(exploded_ranks, rankings, [group_col, "chart_rank"]).withColumn(
        "place", F.col("place") + 1
    )
