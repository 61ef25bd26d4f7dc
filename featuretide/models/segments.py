"""Taste segments: users clustered by the distribution of their events over categories.

MLlib's k-means, on sparse vectors over all categories, provides the initial assignment. It guarantees neither
non-empty clusters nor convergence, so both are checked and the assignment is refined if needed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from featuretide.models.clusters import cluster_users, sparse_vector
from featuretide.operators.joins import join_lookup
from featuretide.operators.running import running_count, with_running_aggregates
from featuretide.operators.tastes import build_taste_profiles
from featuretide.workspace import materialize

INIT_ITERATIONS = 30
MAX_REFINEMENTS = 100
# The clustering has converged when at most this fraction of users are closer to another centre.
MAX_UNCONVERGED_FRACTION = 0.01
DISTANCE_TOLERANCE = 1e-7
# Squared distances are summed as fixed-point integers, so that identical profiles get exactly equal sums.
_FIXED_POINT_SCALE = 2.0**60


class Segments(NamedTuple):
    members: DataFrame
    centres: DataFrame


def segment_users(events: DataFrame, metadata: DataFrame, k: int = 8) -> Segments:
    """Return each user's segment and distance to its centre, and each centre's `weight` per category."""
    profiles = materialize(build_taste_profiles(events, metadata).drop("affinity"))
    assignment = assign_initial_segments(profiles, k)
    for _ in range(MAX_REFINEMENTS):
        members = materialize(profiles.join(assignment, "user_id"))
        centres = materialize(_compute_centres(members))
        distances = materialize(_compute_distances(members, centres, k))
        next_segment = _next_assignment(_summarise_segments(distances), k)
        if next_segment is None:
            return Segments(
                distances.select("user_id", "events", "segment", "distance"), centres
            )
        assignment = distances.select("user_id", next_segment.alias("segment"))
    raise RuntimeError(f"the segments did not settle in {MAX_REFINEMENTS} refinements")


def assign_initial_segments(profiles: DataFrame, k: int) -> DataFrame:
    """Assign each user to a segment using k-means, with one dimension per category."""
    categories = materialize(profiles.select("category").distinct())
    category_index = materialize(
        with_running_aggregates(categories, [], ["category"], axis=running_count())
    )
    shares = F.sort_array(
        F.collect_list(F.struct((F.col("axis") - 1).alias("axis"), "share"))
    ).alias("shares")
    points = (
        join_lookup(profiles, category_index, ["category"])
        .groupBy("user_id")
        .agg(shares)
    )
    features = sparse_vector(
        categories.count(), F.col("shares.axis"), F.col("shares.share")
    ).alias("features")
    return cluster_users(
        points.select("user_id", features), k, "segment", INIT_ITERATIONS
    )


def _compute_centres(members: DataFrame) -> DataFrame:
    totals = members.groupBy("segment", "category").agg(F.sum("share").alias("total"))
    # Each profile sums to 1, so a segment's totals sum to its number of users.
    user_count = F.round(F.sum("total").over(Window.partitionBy("segment")))
    return totals.select(
        "segment", "category", (F.col("total") / user_count).alias("weight")
    )


def _fixed_point_square(value: Column) -> Column:
    return (value * value * _FIXED_POINT_SCALE).cast("long")


def _compute_distances(members: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """Compute each user's `distance` to their assigned centre, their `nearest` centre, and a profile fingerprint."""
    norms = dict(
        centres.groupBy("segment")
        .agg(F.sum(_fixed_point_square(F.col("weight"))))
        .collect()
    ) or {0: 0}
    weights = (
        F.sum(F.when(F.col("segment") == segment, F.col("weight")).otherwise(0.0))
        for segment in range(k)
    )
    by_category = centres.groupBy("category").agg(F.array(*weights).alias("weights"))

    def distance_to(segment: int) -> Column:
        # Start from the centre's squared norm and adjust for the categories in the user's profile.
        weight = F.col("weights")[segment]
        squared = (
            F.sum(
                _fixed_point_square(F.col("share") - weight)
                - _fixed_point_square(weight)
            )
            + norms[segment]
        )
        return F.struct(
            F.sqrt(squared / _FIXED_POINT_SCALE).alias("distance"),
            F.lit(segment).alias("segment"),
        )

    users = (
        join_lookup(members, by_category, ["category"])
        .groupBy("user_id", "events", "segment")
        .agg(
            F.bit_xor(F.xxhash64("category", "share")).alias("fingerprint"),
            F.map_from_arrays(
                F.lit(list(norms)), F.array(*map(distance_to, norms))
            ).alias("to"),
        )
    )
    assigned_distance = F.col("to")[F.col("segment")]["distance"]
    return users.withColumns(
        {"distance": assigned_distance, "nearest": F.array_min(F.map_values("to"))}
    ).drop("to")


def _needs_reassignment() -> Column:
    return F.col("distance") - F.col("nearest.distance") > DISTANCE_TOLERANCE


def _summarise_segments(distances: DataFrame) -> list[Row]:
    """Collect one summary row per non-empty segment."""
    summary = distances.groupBy("segment").agg(
        F.count("*").alias("users"),
        F.count_if(_needs_reassignment()).alias("unsettled"),
        (F.min("fingerprint") != F.max("fingerprint")).alias("is_mixed"),
        F.max(F.struct("distance", "fingerprint")).alias("farthest"),
    )
    return summary.collect()


def _next_assignment(summary: list[Row], k: int) -> Column | None:
    """Return each user's segment for the next refinement, or None if the clustering has converged."""
    empty_segments = set(range(k)) - {row.segment for row in summary}
    outliers = sorted((row.farthest for row in summary if row.is_mixed), reverse=True)
    if empty_segments and outliers:
        segment = F.col("segment")
        for empty_segment, outlier in zip(empty_segments, outliers):
            segment = F.when(
                F.col("fingerprint") == outlier.fingerprint, empty_segment
            ).otherwise(segment)
        return segment
    if sum(row.unsettled for row in summary) > MAX_UNCONVERGED_FRACTION * sum(
        row.users for row in summary
    ):
        return F.when(_needs_reassignment(), F.col("nearest.segment")).otherwise(
            F.col("segment")
        )
    return None
