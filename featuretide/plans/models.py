"""Models trained on the archive. Those with a `cutoff` are trained only on events before it."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.models.clicks import compare_refresh_modes, train_and_score
from featuretide.models.recommender import recommend
from featuretide.models.segments import segment_users
from featuretide.sources.inputs import USER_EVENTS, read_archive
from featuretide.sources.stored import SnapshotTable
from featuretide.workspace import new_scratch_path

DEFAULT_CUTOFF = datetime(2025, 3, 10, tzinfo=UTC)


def affinity_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users into eight affinity segments, write the centroids, and return the assignments."""
    assignments, centroids = segment_users(*read_archive(spark, data_dir))
    SnapshotTable(spark, output_dir or new_scratch_path(spark, "centres")).replace(
        centroids
    )
    return assignments


def click_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a click classifier on the four features, save it, and score events from the cutoff onward."""
    return train_and_score(
        *read_archive(spark, data_dir),
        cutoff,
        output_dir or new_scratch_path(spark, "click-model"),
    )


def click_model_fresh_vs_nightly(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compare hourly and nightly click rates as click predictors, using held-out log loss."""
    return compare_refresh_modes(USER_EVENTS.read(spark, data_dir), cutoff)


def learned_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten unseen items per user using collaborative filtering."""
    return recommend(
        USER_EVENTS.read(spark, data_dir).filter(F.col("event_time") < cutoff)
    )
