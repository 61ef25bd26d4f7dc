"""Batch recomputation of features: a full backfill, or corrections to the streaming output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.operators.affinity import (
    compute_affinity_over_all_versions,
    to_feature_records,
)
from featuretide.operators.divergence import compute_corrections
from featuretide.operators.encoding import encode_features
from featuretide.operators.features import FEATURE_COLUMNS, compute_window_features
from featuretide.sources.folders import Folder
from featuretide.sources.stored import SnapshotTable
from featuretide.sources.topics import Topic


def compute_all_features(
    events: DataFrame, metadata: DataFrame, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Compute all four features using the streaming job's definitions, without dropping late events."""
    windowed = compute_window_features(events, config)
    affinity = to_feature_records(compute_affinity_over_all_versions(events, metadata))
    return windowed.unionByName(affinity, allowMissingColumns=True).select(
        *FEATURE_COLUMNS
    )


def backfill(
    events: DataFrame, metadata: DataFrame, path: str, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Overwrite the store at `path` with the output of `compute_all_features`, timestamped with the current time."""
    records = compute_all_features(events, metadata, config).withColumn(
        "computed_at", F.current_timestamp()
    )
    return SnapshotTable(events.sparkSession, path).replace(records)


def reconcile_late_events(
    events: DataFrame, path: str, topic: Topic, config: FeatureConfig = DEFAULTS
) -> DataFrame:
    """Write late-event corrections to `path`, and publish those that affect served features to `topic`.

    The topic retains the last message per entity and feature, so a correction to an older window would overwrite
    a newer value. Only corrections to an entity's latest closed window are published, so `events` must include
    all events to date. Rerunning on the same events publishes nothing.
    """
    spark = events.sparkSession
    [(event_count, max_event_id)] = events.agg(
        F.count("*"), F.max("event_id")
    ).collect()
    label = f"corrections-{event_count}-{max_event_id}"
    corrections = compute_corrections(events, config).withColumn(
        "computed_at", F.current_timestamp()
    )
    stored = SnapshotTable(spark, path).replace(corrections, label)
    publish_marker = Folder(spark, f"{path}/_last_sent")
    if publish_marker.read_text() != label:
        topic.publish(
            encode_features(stored.filter("is_newest")), label, order=["window_end"]
        )
        publish_marker.write_text(label)
    return stored
