"""Reading, searching, maintaining and exporting the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.jobs.store_upkeep import (
    LatestValues,
    compact_store,
    export_vectors,
    publish_records,
)
from featuretide.operators import lookups, serving
from featuretide.sources.inputs import (
    FEATURE_MESSAGES,
    FEATURE_RECORDS,
    LOOKUP_REQUESTS,
)
from featuretide.sources.topics import Topics
from featuretide.workspace import new_scratch_path


def feature_store_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value for each entity and feature."""
    return serving.get_latest_values(FEATURE_RECORDS.read(spark, data_dir))


def feature_store_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently computed value of each feature and how far the served value lags behind it."""
    return serving.get_latest_by_computed_at(FEATURE_RECORDS.read(spark, data_dir))


def feature_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize the latest-values table and upsert new feature messages into it."""
    table = LatestValues(spark, output_dir or new_scratch_path(spark, "latest"))
    table.start_from(FEATURE_RECORDS.read(spark, data_dir))
    table.apply(FEATURE_MESSAGES.read(spark, data_dir))
    return table.read().drop("computed_at")


def feature_store_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the store to the latest record per key and return a report of what was removed."""
    return compact_store(
        FEATURE_RECORDS.read(spark, data_dir),
        output_dir or new_scratch_path(spark, "compacted"),
    )


def feature_records_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feature records as JSON messages keyed by entity and feature."""
    topic = Topics.in_folder(
        spark, output_dir or new_scratch_path(spark, "topics")
    ).features
    publish_records(FEATURE_RECORDS.read(spark, data_dir), topic)
    return topic.read().select(
        F.col("message_id").alias("record_id"), "message_key", "payload"
    )


def feature_vectors_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row of latest features per entity, for loading into a serving store."""
    return export_vectors(
        FEATURE_RECORDS.read(spark, data_dir),
        output_dir or new_scratch_path(spark, "vectors"),
    )


def feature_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of served feature values with their validity intervals (SCD Type 2)."""
    return serving.build_value_history(FEATURE_RECORDS.read(spark, data_dir))


def feature_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, out-of-order arrivals and sequence gaps in the store's affinity updates per hour."""
    return serving.count_delivery_anomalies(FEATURE_RECORDS.read(spark, data_dir))


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the p50, p99 and maximum age of served values for each feature."""
    return serving.compute_feature_age_stats(FEATURE_RECORDS.read(spark, data_dir))


def feature_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of each feature's values."""
    return serving.compute_daily_value_quantiles(FEATURE_RECORDS.read(spark, data_dir))


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest features matching each distinct search."""
    return lookups.get_search_results(
        LOOKUP_REQUESTS.read(spark, data_dir), FEATURE_RECORDS.read(spark, data_dir)
    )


def feature_lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time feature values as of each request's timestamp."""
    return lookups.get_values_at_request_time(
        LOOKUP_REQUESTS.read(spark, data_dir), FEATURE_RECORDS.read(spark, data_dir)
    )


def lookup_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age at ingestion of the latest matching record as of each request."""
    return lookups.compute_freshness_at_request_time(
        LOOKUP_REQUESTS.read(spark, data_dir), FEATURE_RECORDS.read(spark, data_dir)
    )
