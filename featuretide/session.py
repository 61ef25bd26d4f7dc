"""SparkSession setup with recommended settings. The jobs also work with any other session."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK_SETTING = "spark.featuretide.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A feature job micro-batch generates more classes than the default cache size of 100, and later batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("featuretide").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to one per core in local mode."""
    config_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(config_key, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(config_key))


def repartition_for_row_count(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition by `key`, scaling the partition count for a stage that holds up to `row_count` rows in memory.

    Adaptive query execution (AQE) sizes tasks by compressed input bytes, a poor estimate when rows fan out after
    the shuffle. The partition count is left to AQE only when one task per core is enough.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        row_count
        / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
    )
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return df.repartition(key)
    return df.repartition(num_partitions, key)
