"""Skew join helpers that let adaptive query execution (AQE) split a hot key, which may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_key(rows: DataFrame, key: str, /, **aggregations: Column) -> DataFrame:
    """Aggregate by `key` for use with `join_skewed`. Unlike a window function, no task collects a whole group.

    Spark splits a hot key only when both sides of the join read directly from a shuffle. The key is therefore
    also returned as an aggregate, which stops the join from reusing the aggregation's output partitioning.
    """
    columns = {key: F.any_value(key), **aggregations}
    grouped = rows.groupBy(F.col(key).alias("_group"))
    return grouped.agg(*(column.alias(name) for name, column in columns.items())).drop(
        "_group"
    )


def join_skewed(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join so AQE can split skewed partitions and a low size estimate cannot trigger a broadcast."""
    return rows.join(other.hint("merge"), key, how)
