"""Quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretide.operators.joins import join_lookup
from featuretide.operators.running import running_sum, with_running_aggregates

# The rank error of an estimate is at most the group size divided by this value.
SKETCH_ACCURACY = 5_000


def approximate_quantiles(value_col: str, **quantiles: float) -> list[Column]:
    """Return aggregate expressions that estimate the named quantiles from a single mergeable sketch."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), SKETCH_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def exact_percentiles(
    histogram: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles from the `count` of each distinct value per key, ignoring null values.

    Spark's exact `percentile` collects a group's values in one task; this ranks them in parallel.
    """
    non_null = histogram.filter(F.col(value_col).isNotNull())
    totals = non_null.groupBy(*keys).agg(F.sum("count").alias("total"))
    cumulative = with_running_aggregates(
        non_null, keys, [value_col], up_to=running_sum(F.col("count"))
    )
    agg_exprs = (
        F.min(
            F.when(
                F.col("up_to") * 100 >= F.col("total") * percentile, F.col(value_col)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return (
        join_lookup(cumulative, totals, keys, match_nulls=True, skew_like=non_null)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
