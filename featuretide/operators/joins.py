"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from featuretide.operators.hot_keys import HotKeys, find_hot_keys, mark_hot_keys

BROADCAST_LIMIT_SETTING = "spark.featuretide.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)
_BYTES_PER_FIELD = 16


class TableSize(NamedTuple):
    """A table's row count and whether it is small enough to broadcast."""

    rows: int
    is_small: bool


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    skewed_lookup: bool = False,
    skew_like: DataFrame | None = None,
) -> DataFrame:
    """Join a large table to a lookup table. Broadcast the lookup if its measured size allows, else use `join_salted`."""
    lookup_size = measure_size(lookup)
    if lookup_size.is_small:
        return join_on(
            facts, F.broadcast(lookup), join_keys, how, match_nulls=match_nulls
        )
    return join_salted(
        facts,
        lookup,
        join_keys,
        how,
        match_nulls=match_nulls,
        skewed_lookup=skewed_lookup,
        skew_like=skew_like,
        lookup_rows=lookup_size.rows,
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform a many-to-many inner join, broadcasting either side if it is small. `right` is measured first."""
    if (right_size := measure_size(right)).is_small:
        return left.join(F.broadcast(right), list(join_keys))
    if (left_size := measure_size(left)).is_small:
        return right.join(F.broadcast(left), list(join_keys))
    return join_salted(
        right,
        left,
        join_keys,
        skewed_lookup=True,
        fact_rows=right_size.rows,
        lookup_rows=left_size.rows,
    )


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    skewed_lookup: bool = False,
    skew_like: DataFrame | None = None,
    fact_rows: int | None = None,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join two large tables, salting the hot keys of `facts`; `how` is 'inner', 'left' or 'left_semi'.

    Only lookup rows with hot keys are replicated. The salt is a hash of the whole row, so it is deterministic
    across task retries. Identical rows share a salt, so give `facts` an ID column or aggregate it first.

    `skewed_lookup` also salts the hot keys of the lookup, for a many-to-many inner join.
    `skew_like` is a table with the same keys as `facts` that is cheaper to sample for hot keys.
    `fact_rows` and `lookup_rows` are the row counts of the sampled tables. Each one provided saves a scan.
    """
    if skewed_lookup and how != "inner":
        raise ValueError("only an inner join can split the keys of its lookup")
    fact_hot_keys = find_hot_keys(
        facts if skew_like is None else skew_like, join_keys, row_count=fact_rows
    )
    lookup_hot_keys = (
        find_hot_keys(lookup, join_keys, row_count=lookup_rows) if skewed_lookup else {}
    )
    salt_cols = []
    if fact_hot_keys:
        salt_cols.append("_fact_salt")
        facts, lookup = _salt_hot_keys(
            facts, lookup, join_keys, fact_hot_keys, "_fact_salt"
        )
    if lookup_hot_keys:
        salt_cols.append("_lookup_salt")
        lookup, facts = _salt_hot_keys(
            lookup, facts, join_keys, lookup_hot_keys, "_lookup_salt"
        )
    # Hint a sort-merge join so Spark does not broadcast a large table whose size it underestimates.
    return join_on(
        facts,
        lookup.hint("merge"),
        [*join_keys, *salt_cols],
        how,
        match_nulls=match_nulls,
    ).drop(*salt_cols)


def join_on(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an equi-join that keeps the left side's key columns. `match_nulls` enables null-safe equality."""
    if not match_nulls:
        return left.join(right, list(join_keys), how)
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint the right side of an unskewed join: broadcast if small, to avoid shuffling the left, else sort-merge."""
    return F.broadcast(df) if is_small(df) else df.hint("merge")


def is_small(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast. Triggers one scan."""
    return measure_size(df).is_small


def measure_size(df: DataFrame) -> TableSize:
    """Count the rows of `df` and check its estimated size against the broadcast limit in one pass."""
    [(row_count, size_bytes)] = df.agg(F.count("*"), F.sum(row_bytes(df))).collect()
    return TableSize(
        row_count, (size_bytes or 0) <= get_broadcast_limit(df.sparkSession)
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, measured as the sum of `row_bytes`."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's uncompressed size. File size is a poor proxy, as repeated text compresses well."""
    size_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            size_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size_bytes


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    hot_keys: HotKeys,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key of `skewed_df` in proportion to its size, and replicate its rows in `other_df` per salt."""
    num_salts = F.coalesce("_pieces", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*skewed_df.columns), num_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        mark_hot_keys(skewed_df, join_keys, hot_keys).select(
            *skewed_df.columns, row_salt.alias(salt_col)
        ),
        mark_hot_keys(other_df, join_keys, hot_keys).select(
            *other_df.columns, exploded_salts.alias(salt_col)
        ),
    )
