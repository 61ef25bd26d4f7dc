"""Detect hot keys, which have too many rows for one task, and divide them into splits.

A bounded sample determines which keys to split and their split boundaries. It only affects partitioning:
results are computed from all rows and do not depend on the sample.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretide.session import get_shuffle_partitions

# Splits are hash-partitioned across tasks, so several per task are needed to balance the load.
SPLITS_PER_TASK = 16
MAX_SPLITS = 16_384
SAMPLES_PER_SPLIT = 12

# Maps each hot key's hash to its split boundaries, in ascending order.
HotKeys = dict[int, list[int | str]]


def key_hash(keys: Sequence[str]) -> Column:
    """Return a fixed-size hash of the key columns. Colliding keys simply share split boundaries."""
    return F.xxhash64(*keys)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    split_col: str | None = None,
    *,
    row_count: int | None = None,
) -> HotKeys:
    """Find the hot keys in `df`, each with the `split_col` boundaries that divide it into roughly equal splits.

    `df` is scanned once for the sample, and once beforehand for a count unless `row_count` is given.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample_size = min(SPLITS_PER_TASK * num_partitions, MAX_SPLITS) * SAMPLES_PER_SPLIT
    # A key is hot if it would fill more than half of an average partition and more than two splits.
    hot_key_threshold = max(sample_size // num_partitions // 2, 2 * SAMPLES_PER_SPLIT)
    fraction = min(
        1.0, sample_size / max(df.count() if row_count is None else row_count, 1)
    )
    sample = df.sample(fraction=fraction, seed=0).select(
        key_hash(keys), split_col or F.lit(0)
    )

    values_by_key = defaultdict(list)
    for hashed_key, value in sample.collect():
        values_by_key[hashed_key].append(value)
    return {
        hashed_key: sorted(values)[SAMPLES_PER_SPLIT::SAMPLES_PER_SPLIT]
        for hashed_key, values in values_by_key.items()
        if len(values) > hot_key_threshold
    }


def mark_hot_keys(df: DataFrame, keys: Sequence[str], hot_keys: HotKeys) -> DataFrame:
    """Add each key's split count (`_pieces`) and split boundaries (`_cuts`), both null unless the key is hot.

    The sample size bounds the broadcast to roughly `MAX_SPLITS` boundaries across all keys.
    """
    boundaries = list(hot_keys.values())
    columns = {
        "_hot_hash": list(hot_keys),
        "_pieces": [len(key_bounds) + 1 for key_bounds in boundaries],
        "_cuts": boundaries,
    }
    hot_keys_df = df.sparkSession.createDataFrame(pa.table(columns))
    return df.join(
        F.broadcast(hot_keys_df), key_hash(keys) == F.col("_hot_hash"), "left"
    ).drop("_hot_hash")


def assign_splits(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys, split_col: str
) -> DataFrame:
    """Apply `mark_hot_keys` and add each row's split index (`_piece`)."""
    return with_split_index(
        mark_hot_keys(df, keys, hot_keys), split_col, max(map(len, hot_keys.values()))
    )


def with_split_index(df: DataFrame, split_col: str, max_boundaries: int) -> DataFrame:
    """Add the split index `_piece`: the number of sorted boundaries in `_cuts`, if any, at or below `split_col`.

    This is a binary search with one projection per step. Each makes a single comparison, which keeps the
    generated method below 8,000 bytes; the JVM does not JIT-compile larger methods.
    """
    df = df.withColumn("_piece", F.lit(0))
    split_index = F.col("_piece")
    for bit in reversed(range(max_boundaries.bit_length())):
        stride = 1 << bit
        is_boundary_reached = F.get("_cuts", split_index + (stride - 1)) <= F.col(
            split_col
        )
        df = df.withColumn(
            "_piece", split_index + F.when(is_boundary_reached, stride).otherwise(0)
        )
    return df


def with_time_slices(
    df: DataFrame, keys: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Add a `slice` and a `salt` that together split each hot key into small groups; both are 0 for other keys.

    The slice is non-decreasing in `time_col`, and equal timestamps share a slice. A timestamp with many rows
    gets its own slice, and only those slices are salted.
    """
    df_with_micros = df.withColumn("_time", F.unix_micros(time_col))
    hot_keys = find_hot_keys(df_with_micros, keys, "_time")
    if not hot_keys:
        return df.withColumns({"slice": F.lit(0), "salt": F.lit(0)})
    is_on_boundary = F.get("_cuts", F.col("_piece") - 1).eqNullSafe(F.col("_time"))
    return assign_splits(df_with_micros, keys, hot_keys, "_time").select(
        *df.columns,
        (2 * F.col("_piece") - is_on_boundary.cast("int")).alias("slice"),
        F.when(is_on_boundary, F.pmod(F.xxhash64(id_col), "_pieces"))
        .otherwise(0)
        .cast("int")
        .alias("salt"),
    )
