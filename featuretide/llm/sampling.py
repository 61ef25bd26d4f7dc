"""Bounded training samples that are deterministic across runs and independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**40


def deterministic_uniform(key: Column | str) -> Column:
    """Hash `key` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample about `max_rows` rows (never more) by hashing `key`, or return all rows if within the limit."""
    n_rows = df.count()
    if n_rows <= max_rows:
        return df
    return (
        df.filter(deterministic_uniform(key) < max_rows / n_rows)
        .orderBy(deterministic_uniform(key))
        .limit(max_rows)
    )
