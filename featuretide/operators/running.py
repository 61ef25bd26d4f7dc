"""Running aggregates over ordered groups of any size.

A standard window sorts each group in one task, which does not scale to heavily skewed keys or to a
global ordering. This module range-partitions each hot key into consecutive splits. Each split is
partially aggregated, the results of all earlier splits are merged into one seed row at the start of the
next, and a standard window then runs over every split in parallel. The rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from featuretide.operators.hot_keys import find_hot_keys, assign_splits

_SIGN_BIT = -(2**63)


@dataclass(frozen=True)
class RunningAggregate:
    """Definition of a running aggregate. Rows where `value` is null leave the aggregate unchanged.

    `fold` is the window function applied to the values. `summarise` takes a split's values and sort keys
    and reduces them to a partial aggregate that seeds `fold`.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    include_current: bool


def running_sum(value: Column, include_current: bool = True) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda values, _position: F.sum(values), include_current
    )


def running_count() -> RunningAggregate:
    """Return a running aggregate for the 1-based row number within each group."""
    return running_sum(F.lit(1))


def running_max(value: Column, include_current: bool = True) -> RunningAggregate:
    return RunningAggregate(
        value, F.max, lambda values, _position: F.max(values), include_current
    )


def running_last(value: Column, include_current: bool = True) -> RunningAggregate:
    """Return a running aggregate for the last non-null value."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        F.max_by,
        include_current,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    backwards: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by `keys` (empty for the whole table; null is a valid key).

    The `order_by` columns must be non-null timestamps or integers, and jointly unique within a key. In ascending
    order, the last may be a string. `df` is scanned several times, so `materialize` it if it is expensive.
    """
    position = _composite_sort_key(df, order_by, backwards)
    value_exprs = {name: agg.value for name, agg in aggregates.items()}
    # Constant key for all rows. A literal would turn the hash join with the split boundaries into a nested loop join.
    constant_key = F.xxhash64(order_by[0]) % 1
    prepared = df.withColumns(
        {
            **value_exprs,
            "_position": position,
            "_whole_table": constant_key,
            "_piece": F.lit(0),
        }
    )
    split_by = keys or ["_whole_table"]
    hot_keys = find_hot_keys(prepared, split_by, "_position")
    if hot_keys:
        splits = assign_splits(prepared, split_by, hot_keys, "_position").select(
            *prepared.columns, "_pieces"
        )
        prepared = splits.unionByName(
            _compute_prefix_aggregates(splits, keys, aggregates),
            allowMissingColumns=True,
        )

    # Seed rows have null ordering columns, so they sort first within their split.
    direction = F.desc_nulls_first if backwards else F.asc_nulls_first
    split_window = Window.partitionBy(*keys, "_piece").orderBy(
        *map(direction, order_by)
    )
    window_exprs = {}
    for name, agg in aggregates.items():
        frame = split_window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.include_current else -1
        )
        window_exprs[name] = agg.fold(F.col(name)).over(frame)
    is_seed = F.col(order_by[0]).isNull()
    return (
        prepared.withColumns(window_exprs)
        .filter(~is_seed)
        .select(*dict.fromkeys([*df.columns, *aggregates]))
    )


def sort_key(df: DataFrame, name: str, backwards: bool = False) -> Column:
    """Return an integer or string sort key for the column, reversing the order if `backwards` is set."""
    value = (
        F.unix_micros(name)
        if df.schema[name].dataType == TimestampType()
        else F.col(name)
    )
    return F.bitwise_not(value) if backwards else value


def _composite_sort_key(
    df: DataFrame, order_by: Sequence[str], backwards: bool
) -> Column:
    """Encode `order_by` as a single sort key. Flipping the sign bit makes hex-encoded integers sort numerically."""
    if len(order_by) == 1:
        return sort_key(df, order_by[0], backwards)

    def to_sortable_string(name: str) -> Column:
        if df.schema[name].dataType == StringType():
            if backwards or name != order_by[-1]:
                raise ValueError(
                    f"the string {name} can only come last in an order that goes forwards"
                )
            return F.col(name)
        return F.lpad(
            F.hex(sort_key(df, name, backwards).bitwiseXOR(_SIGN_BIT)), 16, "0"
        )

    return F.concat(*map(to_sortable_string, order_by))


def _compute_prefix_aggregates(
    splits: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each split of a hot key, build a seed row that aggregates all of the key's earlier splits."""
    has_value = F.coalesce(
        *(F.when(F.col(name).isNotNull(), True) for name in aggregates)
    )
    partial_aggs = (
        splits.filter(F.col("_pieces").isNotNull() & has_value)
        .groupBy(*keys, "_pieces", "_piece")
        .agg(
            *(
                agg.summarise(
                    F.col(name), F.when(F.col(name).isNotNull(), F.col("_position"))
                ).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    # Each prefix aggregate seeds the key's subsequent splits, through the next one with its own partial aggregate.
    prefix_window = Window.partitionBy(*keys, "_pieces").orderBy("_piece")
    prefix_aggs = partial_aggs.select(
        *keys,
        *(
            agg.fold(F.col(name)).over(prefix_window).alias(name)
            for name, agg in aggregates.items()
        ),
        (F.col("_piece") + 1).alias("_first"),
        F.coalesce(F.lead("_piece").over(prefix_window), F.col("_pieces") - 1).alias(
            "_last"
        ),
    )
    target_split = F.explode(F.sequence("_first", "_last")).alias("_piece")
    return prefix_aggs.filter(F.col("_first") <= F.col("_last")).select(
        *keys, *aggregates, target_split
    )
