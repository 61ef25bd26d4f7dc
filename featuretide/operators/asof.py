"""As-of joins: match each probe row to the version of its key that was valid at the probe's timestamp.

Both joins add a `version` struct with the `value_cols` of the key's latest version at or before the probe, or
null if there is none. Each ordering lists a time column followed by integer tiebreakers; none may be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuretide.operators.hot_keys import with_split_index
from featuretide.operators.joins import get_broadcast_limit, row_bytes
from featuretide.operators.running import (
    running_last,
    sort_key,
    with_running_aggregates,
)

# A probe is compared with at most this many versions. Longer histories are split into chunks of this size.
SHORT_HISTORY_THRESHOLD = 64


def join_asof(
    probes: DataFrame,
    versions: DataFrame,
    key: str,
    probe_order: Sequence[str],
    version_order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """As-of join to a versioned table, such as a catalogue. Null keys never match.

    If the table's measured size is within the broadcast limit, its validity intervals are broadcast to avoid
    shuffling the probes. Larger tables fall back to `merge_asof`.
    """
    versions = versions.filter(F.col(key).isNotNull()).select(
        *dict.fromkeys([key, *version_order, *value_cols])
    )
    key_stats = versions.groupBy(key).agg(
        F.count("*").alias("length"), F.sum(row_bytes(versions)).alias("size")
    )
    [(max_versions, total_bytes)] = key_stats.agg(
        F.max("length"), F.sum("size")
    ).collect()
    if (total_bytes or 0) > get_broadcast_limit(versions.sparkSession):
        return merge_asof(
            probes, versions, [key], probe_order, version_order, value_cols
        )

    window = Window.partitionBy(key).orderBy(*version_order)
    start_col = version_order[0]
    intervals = versions.select(
        F.col(key).alias("_key"),
        (F.row_number().over(window) - 1).alias("_place"),
        F.col(start_col).alias("_from"),
        F.lead(start_col).over(window).alias("_until"),
        F.struct(*value_cols).alias("version"),
    )
    ts = F.col(probe_order[0])
    valid_to = F.col("_until")
    version_index = F.col("_place")
    probe_side = probes
    condition = (
        (F.col(key) == F.col("_key"))
        & (F.col("_from") <= ts)
        & (valid_to.isNull() | (ts < valid_to))
    )
    if (max_versions or 0) > SHORT_HISTORY_THRESHOLD:
        # The size check above also bounds these arrays.
        split_points = (
            intervals.filter(
                (version_index > 0) & (version_index % SHORT_HISTORY_THRESHOLD == 0)
            )
            .groupBy(F.col("_key").alias(key))
            .agg(F.sort_array(F.collect_list("_from")).alias("_cuts"))
        )
        with_split_points = probes.join(F.broadcast(split_points), key, "left")
        probe_side = with_split_index(
            with_split_points, probe_order[0], max_versions // SHORT_HISTORY_THRESHOLD
        )
        condition &= F.col("_piece") == F.floor(version_index / SHORT_HISTORY_THRESHOLD)
    return probe_side.join(F.broadcast(intervals), condition, "left").select(
        *probes.columns, "version"
    )


def merge_asof(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    probe_order: Sequence[str],
    version_order: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """As-of join to a log of any size, with any number of versions per key. Null keys match each other.

    Probes and versions are unioned in time order and the latest version is forward-filled, which avoids
    pairing each probe with every version of its key.
    """
    tie_cols = [
        f"_tie_{i}" for i in range(max(len(probe_order), len(version_order)) - 1)
    ]
    order_cols = ["_at", "_is_probe", *tie_cols]

    def build_sort_keys(
        df: DataFrame, order: Sequence[str], is_probe: int
    ) -> list[Column]:
        ts, *tiebreakers = (sort_key(df, name) for name in order)
        padded = zip_longest(
            [ts, F.lit(is_probe), *tiebreakers], order_cols, fillvalue=F.lit(0)
        )
        return [value.cast("long").alias(name) for value, name in padded]

    merged = probes.select("*", *build_sort_keys(probes, probe_order, 1)).unionByName(
        versions.select(
            *keys,
            *build_sort_keys(versions, version_order, 0),
            F.struct(*value_cols).alias("version"),
        ),
        allowMissingColumns=True,
    )
    filled = with_running_aggregates(
        merged, keys, order_cols, version=running_last(F.col("version"))
    )
    return filled.filter(F.col("_is_probe") == 1).drop(*order_cols)
