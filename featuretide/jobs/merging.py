"""Merge a batch of messages into a stored table with SQL MERGE semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuretide.operators.ranking import latest_per_key
from featuretide.sources.inputs import MESSAGE_ARRIVAL_ORDER
from featuretide.sources.stored import KeyedTable

# Above this ratio of messages to stored rows, a full table rewrite is cheaper than key lookups.
REWRITE_THRESHOLD = 0.25


def initialize_table(table: KeyedTable, latest: DataFrame) -> None:
    """Seed the table from `latest` with `change_kind` set to 'kept'. No-op if the table already exists."""
    if not table.labels():
        table.upsert(
            latest.withColumnRenamed("arrived_at", "updated_at").withColumn(
                "change_kind", F.lit("kept")
            )
        )


def merge_messages(
    table: KeyedTable, messages: DataFrame, unchanged: Sequence[str] = ()
) -> None:
    """Upsert the latest message per key, preserving the stored values of the `unchanged` columns.

    Small batches write only the affected keys. `change_kind` ('kept', 'updated' or 'inserted') is relative to
    the initial table rather than the previous merge, so replaying the same messages is idempotent.
    """
    if messages.count() > REWRITE_THRESHOLD * table.read_unmerged().count():
        table.replace(_merged(table.read(), messages, table.keys, unchanged))
    else:
        table.upsert(
            _merged(table.read(keys_of=messages), messages, table.keys, unchanged)
        )


def _merged(
    stored: DataFrame,
    messages: DataFrame,
    keys: Sequence[str],
    unchanged: Sequence[str],
) -> DataFrame:
    """Merge messages into stored rows, using one aggregation in place of deduplication and a null-safe outer join."""
    is_message = F.col("is_message")
    incoming = messages.withColumns(
        {"is_message": F.lit(True), "updated_at": F.col("arrived_at")}
    )
    combined = stored.withColumn("is_message", F.lit(False)).unionByName(
        incoming, allowMissingColumns=True
    )
    merged = latest_per_key(
        combined.select(*stored.columns, "is_message", *MESSAGE_ARRIVAL_ORDER),
        keys,
        ["is_message", *MESSAGE_ARRIVAL_ORDER],
        earlier=F.max(F.when(~is_message, F.struct("change_kind", *unchanged))),
    )
    in_initial_table = F.col("earlier.change_kind").isin("kept", "updated")
    change_kind = (
        F.when(~is_message, F.col("change_kind"))
        .when(in_initial_table, "updated")
        .otherwise("inserted")
    )
    preserved_cols = {name: F.col("earlier")[name] for name in unchanged}
    return merged.withColumns({"change_kind": change_kind, **preserved_cols}).select(
        *stored.columns
    )
