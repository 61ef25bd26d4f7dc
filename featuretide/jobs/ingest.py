"""Ingestion of decoded messages: valid ones are written to a typed table and invalid ones are quarantined."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.operators.decoding import decode_events, filter_rejected
from featuretide.sources.inputs import MESSAGE_ARRIVAL_ORDER
from featuretide.sources.stored import KeyedTable, SnapshotTable

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


class LandedOutput(NamedTuple):
    """The `outcome=accepted` and `outcome=quarantined` partitions. One write produces both, so decoding runs once."""

    accepted: DataFrame
    quarantined: DataFrame

    @classmethod
    def from_stored(cls, df: DataFrame) -> LandedOutput:
        return cls(
            df.filter(F.col("outcome") == ACCEPTED).drop(
                "outcome", "reason", "payload"
            ),
            df.filter(F.col("outcome") == QUARANTINED).drop("outcome"),
        )


class DeadLetterTable(KeyedTable):
    """Raw messages rejected by any merge, deduplicated and stored with the rejection reason."""

    def __init__(self, spark: SparkSession, path: str, message_schema: str) -> None:
        super().__init__(
            spark, path, f"{message_schema}, reason string", MESSAGE_ARRIVAL_ORDER[::-1]
        )


def with_outcome(decoded: DataFrame) -> DataFrame:
    """Add the `outcome` partition column. Only quarantined rows keep their payload, so that they can be replayed."""
    is_valid = F.col("reason").isNull()
    columns = {"outcome": F.when(is_valid, ACCEPTED).otherwise(QUARANTINED)}
    if "payload" in decoded.columns:
        columns["payload"] = F.when(~is_valid, F.col("payload"))
    return decoded.withColumns(columns)


def write_landing_zone(decoded: DataFrame, path: str) -> LandedOutput:
    """Overwrite `path` with the output of any decoder, and read it back."""
    table = SnapshotTable(decoded.sparkSession, path)
    return LandedOutput.from_stored(
        table.replace(with_outcome(decoded), partition_by=["outcome"])
    )


def validate_events(messages: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Quarantine invalid event messages unchanged, with a rejection reason. If `strict`, fail on the first one."""
    rejected = filter_rejected(decode_events(messages, strict=strict))
    quarantine = SnapshotTable(messages.sparkSession, path)
    return quarantine.replace(
        rejected.select("message_id", "shard_no", "arrived_at", "reason", "payload")
    )


def quarantine_null_keys(df: DataFrame, key_column: str, output_dir: str) -> DataFrame:
    """Write rows with a null `key_column` to `output_dir`/keyless, and return the remaining rows."""
    SnapshotTable(df.sparkSession, f"{output_dir}/keyless").replace(
        df.filter(F.col(key_column).isNull())
    )
    return df.filter(F.col(key_column).isNotNull())
