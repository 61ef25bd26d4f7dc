"""Consumers of the feature stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featuretide.functions.instants import freshness_millis
from featuretide.operators.decoding import decode_features
from featuretide.operators.divergence import (
    compare_to_baselines,
    compute_click_baselines,
    extract_live_click_rates,
)
from featuretide.operators.features import FEATURE_KEY
from featuretide.operators.ranking import latest_per_key
from featuretide.sources.inputs import MESSAGE_ARRIVAL_ORDER
from featuretide.sources.stored import AppendTable, KeyedTable, SnapshotTable
from featuretide.streaming.messages import Quarantine, drop_valid_payloads
from featuretide.streaming.runner import StreamingJob
from featuretide.workspace import cached


def _merge_latest_updates(rows: DataFrame) -> DataFrame:
    return latest_per_key(
        rows, FEATURE_KEY, MESSAGE_ARRIVAL_ORDER, total=F.sum("updates")
    ).withColumn("updates", F.col("total"))


class FeatureBoardJob(StreamingJob):
    """Maintains a dashboard table with the latest value, freshness and update count for each key.

    Freshness is measured at arrival time, which is reproducible on replay, or at processing time with `real_clock`.
    """

    VALUES = (*FEATURE_KEY, "feature_value", "computed_at")
    SCHEMA = (
        "entity_id string, feature_name string, feature_value string, computed_at timestamp, "
        "freshness_ms decimal(20,2), updates bigint, arrived_at timestamp, message_id bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: timedelta | None = None,
        real_clock: bool = False,
    ) -> None:
        super().__init__(spark, folder, interval)
        self._now = F.current_timestamp() if real_clock else F.col("arrived_at")
        self.board = KeyedTable(
            spark, f"{folder}/board", self.SCHEMA, FEATURE_KEY, _merge_latest_updates
        )
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")

    def start(self, messages: DataFrame) -> StreamingQuery:
        decoded_df = drop_valid_payloads(decode_features(messages)).drop(
            "numeric_value"
        )
        return self._start_batches(
            decoded_df.withColumn("topic", F.lit("features")), self._process
        )

    def _process(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            updates_df = self.quarantine.sift(batch, label).select(
                *self.VALUES,
                freshness_millis("computed_at", self._now).alias("freshness_ms"),
                F.lit(1).alias("updates"),
                *MESSAGE_ARRIVAL_ORDER,
            )
            self.board.upsert(_merge_latest_updates(updates_df), label)


class BaselineComparisonJob(StreamingJob):
    """Writes a side output comparing each live click rate with the user's batch-computed baseline."""

    SCHEMA = (
        "record_id bigint, entity_id string, live_value double, baseline_events bigint, baseline_value double, "
        "difference double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, interval: timedelta | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self.comparisons = AppendTable(spark, f"{folder}/comparisons", self.SCHEMA)
        self._baselines = SnapshotTable(
            spark,
            f"{folder}/baselines",
            "entity_id string, baseline_events bigint, baseline_value double",
        )

    def refresh_baselines(self, daily_dump: DataFrame) -> None:
        """Recompute the baselines from the daily dumps. A running job picks them up in its next micro-batch."""
        self._baselines.replace(compute_click_baselines(daily_dump))

    def start(self, records: DataFrame) -> StreamingQuery:
        return self._start_batches(extract_live_click_rates(records), self._process)

    def _process(self, live_click_rates: DataFrame, label: str) -> None:
        self.comparisons.append(
            compare_to_baselines(live_click_rates, self._baselines.read()), label
        )
