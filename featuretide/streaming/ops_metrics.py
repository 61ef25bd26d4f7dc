"""Stream health metrics: dropped late events and watermark lag."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.functions.instants import (
    SECOND,
    floor_timestamp,
    lag_millis,
    shift_timestamp,
)
from featuretide.operators.features import user_branch
from featuretide.operators.running import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from featuretide.operators.watermarks import is_dropped
from featuretide.sources.inputs import EVENT_ARRIVAL_ORDER
from featuretide.sources.stored import KeyedTable
from featuretide.streaming.open_windows import high_water_marks, with_batch_closed_until
from featuretide.streaming.runner import StreamingJob
from featuretide.workspace import cached


class OpsMetricsJob(StreamingJob):
    """Writes one metrics record per polling interval that has new events, based on arrival time.

    The table also serves as the job's state: its latest record holds the late-event count and the watermark.
    If an interval spans two micro-batches, the second updates its record.
    """

    SCHEMA = "polled_at timestamp, record_type string, late_dropped bigint, watermark timestamp, watermark_lag_ms bigint"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: FeatureConfig = DEFAULTS,
        poll_every: timedelta = 2 * SECOND,
        interval: timedelta | None = None,
    ) -> None:
        super().__init__(spark, folder, interval, poll_every=poll_every, **vars(config))
        self.metrics = KeyedTable(
            spark, f"{folder}/metrics", self.SCHEMA, ["polled_at"]
        )
        self._config = config
        self._poll_every = poll_every

    def start(self, events: DataFrame) -> StreamingQuery:
        return self._start_in_order(
            events.select(*EVENT_ARRIVAL_ORDER, "user_id", "event_time"), self._process
        )

    def _process(self, events: DataFrame, label: str) -> None:
        previous_state = high_water_marks(
            self.metrics.read_unmerged(before=label), "late_dropped"
        )
        poll_metrics = (
            with_batch_closed_until(events, previous_state["watermark"], self._config)
            .groupBy(
                shift_timestamp(
                    floor_timestamp("arrived_at", self._poll_every), self._poll_every
                ).alias("polled_at")
            )
            .agg(
                F.count_if(is_dropped(user_branch(self._config))).alias("late_dropped"),
                shift_timestamp(
                    F.max("event_time"), -self._config.watermark_delay
                ).alias("watermark"),
            )
        )
        with cached(poll_metrics):
            cumulative_metrics = with_running_aggregates(
                poll_metrics,
                [],
                ["polled_at"],
                late_dropped=running_sum(F.col("late_dropped")),
                watermark=running_max(
                    F.greatest("watermark", previous_state["watermark"])
                ),
            )
            records = cumulative_metrics.withColumns(
                {
                    "record_type": F.lit("METRICS"),
                    "late_dropped": F.col("late_dropped")
                    + previous_state["late_dropped"],
                    "watermark_lag_ms": lag_millis("watermark", "polled_at"),
                }
            )
            self.metrics.upsert(records, label)
