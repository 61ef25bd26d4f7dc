"""Streaming inference: score each event's click probability using point-in-time features."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featuretide.config import DEFAULTS, FeatureConfig
from featuretide.models.clicks import FEATURES, score_clicks
from featuretide.models.logistic import LogisticModel
from featuretide.operators.affinity import AFFINITY_KEY
from featuretide.operators.asof import merge_asof
from featuretide.operators.features import FeatureBranch, get_branches, with_rates
from featuretide.operators.joins import join_lookup
from featuretide.operators.ranking import latest_per_key
from featuretide.operators.running import running_count, with_running_aggregates
from featuretide.operators.watermarks import with_watermark
from featuretide.sources.inputs import EVENT_ARRIVAL_ORDER
from featuretide.sources.stored import AppendTable, CounterTable, KeyedTable
from featuretide.streaming.events import enrich_batch
from featuretide.streaming.open_windows import WindowStateStore
from featuretide.streaming.runner import StreamingJob
from featuretide.workspace import cached, materialize, run_concurrently

# Sentinel watermark, in microseconds, for events that have no watermark yet.
_MIN_WINDOW_SENTINEL = -(2**63)


class ClickScoringJob(StreamingJob):
    """Appends events with an event time at or after `score_from` to `scores`, with their features and probability.

    All events contribute to the features. Each event is scored using the latest windows closed by its own watermark
    and the user's prior arrivals in the same category, so results are independent of micro-batch boundaries.
    The model is loaded once and never retrained; resuming with a different model fails.
    """

    SCORES = (
        "event_id bigint, click_rate string, avg_dwell_time string, engagement_rate string, category string, "
        "affinity bigint, probability double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_path: str,
        score_from: datetime,
        config: FeatureConfig = DEFAULTS,
        interval: timedelta | None = None,
    ) -> None:
        self._model = LogisticModel.load(spark, model_path)
        super().__init__(
            spark, folder, interval, model=vars(self._model), **vars(config)
        )
        self.scores = AppendTable(spark, f"{folder}/scores", self.SCORES)
        self._windows = WindowStateStore(spark, f"{folder}/windows", config)
        self._served = {
            branch: _open_serving_table(spark, f"{folder}/served", branch)
            for branch in get_branches(config)
        }
        self._arrivals = CounterTable(
            spark,
            f"{folder}/affinity",
            "user_id string, category string, arrivals bigint",
            AFFINITY_KEY,
        )
        self._score_from = score_from
        self._delay = config.watermark_delay

    def start(
        self, events: DataFrame, read_metadata: Callable[[], DataFrame]
    ) -> StreamingQuery:
        """Start the query. `read_metadata` is called per micro-batch to pick up newly published versions."""
        return self._start_in_order(
            events, lambda batch, label: self._process(batch, read_metadata(), label)
        )

    def _process(self, batch: DataFrame, metadata: DataFrame, label: str) -> None:
        if label in self.scores.labels():
            return
        with cached(batch):
            (previous_watermark, current_watermark), events = run_concurrently(
                self.spark,
                lambda: self._windows.count(batch, label),
                lambda: self._with_affinity(enrich_batch(batch, metadata), label),
            )
        watermark_micros = F.coalesce(
            F.unix_micros(F.greatest("watermark", previous_watermark)),
            F.lit(_MIN_WINDOW_SENTINEL),
        )
        events = with_watermark(events, self._delay).withColumn(
            "watermark", watermark_micros
        )
        events = events.filter(F.col("event_time") >= self._score_from).drop(
            "arrived_at", "event_time"
        )
        for pane_store in self._windows.panes:
            events = self._with_newest_window(
                events,
                pane_store.branch,
                pane_store.counts_between(previous_watermark, current_watermark),
                label,
            )
        model_inputs = events.select(
            F.struct("*").alias("event"),
            *(F.col(name).cast("double") for name in FEATURES),
        )
        self.scores.append(
            score_clicks(model_inputs, self._model).select("event.*", "probability"),
            label,
        )

    def _with_affinity(self, events: DataFrame, label: str) -> DataFrame:
        events = materialize(
            events.select(
                *EVENT_ARRIVAL_ORDER, "event_time", "content_id", *AFFINITY_KEY
            )
        )
        batch_counts = (
            events.dropna(subset=list(AFFINITY_KEY))
            .groupBy(*AFFINITY_KEY)
            .agg(F.count("*").alias("arrivals"))
        )
        previous_counts = self._arrivals.read(
            before=label, keys_of=self._arrivals.upsert(batch_counts, label)
        )
        ranked = with_running_aggregates(
            events, AFFINITY_KEY, EVENT_ARRIVAL_ORDER, place=running_count()
        )
        has_affinity_key = F.col("user_id").isNotNull() & F.col("category").isNotNull()
        affinity = F.when(
            has_affinity_key, F.coalesce("arrivals", F.lit(0)) + F.col("place") - 1
        ).alias("affinity")
        joined = join_lookup(
            ranked, previous_counts, AFFINITY_KEY, "left", skew_like=events
        )
        return materialize(joined.select(*events.columns, affinity))

    def _with_newest_window(
        self,
        events: DataFrame,
        branch: FeatureBranch,
        closed_windows: DataFrame,
        label: str,
    ) -> DataFrame:
        serving_table = self._served[branch]
        entity_key = [branch.entity]
        events, closed_windows = run_concurrently(
            self.spark,
            lambda: materialize(events),
            lambda: materialize(
                with_rates(closed_windows, *branch.features).select(
                    *entity_key, "window_end", *branch.features
                )
            ),
        )
        serving_table.upsert(
            latest_per_key(closed_windows, entity_key, ["window_end"]), label
        )
        feature_history = closed_windows.unionByName(
            serving_table.read(before=label, keys_of=events)
        )
        joined = merge_asof(
            events,
            feature_history,
            entity_key,
            ["watermark", "event_id"],
            ["window_end"],
            branch.features,
        )
        return joined.select(*events.columns, "version.*")


def _open_serving_table(
    spark: SparkSession, folder: str, branch: FeatureBranch
) -> KeyedTable:
    """Open the table that stores the features of each entity's latest closed window."""
    feature_fields = ", ".join(f"{name} string" for name in branch.features)
    schema = f"{branch.entity} string, window_end timestamp, {feature_fields}"
    return KeyedTable(spark, f"{folder}/{branch.name}", schema, [branch.entity])
