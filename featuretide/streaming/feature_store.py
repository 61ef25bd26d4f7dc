"""Storage and serving for the feature job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuretide.operators.encoding import encode_features
from featuretide.operators.features import FEATURE_KEY
from featuretide.operators.lookups import MATCH_ALL_ID, parse_search_id
from featuretide.operators.ranking import latest_per_key
from featuretide.sources.stored import AppendTable, KeyedTable
from featuretide.sources.topics import Topic


def search_table(table: KeyedTable, search_text: str | None) -> DataFrame:
    """Look up an entity's latest values, reading only its bucket. An empty search returns the whole table."""
    [(entity_id,)] = (
        table.spark.range(1)
        .select(parse_search_id(F.lit(search_text).cast("string")))
        .collect()
    )
    return table.read() if entity_id == MATCH_ALL_ID else table.look_up(entity_id)


class FeatureStore:
    """Stores every record in `log` (typed columns plus a keyed JSON message) and the latest per key in `latest`."""

    LATEST = "entity_id string, feature_name string, feature_value string, computed_at timestamp, window_end timestamp"
    LOG = f"{LATEST}, window_start timestamp, message_key string, payload string"

    def __init__(
        self, spark: SparkSession, folder: str, topic: Topic | None = None
    ) -> None:
        self.log = AppendTable(spark, f"{folder}/log", self.LOG)
        self.latest = KeyedTable(spark, f"{folder}/latest", self.LATEST, FEATURE_KEY)
        self._topic = topic

    def record(self, features: DataFrame, label: str) -> None:
        """Append a micro-batch's features to the log. Idempotent per label."""
        self.log.append(
            encode_features(features.withColumn("computed_at", F.current_timestamp())),
            label,
        )

    def serve(self, label: str) -> None:
        """Upsert the records logged under `label` into `latest` and publish them to the topic, if configured."""
        records = self.log.read(label)
        has_window = F.col("window_end").isNotNull()
        values = records.select(
            *FEATURE_KEY, "feature_value", "computed_at", "window_end"
        )
        # A micro-batch may close several windows per key, but has at most one value per key for non-windowed features.
        latest_windows = latest_per_key(
            values.filter(has_window), FEATURE_KEY, ["window_end"]
        )
        self.latest.upsert(
            latest_windows.unionByName(values.filter(~has_window)), label
        )
        if self._topic is not None:
            self._topic.publish(records, label, order=["window_end"])

    def final_values(self) -> DataFrame:
        """Return the records of all closed windows and the current values of all non-windowed features."""
        has_window = F.col("window_end").isNotNull()
        windowed = self.log.read().filter(has_window).drop("message_key", "payload")
        return windowed.unionByName(
            self.latest.read().filter(~has_window), allowMissingColumns=True
        )

    def search(self, search_text: str | None) -> DataFrame:
        """Return the latest features for one entity, or for all entities if the search is empty."""
        return search_table(self.latest, search_text)
