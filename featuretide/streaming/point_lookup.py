"""Serving job that materializes the feature log into a latest-value table and answers point lookups from it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featuretide.operators.features import FEATURE_KEY
from featuretide.operators.lookups import (
    MATCH_ALL_ID,
    build_lookup_responses,
    parse_search_id,
)
from featuretide.operators.ranking import latest_per_key
from featuretide.operators.serving import filter_keyed_records
from featuretide.sources.inputs import FEATURE_RECORDS, RECORD_ARRIVAL_ORDER
from featuretide.sources.stored import AppendTable, KeyedTable, SnapshotTable
from featuretide.streaming.feature_store import search_table
from featuretide.streaming.runner import StreamingJob
from featuretide.workspace import cached, materialize


def _get_latest_records(records: DataFrame) -> DataFrame:
    return latest_per_key(records, FEATURE_KEY, RECORD_ARRIVAL_ORDER)


class PointLookupJob(StreamingJob):
    """Answers each request with its entity's values as of the request time. Both streams must share one time order.

    A micro-batch reads only the stored buckets of the requested entities. Requests at the latest timestamp are
    deferred to the next micro-batch, since records or duplicate requests with that timestamp may still arrive.
    """

    REQUESTS = "request_id bigint, requested_at timestamp, entity_id string"
    ANSWERS = (
        "request_id bigint, entity_id string, found boolean, feature_names array<string>, "
        "feature_values array<string>, computed_at array<string>"
    )

    def __init__(
        self, spark: SparkSession, folder: str, interval: timedelta | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self.latest = KeyedTable(
            spark,
            f"{folder}/latest",
            FEATURE_RECORDS.schema,
            FEATURE_KEY,
            _get_latest_records,
        )
        self.answers = AppendTable(spark, f"{folder}/answers", self.ANSWERS)
        self._waiting = SnapshotTable(spark, f"{folder}/waiting", self.REQUESTS)

    def start(self, records: DataFrame, requests: DataFrame) -> StreamingQuery:
        parsed_requests = requests.select(
            "request_id",
            "requested_at",
            parse_search_id(F.col("search_text")).alias("entity_id"),
        )
        merged = filter_keyed_records(records).unionByName(
            parsed_requests.filter(parsed_requests.entity_id != MATCH_ALL_ID),
            allowMissingColumns=True,
        )
        return self._start_in_order(
            merged, self._process, ["arrived_at", "requested_at"]
        )

    def search(self, search_text: str | None) -> DataFrame:
        """Look up an entity's latest records directly, outside the streaming query."""
        return search_table(self.latest, search_text)

    def read(self) -> DataFrame:
        """Return the stored responses, plus provisional responses for pending requests based on current values."""
        pending_requests = self._waiting.read()
        if pending_requests.isEmpty():
            return self.answers.read()
        return self.answers.read().unionByName(
            build_lookup_responses(
                pending_requests, self.latest.read(keys_of=pending_requests)
            )
        )

    def _process(self, batch: DataFrame, label: str) -> None:
        with cached(
            batch.unionByName(
                self._waiting.read(before=label), allowMissingColumns=True
            )
        ) as merged:
            [(max_time_micros,)] = merged.agg(
                F.max(F.unix_micros(F.coalesce("arrived_at", "requested_at")))
            ).collect()
            records = merged.filter("record_id IS NOT NULL").drop(
                "request_id", "requested_at"
            )
            requests = materialize(
                merged.select("request_id", "requested_at", "entity_id")
                .dropna()
                .distinct()
            )
            is_ready = F.unix_micros("requested_at") < F.lit(max_time_micros)
            feature_history = records.unionByName(
                self.latest.read(before=label, keys_of=requests)
            )
            self.answers.append(
                build_lookup_responses(requests.filter(is_ready), feature_history),
                label,
            )
            self._waiting.replace(requests.filter(~is_ready), label)
            self.latest.upsert(_get_latest_records(records), label)
            self.latest.tidy()
