"""Feature lookups by entity. A search matches an exact id; an empty search matches every entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuretide.functions.instants import (
    freshness_millis,
    millis_between,
    parse_any_zone,
)
from featuretide.functions.text import trim_white_space
from featuretide.operators.asof import merge_asof
from featuretide.operators.features import FEATURE_KEY
from featuretide.operators.joins import join_lookup
from featuretide.operators.serving import filter_keyed_records, get_latest_values
from featuretide.sources.inputs import RECORD_ARRIVAL_ORDER
from featuretide.workspace import materialize

MATCH_ALL_ID = ""
REQUEST_ORDER = ("requested_at", "request_id")


def parse_search_id(search_text: Column) -> Column:
    """Trim the search text to get an entity id. Null or blank text becomes `MATCH_ALL_ID`."""
    return F.coalesce(trim_white_space(search_text), F.lit(MATCH_ALL_ID))


def get_search_results(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest feature values matching each distinct search."""
    searches = requests.select(parse_search_id(F.col("search_text")).alias("search_id"))
    has_match_all = searches.filter(F.col("search_id") == MATCH_ALL_ID).exists()
    search_ids = searches.filter(F.col("search_id") != MATCH_ALL_ID).distinct()
    joined = get_latest_values(records).join(
        search_ids, F.col("entity_id") == F.col("search_id"), "left"
    )
    return (
        joined.withColumn(
            "matches", F.array("search_id", F.when(has_match_all, MATCH_ALL_ID))
        )
        .select(
            F.explode("matches").alias("search_id"),
            *FEATURE_KEY,
            "feature_value",
            "computed_at",
        )
        .filter(F.col("search_id").isNotNull())
    )


def get_values_at_request_time(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return the feature values of each request's entity as of the request time."""
    entity_requests = _deduplicate_requests(requests).filter(
        F.col("entity_id") != MATCH_ALL_ID
    )
    return _get_records_at_request_time(
        entity_requests,
        filter_keyed_records(records),
        [*RECORD_ARRIVAL_ORDER, "feature_value"],
    ).select(
        "request_id",
        "feature_name",
        "entity_id",
        "version.record_id",
        "version.feature_value",
        millis_between("version.arrived_at", "requested_at").alias("age_ms"),
    )


def build_lookup_responses(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Build one row per distinct request, including misses, with request-time features as arrays sorted by name."""
    asof_records = _get_records_at_request_time(
        requests, records, ["feature_value", "computed_at"]
    )
    feature = F.struct(
        "feature_name", "version.feature_value", "version.computed_at"
    ).alias("feature")
    combined = requests.unionByName(
        asof_records.select("request_id", "entity_id", feature),
        allowMissingColumns=True,
    )
    responses = combined.groupBy("request_id", "entity_id").agg(
        F.sort_array(F.collect_list("feature")).alias("features")
    )
    return responses.select(
        "request_id",
        "entity_id",
        (F.size("features") > 0).alias("found"),
        F.col("features.feature_name").alias("feature_names"),
        F.col("features.feature_value").alias("feature_values"),
        F.col("features.computed_at").alias("computed_at"),
    )


def compute_freshness_at_request_time(
    requests: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute the freshness (age on arrival) of the latest matching record as of each request."""
    freshness_ms = freshness_millis(
        parse_any_zone(F.col("computed_at")), "arrived_at"
    ).alias("freshness_ms")
    with_freshness = materialize(
        filter_keyed_records(records).select(
            "entity_id", *RECORD_ARRIVAL_ORDER, freshness_ms
        )
    )
    matching_searches = F.array_distinct(F.array("entity_id", F.lit(MATCH_ALL_ID)))
    valid = with_freshness.filter(F.col("freshness_ms").isNotNull()).withColumn(
        "entity_id", F.explode(matching_searches)
    )
    value_cols = ["record_id", "freshness_ms"]
    joined = merge_asof(
        _deduplicate_requests(requests),
        valid,
        ["entity_id"],
        REQUEST_ORDER,
        RECORD_ARRIVAL_ORDER,
        value_cols,
    )
    return joined.select("request_id", "version.*")


def _get_records_at_request_time(
    requests: DataFrame, records: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """As-of join each request to its entity's latest record per feature, with `value_cols` in a `version` struct."""
    features = records.groupBy(*FEATURE_KEY).agg(
        F.min("arrived_at").alias("known_from")
    )
    requested_features = materialize(
        features.join(requests.select("entity_id").distinct(), "entity_id")
    )
    lookups = (
        join_lookup(requests, requested_features, ["entity_id"], skewed_lookup=True)
        .filter(F.col("known_from") <= F.col("requested_at"))
        .drop("known_from")
    )
    return merge_asof(
        materialize(lookups),
        records,
        FEATURE_KEY,
        REQUEST_ORDER,
        RECORD_ARRIVAL_ORDER,
        value_cols,
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    entity_id = parse_search_id(F.col("search_text")).alias("entity_id")
    return materialize(requests.select(*REQUEST_ORDER, entity_id).distinct())
