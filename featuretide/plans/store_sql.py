"""DuckDB reference SQL for the results of the feature store queries."""

from featuretide.plans import shared_sql as sql
from featuretide.plans.ingest_sql import ACCEPTED_FEATURES

_COMPUTED_AT = sql.parse_timestamp_any_zone("computed_at")
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
SEARCHES = f"""(SELECT DISTINCT request_id, requested_at,
    regexp_replace(coalesce(search_text, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS search_id FROM {sql.REQUESTS})"""

LATEST_VALUES = f"""
SELECT entity_id, feature_name, record_id, arrived_at, feature_value, computed_at FROM {sql.LATEST_RECORDS}
"""

LATEST_BY_COMPUTED_AT = f"""
WITH timed AS (SELECT * REPLACE ({_COMPUTED_AT} AS computed_at) FROM {sql.RECORDS}),
newest AS (
    SELECT * FROM timed QUALIFY row_number() OVER (
        PARTITION BY entity_id, feature_name ORDER BY computed_at DESC NULLS LAST, arrived_at DESC, record_id DESC) = 1)
SELECT n.entity_id, n.feature_name, n.record_id, n.feature_value, n.computed_at, s.record_id AS served_record_id,
    {sql.millis_between("s.computed_at", "n.computed_at")} AS served_behind_ms
FROM {sql.latest_per_key("timed", "entity_id, feature_name", "record_id")} s
JOIN newest n ON s.entity_id = n.entity_id AND s.feature_name IS NOT DISTINCT FROM n.feature_name
"""

MERGED_VALUES = f"""
SELECT coalesce(m.entity_id, s.entity_id) AS entity_id, coalesce(m.feature_name, s.feature_name) AS feature_name,
    CASE WHEN message_id IS NULL THEN s.feature_value ELSE m.feature_value END AS feature_value,
    s.feature_value AS previous_value, coalesce(m.arrived_at, s.arrived_at) AS updated_at,
    CASE WHEN message_id IS NULL THEN 'kept' WHEN record_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind
FROM {sql.LATEST_RECORDS} s
FULL JOIN {sql.latest_per_key(f"({ACCEPTED_FEATURES})", "entity_id, feature_name", "message_id")} m
    ON s.entity_id = m.entity_id AND s.feature_name IS NOT DISTINCT FROM m.feature_name
"""

COMPACTION_REPORT = f"""
SELECT feature_name, count(*) AS records_before, count(*) FILTER (entity_id IS NULL) AS keyless,
    count(entity_id) FILTER (NOT kept) AS superseded, count(*) FILTER (kept) AS records_after,
    min(arrived_at) FILTER (kept) AS oldest_kept, max(arrived_at) FILTER (kept) AS newest_kept
FROM (SELECT *, record_id IN (SELECT record_id FROM {sql.LATEST_RECORDS}) AS kept FROM {sql.RECORDS})
GROUP BY ALL
"""

RECORD_MESSAGES = f"""
SELECT record_id, json_object('entity_id', entity_id, 'feature_name', feature_name)::VARCHAR AS message_key,
    json_object('entity_id', entity_id, 'feature_name', feature_name, 'feature_value', feature_value,
        'computed_at', strftime({_COMPUTED_AT}, '%Y-%m-%dT%H:%M:%S.%fZ'))::VARCHAR AS payload
FROM feature_records WHERE entity_id IS NOT NULL
"""

FEATURE_VECTORS = f"""
SELECT entity_id, max(number) FILTER (feature_name = 'click_rate') AS click_rate,
    max(number) FILTER (feature_name = 'avg_dwell_time') AS avg_dwell_time,
    max(number) FILTER (feature_name = 'engagement_rate') AS engagement_rate,
    coalesce(list(feature_name[10:] ORDER BY feature_name) FILTER (is_affinity), []) AS affinity_categories,
    coalesce(list(number ORDER BY feature_name) FILTER (is_affinity), []) AS affinity_values,
    max(arrived_at) AS updated_at
FROM (SELECT *, {sql.parse_decimal("feature_value")} AS number,
    starts_with(feature_name, 'affinity_') AND number IS NOT NULL AS is_affinity FROM {sql.LATEST_RECORDS})
GROUP BY entity_id
"""

VALUE_HISTORY = f"""
WITH flagged AS (
    SELECT *, row_number() OVER log AS nth, count(*) OVER (PARTITION BY entity_id, feature_name) AS total,
        feature_value IS DISTINCT FROM lag(feature_value) OVER log AS changed
    FROM {sql.RECORDS} WHERE entity_id IS NOT NULL
    WINDOW log AS (PARTITION BY entity_id, feature_name ORDER BY arrived_at, record_id))
SELECT record_id, entity_id, feature_name, feature_value, arrived_at AS valid_from,
    lead(arrived_at) OVER runs AS valid_to, coalesce(lead(nth) OVER runs, total + 1) - nth AS records
FROM flagged WHERE changed OR nth = 1
WINDOW runs AS (PARTITION BY entity_id, feature_name ORDER BY nth)
"""

DELIVERY_ANOMALIES = f"""
SELECT {sql.floor_to("arrived_at", "1 HOUR")} AS arrival_hour, count(*) AS updates,
    {sql.count_if("rise = 0")} AS repeats, {sql.count_if("rise < 0")} AS fallbacks, {sql.count_if("rise > 1")} AS jumps,
    count(*) - count(counted) AS unreadable
FROM (
    SELECT arrived_at, counted, counted - max(counted) OVER (PARTITION BY entity_id, feature_name
        ORDER BY arrived_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rise
    FROM (SELECT *, TRY_CAST(regexp_extract(feature_value, '^[0-9]+$') AS BIGINT) AS counted FROM {sql.RECORDS})
    WHERE entity_id IS NOT NULL AND coalesce(starts_with(feature_name, 'affinity_'), true))
GROUP BY ALL
"""

FEATURE_AGE_STATS = f"""
WITH aged AS (
    SELECT feature_name,
        ((SELECT max(epoch_us(arrived_at)) FROM feature_records) - epoch_us({_COMPUTED_AT})) / 1000 AS age_ms
    FROM {sql.LATEST_RECORDS})
SELECT feature_name, count(*) AS entities, count(*) - count(age_ms) AS unreadable,
    count(*) FILTER (age_ms > 86400000) AS stale,
    list(age_ms ORDER BY age_ms NULLS LAST)[(count(age_ms) * 50 + 99) // 100] AS p50_age_ms,
    list(age_ms ORDER BY age_ms NULLS LAST)[(count(age_ms) * 99 + 99) // 100] AS p99_age_ms,
    max(age_ms) AS max_age_ms
FROM aged GROUP BY feature_name
"""

NUMERIC_VALUES = f"""
SELECT feature_name, arrived_at::DATE AS arrival_date, {sql.parse_decimal("feature_value")} AS number
FROM {sql.RECORDS} WHERE number IS NOT NULL
"""

SEARCH_RESULTS = f"""
SELECT search_id, entity_id, feature_name, feature_value, computed_at
FROM (SELECT *, unnest(list_distinct([entity_id, ''])) AS search_id FROM {sql.LATEST_RECORDS})
WHERE search_id IN (SELECT search_id FROM {SEARCHES})
"""

VALUES_AT_REQUEST_TIME = f"""
SELECT request_id, feature_name, entity_id, record_id, feature_value,
    {sql.millis_between("arrived_at", "requested_at")} AS age_ms
FROM {SEARCHES} JOIN {sql.RECORDS} ON search_id = entity_id AND arrived_at <= requested_at
WHERE search_id <> ''
QUALIFY row_number() OVER (PARTITION BY request_id, feature_name ORDER BY arrived_at DESC, record_id DESC) = 1
"""

_RECORDS_WITH_FRESHNESS = f"""(SELECT * FROM (
    SELECT unnest([entity_id, '']) AS search_id, arrived_at, record_id,
        {sql.freshness(_COMPUTED_AT, "arrived_at")} AS freshness_ms
    FROM {sql.RECORDS} WHERE entity_id IS NOT NULL) WHERE freshness_ms IS NOT NULL)"""

FRESHNESS_AT_REQUEST_TIME = f"""
SELECT request_id, record_id, freshness_ms
FROM {SEARCHES} s ASOF LEFT JOIN {sql.latest_per_key(_RECORDS_WITH_FRESHNESS, "search_id, arrived_at", "record_id")} r
    ON s.search_id = r.search_id AND requested_at >= arrived_at
"""
