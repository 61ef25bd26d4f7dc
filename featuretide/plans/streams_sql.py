"""DuckDB reference SQL for the final results of the streaming queries."""

from featuretide.plans import shared_sql as sql
from featuretide.plans.ingest_sql import (
    ACCEPTED_FEATURES,
    DECODED_EVENTS,
    DECODED_VERSIONS,
)
from featuretide.plans.store_sql import SEARCHES, VALUES_AT_REQUEST_TIME

_DECODED_CTES = f"events AS (SELECT *, message_id AS event_id FROM ({DECODED_EVENTS})), versions AS ({DECODED_VERSIONS})"


def _is_closed(events: str) -> str:
    return f"window_end <= (SELECT max(event_time) FROM {events}) - INTERVAL 30 SECOND"


STREAMED_FEATURES = f"""
WITH {_DECODED_CTES}
SELECT * FROM ({sql.window_features(sql.with_watermark("events"), sql.ON_TIME)}) WHERE {_is_closed("events")}
UNION ALL BY NAME {sql.affinity_features("events", "versions")}
"""

WINDOWS_OF_TIMED_EVENTS = f"""
WITH {_DECODED_CTES}, timed AS (SELECT * FROM events WHERE NOT time_fallback)
SELECT entity_id, feature_name, feature_value FROM ({sql.window_features(sql.with_watermark("timed"), sql.ON_TIME)})
WHERE {_is_closed("timed")}
"""

STREAMED_BY_SLOWEST_SHARD = f"""
WITH {_DECODED_CTES},
sharded AS (SELECT events.*, shard_no FROM events JOIN event_messages USING (message_id)),
shards AS (SELECT max(event_time) AS newest FROM event_messages LEFT JOIN events USING (message_id) GROUP BY shard_no)
SELECT * FROM ({sql.window_features(sql.with_slowest_watermark("sharded", "event_messages"), sql.ON_TIME)})
WHERE window_end + INTERVAL 30 SECOND <= ALL (SELECT newest FROM shards)
UNION ALL BY NAME {sql.affinity_features("events", "versions")}
"""

LATEST_STREAMED_FEATURES = f"""
SELECT entity_id, feature_name, feature_value, window_end FROM ({STREAMED_FEATURES})
QUALIFY row_number() OVER (PARTITION BY entity_id, feature_name ORDER BY window_end DESC) = 1
"""

FINAL_PROGRESS = f"""
WITH {_DECODED_CTES}
SELECT count(*) AS events, max(event_time) - INTERVAL 30 SECOND AS watermark,
    count(*) FILTER (NOT {sql.ON_TIME}) AS user_late_dropped
FROM {sql.with_hourly_windows(sql.with_watermark("events"))}
"""

# The next two queries assume the table is read in a single micro-batch, where Spark's watermark drops no rows.
CLOSED_USER_WINDOWS = f"""
SELECT * FROM ({sql.user_windows(sql.EVENTS)}) WHERE {_is_closed(f"{sql.EVENTS} WHERE user_id IS NOT NULL")}
"""

CLOSED_CONTENT_WINDOWS = f"""
SELECT * FROM ({sql.content_windows(sql.EVENTS)}) WHERE {_is_closed(f"{sql.EVENTS} WHERE content_id IS NOT NULL")}
"""

AFFINITY_FEATURES = sql.affinity_features(sql.EVENTS, sql.METADATA)

BOOTSTRAPPED_AFFINITY = f"""
WITH {_DECODED_CTES},
all_events AS (
    SELECT user_id, content_id, true AS archived FROM user_events WHERE user_id IS NOT NULL
    UNION ALL SELECT user_id, content_id, false FROM events),
all_versions AS (
    SELECT content_id, category, true AS archived FROM content_metadata
    UNION ALL SELECT content_id, category, false FROM versions)
SELECT user_id, category, count(*) FILTER (e.archived AND v.archived) AS archive_affinity, count(*) AS affinity
FROM all_events e JOIN all_versions v USING (content_id) GROUP BY ALL
"""

FEATURE_BOARD = f"""
SELECT entity_id, feature_name, feature_value, computed_at,
    {sql.freshness("computed_at", "arrived_at")} AS freshness_ms,
    count(*) OVER (PARTITION BY entity_id, feature_name) AS updates
FROM ({ACCEPTED_FEATURES})
QUALIFY row_number() OVER (PARTITION BY entity_id, feature_name ORDER BY arrived_at DESC, message_id DESC) = 1
"""

OPS_METRICS = f"""
WITH polls AS (
    SELECT {sql.floor_to("arrived_at", "2 SECOND")} + INTERVAL 2 SECOND AS polled_at, max(event_time) AS newest,
        count(user_id) FILTER ({sql.floor_to("event_time", "1 HOUR")} + INTERVAL 1 HOUR <= watermark) AS dropped
    FROM {sql.with_watermark(sql.EVENTS)} GROUP BY ALL)
SELECT *, greatest({sql.millis_between("watermark", "polled_at")}, 0) AS watermark_lag_ms
FROM (
    SELECT polled_at, 'METRICS' AS record_type, (sum(dropped) OVER so_far)::BIGINT AS late_dropped,
        max(newest) OVER so_far - INTERVAL 30 SECOND AS watermark
    FROM polls WINDOW so_far AS (ORDER BY polled_at))
"""

LAG_AT_EVERY_POLL = f"""
WITH seen AS (
    SELECT {sql.floor_to("arrived_at", "2 SECOND")} + INTERVAL 2 SECOND AS polled_at, shard_no, count(*) AS events,
        max(arrived_at) AS arrived_at, max(event_time) AS event_time
    FROM {sql.EVENTS} GROUP BY ALL),
polls AS (SELECT unnest(generate_series(min(polled_at), max(polled_at), INTERVAL 2 SECOND)) AS polled_at FROM seen),
shards AS (
    SELECT polled_at, events, max(arrived_at) OVER so_far AS arrived_at, max(event_time) OVER so_far AS newest
    FROM (SELECT polled_at, unnest((SELECT list(DISTINCT shard_no) FROM seen)) AS shard_no FROM polls)
    LEFT JOIN seen USING (polled_at, shard_no) WINDOW so_far AS (PARTITION BY shard_no ORDER BY polled_at))
SELECT *, greatest({sql.millis_between("low_watermark", "polled_at")}, 0) AS watermark_lag_ms
FROM (
    SELECT polled_at, coalesce(sum(events), 0)::BIGINT AS new_events,
        {sql.millis_between("max(arrived_at)", "polled_at")} AS silent_ms,
        CASE WHEN count(newest) = count(*) THEN min(newest) - INTERVAL 30 SECOND END AS low_watermark
    FROM shards GROUP BY polled_at)
"""

_FEATURE_LIST_TEMPLATE = "coalesce(list({} ORDER BY r.feature_name NULLS FIRST) FILTER (r.record_id IS NOT NULL), [])"

LOOKUP_RESPONSES = f"""
SELECT request_id, search_id AS entity_id, count(r.record_id) > 0 AS found,
    {_FEATURE_LIST_TEMPLATE.format("r.feature_name")} AS feature_names, {_FEATURE_LIST_TEMPLATE.format("r.feature_value")} AS feature_values,
    {_FEATURE_LIST_TEMPLATE.format("r.computed_at")} AS computed_at
FROM {SEARCHES} LEFT JOIN ({VALUES_AT_REQUEST_TIME}) v USING (request_id)
LEFT JOIN feature_records r ON r.record_id = v.record_id
WHERE search_id <> '' GROUP BY request_id, search_id
"""

ARCHIVE_SUMMARY = f"""
SELECT arrived_at::DATE AS dump_date, {sql.floor_to("event_time", "1 HOUR")} AS event_hour, count(*) AS events,
    count(DISTINCT user_id) AS users, count(*) FILTER (time_fallback) AS fallback_events,
    TRY_CAST(sum(dwell_time_ms) AS BIGINT) AS total_dwell_ms
FROM ({DECODED_EVENTS}) GROUP BY ALL
"""

DEDUPLICATED_EVENTS = f"""
SELECT * EXCLUDE (shard_no) FROM {sql.EVENTS}
QUALIFY row_number() OVER (
    PARTITION BY user_id, content_id, event_type, dwell_time_ms, event_time ORDER BY arrived_at, event_id) = 1
"""

ENRICHED_EVENTS = f"""
SELECT event_id, user_id, e.content_id, e.arrived_at AS proctime, version_id, category, creator_id
FROM {sql.EVENTS} e ASOF LEFT JOIN {sql.latest_per_key(sql.METADATA, "content_id, arrived_at", "version_id")} m
    ON e.content_id = m.content_id AND e.arrived_at >= m.arrived_at
"""

LIVE_CLICK_INPUTS = f"""
WITH events AS (SELECT * FROM {sql.with_watermark(sql.EVENTS)}),
counted AS (
    SELECT events.*, category, CASE WHEN events.user_id IS NOT NULL AND category IS NOT NULL THEN
        row_number() OVER (PARTITION BY events.user_id, category ORDER BY arrived_at, event_id) - 1 END AS affinity
    FROM events JOIN ({ENRICHED_EVENTS}) USING (event_id))
SELECT event_id, click_rate, avg_dwell_time, engagement_rate, category, affinity
FROM counted e
ASOF LEFT JOIN ({sql.user_windows("events", sql.ON_TIME)}) u ON e.user_id = u.user_id AND watermark >= u.window_end
ASOF LEFT JOIN ({sql.content_windows("events", sql.ON_TIME)}) c
    ON e.content_id = c.content_id AND watermark >= c.window_end
WHERE event_time >= TIMESTAMP '2025-03-10'
"""

BASELINE_COMPARISONS = f"""
WITH baselines AS (SELECT user_id AS entity_id, {sql.CLICK_COLUMNS} FROM daily_dump GROUP BY ALL)
SELECT record_id, entity_id, {sql.parse_decimal("feature_value")} AS live_value,
    coalesce(total_events, 0) AS baseline_events, clicks / total_events AS baseline_value,
    live_value - baseline_value AS difference
FROM feature_records LEFT JOIN baselines USING (entity_id)
WHERE feature_name = 'click_rate' AND entity_id IS NOT NULL
"""
