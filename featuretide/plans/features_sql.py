"""DuckDB reference SQL for the batch feature queries."""

from featuretide.plans import shared_sql as sql
from featuretide.plans.catalogue_sql import VERSION_HISTORY
from featuretide.plans.ingest_sql import DECODED_EVENTS, DECODED_VERSIONS

HOURLY_USER_FEATURES = sql.user_windows(sql.EVENTS)

SLIDING_CONTENT_FEATURES = sql.content_windows(sql.EVENTS)

ALL_FEATURES = f"""
({sql.window_features(sql.EVENTS)}) UNION ALL BY NAME {sql.affinity_features(sql.EVENTS, sql.METADATA)}
"""

FEATURES_FROM_MESSAGES = f"""
WITH events AS ({DECODED_EVENTS}), versions AS ({DECODED_VERSIONS})
({sql.window_features("events")}) UNION ALL BY NAME {sql.affinity_features("events", "versions")}
"""

CORRECTED_FEATURES = f"""
SELECT b.*, s.feature_value AS stream_value,
    b.window_start = max(b.window_start)
        FILTER (b.window_end <= (SELECT max(event_time) FROM {sql.EVENTS}) - INTERVAL 30 SECOND)
        OVER (PARTITION BY entity_id, feature_name) AS is_newest
FROM ({sql.window_features(sql.EVENTS)}) b
LEFT JOIN ({sql.window_features(sql.with_watermark(sql.EVENTS), sql.ON_TIME)}) s
    USING (entity_id, feature_name, window_start)
QUALIFY s.feature_value IS DISTINCT FROM b.feature_value
"""

DAILY_USER_FEATURES = f"""
SELECT user_id, event_time::DATE AS event_date, count(DISTINCT window_start)::INT AS active_hours, {sql.USER_COLUMNS}
FROM {sql.with_hourly_windows(sql.EVENTS)} WHERE user_id IS NOT NULL GROUP BY ALL
"""

WINDOWS_FROM_PANES = f"""
SELECT content_id, window_start, window_end, count(DISTINCT {sql.floor_to("event_time", "5 MINUTE")})::INT AS panes,
    count(DISTINCT arrived_at::DATE)::INT AS loads, {sql.CONTENT_COLUMNS}
FROM {sql.with_sliding_windows(sql.EVENTS)} WHERE content_id IS NOT NULL GROUP BY ALL
"""

_DUMPED_HOURS = sql.with_hourly_windows(
    f"(SELECT *, {sql.parse_timestamp_any_zone('event_ts')} AS event_time FROM daily_dump WHERE user_id IS NOT NULL)"
)

CLICK_RATE_REPORT = f"""
SELECT user_id, window_start,
    strftime(window_start, '%H:%M:%S') || ' - ' || strftime(window_end, '%H:%M:%S') AS window_label,
    {sql.CLICK_COLUMNS}, {sql.ratio_text(sql.CLICKS, "count(*)")} AS click_rate
FROM {_DUMPED_HOURS} GROUP BY ALL
"""

NIGHTLY_CLICK_RATE_CHANGES = f"""
WITH dumps AS (SELECT dump_date, user_id, window_start, {sql.CLICK_COLUMNS} FROM {_DUMPED_HOURS} GROUP BY ALL),
totals AS (
    SELECT dump_date, user_id, window_start, (sum(total_events) OVER so_far)::BIGINT AS total_events,
        (sum(clicks) OVER so_far)::BIGINT AS clicks, row_number() OVER so_far AS nth
    FROM dumps WINDOW so_far AS (PARTITION BY user_id, window_start ORDER BY dump_date))
SELECT * EXCLUDE (nth), {sql.ratio_text("clicks", "total_events")} AS click_rate,
    CASE WHEN nth = 1 THEN 'insert' ELSE 'update' END AS change_kind
FROM totals
"""

POINT_IN_TIME_FEATURES = f"""
WITH timed AS (SELECT * FROM {sql.EVENTS} WHERE event_time IS NOT NULL),
hours AS (
    SELECT user_id, window_end, {sql.CLICK_COLUMNS}, {sql.DWELL} AS total_dwell_ms
    FROM {sql.with_hourly_windows("timed")} GROUP BY ALL)
SELECT event_id, u.window_end AS user_window_end, u.clicks / u.total_events AS click_rate,
    u.total_dwell_ms / u.total_events AS avg_dwell_time, c.window_end AS content_window_end,
    CASE WHEN c.views = 0 THEN 0 ELSE c.engagements / c.views END AS engagement_rate, v.category,
    CASE WHEN e.user_id IS NOT NULL AND v.category IS NOT NULL
        THEN rank() OVER (PARTITION BY e.user_id, v.category ORDER BY event_time) - 1 END AS affinity
FROM timed e
ASOF LEFT JOIN hours u ON e.user_id = u.user_id AND event_time >= u.window_end
ASOF LEFT JOIN ({SLIDING_CONTENT_FEATURES}) c ON e.content_id = c.content_id AND event_time >= c.window_end
ASOF LEFT JOIN ({VERSION_HISTORY}) v ON e.content_id = v.content_id AND event_time >= v.valid_from
"""

EVENTS_WITH_SERVED_CLICK_RATES = f"""
WITH hours AS ({HOURLY_USER_FEATURES}),
timed AS (
    SELECT *, {sql.floor_to("event_time", "1 DAY")} AS day_start
    FROM {sql.with_hourly_windows(sql.EVENTS)} WHERE user_id IS NOT NULL)
SELECT e.window_start AS event_hour, event_time, event_type, f.window_end AS fresh_end, n.window_end AS nightly_end,
    f.clicks / f.total_events AS fresh, n.clicks / n.total_events AS nightly
FROM timed e
ASOF LEFT JOIN hours f ON e.user_id = f.user_id AND event_time >= f.window_end
ASOF LEFT JOIN hours n ON e.user_id = n.user_id AND day_start >= n.window_end
"""

STALENESS_PER_HOUR = f"""
SELECT event_hour, count(*) AS events, count(fresh) AS with_fresh, count(nightly) AS with_nightly,
    avg((epoch_us(event_time) - epoch_us(fresh_end)) / 1e6) FILTER (nightly IS NOT NULL) AS fresh_age_seconds,
    avg((epoch_us(event_time) - epoch_us(nightly_end)) / 1e6) AS nightly_age_seconds,
    avg(abs(fresh - nightly)) AS mean_abs_difference
FROM ({EVENTS_WITH_SERVED_CLICK_RATES}) GROUP BY ALL
"""
