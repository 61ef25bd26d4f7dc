"""DuckDB reference SQL for the watermark queries."""

from featuretide.plans import shared_sql as sql

_WATERMARKED_EVENTS = sql.with_watermark(sql.EVENTS)
_ARRIVAL_MINUTE = sql.floor_to("arrived_at", "1 MINUTE")
_ARRIVAL_HOUR = sql.floor_to("arrived_at", "1 HOUR")
_HOUR_CLOSED = f"coalesce({sql.floor_to('event_time', '1 HOUR')} + INTERVAL 1 HOUR <= watermark, false)"
_SLIDING_CLOSED = " + ".join(
    f"coalesce({sql.floor_to('event_time', '5 MINUTE')} + INTERVAL {minutes} MINUTE <= watermark, false)::INT"
    for minutes in (5, 10, 15)
)
_WATERMARKED_BY_SLOWEST_SHARD = sql.with_slowest_watermark(sql.EVENTS, "user_events")

ON_TIME_USER_FEATURES = sql.user_windows(_WATERMARKED_EVENTS, sql.ON_TIME)

ON_TIME_CONTENT_FEATURES = sql.content_windows(_WATERMARKED_EVENTS, sql.ON_TIME)

ON_TIME_BY_SLOWEST_SHARD = sql.window_features(
    _WATERMARKED_BY_SLOWEST_SHARD, sql.ON_TIME
)

DROPS_PER_SHARD = f"""
WITH marked AS (SELECT *, true AS shared FROM {_WATERMARKED_EVENTS} UNION ALL SELECT *, false FROM {_WATERMARKED_BY_SLOWEST_SHARD}),
verdicts AS (
    SELECT *, 'user' AS branch, {_HOUR_CLOSED} AS dropped FROM marked WHERE user_id IS NOT NULL
    UNION ALL SELECT *, 'content', {_SLIDING_CLOSED} = 3 FROM marked WHERE content_id IS NOT NULL)
SELECT shard_no, branch, count(*) FILTER (shared) AS events, count(*) FILTER (shared AND dropped) AS dropped_by_shared,
    count(*) FILTER (NOT shared AND dropped) AS dropped_by_slowest
FROM verdicts WHERE event_time IS NOT NULL GROUP BY ALL
"""

CLICK_RATE_DIVERGENCE = f"""
SELECT user_id, window_start, b.total_events AS batch_events, coalesce(s.total_events, 0) AS stream_events,
    b.click_rate AS batch_click_rate, s.click_rate AS stream_click_rate,
    (s.click_rate::DECIMAL(3, 2) - b.click_rate::DECIMAL(3, 2))::DECIMAL(5, 2) AS difference,
    CASE WHEN difference IS NULL THEN 'missing' WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS status
FROM ({sql.user_windows(sql.EVENTS)}) b LEFT JOIN ({ON_TIME_USER_FEATURES}) s USING (user_id, window_start)
"""

DAILY_SKEW = f"""
SELECT feature_name, window_start::DATE AS window_date, count(*) AS batch_values,
    count(*) - count(gap) AS missing_values, count(*) FILTER (gap > 0) AS differing_values,
    avg(gap) AS mean_abs_difference, max(gap) AS max_abs_difference
FROM (
    SELECT feature_name, window_start,
        abs(s.feature_value::DECIMAL(30, 2) - b.feature_value::DECIMAL(30, 2))::DOUBLE AS gap
    FROM ({sql.window_features(sql.EVENTS)}) b
    LEFT JOIN ({sql.window_features(_WATERMARKED_EVENTS, sql.ON_TIME)}) s USING (entity_id, feature_name, window_start))
GROUP BY ALL
"""

LATE_EVENTS = f"""
SELECT event_id, event_time, watermark, {sql.millis_between("event_time", "watermark")} AS behind_ms,
    {_HOUR_CLOSED} AS user_window_closed, {_SLIDING_CLOSED} AS content_windows_closed
FROM {_WATERMARKED_EVENTS} WHERE event_time < watermark
"""

HOURLY_DROPS = f"""
WITH timed AS (SELECT * FROM {_WATERMARKED_EVENTS} WHERE event_time IS NOT NULL),
verdicts AS (
    SELECT *, 'user' AS branch, {_HOUR_CLOSED}::INT AS missed, 1 AS windows FROM timed WHERE user_id IS NOT NULL
    UNION ALL SELECT *, 'content', {_SLIDING_CLOSED}, 3 FROM timed WHERE content_id IS NOT NULL),
hours AS (
    SELECT branch, {_ARRIVAL_HOUR} AS arrival_hour, count(*) AS events,
        count(*) FILTER (event_time < watermark) AS behind_watermark, count(*) FILTER (missed = windows) AS dropped,
        count(*) FILTER (missed > 0 AND missed < windows) AS partly_dropped
    FROM verdicts GROUP BY ALL)
SELECT *, (sum(dropped) OVER (PARTITION BY branch ORDER BY arrival_hour))::BIGINT AS dropped_so_far FROM hours
"""

DROPS_PER_DELAY = " UNION ALL ".join(f"""
    SELECT {seconds} AS delay_seconds, count(*) AS events,
        count(*) FILTER (event_time < watermark) AS behind_watermark,
        count(*) FILTER ({_HOUR_CLOSED}) AS hourly_dropped, count(*) FILTER ({_SLIDING_CLOSED} = 3) AS sliding_dropped,
        count(*) FILTER ({_SLIDING_CLOSED} IN (1, 2)) AS sliding_partly_dropped
    FROM (SELECT event_time, watermark + to_seconds(30 - {seconds}) AS watermark FROM {_WATERMARKED_EVENTS})
    WHERE event_time IS NOT NULL
    """ for seconds in (0, 10, 30, 60, 90, 300, 3600))

WINDOW_CLOSE_TIMES = f"""
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY arrived_at, event_id) AS nth FROM {sql.EVENTS}),
shares AS (
    SELECT 'tumbling' AS window_kind, * FROM {sql.with_hourly_windows("numbered")}
    UNION ALL SELECT 'sliding', * FROM {sql.with_sliding_windows("numbered")}),
closings AS (
    SELECT window_end, min(nth) AS closer, min(arrived_at) AS closed_at
    FROM (SELECT DISTINCT window_end FROM shares) JOIN numbered ON event_time >= window_end + INTERVAL 30 SECOND
    GROUP BY ALL)
SELECT window_kind, window_start, window_end, closed_at, {sql.millis_between("window_end", "closed_at")} AS wait_ms,
    count(*) FILTER (closer IS NULL OR nth <= closer) AS counted_events, count(*) FILTER (nth > closer) AS late_events
FROM shares LEFT JOIN closings USING (window_end) GROUP BY ALL
"""

DELAY_DISTRIBUTION = f"""
SELECT *, events / sum(events) OVER (PARTITION BY arrival_date, shard_no) AS share
FROM (
    SELECT arrived_at::DATE AS arrival_date, shard_no,
        CASE WHEN event_time IS NULL THEN 'unknown' WHEN arrived_at < event_time THEN 'ahead'
            WHEN arrived_at <= event_time + INTERVAL 30 SECOND THEN 'to_30s'
            WHEN arrived_at <= event_time + INTERVAL 90 SECOND THEN 'to_90s'
            WHEN arrived_at <= event_time + INTERVAL 1 HOUR THEN 'to_1h' ELSE 'over_1h' END AS delay_band,
        count(*) AS events
    FROM {sql.EVENTS} GROUP BY ALL)
"""

WATERMARK_PER_MINUTE = f"""
SELECT *, {sql.millis_between("watermark", "arrival_minute + INTERVAL 1 MINUTE")} AS raw_lag_ms,
    greatest(raw_lag_ms, 0) AS lag_ms
FROM (
    SELECT arrival_minute, count(*) AS events,
        max(max(event_time)) OVER (ORDER BY arrival_minute) - INTERVAL 30 SECOND AS watermark
    FROM (SELECT *, {_ARRIVAL_MINUTE} AS arrival_minute FROM {sql.EVENTS}) GROUP BY arrival_minute)
"""

WATERMARKS_ACROSS_SHARDS = f"""
WITH active AS (
    SELECT {_ARRIVAL_MINUTE} AS arrival_minute, shard_no, max(event_time) AS newest FROM {sql.EVENTS} GROUP BY ALL),
grid AS (
    SELECT arrival_minute, unnest((SELECT list(DISTINCT shard_no) FROM active)) AS shard_no
    FROM (SELECT DISTINCT arrival_minute FROM active)),
marks AS (
    SELECT arrival_minute, shard_no,
        max(newest) OVER (PARTITION BY shard_no ORDER BY arrival_minute) - INTERVAL 30 SECOND AS watermark
    FROM grid LEFT JOIN active USING (arrival_minute, shard_no))
SELECT *, {sql.millis_between("low_watermark", "high_watermark")} AS held_back_ms
FROM (
    SELECT arrival_minute, CASE WHEN count(watermark) = count(*) THEN min(watermark) END AS low_watermark,
        max(watermark) AS high_watermark, first(shard_no ORDER BY watermark NULLS FIRST, shard_no) AS slowest_shard
    FROM marks GROUP BY ALL)
"""

LAG_PER_EVENT = f"""
SELECT {_ARRIVAL_HOUR} AS arrival_hour, greatest({sql.millis_between("watermark", "arrived_at")}, 0) AS lag_ms
FROM {_WATERMARKED_EVENTS}
"""
