"""Shared DuckDB SQL fragments for building the reference queries.

The queries are written for clarity, with whole-table windows and plain joins. Timestamps are timezone-naive UTC.
"""


def _with_utc_timestamps(table: str, *timestamp_columns: str) -> str:
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in timestamp_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


EVENTS = _with_utc_timestamps("user_events", "arrived_at", "event_time")
METADATA = _with_utc_timestamps("content_metadata", "arrived_at", "publish_timestamp")
RECORDS = _with_utc_timestamps("feature_records", "arrived_at")
REQUESTS = _with_utc_timestamps("lookup_requests", "requested_at")
EVENT_MESSAGES = _with_utc_timestamps("event_messages", "arrived_at")
METADATA_MESSAGES = _with_utc_timestamps("metadata_messages", "arrived_at")
FEATURE_MESSAGES = _with_utc_timestamps("feature_messages", "arrived_at")


def floor_to(timestamp: str, interval: str) -> str:
    return f"time_bucket(INTERVAL {interval}, {timestamp}, TIMESTAMP '1970-01-01')"


def millis_between(start: str, end: str) -> str:
    elapsed_us = f"(epoch_us({end}) - epoch_us({start}))"
    return f"(({elapsed_us} - ({elapsed_us} % 1000 + 1000) % 1000) // 1000)"


def count_if(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def rounded_ratio(numerator: str, denominator: str) -> str:
    hundredths = f"sign({numerator}) * ((200 * abs({numerator})::HUGEINT + {denominator}) // (2 * {denominator}))"
    return f"((CASE WHEN {denominator} = 0 THEN 0 ELSE {hundredths} END)::DECIMAL(30, 0) * 0.01)"


def ratio_text(numerator: str, denominator: str) -> str:
    return f"{rounded_ratio(numerator, denominator)}::VARCHAR"


def freshness(computed_at: str, now: str) -> str:
    return (
        rounded_ratio(f"(epoch_us({now}) - epoch_us({computed_at}))", "1000")
        + "::DECIMAL(20, 2)"
    )


def parse_decimal(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '-?\d+(\.\d+)?') THEN TRY_CAST({text} AS DOUBLE) END"


_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"


def parse_strict_timestamp(text: str, digits: int) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,9}})?Z')
        AND {text} >= '0001' THEN TRY_CAST(left(rtrim({text}, 'Z'), {20 + digits}) AS TIMESTAMP) END"""


def parse_timestamp_any_zone(text: str) -> str:
    zone_pattern = rf"(Z|[+-]{_HOUR_MINUTE_PATTERN})"
    offset = rf"nullif(regexp_extract({text}, '[+-]\d\d:\d\d$'), '')"
    offset_minutes = f"(left({offset}, 1) || '1')::INT * (substr({offset}, 2, 2)::INT * 60 + right({offset}, 2)::INT)"
    return rf"""CASE WHEN regexp_full_match({text}, '{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d+)?{zone_pattern}?')
        AND {text} >= '0001' THEN TRY_CAST(left(regexp_replace({text}, '{zone_pattern}$', ''), 26) AS TIMESTAMP)
            - to_minutes(coalesce({offset_minutes}, 0)) END"""


def latest_per_key(relation: str, keys: str, tiebreaker: str) -> str:
    """Select the latest row per key by arrival time, excluding rows whose first key column is null."""
    return f"""(SELECT * FROM {relation} WHERE {keys.split(",")[0]} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY arrived_at DESC, {tiebreaker} DESC) = 1)"""


# DuckDB's json_valid accepts trailing commas, NaN and Infinity, so reject those outside string literals.
IS_JSON = r"""coalesce(json_valid(payload) AND NOT regexp_matches(
    regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'), false)"""
IS_OBJECT = rf"({IS_JSON} AND regexp_matches(payload, '^\s*\{{'))"


def members(messages: str) -> str:
    """Explode JSON object payloads into one row per top-level key, keeping the last value of duplicate keys."""
    return f"""(SELECT message_id, member.key, member.value, member.type
        FROM {messages}, json_each(CASE WHEN {IS_OBJECT} THEN payload END) member
        QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1)"""


def parse_json_fields(messages: str, *keys: str) -> str:
    """Add an `is_object` flag and, for each key, columns for its string value and JSON type."""
    columns = ", ".join(
        f"max(value ->> '$') FILTER (key = '{key}') AS \"{key}\", max(type) FILTER (key = '{key}') AS {key}_json"
        for key in keys
    )
    return f"""(SELECT *, {IS_OBJECT} AS is_object FROM {messages}
        LEFT JOIN (SELECT message_id, {columns} FROM {members(messages)} GROUP BY ALL) USING (message_id))"""


CURRENT_METADATA = latest_per_key(METADATA, "content_id", "version_id")
LATEST_RECORDS = latest_per_key(RECORDS, "entity_id, feature_name", "record_id")

CLICKS = count_if("event_type = 'click'")
VIEWS = count_if("event_type = 'view'")
ENGAGEMENTS = count_if("event_type IN ('like', 'share')")
DWELL = "sum(coalesce(dwell_time_ms, 0))"

CLICK_COLUMNS = f"count(*) AS total_events, {CLICKS} AS clicks"
USER_COLUMNS = f"""{CLICK_COLUMNS}, TRY_CAST({DWELL} AS BIGINT) AS total_dwell_ms,
    {ratio_text(CLICKS, "count(*)")} AS click_rate, {ratio_text(DWELL, "count(*)")} AS avg_dwell_time"""
CONTENT_COLUMNS = f"""{VIEWS} AS views, {ENGAGEMENTS} AS engagements,
    {ratio_text(ENGAGEMENTS, VIEWS)} AS engagement_rate"""

ON_TIME = "(watermark IS NULL OR window_end > watermark)"


def with_watermark(events: str) -> str:
    return f"""(SELECT *, max(event_time) OVER (ORDER BY arrived_at, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 SECOND AS watermark FROM {events})"""


def with_slowest_watermark(events: str, topic: str) -> str:
    """Like `with_watermark`, but use the minimum across the shards of `topic` (null until every shard has one)."""
    return f"""(SELECT * FROM {events} JOIN (
        SELECT event_id, CASE WHEN count(newest) = count(*) THEN min(newest) - INTERVAL 30 SECOND END AS watermark
        FROM (
            SELECT event_id, max(CASE WHEN shard_no = shard THEN event_time END) OVER (PARTITION BY shard
                ORDER BY arrived_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
            FROM (SELECT *, unnest((SELECT list(DISTINCT shard_no) FROM {topic})) AS shard FROM {events}))
        GROUP BY event_id) USING (event_id))"""


def with_hourly_windows(events: str) -> str:
    return f"""(SELECT *, {floor_to("event_time", "1 HOUR")} AS window_start,
        window_start + INTERVAL 1 HOUR AS window_end FROM {events} WHERE event_time IS NOT NULL)"""


def with_sliding_windows(events: str) -> str:
    return f"""(SELECT * EXCLUDE (back), {floor_to("event_time", "5 MINUTE")} - to_minutes(back) AS window_start,
        window_start + INTERVAL 15 MINUTE AS window_end
        FROM (SELECT *, unnest([0, 5, 10]) AS back FROM {events} WHERE event_time IS NOT NULL))"""


def user_windows(events: str, predicate: str = "true") -> str:
    return f"""SELECT user_id, window_start, window_end, {USER_COLUMNS}
        FROM {with_hourly_windows(events)} WHERE user_id IS NOT NULL AND {predicate} GROUP BY ALL"""


def content_windows(events: str, predicate: str = "true") -> str:
    return f"""SELECT content_id, window_start, window_end, {CONTENT_COLUMNS}
        FROM {with_sliding_windows(events)} WHERE content_id IS NOT NULL AND {predicate} GROUP BY ALL"""


def affinity(events: str, metadata: str) -> str:
    return f"""SELECT user_id, category, count(*) AS affinity
        FROM {events} JOIN {metadata} USING (content_id) WHERE user_id IS NOT NULL GROUP BY ALL"""


def affinity_features(events: str, metadata: str) -> str:
    return f"""SELECT user_id AS entity_id, 'affinity_' || category AS feature_name, affinity::VARCHAR AS feature_value
        FROM ({affinity(events, metadata)})"""


def window_features(events: str, predicate: str = "true") -> str:
    user_sql = user_windows(events, predicate)
    content_sql = content_windows(events, predicate)
    return f"""SELECT user_id AS entity_id, unnest(['click_rate', 'avg_dwell_time']) AS feature_name,
            window_start, window_end, unnest([click_rate, avg_dwell_time]) AS feature_value FROM ({user_sql})
        UNION ALL SELECT content_id, 'engagement_rate', window_start, window_end, engagement_rate FROM ({content_sql})"""
