"""DuckDB reference SQL for the ingestion queries."""

from featuretide.plans import shared_sql as sql

_EVENT_KEYS = ("user_id", "content_id", "event_type", "dwell_time_ms", "timestamp")
_EVENT_FIELDS = sql.parse_json_fields(sql.EVENT_MESSAGES, *_EVENT_KEYS)
_EVENT_REJECT_REASON = f"""CASE WHEN payload IS NULL THEN 'no_payload' WHEN NOT {sql.IS_JSON} THEN 'malformed'
    WHEN NOT is_object THEN 'not_object' WHEN user_id_json IS NULL THEN 'missing_user_id'
    WHEN content_id_json IS NULL THEN 'missing_content_id'
    WHEN event_type_json IS NULL THEN 'missing_event_type' END"""
_REQUIRED_STRING_COLUMNS = ", ".join(
    f"CASE WHEN {key}_json IN ('ARRAY', 'OBJECT') THEN '' ELSE coalesce({key}, 'null') END AS {key}"
    for key in _EVENT_KEYS[:3]
)
_PAYLOAD_TIMESTAMP = sql.parse_strict_timestamp('"timestamp"', digits=3)

DECODED_EVENTS = rf"""
SELECT message_id, arrived_at, {_REQUIRED_STRING_COLUMNS},
    coalesce(CASE
        WHEN dwell_time_ms_json = 'BOOLEAN' THEN (dwell_time_ms = 'true')::BIGINT
        WHEN regexp_full_match(dwell_time_ms, '-?\d+(\.\d*)?')
            THEN TRY_CAST(split_part(dwell_time_ms, '.', 1) AS BIGINT)
        ELSE TRY_CAST(trunc(TRY_CAST(dwell_time_ms AS DOUBLE)) AS BIGINT) END, 0) AS dwell_time_ms,
    coalesce({_PAYLOAD_TIMESTAMP}, arrived_at) AS event_time, ({_PAYLOAD_TIMESTAMP}) IS NULL AS time_fallback
FROM {_EVENT_FIELDS} WHERE ({_EVENT_REJECT_REASON}) IS NULL
"""

REJECTED_EVENTS = f"""
SELECT message_id, shard_no, arrived_at, {_EVENT_REJECT_REASON} AS reason, payload
FROM {_EVENT_FIELDS} WHERE reason IS NOT NULL
"""

PAYLOAD_PROFILE = f"""
WITH expected AS (SELECT message_id, unnest({list(_EVENT_KEYS)}) AS key FROM event_messages WHERE {sql.IS_OBJECT})
SELECT key AS field_name,
    CASE WHEN type IS NULL THEN 'missing' WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type) END AS json_type,
    count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM {sql.members("event_messages")} FULL JOIN expected USING (message_id, key)
JOIN {sql.EVENT_MESSAGES} USING (message_id)
GROUP BY ALL
"""

METADATA_FIELDS = sql.parse_json_fields(
    sql.METADATA_MESSAGES, "content_id", "category", "creator_id", "publish_timestamp"
)

DECODED_VERSIONS = f"""
SELECT message_id, arrived_at, content_id, category, creator_id,
    {sql.parse_strict_timestamp("publish_timestamp", digits=6)} AS publish_timestamp
FROM {METADATA_FIELDS} WHERE is_object
"""

DECODED_FEATURES = f"""
SELECT * EXCLUDE (is_object), CASE WHEN NOT is_object THEN 'malformed' WHEN entity_id IS NULL THEN 'no_entity'
    WHEN computed_at IS NULL THEN 'bad_computed_at' END AS reject_reason
FROM (
    SELECT message_id, CASE WHEN entity_id_json = 'VARCHAR' THEN entity_id END AS entity_id, feature_name,
        feature_value, {sql.parse_decimal("feature_value")} AS numeric_value,
        {sql.parse_timestamp_any_zone("computed_at")} AS computed_at, is_object
    FROM {sql.parse_json_fields(sql.FEATURE_MESSAGES, "entity_id", "feature_name", "feature_value", "computed_at")})
"""

ACCEPTED_FEATURES = f"""
SELECT * FROM ({DECODED_FEATURES}) JOIN {sql.FEATURE_MESSAGES} USING (message_id) WHERE reject_reason IS NULL
"""
