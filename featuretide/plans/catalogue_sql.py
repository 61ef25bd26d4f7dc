"""DuckDB reference SQL for the catalogue queries."""

from featuretide.plans import shared_sql as sql
from featuretide.plans.ingest_sql import METADATA_FIELDS

PUBLISHED_MESSAGES = f"""
SELECT version_id, content_id AS message_key,
    json_object('content_id', content_id, 'category', category, 'creator_id', creator_id,
        'publish_timestamp', published)::VARCHAR AS payload,
    category, creator_id, published AS publish_timestamp
FROM (SELECT *, replace(strftime(publish_timestamp, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS published
    FROM {sql.METADATA} WHERE content_id IS NOT NULL)
"""

CURRENT_VERSIONS = f"""
SELECT content_id, version_id, category, creator_id, publish_timestamp, versions
FROM {sql.CURRENT_METADATA}
JOIN (SELECT content_id, count(*) AS versions FROM content_metadata GROUP BY ALL) USING (content_id)
"""

VERSION_HISTORY = f"""
SELECT content_id, publish_timestamp AS valid_from,
    lead(publish_timestamp) OVER (PARTITION BY content_id ORDER BY publish_timestamp) AS valid_to,
    version_id, category, creator_id
FROM {sql.latest_per_key(sql.METADATA, "content_id, publish_timestamp", "version_id")}
WHERE publish_timestamp IS NOT NULL
"""

COMPACTED_TOPIC = f"""
SELECT message_key, message_id, arrived_at, payload, superseded
FROM {sql.latest_per_key(sql.METADATA_MESSAGES, "message_key", "message_id")}
JOIN (SELECT message_key, count(*) - 1 AS superseded FROM metadata_messages GROUP BY ALL) USING (message_key)
WHERE payload IS NOT NULL
"""

_VALID_METADATA_CHANGES = (
    f"(SELECT * FROM {METADATA_FIELDS} WHERE payload IS NULL OR is_object)"
)

MERGED_LOOKUP = f"""
WITH stored AS {sql.CURRENT_METADATA}, changes AS {sql.latest_per_key(_VALID_METADATA_CHANGES, "message_key", "message_id")}
SELECT content_id, category, creator_id, arrived_at AS updated_at, 'kept' AS change_kind
FROM stored WHERE content_id NOT IN (SELECT message_key FROM changes)
UNION ALL
SELECT message_key, category, creator_id, arrived_at,
    CASE WHEN message_key IN (SELECT content_id FROM stored) THEN 'updated' ELSE 'inserted' END
FROM changes WHERE payload IS NOT NULL
"""

JOIN_COVERAGE = """
WITH published AS (
    SELECT content_id, count(*) AS versions, count(DISTINCT category) AS kinds, min(arrived_at) AS known_from
    FROM content_metadata GROUP BY ALL)
SELECT content_id, count(*) AS events, coalesce(versions, 0) AS metadata_rows, coalesce(kinds, 0) AS categories,
    count(*) FILTER (known_from IS NULL OR arrived_at < known_from) AS waiting_events,
    count(*) * coalesce(versions, 0) AS joined_pairs,
    CASE WHEN versions IS NULL THEN 'missing' WHEN versions = 1 THEN 'single' ELSE 'republished' END AS status
FROM user_events LEFT JOIN published USING (content_id)
WHERE content_id IS NOT NULL GROUP BY content_id, versions, kinds
"""
