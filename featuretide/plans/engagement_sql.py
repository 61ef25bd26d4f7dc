"""DuckDB reference SQL for the engagement queries."""

from featuretide.plans import shared_sql as sql

TRENDING = f"""
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY engagements DESC, views DESC, content_id))::INT AS place,
    content_id, views, engagements, engagement_rate
FROM ({sql.content_windows(sql.EVENTS)}) WHERE engagements > 0 QUALIFY place <= 10
"""

ENGAGEMENT_PER_CATEGORY = f"""
SELECT category, window_start, window_end, count(DISTINCT content_id) AS contents, {sql.CONTENT_COLUMNS}
FROM {sql.with_sliding_windows(sql.EVENTS)} JOIN {sql.CURRENT_METADATA} USING (content_id) GROUP BY ALL
"""

ENGAGEMENT_PER_CREATOR = f"""
SELECT creator_id, event_time::DATE AS event_date, count(*) AS total_events, {sql.CONTENT_COLUMNS},
    {sql.ratio_text(sql.DWELL, "count(*)")} AS avg_dwell_time
FROM {sql.EVENTS} JOIN {sql.CURRENT_METADATA} USING (content_id)
WHERE creator_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

EXACT_AUDIENCE = f"""
SELECT content_id, window_start, window_end, count(*) AS events, count(DISTINCT user_id) AS audience
FROM {sql.with_sliding_windows(sql.EVENTS)} WHERE user_id IS NOT NULL AND content_id IS NOT NULL GROUP BY ALL
"""

HOT_ENTITIES = """
SELECT entity_kind, entity_id, count(*) AS events, count(*) / (SELECT count(*) FROM user_events) AS share
FROM (SELECT unnest(['user', 'content']) AS entity_kind, unnest([user_id, content_id]) AS entity_id FROM user_events)
WHERE entity_id IS NOT NULL GROUP BY entity_kind, entity_id HAVING share >= 0.01
"""
