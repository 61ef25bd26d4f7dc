"""DuckDB reference SQL for the affinity queries."""

from featuretide.plans import shared_sql as sql
from featuretide.plans.catalogue_sql import VERSION_HISTORY

AFFINITY_OVER_ALL_VERSIONS = sql.affinity(sql.EVENTS, sql.METADATA)

AFFINITY_BY_CURRENT_VERSION = sql.affinity(sql.EVENTS, sql.CURRENT_METADATA)

AFFINITY_AT_EVENT_TIME = f"""
SELECT user_id, category, count(*) AS affinity
FROM (SELECT * FROM {sql.EVENTS} WHERE user_id IS NOT NULL AND event_time IS NOT NULL) e
ASOF JOIN ({VERSION_HISTORY}) v ON e.content_id = v.content_id AND event_time >= valid_from
GROUP BY ALL
"""

AFFINITY_UPDATES = f"""
SELECT *, CASE WHEN feature_value = '1' THEN 'INSERT' ELSE 'UPDATE_AFTER' END AS change_kind
FROM (
    SELECT event_id, version_id, greatest(e.arrived_at, m.arrived_at) AS joined_at, user_id AS entity_id,
        'affinity_' || category AS feature_name,
        (row_number() OVER (PARTITION BY user_id, category ORDER BY joined_at, event_id, version_id))::VARCHAR
            AS feature_value
    FROM {sql.EVENTS} e JOIN {sql.METADATA} m USING (content_id) WHERE user_id IS NOT NULL)
"""

_RANKED_CATEGORIES = f"""
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY affinity DESC, category))::INT AS place,
    category, affinity, affinity / sum(affinity) OVER (PARTITION BY user_id) AS score
FROM ({AFFINITY_BY_CURRENT_VERSION}) WHERE category IS NOT NULL
"""

TOP_CATEGORIES = f"SELECT * FROM ({_RANKED_CATEGORIES}) WHERE place <= 3"

INTENT_SHIFTS = f"""
WITH counts AS (
    SELECT user_id, window_start, category, count(*) AS events
    FROM {sql.with_hourly_windows(sql.EVENTS)} JOIN {sql.CURRENT_METADATA} USING (content_id)
    WHERE user_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
hours AS (
    SELECT user_id, window_start, category AS hour_category, events AS hour_affinity FROM counts
    QUALIFY row_number() OVER (PARTITION BY user_id, window_start ORDER BY events DESC, category) = 1),
earlier AS (
    SELECT h.user_id, h.window_start, category AS usual_category, sum(events)::BIGINT AS usual_affinity
    FROM hours h JOIN counts c ON h.user_id = c.user_id AND c.window_start < h.window_start GROUP BY ALL),
usual AS (
    SELECT * FROM earlier
    QUALIFY row_number() OVER (PARTITION BY user_id, window_start ORDER BY usual_affinity DESC, usual_category) = 1)
SELECT *, coalesce(usual_category <> hour_category, false) AS shifted
FROM hours LEFT JOIN usual USING (user_id, window_start)
"""

UNSEEN_IN_TOP_CATEGORY = f"""
WITH items AS (
    SELECT content_id, category, {sql.ENGAGEMENTS} AS engagements
    FROM {sql.CURRENT_METADATA} LEFT JOIN user_events USING (content_id) GROUP BY ALL),
favourites AS (SELECT user_id, category FROM ({_RANKED_CATEGORIES}) WHERE place = 1)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY engagements DESC, content_id))::INT AS place,
    content_id, category, engagements
FROM favourites JOIN items USING (category) ANTI JOIN user_events USING (user_id, content_id)
QUALIFY place <= 10
"""
