"""DuckDB reference SQL for the marking queries."""

from botsieve.plans.shared_sql import (
    JSON_RECORDS_CTE,
    LIFETIMES_CTE,
    LINE_TEXTS_CTE,
    MARKED_CTE,
    REQUESTS_CTE,
)

MARK_BY_SNAPSHOT = f"""
WITH {REQUESTS_CTE},
listed AS (SELECT ip FROM blocklist_writes QUALIFY flagged_at + 600 > max(flagged_at) OVER ())
SELECT request_id, ip, event_time, event_type, url, ip IN (FROM listed) AS is_bot FROM requests
"""

MARK_BY_BOT_SET = f"""
WITH {REQUESTS_CTE}, set_writes AS (FROM bot_set_writes), {LIFETIMES_CTE}
SELECT request_id, ip, event_time, event_type, url,
       EXISTS (FROM lifetime_writes w WHERE w.ip = r.ip AND w.flagged_at <= r.arrival AND r.arrival < w.expires_at)
           AS is_bot
FROM requests r
"""

MARK_AS_OF = f"WITH {REQUESTS_CTE}, {MARKED_CTE} SELECT request_id, ip, event_time, event_type, url, is_bot FROM marked"

BLOCK_EPISODES = f"""
WITH {REQUESTS_CTE}, {MARKED_CTE},
openings AS (
    SELECT *, coalesce(triggered_at - lag(triggered_at) OVER in_order > 600, true) AS opens
    FROM triggers
    WINDOW in_order AS (PARTITION BY ip ORDER BY triggered_at)
),
episodes AS (
    SELECT ip, min(triggered_at) AS blocked_from, max(triggered_at) + 600 AS blocked_until, episode_no
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY triggered_at) AS episode_no FROM openings)
    GROUP BY ALL
)
SELECT e.*, count(*) AS requests, count(*) FILTER (event_type = 'click') AS clicks
FROM episodes e JOIN requests r ON r.ip = e.ip AND r.event_time >= e.blocked_from AND r.event_time < e.blocked_until
GROUP BY ALL
"""

REMARK_AFTER_LATE_ROWS = f"""
WITH {REQUESTS_CTE}, {MARKED_CTE},
undelayed AS (FROM requests WHERE arrival - event_time <= 10),
first_marks AS (WITH requests AS (FROM undelayed), {MARKED_CTE} SELECT request_id, is_bot AS was_bot FROM marked)
SELECT request_id, ip, event_time, is_bot,
       CASE WHEN was_bot IS NULL THEN 'inserted' WHEN was_bot != is_bot THEN 'updated' ELSE 'unchanged' END AS change
FROM marked LEFT JOIN first_marks USING (request_id)
"""

BACKFILLED_REQUESTS_WITHOUT_IDS = f"""
WITH {LINE_TEXTS_CTE}, {JSON_RECORDS_CTE}, requests AS (FROM by_name WHERE reason IS NULL), {MARKED_CTE}
SELECT ip, event_time, event_type, url, is_bot FROM marked
"""
