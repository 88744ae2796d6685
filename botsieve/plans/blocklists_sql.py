"""DuckDB reference SQL for the blocklist queries."""

from botsieve.plans.shared_sql import LIFETIMES_CTE

BLOCKLIST_MERGE = r"""
SELECT ip,
       CASE WHEN regexp_replace(window_text, '[0-9]', '0', 'g') = '[0000-00-00 00:00:00.0,0000-00-00 00:00:00.0]'
                 AND window_text LIKE '%.0,%.0]'
            THEN epoch(try_strptime(window_text[2:20], '%Y-%m-%d %H:%M:%S'))::BIGINT
       END AS window_start,
       requests_count::BIGINT AS requests,
       click_rate::BIGINT AS clicks,
       transitions_rate::BIGINT AS transitions,
       flagged_at,
       flagged_at + 600 AS expires_at
FROM blocklist_writes
QUALIFY row_number() OVER (
    PARTITION BY ip ORDER BY flagged_at DESC, window_start DESC, requests DESC, clicks DESC, transitions DESC
) = 1
"""

BLOCKLIST_ACTIVE = """
SELECT ip,
       requests_count::BIGINT AS requests,
       flagged_at,
       flagged_at + 600 AS expires_at,
       expires_at - max(flagged_at) OVER () AS seconds_left
FROM blocklist_writes
QUALIFY seconds_left > 0 AND row_number() OVER (PARTITION BY ip ORDER BY flagged_at DESC, requests DESC) = 1
"""

BOT_SET_ACTIVE = f"""
WITH set_writes AS (FROM bot_set_writes), {LIFETIMES_CTE}
SELECT ip, summary, flagged_at, expires_at, flagged_at + 600 <= max(flagged_at) OVER () AS overstays
FROM lifetime_writes
QUALIFY expires_at = max(expires_at) OVER ()
    AND row_number() OVER (PARTITION BY ip ORDER BY flagged_at DESC, summary DESC) = 1
"""

MIGRATE_BOT_SET = r"""
WITH summaries AS (
    SELECT flagged_at,
           unnest(regexp_extract(
               summary,
               '^\{ip: ([^,]+), clickRate: (\d{1,9}), transitionsRate: (\d{1,9}), requestsCount: (\d{1,9})\}$',
               ['ip', 'clicks', 'transitions', 'requests']
           ))
    FROM bot_set_writes
),
entries AS (
    SELECT ip, 'set' AS origin, requests::BIGINT AS requests, clicks::BIGINT AS clicks,
           transitions::BIGINT AS transitions, flagged_at
    FROM summaries
    WHERE ip != ''
    UNION ALL
    SELECT ip, 'blocklist', requests_count, click_rate, transitions_rate, flagged_at FROM blocklist_writes
)
SELECT *, flagged_at + 600 AS expires_at
FROM entries
QUALIFY row_number() OVER (
    PARTITION BY ip ORDER BY flagged_at DESC, origin, requests DESC, clicks DESC, transitions DESC
) = 1
"""

BLOCKLIST_SIZE_TIMELINE = """
WITH listed AS (
    SELECT DISTINCT ip, unnest([t FOR t IN range(flagged_at, flagged_at + 600) IF t // 60 * 60 = t]) AS as_of
    FROM blocklist_writes
)
SELECT l.as_of, count(*) AS listed_ips, count(*) FILTER (earlier.ip IS NULL) AS new_ips
FROM listed l LEFT JOIN listed earlier ON earlier.ip = l.ip AND earlier.as_of = l.as_of - 60
GROUP BY l.as_of
"""
