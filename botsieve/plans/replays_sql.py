"""DuckDB reference SQL for the output of the streaming jobs after a full table replay."""

from botsieve.plans.shared_sql import (
    ALERTS_CTE,
    BUCKETS_CTE,
    COUNT_AGGREGATES,
    JSON_RECORDS_CTE,
    LIFETIMES_CTE,
    LINE_TEXTS_CTE,
    MESSAGE_TEXTS_CTE,
    POSITIONAL_RECORDS_CTE,
    ON_TIME_REQUESTS_CTE,
    REQUESTS_CTE,
)

_MESSAGE_COLUMNS = (
    "partition_no || ':' || msg_offset AS id, ip, event_time, event_type, url"
)
_RECENTLY_FLAGGED_PREDICATE = "EXISTS (FROM alerts a WHERE a.ip = r.ip AND r.batch_start - a.batch_start BETWEEN 0 AND 599)"

COLLECT_LOGS_TO_TOPIC = (
    f"WITH {LINE_TEXTS_CTE} SELECT file_name, text AS message FROM texts"
)

STREAM_DETECT_AND_MARK = f"""
WITH {MESSAGE_TEXTS_CTE}, {POSITIONAL_RECORDS_CTE}, {ALERTS_CTE}
SELECT {_MESSAGE_COLUMNS}, {_RECENTLY_FLAGGED_PREDICATE} AS is_bot FROM requests r
"""

MARKED_LOG_LINES_WITHOUT_IDS = f"""
WITH {LINE_TEXTS_CTE}, {POSITIONAL_RECORDS_CTE}, {ALERTS_CTE}
SELECT ip, event_time, event_type, url, {_RECENTLY_FLAGGED_PREDICATE} AS is_bot FROM requests r
"""

STREAM_BLOCKLIST_UPSERT = f"""
WITH {MESSAGE_TEXTS_CTE}, {POSITIONAL_RECORDS_CTE}, {ALERTS_CTE}
SELECT ip, window_start, requests, clicks, transitions, batch_start AS flagged_at, batch_start + 600 AS expires_at
FROM alerts
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY batch_start DESC, window_start DESC) = 1
"""

MICROBATCH_DETECT_AND_MARK = f"""
WITH {MESSAGE_TEXTS_CTE}, {POSITIONAL_RECORDS_CTE}, {BUCKETS_CTE}, {LIFETIMES_CTE}
SELECT {_MESSAGE_COLUMNS},
       EXISTS (
           FROM lifetime_writes w WHERE w.ip = r.ip AND w.flagged_at <= r.batch_start AND r.batch_start < w.expires_at
       ) AS is_bot
FROM requests r
"""

MICROBATCH_BOT_SET = f"""
WITH {MESSAGE_TEXTS_CTE}, {POSITIONAL_RECORDS_CTE}, {BUCKETS_CTE}, {LIFETIMES_CTE}
SELECT expires_at, ip, summary
FROM lifetime_writes
QUALIFY row_number() OVER (PARTITION BY expires_at, ip ORDER BY flagged_at DESC, bucket_start DESC) = 1
"""

STREAM_MARK_FROM_BLOCKLIST = f"""
WITH {MESSAGE_TEXTS_CTE}, {POSITIONAL_RECORDS_CTE}
SELECT {_MESSAGE_COLUMNS},
       EXISTS (FROM blocklist_writes w WHERE w.ip = r.ip AND r.arrival - w.flagged_at BETWEEN 0 AND 599) AS is_bot
FROM requests r
"""

STREAM_DETECT_FEEDS_MARK = f"""
WITH alerts AS (WITH {MESSAGE_TEXTS_CTE}, {POSITIONAL_RECORDS_CTE}, {ALERTS_CTE} FROM alerts), {REQUESTS_CTE}
SELECT request_id, ip, event_time, event_type, url, {_RECENTLY_FLAGGED_PREDICATE} AS is_bot FROM requests r
"""

STREAM_PUBLISH_BOTS = f"""
WITH {REQUESTS_CTE}, {ALERTS_CTE}, {BUCKETS_CTE}, {LIFETIMES_CTE},
listed_slots AS (
    SELECT ip, unnest(range(batch_start, batch_start + 600, 10)) AS slot, 'stateful' AS detector FROM alerts
    UNION
    SELECT ip, unnest(range(flagged_at, expires_at, 10)), 'per_batch' FROM lifetime_writes
),
runs AS (SELECT *, slot - 10 * dense_rank() OVER (PARTITION BY ip ORDER BY slot) AS run FROM listed_slots)
SELECT ip, min(slot) AS listed_from, max(slot) + 10 AS listed_until,
       if(count(DISTINCT detector) = 2, 'both', min(detector)) AS listed_by
FROM runs
GROUP BY ip, run
"""

RESUME_FROM_COMMITTED_OFFSETS = f"""
WITH {MESSAGE_TEXTS_CTE}, {POSITIONAL_RECORDS_CTE},
positions AS (
    FROM offset_commits
    WHERE group_name = 'bots-group'
    QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY committed_at DESC, next_offset DESC) = 1
)
SELECT partition_no, msg_offset, ip, event_time, event_type, url
FROM requests LEFT JOIN positions USING (partition_no)
WHERE msg_offset >= next_offset OR (next_offset IS NULL AND arrived_at > (SELECT max(committed_at) FROM positions))
"""

STREAM_LAND_REQUESTS = f"""
WITH {MESSAGE_TEXTS_CTE}, {JSON_RECORDS_CTE}
SELECT partition_no, msg_offset, ip, event_time, event_type, url,
       strftime(make_timestamp(event_time * 1000000), '%Y-%m-%d') AS event_date
FROM by_name
WHERE reason IS NULL
"""

STREAM_WINDOW_COUNTS_LOWER_BOUND = f"""
WITH {REQUESTS_CTE},
never_late AS (FROM requests QUALIFY window_start + 10 > max(event_time) OVER (ORDER BY arrived_at) - 10)
SELECT ip, window_start, window_start + 10 AS window_end, {COUNT_AGGREGATES} FROM never_late GROUP BY ALL
"""

STREAM_BOT_ALERTS = f"""
WITH {REQUESTS_CTE}, {ALERTS_CTE}
SELECT *, batch_start = min(batch_start) OVER (PARTITION BY ip, window_start) AS is_first FROM alerts
"""

STREAM_SLIDING_BOTS = f"""
WITH {ON_TIME_REQUESTS_CTE},
slid AS (SELECT *, event_time // 2 * 2 - unnest([0, 2, 4, 6, 8]) AS slide_start FROM punctual)
SELECT ip, slide_start AS window_start, {COUNT_AGGREGATES} FROM slid GROUP BY ip, slide_start HAVING count(*) >= 20
"""

STREAM_BLOCKLIST_CHANGES = """
WITH writes AS (SELECT DISTINCT ip, flagged_at FROM blocklist_writes)
SELECT ip, flagged_at AS changed_at, 'block' AS change
FROM writes w
WHERE NOT EXISTS (FROM writes o WHERE o.ip = w.ip AND w.flagged_at - o.flagged_at BETWEEN 1 AND 600)
UNION ALL
SELECT ip, flagged_at + 600, 'release'
FROM writes w
WHERE NOT EXISTS (FROM writes o WHERE o.ip = w.ip AND o.flagged_at - w.flagged_at BETWEEN 1 AND 600)
"""

STREAM_IP_SESSIONS = f"""
WITH {ON_TIME_REQUESTS_CTE},
paused AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS pause FROM punctual),
numbered AS (SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY ip ORDER BY event_time) AS visit FROM paused)
SELECT ip, min(event_time) AS first_time, max(event_time) AS last_time, {COUNT_AGGREGATES} FROM numbered GROUP BY ip, visit
"""

STREAM_CLICKS_WITHOUT_VIEW = f"""
WITH {ON_TIME_REQUESTS_CTE}
SELECT c.request_id, c.ip, c.event_time, c.url
FROM (FROM punctual WHERE event_type = 'click' AND url IS NOT NULL) c
ASOF LEFT JOIN (FROM punctual WHERE event_type = 'view') v
    ON c.ip = v.ip AND c.url = v.url AND c.event_time >= v.event_time
WHERE v.event_time IS NULL OR v.event_time < c.event_time - 600
"""
