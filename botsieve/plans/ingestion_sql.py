"""DuckDB reference SQL for the ingestion queries."""

from botsieve.plans.shared_sql import (
    JSON_RECORDS_CTE,
    LINE_TEXTS_CTE,
    MESSAGE_TEXTS_CTE,
    POSITIONAL_RECORDS_CTE,
)

STRIP_LOG_FRAMING = (
    f"WITH {LINE_TEXTS_CTE} SELECT file_name, line_no, text AS message FROM texts"
)

PARSE_LOG_LINES = f"""
WITH {LINE_TEXTS_CTE}, {JSON_RECORDS_CTE}
SELECT file_name, line_no, ip, event_time, event_type, url FROM by_name WHERE reason IS NULL
"""

PARSE_MESSAGES_POSITIONAL = f"""
WITH {MESSAGE_TEXTS_CTE}, {POSITIONAL_RECORDS_CTE}
SELECT partition_no, msg_offset, ip, event_time, event_type, url FROM requests
"""

QUARANTINE_BAD_LINES = f"""
WITH {LINE_TEXTS_CTE}, {JSON_RECORDS_CTE}
SELECT file_name, line_no, reason, line_text FROM by_name WHERE reason IS NOT NULL AND trim(text, ' ') != ''
"""

PARSER_DISAGREEMENTS = f"""
WITH {MESSAGE_TEXTS_CTE}, {POSITIONAL_RECORDS_CTE}, {JSON_RECORDS_CTE}
SELECT partition_no, msg_offset,
       CASE WHEN p.ip IS NULL THEN 'json_only' WHEN j.ip IS NULL THEN 'positional_only' ELSE 'values' END AS difference
FROM by_position p FULL JOIN (FROM by_name WHERE reason IS NULL) j USING (partition_no, msg_offset)
WHERE (p.ip, p.event_time, p.event_type, p.url) IS DISTINCT FROM (j.ip, j.event_time, j.event_type, j.url)
"""

LOG_FILE_AUDIT = f"""
WITH {LINE_TEXTS_CTE}, {JSON_RECORDS_CTE}
SELECT file_name,
       count(*) AS line_count,
       starts_with(arg_min(line_text, line_no), '[') AS opened,
       ends_with(arg_max(line_text, line_no), ']') AS closed,
       count(*) FILTER (reason IS NULL) AS requests,
       min(event_time) FILTER (reason IS NULL) AS first_time,
       max(event_time) FILTER (reason IS NULL) AS last_time
FROM by_name
GROUP BY file_name
"""

RESHIPPED_LOG_FILES = """
WITH files AS (
    SELECT file_name, min(landed_at) AS landed_at, list(line_text ORDER BY line_no) AS content
    FROM log_lines
    GROUP BY file_name
)
SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original_name,
       len(content) AS line_count
FROM files
WHERE content != ['[]']
QUALIFY file_name != original_name
"""

CONSUMER_LAG = """
WITH positions AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_name, partition_no ORDER BY committed_at DESC, next_offset DESC) = 1
),
offered AS (SELECT *, unnest((SELECT list(DISTINCT group_name) FROM offset_commits)) AS group_name FROM topic_messages)
SELECT group_name, partition_no, next_offset,
       count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS unread,
       min(epoch_us(arrived_at) // 1000000) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_unread
FROM offered LEFT JOIN positions USING (group_name, partition_no)
GROUP BY ALL
"""

REQUEST_QUALITY_BY_HOUR = """
SELECT epoch_us(arrived_at) // 3600000000 * 3600 AS hour_start,
       count(*) AS row_count,
       count(*) FILTER (coalesce(ip, '') = '') AS missing_ip,
       count(*) FILTER (coalesce(event_type, '') = '') AS missing_type,
       count(*) FILTER (coalesce(url, '') = '') AS missing_url,
       count(*) FILTER (coalesce(event_time, -1) NOT BETWEEN 0 AND 9999999999) AS bad_time,
       count(*) FILTER (event_time BETWEEN epoch_us(arrived_at) // 1000000 + 11 AND 9999999999) AS ahead,
       count(*) FILTER (event_type != 'click' AND translate(trim(event_type, ' '), 'CLIK', 'clik') = 'click')
           AS near_clicks
FROM web_requests
GROUP BY ALL
"""

COMPACT_REQUEST_STORE = """
SELECT request_id, ip, event_time, event_type, url,
       strftime(make_timestamp(event_time * 1000000), '%Y-%m-%d') AS event_date
FROM web_requests
WHERE ip IS NOT NULL AND event_time BETWEEN 0 AND 9999999999
"""
