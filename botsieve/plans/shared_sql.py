"""DuckDB common table expressions shared by the other SQL modules, written for the default rule.

They favour clarity and correctness over performance. DuckDB does not exactly match the parsers when decoding malformed
UTF-8 or parsing a JSON prefix, so those edge cases are tested against plain Python instead.
"""

COUNT_AGGREGATES = """
    count(*) AS requests,
    count(*) FILTER (event_type = 'click') AS clicks,
    count(*) FILTER (event_type IS DISTINCT FROM 'click') AS transitions"""

REQUESTS_CTE = """
requests AS (
    SELECT *,
           event_time // 10 * 10 AS window_start,
           epoch_us(arrived_at) // 1000000 AS arrival,
           arrival // 10 * 10 AS batch_start
    FROM web_requests
    WHERE ip IS NOT NULL AND event_time BETWEEN 0 AND 9999999999
)"""

ON_TIME_REQUESTS_CTE = f"""{REQUESTS_CTE},
punctual AS (SELECT * FROM requests WHERE abs(event_time - arrival) <= 10)"""

WINDOWS_CTE = f"""
windows AS (SELECT ip, window_start, window_start + 10 AS window_end, {COUNT_AGGREGATES} FROM requests GROUP BY ALL),
peaks AS (SELECT ip, max(requests) AS peak FROM windows GROUP BY ip)"""

MARKED_CTE = """
triggers AS (
    SELECT DISTINCT ip, event_time AS triggered_at
    FROM requests
    QUALIFY count(*) OVER (PARTITION BY ip, event_time // 10 ORDER BY event_time) >= 20
),
marked AS (
    SELECT r.*, t.triggered_at, coalesce(r.event_time < t.triggered_at + 600, false) AS is_bot
    FROM requests r ASOF LEFT JOIN triggers t ON r.ip = t.ip AND r.event_time >= t.triggered_at
)"""

WATERMARKS_CTE = """
clocks AS (
    SELECT batch_start,
           max(max(event_time)) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM requests
    GROUP BY batch_start
),
clocked AS (
    SELECT *, seen - 10 AS watermark, coalesce(window_start + 10 <= seen - 10, false) AS is_late
    FROM requests JOIN clocks USING (batch_start)
)"""

ALERTS_CTE = f"""{WATERMARKS_CTE},
added AS (SELECT batch_start, ip, window_start, {COUNT_AGGREGATES} FROM clocked WHERE NOT is_late GROUP BY ALL),
running AS (
    SELECT batch_start, ip, window_start,
           (sum(requests) OVER so_far)::BIGINT AS requests,
           (sum(clicks) OVER so_far)::BIGINT AS clicks,
           (sum(transitions) OVER so_far)::BIGINT AS transitions
    FROM added
    WINDOW so_far AS (PARTITION BY ip, window_start ORDER BY batch_start)
),
alerts AS (SELECT * FROM running WHERE requests >= 20)"""

BUCKETS_CTE = f"""
anchored AS (SELECT *, min(event_time) OVER (PARTITION BY batch_start) AS anchor FROM requests),
buckets AS (
    SELECT batch_start, ip, anchor + (event_time - anchor) // 10 * 10 AS bucket_start, {COUNT_AGGREGATES}
    FROM anchored
    GROUP BY ALL
),
set_writes AS (
    SELECT ip,
           concat('{{ip: ', ip, ', clickRate: ', clicks, ', transitionsRate: ', transitions,
                  ', requestsCount: ', requests, '}}') AS summary,
           batch_start AS flagged_at,
           bucket_start
    FROM buckets
    WHERE requests > 20
)"""

LIFETIMES_CTE = """
lifetime_ends AS (
    SELECT flagged_at AS last_write
    FROM (SELECT DISTINCT flagged_at FROM set_writes)
    QUALIFY coalesce(lead(flagged_at) OVER (ORDER BY flagged_at) - flagged_at >= 600, true)
),
lifetime_writes AS (
    SELECT w.*, e.last_write + 600 AS expires_at
    FROM set_writes w ASOF JOIN lifetime_ends e ON w.flagged_at <= e.last_write
)"""

LABELS_CTE = """
verdicts AS (
    SELECT ip, verdict AS label
    FROM ip_labels
    WHERE verdict IN ('bot', 'human')
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY labelled_at DESC, verdict) = 1
)"""

MESSAGE_TEXTS_CTE = """
texts AS (SELECT partition_no, msg_offset, arrived_at, decode(payload, 'replace') AS text FROM topic_messages)"""

LINE_TEXTS_CTE = r"""
texts AS (
    SELECT *, landed_at AS arrived_at, regexp_replace(regexp_replace(line_text, '^\[', ''), '[\],]$', '') AS text
    FROM log_lines
)"""

POSITIONAL_RECORDS_CTE = """
tokenized AS (SELECT *, string_split(rtrim(translate(text, '{}" ', ''), ','), ',') AS tokens FROM texts),
fields AS (
    SELECT *, [substr(token, instr(token, ':') + 1) FOR token IN tokens] AS field
    FROM tokenized
    WHERE len(tokens) >= 4 AND list_bool_and([contains(token, ':') FOR token IN tokens])
),
by_position AS (
    SELECT * EXCLUDE (tokens, field),
           field[3] AS ip, try_cast(field[1] AS BIGINT) AS event_time, field[2] AS event_type, field[4] AS url
    FROM fields
    WHERE regexp_full_match(field[1], '[0-9]{1,10}')
),
requests AS (
    SELECT *,
           event_time // 10 * 10 AS window_start,
           epoch_us(arrived_at) // 1000000 AS arrival,
           arrival // 10 * 10 AS batch_start
    FROM by_position
)"""

JSON_RECORDS_CTE = r"""
objects AS (
    SELECT *, CASE WHEN json_valid(braced) THEN braced END AS object
    FROM (SELECT *, regexp_extract(text, '(?s)^\s*\{.*\}') AS braced FROM texts)
),
by_name AS (
    SELECT * EXCLUDE (braced, object),
           object ->> 'ip' AS ip,
           try_cast(object ->> 'eventTime' AS BIGINT) AS event_time,
           object ->> 'eventType' AS event_type,
           object ->> 'url' AS url,
           CASE WHEN object IS NULL THEN 'not_json'
                WHEN (object ->> 'eventTime') IS NULL OR event_type IS NULL OR ip IS NULL OR url IS NULL
                    THEN 'missing_field'
                WHEN NOT regexp_full_match(object ->> 'eventTime', '[0-9]{1,10}') THEN 'bad_time'
           END AS reason
    FROM objects
)"""
