"""DuckDB SQL equivalents of the tuning queries."""

from botsieve.plans.shared_sql import (
    ALERTS_CTE,
    BUCKETS_CTE,
    WATERMARKS_CTE,
    LABELS_CTE,
    MARKED_CTE,
    REQUESTS_CTE,
    WINDOWS_CTE,
)

VARIANT_DISAGREEMENTS = f"""
WITH {REQUESTS_CTE}, {ALERTS_CTE}, {BUCKETS_CTE}
SELECT ip, stateful_first, per_batch_first,
       CASE WHEN stateful_first IS NULL THEN 'per_batch' WHEN per_batch_first IS NULL THEN 'stateful' ELSE 'both' END
           AS flagged_by
FROM (SELECT ip, min(batch_start) AS stateful_first FROM alerts GROUP BY ip)
FULL JOIN (SELECT ip, min(flagged_at) AS per_batch_first FROM set_writes GROUP BY ip) USING (ip)
"""

LATE_REQUESTS = f"""
WITH {REQUESTS_CTE}, {WATERMARKS_CTE}
SELECT request_id, ip, event_time, window_start + 10 AS window_end, batch_start, watermark FROM clocked WHERE is_late
"""

BATCH_WATERMARK_PROGRESS = f"""
WITH {REQUESTS_CTE}, {WATERMARKS_CTE}
SELECT batch_start, count(*) AS requests, min(event_time) AS first_time, max(event_time) AS last_time, watermark,
       count(*) FILTER (is_late) AS late_requests, coalesce(watermark >= batch_start + 10, false) AS blinded
FROM clocked
GROUP BY batch_start, watermark
"""

WATERMARK_SWEEP = f"""
WITH {REQUESTS_CTE}, {WATERMARKS_CTE},
delays AS (SELECT unnest([0, 10, 30, 60, 300, 600])::BIGINT AS delay_s),
tried AS (SELECT *, unnest((SELECT list(delay_s) FROM delays)) AS delay_s FROM clocked),
counted AS (
    SELECT delay_s, ip, window_start, count(*) AS total, count(*) FILTER (window_start + 10 <= seen - delay_s) AS late
    FROM tried
    GROUP BY ALL
)
SELECT delay_s,
       coalesce(sum(late), 0)::BIGINT AS late_requests,
       count(*) FILTER (total - late >= 20) AS found_windows,
       count(*) FILTER (total - late < 20 AND total >= 20) AS missed_windows
FROM delays LEFT JOIN counted USING (delay_s)
GROUP BY delay_s
"""

THRESHOLD_WINDOW_SWEEP = f"""
WITH {REQUESTS_CTE},
lengths AS (SELECT unnest([5, 10, 30, 60])::BIGINT AS window_s),
settings AS (SELECT window_s, unnest([10, 15, 20, 30, 50])::BIGINT AS threshold FROM lengths),
tried AS (SELECT *, unnest((SELECT list(window_s) FROM lengths)) AS window_s FROM requests),
counted AS (SELECT window_s, ip, event_time // window_s, count(*) AS requests FROM tried GROUP BY ALL)
SELECT s.window_s, threshold, count(ip) AS bot_windows, count(DISTINCT ip) AS bot_ips,
       coalesce(sum(requests), 0)::BIGINT AS bot_requests
FROM settings s LEFT JOIN counted c ON c.window_s = s.window_s AND c.requests >= s.threshold
GROUP BY ALL
"""

TTL_SWEEP = f"""
WITH {REQUESTS_CTE}, {MARKED_CTE},
ttls AS (SELECT unnest([60, 300, 600, 1800, 3600])::BIGINT AS ttl_s),
pauses AS (SELECT lead(triggered_at) OVER (PARTITION BY ip ORDER BY triggered_at) - triggered_at AS pause FROM triggers)
SELECT ttl_s,
       (SELECT count(*) FROM marked WHERE event_time < triggered_at + ttl_s) AS marked_requests,
       (SELECT coalesce(sum(least(pause, ttl_s)), 0)::BIGINT FROM pauses) AS blocked_seconds,
       (SELECT count(*) FROM pauses WHERE pause IS NULL OR pause > ttl_s) AS episodes
FROM ttls
"""

DETECTION_DELAY = f"""
WITH {REQUESTS_CTE}, {MARKED_CTE}
SELECT ip, min(event_time) AS first_seen, first_trigger,
       count(*) FILTER (event_time < first_trigger) AS requests_before,
       count(*) FILTER (event_time < first_trigger AND event_type = 'click') AS clicks_before,
       count(*) FILTER (event_time > first_trigger AND NOT is_bot) AS unmarked_after
FROM marked JOIN (SELECT ip, min(triggered_at) AS first_trigger FROM triggers GROUP BY ip) USING (ip)
GROUP BY ip, first_trigger
"""

RULE_AGAINST_LABELS = f"""
WITH {REQUESTS_CTE}, {WINDOWS_CTE}, {LABELS_CTE}
SELECT ip, label, coalesce(peak, 0) AS peak,
       CASE WHEN label = 'bot' AND peak >= 20 THEN 'caught'
            WHEN label = 'bot' THEN 'missed'
            WHEN peak >= 20 THEN 'wrongly_blocked'
            ELSE 'passed'
       END AS outcome
FROM verdicts LEFT JOIN peaks USING (ip)
"""

LEARN_THRESHOLD = f"""
WITH {REQUESTS_CTE}, {WINDOWS_CTE}, {LABELS_CTE},
known AS (FROM verdicts JOIN peaks USING (ip)),
outcomes AS (
    SELECT threshold,
           (SELECT count(*) FROM known WHERE label = 'bot' AND peak >= threshold) AS caught,
           (SELECT count(*) FROM known WHERE label = 'bot' AND peak < threshold) AS missed,
           (SELECT count(*) FROM known WHERE label = 'human' AND peak >= threshold) AS wrongly_blocked
    FROM range(1, 101) AS limits(threshold)
),
scored AS (SELECT *, if(caught = 0, 0, 2 * caught / (2 * caught + missed + wrongly_blocked)) AS f1 FROM outcomes)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS chosen FROM scored
"""
