"""DuckDB reference SQL for the detection queries."""

from botsieve.plans.shared_sql import (
    BUCKETS_CTE,
    COUNT_AGGREGATES,
    REQUESTS_CTE,
    WINDOWS_CTE,
)

CLASSIFY_REQUESTS = f"WITH {REQUESTS_CTE} SELECT request_id, ip, event_time, {COUNT_AGGREGATES} FROM requests GROUP BY ALL"

WINDOW_COUNTS = f"WITH {REQUESTS_CTE}, {WINDOWS_CTE} SELECT * FROM windows"

BOT_WINDOWS = f"WITH {REQUESTS_CTE}, {WINDOWS_CTE} SELECT *, requests > 20 AS over_limit FROM windows WHERE requests >= 20"

EVENTS_DAILY_BOTS = f"""
SELECT user_id, epoch(ts::DATE)::BIGINT AS window_start, epoch(ts::DATE + 1)::BIGINT AS window_end, {COUNT_AGGREGATES}
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
"""

ANCHORED_BUCKET_COUNTS = (
    f"WITH {REQUESTS_CTE}, {BUCKETS_CTE} SELECT *, requests > 20 AS is_bot FROM buckets"
)

PER_BATCH_BOT_SUMMARIES = f"WITH {REQUESTS_CTE}, {BUCKETS_CTE} SELECT * FROM set_writes"

INCREMENTAL_WINDOW_COUNTS = f"""
WITH {REQUESTS_CTE}
SELECT ip, window_start, {COUNT_AGGREGATES}, min(arrival // 3600 * 3600) AS first_load, max(arrival // 3600 * 3600) AS last_load
FROM requests
GROUP BY ALL
"""

ROLLING_PEAK_BOTS = f"""
WITH {REQUESTS_CTE}, {WINDOWS_CTE},
rolling AS (
    SELECT ip, event_time, count(*) OVER (PARTITION BY ip ORDER BY event_time RANGE 9 PRECEDING) AS rolling_peak
    FROM requests
)
SELECT ip, rolling_peak, event_time AS peak_at, peak AS aligned_peak, peak < 20 AS escapes
FROM rolling JOIN peaks USING (ip)
WHERE rolling_peak >= 20
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY rolling_peak DESC, event_time) = 1
"""

CLICK_HEAVY_WINDOWS = f"""
WITH {REQUESTS_CTE}, {WINDOWS_CTE}
SELECT * EXCLUDE (window_end), clicks / nullif(transitions, 0) AS click_ratio, clicks >= 20 AS clicks_suffice
FROM windows
WHERE requests >= 20 AND clicks >= 2 * transitions
"""

REPEAT_INFLATED_WINDOWS = f"""
WITH {REQUESTS_CTE}
SELECT ip, window_start, count(*) AS requests, count(DISTINCT (event_time, event_type, url)) AS distinct_requests
FROM requests
GROUP BY ALL
HAVING count(*) >= 20 AND distinct_requests < 20
"""

SUBNET_FLOODS = rf"""
WITH {REQUESTS_CTE}, {WINDOWS_CTE}
SELECT regexp_replace(ip, '\.[0-9]+$', '') AS subnet, window_start, sum(requests)::BIGINT AS requests, count(*) AS ips
FROM windows
WHERE requests < 20 AND regexp_full_match(ip, '([0-9]{{1,3}}\.){{3}}[0-9]{{1,3}}')
GROUP BY ALL
HAVING sum(windows.requests) >= 20
"""

URL_FLOODS = f"""
WITH {REQUESTS_CTE},
busy AS (
    SELECT url, window_start, count(*) AS requests, count(DISTINCT ip) AS ips
    FROM requests
    WHERE url IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT b.*, count(r.url) AS earlier_requests
FROM busy b LEFT JOIN requests r ON r.url = b.url AND r.event_time BETWEEN b.window_start - 600 AND b.window_start - 1
GROUP BY ALL
HAVING min(b.requests) > count(r.url)
"""

STEADY_CADENCE_IPS = f"""
WITH {REQUESTS_CTE},
steps AS (
    SELECT ip, event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS gap
    FROM (SELECT DISTINCT ip, event_time FROM requests)
),
usual AS (
    SELECT ip, (sum(count(*)) OVER (PARTITION BY ip))::BIGINT AS gaps, gap AS usual_gap, count(*) / gaps AS usual_share
    FROM steps
    WHERE gap IS NOT NULL
    GROUP BY ip, gap
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY count(*) DESC, gap) = 1
)
SELECT * FROM usual WHERE gaps >= 20 AND usual_gap >= 2 AND usual_share >= 0.5
"""
