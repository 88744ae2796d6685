"""DuckDB reference SQL for the traffic reports."""

from botsieve.plans.shared_sql import MARKED_CTE, REQUESTS_CTE, WINDOWS_CTE

BOT_SHARE_TIMELINE = f"""
WITH {REQUESTS_CTE}, {MARKED_CTE}
SELECT event_time // 60 * 60 AS minute_start,
       count(*) AS requests,
       count(*) FILTER (is_bot) AS bot_requests,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'click' AND is_bot) AS bot_clicks,
       count(DISTINCT ip) FILTER (is_bot) AS bot_ips,
       bot_requests / count(*) AS bot_share
FROM marked
GROUP BY minute_start
"""

URL_CLEAN_CLICKS = f"""
WITH {REQUESTS_CTE}, {MARKED_CTE}
SELECT regexp_extract(url, '^[^?#]*') AS page,
       count(*) AS requests,
       count(*) FILTER (is_bot) AS bot_requests,
       count(*) FILTER (event_type = 'click' AND is_bot) AS bot_clicks,
       count(*) FILTER (event_type = 'click' AND NOT is_bot) AS clean_clicks,
       count(DISTINCT ip) FILTER (NOT is_bot) AS clean_visitors
FROM marked
WHERE url IS NOT NULL
GROUP BY page
"""

TOP_BOTS_PER_HOUR = f"""
WITH {REQUESTS_CTE}, {MARKED_CTE},
hits AS (SELECT event_time // 3600 * 3600 AS hour_start, ip, url, count(*) AS n FROM marked WHERE is_bot GROUP BY ALL)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY sum(n) DESC, ip) AS place,
       ip,
       sum(n)::BIGINT AS bot_requests,
       first(url ORDER BY n DESC, url) FILTER (url IS NOT NULL) AS top_url
FROM hits
GROUP BY hour_start, ip
QUALIFY place <= 10
"""

TRAFFIC_ROLLUP = f"""
WITH {REQUESTS_CTE}, {MARKED_CTE},
placed AS (
    SELECT ip, is_bot,
           lower(regexp_extract(coalesce(url, ''), '^[Hh][Tt][Tt][Pp][Ss]?://([A-Za-z0-9.-]*)', 1)) AS site,
           strftime(make_timestamp(event_time * 1000000), '%Y-%m-%d %H') AS hour_text
    FROM marked
)
SELECT coalesce(site, '*') AS host, coalesce(hour_text, '*') AS period,
       count(*) AS requests, count(DISTINCT ip) AS ips,
       count(*) FILTER (is_bot) AS bot_requests, count(DISTINCT ip) FILTER (is_bot) AS bot_ips
FROM placed
GROUP BY CUBE (site, hour_text)
HAVING count(*) > 0
"""

IP_PROFILES = f"""
WITH {REQUESTS_CTE}, {WINDOWS_CTE},
spaced AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) AS gap FROM requests),
bursts AS (
    SELECT ip, count(*) AS active_windows, count(*) FILTER (requests >= 20) AS bot_windows, max(requests) AS peak
    FROM windows
    GROUP BY ip
)
SELECT ip, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS requests,
       count(*) FILTER (event_type = 'click') AS clicks, count(DISTINCT url) AS urls,
       active_windows, bot_windows, peak, median(gap::DOUBLE) AS median_gap
FROM spaced JOIN bursts USING (ip)
GROUP BY ALL
"""
