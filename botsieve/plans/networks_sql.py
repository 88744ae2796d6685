"""DuckDB reference SQL for the network queries."""

from botsieve.plans.shared_sql import REQUESTS_CTE, WINDOWS_CTE

_LOCKSTEP_PAIRS_CTE = """
visits AS (SELECT DISTINCT url, window_start, ip FROM requests WHERE url IS NOT NULL),
quiet AS (FROM visits QUALIFY count(*) OVER (PARTITION BY url, window_start) <= 50),
evidence AS (SELECT *, count(*) OVER (PARTITION BY ip) AS cells FROM quiet),
pairs AS (
    SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_cells, count(DISTINCT url) AS shared_urls
    FROM evidence a JOIN evidence b USING (url, window_start)
    WHERE a.ip < b.ip
    GROUP BY a.ip, b.ip, a.cells, b.cells
    HAVING count(*) >= 3 AND 5 * count(*) >= a.cells AND 5 * count(*) >= b.cells
)"""

LOCKSTEP_IP_PAIRS = f"WITH {REQUESTS_CTE}, {_LOCKSTEP_PAIRS_CTE} SELECT * FROM pairs"

BOTNET_COMPONENTS = f"""
WITH RECURSIVE {REQUESTS_CTE}, {WINDOWS_CTE}, {_LOCKSTEP_PAIRS_CTE},
edges AS (SELECT ip_a, ip_b FROM pairs UNION SELECT ip_b, ip_a FROM pairs),
reach(ip, other) AS (
    SELECT ip_a, ip_a FROM edges
    UNION
    SELECT ip, ip_b FROM reach JOIN edges ON other = ip_a
)
SELECT r.ip, min(other) AS botnet, count(*) AS members, count(*) FILTER (peak >= 20) AS flagged_members
FROM reach r JOIN peaks p ON p.ip = r.other
GROUP BY r.ip
"""

SUSPICION_SPREAD = f"""
WITH RECURSIVE {REQUESTS_CTE}, {WINDOWS_CTE},
links AS (SELECT DISTINCT ip, url FROM requests WHERE url IS NOT NULL),
scores(step, ip, score) AS (
    SELECT 0, ip, (peak >= 20)::DOUBLE FROM peaks
    UNION ALL
    SELECT step + 1, ip, avg(if(peak >= 20, 1, score))
    FROM (SELECT step, url, avg(score) AS score FROM scores JOIN links USING (ip) WHERE step < 10 GROUP BY step, url)
    JOIN links USING (url)
    JOIN peaks USING (ip)
    GROUP BY step, ip
)
SELECT ip, peak >= 20 AS is_seed, arg_max(score, step) AS score FROM scores JOIN peaks USING (ip) GROUP BY ALL
"""
