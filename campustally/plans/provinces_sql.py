"""Traffic geolocation reports in DuckDB SQL."""

from campustally.records.records_sql import HITS, LOCATED_HITS, RULES

ADDRESS_NUMBERS = f"WITH {HITS} SELECT line_id, ip, ip_num FROM requests"

RANGE_MATCHES = f"""
WITH {HITS}, {RULES}
SELECT hits.line_id, ip_num, rules.line_id AS rule_line_id, province
FROM hits JOIN rules ON ip_num BETWEEN start_num AND end_num
"""

HIT_PROVINCES = f"WITH {LOCATED_HITS} SELECT line_id, ip_num, province FROM located"

PROVINCE_HITS = (
    f"SELECT province, count(*) AS n FROM ({HIT_PROVINCES}) GROUP BY province"
)

TOP_TEACHERS_PER_PROVINCE = f"""
WITH {LOCATED_HITS}
SELECT province, subject,
    row_number() OVER (PARTITION BY province, subject ORDER BY n DESC, teacher)::INT AS rank,
    teacher, n
FROM (SELECT province, subject, teacher, count(*) AS n FROM located GROUP BY ALL)
WHERE subject IS NOT NULL
QUALIFY rank <= 3
"""

SUBJECT_SHARES = f"""
WITH {LOCATED_HITS}
SELECT province, subject, n, n / sum(n) OVER (PARTITION BY province) AS share,
    share / (sum(n) OVER (PARTITION BY subject) / sum(n) OVER ()) AS lift
FROM (SELECT province, subject, count(*) AS n FROM located GROUP BY ALL)
WHERE subject IS NOT NULL
"""

CITY_TOTALS = f"""
WITH {LOCATED_HITS}
SELECT 'city' AS level, province, city, count(*) AS n, count(DISTINCT ip_num) AS addresses
FROM located GROUP BY province, city
UNION ALL
SELECT 'province', province, NULL, count(*), count(DISTINCT ip_num) FROM located GROUP BY province
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(DISTINCT ip_num) FROM located
"""

TOP_ADDRESSES = f"""
WITH {LOCATED_HITS}
SELECT province, row_number() OVER (PARTITION BY province ORDER BY n DESC, ip_num)::INT AS rank,
    ip_num, n, n / sum(n) OVER (PARTITION BY province) AS share
FROM (SELECT province, ip_num, count(*) AS n FROM located GROUP BY ALL)
QUALIFY rank <= 3
"""

RESPONSE_GEOMEANS = f"""
WITH {LOCATED_HITS}
SELECT province, count(*) AS n, count(*) FILTER (millis > 0) AS timed,
    geomean(CASE WHEN millis > 0 THEN millis END) AS gm_millis
FROM located GROUP BY province
"""

COLLECTOR_SLOWNESS = f"""
WITH {LOCATED_HITS}
SELECT collector, count(*) AS n, geomean(millis) AS gm_millis, geomean(millis / usual) AS slowness
FROM (
    SELECT *, exp(avg(ln(millis)) OVER (PARTITION BY province)) AS usual
    FROM located WHERE millis > 0
)
GROUP BY collector
"""
