"""DuckDB reference queries for the access log streams' output after all input is processed."""

from campustally.plans.visitors_sql import with_sessions
from campustally.records.records_sql import HITS, LOCATED_HITS

HOURLY_PROVINCE_HITS = f"""
WITH {LOCATED_HITS}
SELECT date_trunc('hour', request_time) AS hour_start, province, count(DISTINCT line_id) AS n
FROM located WHERE request_time IS NOT NULL GROUP BY ALL
"""

ADDRESS_BURSTS = f"""
WITH {HITS}
SELECT ip_num, date_trunc('minute', request_time) - to_minutes(back) AS window_start,
    count(DISTINCT line_id) AS n
FROM (SELECT *, unnest(range(5)) AS back FROM hits WHERE request_time IS NOT NULL)
GROUP BY ALL
HAVING n >= 50
"""

VISITOR_SESSIONS = f"""
WITH {HITS}
SELECT visitor, min(request_time) AS started_at, max(request_time) AS ended_at, count(*) AS n
FROM {with_sessions("requests")}
GROUP BY visitor, session
"""
