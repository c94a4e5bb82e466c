"""Visitor reports in DuckDB SQL."""

from campustally.records.records_sql import HITS, LOCATED_HITS

HOME_PROVINCES = f"""
WITH {LOCATED_HITS}
SELECT visitor, first(province ORDER BY hits DESC, province) AS province, max(hits) AS n,
    sum(hits)::BIGINT AS total, count(*) AS provinces
FROM (SELECT visitor, province, count(*) AS hits FROM located GROUP BY ALL)
WHERE visitor IS NOT NULL AND province IS NOT NULL
GROUP BY visitor
"""


def with_sessions(table: str) -> str:
    """Build a subquery that deduplicates the requests in ``table`` and adds a ``session`` number.

    Requests without a visitor or a timestamp are dropped.
    """
    over_clause = "OVER (PARTITION BY visitor ORDER BY request_time, line_id)"
    return f"""(
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) {over_clause} AS session
        FROM (
            SELECT *, request_time - lag(request_time) {over_clause} AS pause
            FROM (SELECT DISTINCT * FROM {table})
            WHERE visitor IS NOT NULL AND request_time IS NOT NULL
        )
    )"""


LOCATED_SESSIONS = f"""
WITH {LOCATED_HITS}
SELECT visitor, min(request_time) AS started_at, max(request_time) AS ended_at, count(*) AS n,
    first(province ORDER BY request_time, line_id) AS province,
    first(subject ORDER BY request_time, line_id) AS subject
FROM {with_sessions("located")}
GROUP BY visitor, session
"""

VISITOR_GROUPS = f"""
WITH RECURSIVE {HITS},
uses AS MATERIALIZED (SELECT DISTINCT visitor, ip_num FROM hits WHERE visitor IS NOT NULL),
lowest (visitor, group_id) USING KEY (visitor) AS (
    SELECT DISTINCT visitor, visitor FROM uses
    UNION ALL
    SELECT uses.visitor, min(offers.group_id)
    FROM (
        SELECT ip_num, min(group_id) AS group_id FROM lowest JOIN uses USING (visitor) GROUP BY ALL
    ) offers
    JOIN uses USING (ip_num)
    JOIN recurring.lowest known ON known.visitor = uses.visitor
    WHERE offers.group_id < known.group_id
    GROUP BY uses.visitor
)
SELECT visitor, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
"""
