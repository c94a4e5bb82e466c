"""Data quality checks on the raw inputs in DuckDB SQL."""

from campustally.records.records_sql import (
    COUNTRY_RECORDS,
    HITS,
    MEASUREMENTS,
    PERSONS,
    RULES,
    VISITS,
)

_VALID_RECORD_CTES = {
    "access_log": "hits",
    "ip_rules": "rules",
    "visit_log": "visits",
    "country_lines": "country_records",
    "person_lines": "persons",
    "number_lines": "measurements WHERE value IS NOT NULL",
}

_LINE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS total, count(*) FILTER (line IS NULL) AS null_lines,
        (SELECT count(*) FROM {valid_cte}) AS good
    FROM {table}""" for table, valid_cte in _VALID_RECORD_CTES.items())

REJECT_REPORT = f"""
WITH {HITS}, {RULES}, {VISITS}, {COUNTRY_RECORDS}, {PERSONS}, {MEASUREMENTS}
SELECT *, total - null_lines - good AS malformed FROM ({_LINE_COUNTS})
"""

DELIVERY_REPORT = f"""
WITH {HITS}
SELECT collector, received_at::DATE AS received_date,
    count(DISTINCT line_id) AS distinct_lines, count(*) - distinct_lines AS resent,
    count(DISTINCT line_id) FILTER (request_time IS NULL) AS untimed,
    count(DISTINCT line_id) FILTER (received_at > request_time + INTERVAL 1 HOUR) AS late,
    count(DISTINCT line_id) FILTER (received_at < request_time) AS early
FROM requests
GROUP BY collector, received_date
"""
