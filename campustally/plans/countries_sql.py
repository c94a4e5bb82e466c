"""DuckDB reference queries for the country reports."""

from campustally.records.records_sql import COUNTRY_RECORDS

LABEL = "CASE code WHEN 'cn' THEN '中国' WHEN 'us' THEN '美国' WHEN 'jp' THEN '日本' ELSE '其他' END"

LABELLED_RECORDS = f"""
WITH {COUNTRY_RECORDS} SELECT line_id, {LABEL} AS label, payload FROM country_records
"""

UNKNOWN_CODES = f"""
WITH {COUNTRY_RECORDS}
SELECT code, count(*) AS n, count(*) / (SELECT count(*) FROM country_records) AS share
FROM country_records WHERE code NOT IN ('cn', 'us', 'jp') GROUP BY code
"""

TOP_PAYLOADS = f"""
SELECT label, row_number() OVER (PARTITION BY label ORDER BY n DESC, payload)::INT AS rank,
    payload, n, (sum(n) OVER (PARTITION BY label))::BIGINT AS total
FROM (SELECT label, payload, count(*) AS n FROM ({LABELLED_RECORDS}) GROUP BY ALL)
QUALIFY rank <= 3
"""
