"""DuckDB reference queries for geometric means."""

from campustally.records.records_sql import MEASUREMENTS

COUNT_AND_MEAN = """
    count(value) AS n,
    CASE
        WHEN n = 1 THEN max(value)
        WHEN bool_or(value = 0) THEN 0
        WHEN count(*) FILTER (value < 0) % 2 = 1 THEN 'NaN'::DOUBLE
        ELSE geomean(nullif(abs(value), 0))
    END AS gm"""

MEANS_BY_FILE = f"""
WITH {MEASUREMENTS} SELECT file_name, {COUNT_AND_MEAN} FROM measurements GROUP BY file_name
"""
