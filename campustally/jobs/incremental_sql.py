"""DuckDB SQL for the expected contents of the incremental tables once all data is loaded."""

from campustally.records.records_sql import (
    LOCATED_HITS,
    PERSONS,
    to_utc_sql,
    explode_words_sql,
)

DATED_WORD_COUNTS = f"""
SELECT word, count(*) AS n, {to_utc_sql("min(received_at)")} AS first_seen,
    {to_utc_sql("max(received_at)")} AS last_seen
FROM {explode_words_sql("text_lines")}
GROUP BY word
"""

DAILY_PROVINCE_HITS = f"""
WITH {LOCATED_HITS}
SELECT request_time::DATE AS request_date, province, count(DISTINCT line_id) AS n
FROM located WHERE request_time IS NOT NULL GROUP BY ALL
"""

CURRENT_PERSONS = f"""
WITH {PERSONS}
SELECT id, name, age, fv, exported_at
FROM persons
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, line_id DESC) = 1
"""
