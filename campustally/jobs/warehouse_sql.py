"""DuckDB SQL for the expected contents of the warehouse tables."""

from campustally.records.records_sql import HITS, to_utc_sql

EXAM_RESULTS = (
    f"SELECT * REPLACE ({to_utc_sql('taken_at')} AS taken_at) FROM course_scores"
)

TYPED_ACCESS_LOG = f"""
WITH {HITS}
SELECT DISTINCT line_id, request_time, request_time::DATE AS request_date, ip_num, subject, teacher,
    status, bytes_sent, millis, visitor
FROM hits
WHERE request_time IS NOT NULL
"""

RECONCILED_RESULTS = f"""
SELECT *, CASE
    WHEN count(*) OVER (PARTITION BY score_id) > 1 THEN 'conflict'
    WHEN student_id IN (SELECT student_id FROM students) THEN 'ok'
    ELSE 'no_student'
END AS status
FROM (SELECT *, count(*) AS n FROM ({EXAM_RESULTS}) GROUP BY ALL)
"""
