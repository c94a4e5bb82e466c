"""URL log reports in DuckDB SQL."""

from campustally.records.records_sql import VISITS

URL_PARTS = f"WITH {VISITS} SELECT line_id, subject, teacher FROM url_lines"

LISTED_VISITS = f"""
WITH {VISITS}
SELECT line_id AS visit_id, logged_at AS visited_at, subject, teacher
FROM visits
WHERE subject IN ('bigdata', 'java', 'php')
"""

DISTINCT_SUBJECTS = f"WITH {VISITS} SELECT DISTINCT subject FROM visits"

VISIT_COUNTS = (
    f"WITH {VISITS} SELECT subject, teacher, count(*) AS n FROM visits GROUP BY ALL"
)

TOP_TEACHERS = f"""
SELECT subject, row_number() OVER (PARTITION BY subject ORDER BY n DESC, teacher)::INT AS rank,
    teacher, n
FROM ({VISIT_COUNTS})
QUALIFY rank <= 3
"""

VISIT_REPORTS = f"""
WITH {VISITS}
SELECT 'subject' AS report, subject AS item, count(*) AS n, count(DISTINCT teacher) AS pairs
FROM visits GROUP BY subject
UNION ALL
SELECT 'teacher', teacher, count(*), count(DISTINCT subject) FROM visits GROUP BY teacher
UNION ALL
SELECT 'all', '', count(*), count(DISTINCT (subject, teacher)) FROM visits
"""

WEEKLY_TEACHER_RANKS = f"""
WITH {VISITS},
weekly AS (
    SELECT date_trunc('week', logged_at)::DATE AS week_start, subject, teacher, count(*) AS n
    FROM visits WHERE logged_at IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY week_start, subject ORDER BY n DESC, teacher)::INT AS rank
    FROM weekly
)
SELECT a.week_start, a.subject, a.rank, a.teacher, a.n, b.rank AS previous_rank
FROM ranked a
LEFT JOIN ranked b
    ON b.week_start = a.week_start - 7 AND b.subject = a.subject AND b.teacher = a.teacher
WHERE a.rank <= 3
"""
