"""Exam result reports in DuckDB SQL."""

from campustally.plans.countries_sql import LABEL
from campustally.plans.measurements_sql import COUNT_AND_MEAN
from campustally.plans.visits_sql import VISIT_COUNTS

_GRADED = "graded AS (SELECT * FROM course_scores WHERE score BETWEEN 0 AND 100)"

STUDENT_GEOMEANS = f"""
SELECT student_id, {COUNT_AND_MEAN}
FROM (SELECT student_id, CASE WHEN isfinite(score) THEN score END AS value FROM course_scores)
GROUP BY student_id
"""

TOP_STUDENTS = f"""
WITH {_GRADED},
results AS (
    SELECT subject, student_id, full_name, max(score) AS best_score,
        count(DISTINCT score_id) AS exams
    FROM graded JOIN students USING (student_id)
    WHERE subject IS NOT NULL
    GROUP BY ALL
)
SELECT subject,
    row_number() OVER (PARTITION BY subject ORDER BY best_score DESC, exams DESC, student_id)::INT
        AS rank,
    student_id, full_name, best_score, exams
FROM results
QUALIFY rank <= 3
"""

COUNTRY_SUBJECT_SCORES = f"""
WITH {_GRADED}
SELECT {LABEL} AS label, subject, count(*) AS n,
    count(DISTINCT student_id) AS student_count, avg(score) AS mean_score
FROM graded LEFT JOIN (SELECT student_id, country_code AS code FROM students) USING (student_id)
GROUP BY ALL
"""

VISITS_AND_SCORES = f"""
WITH {_GRADED},
results AS (
    SELECT subject, teacher, count(*) AS results, avg(score) AS mean_score
    FROM graded WHERE subject IS NOT NULL AND teacher IS NOT NULL GROUP BY ALL
)
SELECT subject, teacher, coalesce(n, 0) AS visits, coalesce(results, 0) AS graded, mean_score
FROM ({VISIT_COUNTS}) FULL JOIN results USING (subject, teacher)
"""
