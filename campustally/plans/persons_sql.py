"""Person reports in DuckDB SQL."""

from campustally.records.records_sql import PERSONS

TYPED_PERSONS = f"WITH {PERSONS} SELECT id, name, age, fv FROM persons"

PERSONS_IN_SCORE_ORDER = f"""
WITH {PERSONS}
SELECT row_number() OVER (ORDER BY fv, line_id) AS place, line_id, id, name, age, fv FROM persons
"""

TOP_PERSONS_PER_AGE = f"""
WITH {PERSONS},
best AS (
    SELECT * FROM persons
    QUALIFY row_number() OVER (PARTITION BY age, id ORDER BY fv DESC, line_id) = 1
)
SELECT age, row_number() OVER (PARTITION BY age ORDER BY fv DESC, id)::INT AS rank, id, name, fv
FROM best
QUALIFY rank <= 3
"""
