"""DuckDB SQL equivalent of the visit stream's output after all input is processed."""

from campustally.records.records_sql import VISITS

DISTINCT_VISITS = (
    f"WITH {VISITS} SELECT DISTINCT line_id, logged_at, subject, teacher FROM visits"
)
