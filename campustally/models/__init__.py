"""ML jobs over the raw tables. Each fits its model on Spark and returns its predictions."""

from datetime import UTC, datetime

# By default, forecasting jobs train on data before this timestamp.
DEFAULT_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)
