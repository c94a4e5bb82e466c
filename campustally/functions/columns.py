"""Helpers for quoting column names and avoiding recomputation of expensive columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def quoted(column: str) -> str:
    """Quote ``column`` as an identifier so that dots and spaces are treated as part of the name."""
    return "`" + column.replace("`", "``") + "`"


def with_pushdown_barrier(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Block predicate pushdown on ``columns`` (default: all) and move them to the end.

    Spark pushes a filter on a derived column down to the scan by inlining the column's expression,
    so each downstream predicate would parse the line again. Passing the columns through a
    single-row generator prevents this: they are computed once and the rows are unchanged.
    """
    columns = df.columns if columns is None else columns
    other_cols = [quoted(name) for name in df.columns if name not in columns]
    return df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(map(quoted, columns))})))"
    )
