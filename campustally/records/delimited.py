"""Parsing for delimited lines with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campustally.functions.columns import quoted, with_pushdown_barrier
from campustally.functions.fields import parse_as_type, split_fields


def parse_delimited(
    lines: DataFrame,
    separator: str,
    schema: StructType | str,
    positions: Sequence[int] | None = None,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Parse each line's fields into the columns of ``schema`` and add ``problem``.

    Columns map to the fields at the zero-based ``positions``, by default the leading ones; other
    fields are ignored. A line is malformed if a field is missing or invalid for its type, unless
    its column is ``optional``. A parsed column replaces an input column of the same name.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if reserved := {"line", "problem"} & {name.lower() for name in schema.names}:
        raise ValueError(f"these column names are reserved: {sorted(reserved)}")
    positions = range(len(schema)) if positions is None else positions
    column_exprs, checks = {}, []
    for field, position in zip(schema, positions, strict=True):
        column_exprs[field.name] = parse_as_type(
            F.get("_fields", position), field.dataType
        )
        if field.name not in optional:
            type_name = field.dataType.simpleString()
            checks.append(
                (field.name, f"no {type_name} in field {position} ({field.name})")
            )
    fields = split_fields(F.col("line"), separator, max(positions) + 1)
    parsed = (
        lines.withColumn("_fields", fields).withColumns(column_exprs).drop("_fields")
    )
    return with_problem(with_pushdown_barrier(parsed, schema.names), checks)


def with_problem(parsed: DataFrame, checks: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``problem``, the reject reason for the first checked column that is null."""
    problem = F.when(F.col("line").isNull(), "undecodable line")
    for column, reason in checks:
        problem = problem.when(F.col(quoted(column)).isNull(), reason)
    return parsed.withColumn("problem", problem)
