"""Geometric mean implemented with built-in aggregates.

A direct product overflows after a few hundred values, so the mean is computed in log space while
tracking zeros and signs. Every component supports partial aggregation before the shuffle, so one
large group is as cheap as many small ones, in both batch and streaming queries.

The result is null for empty input and the value itself for a single value. Otherwise it is 0 if any
value is zero, NaN if the product is negative, or else the positive nth root. Nulls are ignored.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from campustally.functions.columns import quoted
from campustally.functions.fields import NUMBER_PATTERN

_LOG_SQL = "IF({x} = 0, double('-Infinity'), ln(abs(double({x}))))"
# The sum of these terms is odd if the product is negative, and 1 only for a single negative value.
_SIGN_SQL = "2 - int({x} < 0)"
# Clamp the mean to the largest absolute value to correct rounding error and prevent overflow.
_ROOT_SQL = """CASE
    WHEN {mean_log} = double('-Infinity') THEN 0D
    WHEN isnan({mean_log}) OR ({signs} % 2 = 1 AND {signs} > 1) THEN double('NaN')
    ELSE IF({signs} = 1, -1, 1) * IF({mean_log} >= ln({largest}), {largest}, exp({mean_log}))
END"""


def geometric_mean(column: str) -> Column:
    """Return the geometric mean of the named numeric column, for use in ``agg``."""
    value = quoted(column)
    magnitude = f"abs(double({value}))"
    root_sql = _ROOT_SQL.format(
        mean_log=f"avg({_LOG_SQL.format(x=value)})",
        signs=f"sum({_SIGN_SQL.format(x=value)})",
        largest=f"max({magnitude})",
    )
    return F.expr(root_sql)


def register_geometric_mean(spark: SparkSession) -> None:
    """Register the temporary SQL function ``gm`` for grouped, global or window aggregations::

        SELECT teacher, gm(avg(gm_log(score)), sum(gm_sign(score))) FROM scores GROUP BY teacher

    A SQL UDF cannot be an aggregate, and a Python UDAF would collect each group on one worker, so
    ``gm`` only finalizes the results of built-in aggregates. The signs argument can be omitted if
    no value is negative. Pass ``max(abs(score))`` as a third argument to make the mean of a single
    value exact. Use ``text_to_number(line)`` for strings that may be non-numeric.
    """
    register_text_to_number(spark)
    parameters = "mean_log DOUBLE, signs BIGINT DEFAULT 0, largest DOUBLE DEFAULT NULL"
    root_sql = _ROOT_SQL.format(mean_log="mean_log", signs="signs", largest="largest")
    definitions = {
        "gm_log(x DOUBLE)": _LOG_SQL.format(x="x"),
        "gm_sign(x DOUBLE)": _SIGN_SQL.format(x="x"),
        f"gm({parameters})": root_sql,
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def register_text_to_number(spark: SparkSession) -> None:
    """Register ``text_to_number(text)``, the SQL form of ``parse_number``, to average strings."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION text_to_number(text STRING) RETURNS DOUBLE "
        f"RETURN CASE WHEN text RLIKE r'{NUMBER_PATTERN}' "
        "AND abs(try_cast(text AS DOUBLE)) < double('Infinity') THEN try_cast(text AS DOUBLE) END"
    )
