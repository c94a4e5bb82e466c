"""Helpers for querying DataFrames as temporary SQL views."""

from pyspark.sql import DataFrame, SparkSession


def run_query(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Register ``views`` as temp views and run ``sql``. They stay available to later queries."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def register_and_read_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as a temp view and read it back with SQL."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(
        "SELECT * FROM IDENTIFIER(:view)", args={"view": view_name}
    )
