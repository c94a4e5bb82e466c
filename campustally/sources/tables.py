"""The school's raw tables, each stored as a Parquet file or folder under one data folder."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from campustally.sources.folders import Folder

_MAX_ROW_GROUP_BYTES = 256 * 1024 * 1024

SCHEMAS = {
    "access_log": "line_id bigint, collector string, received_at timestamp_ltz, line string",
    "ip_rules": "line_id bigint, line string",
    "visit_log": "line_id bigint, logged_at timestamp_ltz, line string",
    "text_lines": "line_id bigint, file_name string, received_at timestamp_ltz, line string",
    "country_lines": "line_id bigint, line string",
    "person_lines": "line_id bigint, exported_at timestamp_ltz, line string",
    "number_lines": "line_id bigint, file_name string, line string",
    "documents": "doc_id bigint, text string",
    "students": (
        "student_id bigint, full_name string, age int, country_code string, "
        "balance decimal(12,2), enrolled_on date, updated_at timestamp_ltz, remark string"
    ),
    "course_scores": (
        "score_id bigint, student_id bigint, subject string, teacher string, "
        "study_hours double, score double, taken_at timestamp_ltz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a raw table and repartition it if small, to parallelize expensive per-row work."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df``, read from ``path``, if it is small and has fewer files than cores.

    A small table may be a single Parquet row group, which would be processed by a single task, so
    its rows are distributed across all cores. A large table is returned unchanged.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < num_cores
        and Folder(spark, path).size() <= _MAX_ROW_GROUP_BYTES
    ):
        return df.repartition(num_cores)
    return df


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory ``rows``, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
