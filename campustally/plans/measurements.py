"""Reports on measurement files containing one number per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.geomean import geometric_mean
from campustally.records.formats import parse_numbers
from campustally.sources.tables import read_table


def compute_geomeans_by_file(lines: DataFrame) -> DataFrame:
    """Return the value count ``n`` and geometric mean ``gm`` for each ``file_name``."""
    by_file = parse_numbers(lines).groupBy("file_name")
    return by_file.agg(F.count("value").alias("n"), geometric_mean("value").alias("gm"))


def geometric_mean_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's geometric mean, or null if the file has no numeric values."""
    return compute_geomeans_by_file(read_table(spark, data_dir, "number_lines"))
