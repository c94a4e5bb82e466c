"""Output writers. Each fails if the target exists, unless a Spark save ``mode`` allows it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.sources.folders import Folder

_ERROR_IF_EXISTS_MODES = (None, "error", "errorifexists")
_SAFE_NAME_PATTERN = r"^[a-z0-9][a-z0-9_-]{0,63}\z"


def check_path_save_mode(spark: SparkSession, path: str, mode: str | None) -> None:
    """Fail fast, before any expensive work, if ``path`` exists and ``mode`` does not allow it."""
    if mode in _ERROR_IF_EXISTS_MODES and Folder(spark, path).exists():
        raise FileExistsError(f"{path} already exists; give a save mode to write there")


def check_table_save_mode(spark: SparkSession, table: str, mode: str | None) -> None:
    """Like ``check_path_save_mode``, but for a catalog table."""
    if mode in _ERROR_IF_EXISTS_MODES and spark.catalog.tableExists(table):
        raise FileExistsError(
            f"table {table} already exists; give a save mode to write there"
        )


def write_text(df: DataFrame, line: Column, path: str, mode: str | None = None) -> None:
    """Write one ``line`` per row to a folder of text files."""
    df.select(line).write.mode(mode).text(path)


def write_text_by_key(
    df: DataFrame,
    line: Column,
    key: str,
    order_by: str,
    path: str,
    mode: str | None = None,
) -> None:
    """Write one text file per ``key``, sorted by ``order_by``, in ``key=value`` partition folders.

    Each file is written by a single task, so use this for keys with few rows, such as a ranking.
    Values that are empty, long, upper-case or otherwise unsafe in a file name are sanitized,
    truncated and suffixed with a hash, so that folder names do not collide on any file system.
    """
    lines_df = df.select(
        _folder_name(F.col(key)).alias(key), order_by, line.alias("_line")
    )
    partitioned_df = lines_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, key
    )
    sorted_df = partitioned_df.sortWithinPartitions(key, order_by).drop(order_by)
    sorted_df.write.mode(mode).partitionBy(key).text(path)


def _folder_name(value: Column) -> Column:
    text = value.cast("string")
    sanitized = F.regexp_replace(F.left(text, F.lit(32)), "[^A-Za-z0-9_-]", "_")
    hashed_name = F.concat(sanitized, F.lit("~"), F.left(F.sha2(text, 256), F.lit(32)))
    return F.when(text.rlike(_SAFE_NAME_PATTERN), text).otherwise(hashed_name)


def write_json(df: DataFrame, path: str, mode: str | None = None) -> DataFrame:
    """Write ``df`` as JSON Lines, including null fields, and read the folder back."""
    df.write.json(path, mode=mode, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def write_parquet(df: DataFrame, path: str, mode: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read the folder back."""
    df.write.parquet(path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_catalog_table(
    df: DataFrame, table: str, mode: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Save ``df`` as a managed table in the session catalog and read it back by name."""
    if partition_by:
        # Unlike repartition, a rebalance splits a skewed partition across several tasks.
        df = df.hint("rebalance", partition_by)
    df.write.saveAsTable(table, format="parquet", mode=mode, partitionBy=partition_by)
    return df.sparkSession.read.table(table)
