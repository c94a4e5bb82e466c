"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss and has a known size. The library
checks that size before broadcasting any table that grows with the input.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from campustally.sources.folders import ManagedFolder
from campustally.sources.sizes import fits_broadcast, row_bytes

CHECKPOINT_DIR = "spark.checkpoint.dir"


def new_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """A new, not yet created folder under ``spark.checkpoint.dir``."""
    return ManagedFolder(spark, _get_scratch_root(spark), prefix)


def new_scratch_table_name(spark: SparkSession, name: str) -> str:
    """Create a database in a new scratch folder and return a qualified table name within it."""
    folder = new_scratch_folder(spark, "campustally")
    database = folder.name.replace("-", "_")
    location = folder.path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    return f"{database}.{name}"


def _get_scratch_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return root


class Materialized:
    """A DataFrame written to scratch storage. Its row count and size are computed lazily."""

    def __init__(self, df: DataFrame, folder: ManagedFolder):
        self.rows = df
        self._folder = folder

    @cached_property
    def _extent(self) -> Row:
        return self.rows.agg(
            F.count("*"), F.sum(row_bytes(self.rows.schema))
        ).collect()[0]

    @property
    def count(self) -> int:
        return self._extent[0]

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.rows.sparkSession, self._extent[1] or 0)

    def for_join(self, df: DataFrame | None = None) -> DataFrame:
        """Return this table, or a ``df`` no larger than it, hinted as the lookup side of a join.

        Use a broadcast join if the measured size allows. Otherwise use a sort-merge join over
        two plain shuffles, the plan shape that adaptive query execution needs to handle skew.
        """
        return (self.rows if df is None else df).hint(
            "broadcast" if self.is_small else "merge"
        )

    def prefilter(self, df: DataFrame, join_key: str) -> DataFrame:
        """Semi-join ``df`` to this table if the table can be broadcast, else return ``df``."""
        if not self.is_small:
            return df
        return df.join(F.broadcast(self.rows.select(join_key)), join_key, "semi")

    def replaced_by(self, df: DataFrame) -> Materialized:
        """Materialize ``df``, which may depend on this table, and then discard this table."""
        with self:
            return materialize(df, "iteration")

    def discard(self) -> None:
        """Free the storage now rather than at exit. The rows can no longer be read."""
        self._folder.remove()

    def __enter__(self) -> Materialized:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def materialize(df: DataFrame, prefix: str) -> Materialized:
    """Eagerly write ``df`` to a scratch folder that is deleted on application exit."""
    spark = df.sparkSession
    folder = new_scratch_folder(spark, prefix)
    df.write.parquet(folder.path)
    folder.remove_at_exit()
    return Materialized(spark.read.schema(df.schema).parquet(folder.path), folder)
