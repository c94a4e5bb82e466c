"""A Parquet table with atomic commits for incremental and streaming jobs.

Plain Parquet cannot be overwritten while it is being read, and a job that fails during an
overwrite loses data. Each update therefore writes new files, then publishes a small commit that
lists the table's current files and the input offset (``position``) that they reflect::

    commits/0000000007.json
    data/write=7-<id>/request_date=2025-03-09/part-....parquet

A job that fails before the commit leaves the table unchanged; one that fails after it finds the
position already committed on restart. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campustally.sources.folders import Folder, ManagedFolder
from campustally.sources.tables import create_dataframe

_COMPACTION_THRESHOLD = 16
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Combine = Callable[[DataFrame], DataFrame]
Partitions = Iterable[date | int | None]


def keep_latest_by(*keys: str) -> Combine:
    """Keep the latest row per key. Counts only increase, so it is the one with the highest ``n``."""

    def deduplicate(rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in (*keys, "n")]
        latest_values = [F.max_by(name, "n").alias(name) for name in value_columns]
        return rows.groupBy(*keys).agg(F.max("n").alias("n"), *latest_values)

    return deduplicate


def net_counts(rows: DataFrame) -> DataFrame:
    """Sum ``n`` by all other columns and drop zero totals, so a copy with ``-n`` retracts a row."""
    keys = [name for name in rows.columns if name != "n"]
    return rows.groupBy(*keys).agg(F.sum("n").alias("n")).filter("n <> 0")


class StoredTable:
    """A table at ``path``, optionally partitioned by a date or integer ``partition_column``.

    If appended rows supersede earlier ones, ``combine`` merges the rows of several writes into
    the current state. It is applied on read and during compaction.
    A writer may commit ``progress`` metadata with the rows and retrieve it in a later run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_column: str | None = None,
        combine: Combine | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_column = partition_column
        self._combine = combine
        self._data = f"{path}/data"
        self._commits = Folder(spark, f"{path}/commits")
        self._own_writes: list[ManagedFolder] = []
        commit = next(_read_commits_newest_first(self._commits), {})
        self.position: int | None = commit.get("position")
        self.progress: dict = commit.get("progress") or {}
        self._version: int = commit.get("version", 0)
        self._writes: dict[str, list[str]] = commit.get("partitions", {})

    def holds(self, position: int) -> bool:
        """Return whether the input up to ``position`` has already been committed."""
        return self.position is not None and position <= self.position

    def read(self, partition_values: Partitions | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given ``partition_values``."""
        return self._read(self._partitions(partition_values))

    def replace(
        self,
        position: int,
        rows: DataFrame,
        partition_values: Partitions | None = None,
        progress: dict | None = None,
    ) -> None:
        """Overwrite the table with ``rows``, or only the ``partition_values`` they belong to."""
        self._commit(position, rows, self._partitions(partition_values), progress)

    def append(
        self, position: int, rows: DataFrame, progress: dict | None = None
    ) -> None:
        """Append ``rows`` and compact any partitions that have accumulated many small writes."""
        to_compact = {
            p
            for p, names in self._writes.items()
            if len(names) >= _COMPACTION_THRESHOLD
        }
        output_df = rows.select(*self.schema.names)
        if to_compact:
            output_df = output_df.union(self._read(to_compact))
            output_df = self._combine(output_df) if self._combine else output_df
        self._commit(position, output_df, to_compact, progress)

    def _partitions(self, partition_values: Partitions | None) -> set[str]:
        if partition_values is None:
            return set(self._writes)
        values = (
            _NULL_PARTITION if value is None else value for value in partition_values
        )
        return {f"{self.partition_column}={value}" for value in values} & set(
            self._writes
        )

    def _read(self, partitions: set[str]) -> DataFrame:
        paths = [
            f"{self._data}/{name}/{p}"
            for p in sorted(partitions)
            for name in self._writes[p]
        ]
        if not paths:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*nulls).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self._data)
        rows = reader.parquet(*paths).select(*self.schema.names)
        if self._combine and len(paths) > len(partitions):
            rows = self._combine(rows).select(*self.schema.names)
        return rows

    def _commit(
        self,
        position: int,
        rows: DataFrame,
        replaced_partitions: set[str],
        progress: dict | None,
    ) -> None:
        if self.holds(position):
            raise ValueError(
                f"position {position} is not after the stored {self.position}"
            )
        version = self._version + 1
        write_folder = ManagedFolder(self.spark, self._data, f"write={version}")
        writes = {
            p: names
            for p, names in self._writes.items()
            if p not in replaced_partitions
        }
        for partition in self._write(rows.select(*self.schema.names), write_folder):
            writes[partition] = [*writes.get(partition, []), write_folder.name]
        commit = dict(
            version=version, position=position, partitions=writes, progress=progress
        )
        self._commits.publish_text(f"{version:010d}.json", json.dumps(commit))
        self._own_writes.append(write_folder)
        # Retain the previous version, since a concurrent reader may still be using it.
        self._remove_own_writes_except(
            set().union(*writes.values(), *self._writes.values())
        )
        self._version, self._writes = version, writes
        self.position, self.progress = position, progress or {}

    def _write(self, rows: DataFrame, folder: ManagedFolder) -> list[str]:
        if self.partition_column is None:
            rows.write.parquet(folder.path)
            return [""]
        rebalanced_df = rows.hint("rebalance", self.partition_column)
        rebalanced_df.write.parquet(folder.path, partitionBy=self.partition_column)
        return [
            name
            for name in folder.names()
            if name.startswith(f"{self.partition_column}=")
        ]

    def _remove_own_writes_except(self, retained: set[str]) -> None:
        for folder in self._own_writes:
            if folder.name not in retained:
                folder.remove()
        self._own_writes = [
            folder for folder in self._own_writes if folder.name in retained
        ]


def superseded_folders(spark: SparkSession, table_folder: str) -> DataFrame:
    """List the folders of a stored table that can be deleted, with their size in bytes.

    These are referenced by older commits but not by the latest two. A run deletes only its own
    writes, so superseded folders from earlier runs are left for the storage owner to clean up.
    """
    commits = _read_commits_newest_first(Folder(spark, f"{table_folder}/commits"))
    writes_by_commit = [
        set().union(*commit["partitions"].values()) for commit in commits
    ]
    superseded = set().union(*writes_by_commit[2:]).difference(*writes_by_commit[:2])
    folders = (
        Folder(spark, f"{table_folder}/data/{name}") for name in sorted(superseded)
    )
    rows = [(folder.address, folder.size()) for folder in folders if folder.exists()]
    return create_dataframe(spark, rows, "path string, size bigint")


def _read_commits_newest_first(commits_folder: Folder) -> Iterator[dict]:
    names = sorted(
        (name for name in commits_folder.names() if name.endswith(".json")),
        reverse=True,
    )
    return (json.loads(commits_folder.read_text(name)) for name in names)
