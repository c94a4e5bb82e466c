"""Incrementally ingest a growing directory of Parquet files into a stored table.

Unprocessed files form a *file set*, which is split into batches. Each batch is committed together
with a checkpoint of the ingested files and the high-water mark within them. As a result,
late-arriving rows are never missed, applying a batch is idempotent, an interrupted job resumes
from its first uncommitted batch, and batch boundaries do not affect the result.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from campustally.sources.folders import Folder
from campustally.sources.stored import StoredTable
from campustally.sources.tables import SCHEMAS, table_path


@dataclass(frozen=True)
class IncrementalBatch:
    """A batch of ``rows`` to commit at ``position``, along with its ``progress`` checkpoint."""

    position: int
    rows: DataFrame
    progress: dict


MergeFunction = Callable[[StoredTable, IncrementalBatch], None]


class IncrementalSource:
    """An append-only raw table, split into batches on an integer or timestamp ``cursor_col``.

    Files may be deleted once ingested, but must not be modified. If a row can be redelivered with
    the same cursor value, set ``resent_key`` to deduplicate against previously ingested files.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_name: str,
        cursor_col: str,
        resent_key: str | None = None,
    ):
        self._spark = spark
        self._column = cursor_col
        self._resent_key = resent_key
        self._folder = Folder(spark, table_path(data_dir, table_name))
        self._schema = StructType.fromDDL(SCHEMAS[table_name])
        self._is_time = isinstance(self._schema[cursor_col].dataType, TimestampType)

    def pending(
        self, table: StoredTable, num_batches: int
    ) -> Iterator[IncrementalBatch]:
        """Yield uncommitted batches: the rest of any in-progress file set, then the new files."""
        if num_batches < 1:
            raise ValueError(f"there must be at least one load, not {num_batches}")
        listing = self._folder.data_files()
        position = table.position or 0
        processed, in_progress = (
            table.progress.get(state, {}) for state in ("taken", "begun")
        )
        if position and not table.progress:
            raise ValueError(
                "the stored table does not say which files it has taken; rebuild it"
            )
        tracked = processed | in_progress
        if changed := [
            name for name, size in tracked.items() if listing.get(name, size) != size
        ]:
            raise ValueError(
                f"{self._folder.address}{changed[0]} has changed since it was loaded"
            )
        new_files = {
            name: size for name, size in listing.items() if name not in tracked
        }
        for files, watermark in (in_progress, table.progress.get("through")), (
            new_files,
            None,
        ):
            if not files:
                continue
            boundaries = self._cuts(self._read(files, watermark, None), num_batches)
            for low, high in pairwise([watermark, *boundaries, None]):
                df = self._without_resent(
                    self._read(files, low, high), processed.keys() & listing
                )
                if high is None:
                    progress = {"taken": processed | files}
                else:
                    progress = {"taken": processed, "begun": files, "through": high}
                yield IncrementalBatch(position := position + 1, df, progress)
            processed = processed | files

    def _read(
        self, files: Iterable[str], low: int | None, high: int | None
    ) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(
            *map(self._folder.pattern, files)
        )
        if low is not None:
            df = df.filter(F.col(self._column) > self._value(low))
        if high is not None:
            cursor = F.col(self._column)
            df = df.filter((cursor <= self._value(high)) | cursor.isNull())
        return df

    def _cuts(self, df: DataFrame, num_batches: int) -> list[int]:
        """Compute split points for up to ``num_batches`` batches of similar size.

        Returns the inclusive upper bound of every batch except the last.
        """
        quantiles = [(i + 1) / num_batches for i in range(num_batches)]
        (bounds,) = df.agg(
            F.percentile_approx(self._number(), quantiles, 100 * num_batches)
        ).first()
        return sorted(set(bounds or []))[:-1]

    def _without_resent(self, df: DataFrame, processed_files: set[str]) -> DataFrame:
        if not (self._resent_key and processed_files):
            return df
        min_cursor, max_cursor = df.agg(
            F.min(self._number()), F.max(self._number())
        ).first()
        if min_cursor is None:
            return df
        # Parquet statistics let the scan skip data outside this batch's cursor range.
        seen_keys = self._read(processed_files, min_cursor - 1, max_cursor).select(
            self._resent_key
        )
        return df.join(seen_keys.hint("merge"), self._resent_key, "anti")

    def _number(self) -> Column:
        return F.unix_micros(self._column) if self._is_time else F.col(self._column)

    def _value(self, bound: int) -> Column:
        return F.timestamp_micros(F.lit(bound)) if self._is_time else F.lit(bound)


def apply_batch(
    table: StoredTable, batch: IncrementalBatch, merge: MergeFunction
) -> None:
    """Commit ``batch`` to ``table`` using ``merge``, skipping it if already committed."""
    if not table.holds(batch.position):
        merge(table, batch)


def apply_pending_batches(
    table: StoredTable,
    source: IncrementalSource,
    num_batches: int,
    merge: MergeFunction,
) -> DataFrame:
    """Ingest each pending file set in up to ``num_batches`` batches and return the table's rows."""
    for batch in source.pending(table, num_batches):
        apply_batch(table, batch, merge)
    return table.read()
