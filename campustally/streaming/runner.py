"""Helpers for reading raw tables as streams and running streaming queries to completion."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from campustally.sources.folders import Folder
from campustally.sources.stored import StoredTable
from campustally.sources.tables import SCHEMAS, table_path

# RocksDB with changelog checkpointing lets state grow far beyond executor memory.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a stream.

    With ``every`` set to an interval such as ``"1 minute"``, the stream runs until stopped. Without
    it, the stream processes the available data and ends. ``files_per_batch`` caps the batch size.
    """

    every: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = Pace()


def stream_table(
    spark: SparkSession, data_dir: str, name: str, config: Pace
) -> DataFrame:
    """Read a raw table as a streaming file source."""
    path = table_path(data_dir, name)
    if Folder(spark, path).is_file():
        # The file source requires a folder or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=config.files_per_batch
    )
    return reader.schema(SCHEMAS[name]).parquet(path)


def run_streams(
    spark: SparkSession, folder: str, config: Pace, **writers: DataStreamWriter
) -> None:
    """Run the named ``writers`` concurrently until all terminate. If one fails, stop them all."""
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    queries = []
    try:
        with _use_state_defaults(spark):
            for name, writer in writers.items():
                checkpoint = f"{folder}/checkpoints/{name}"
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def build_update_writer(
    aggregated_df: DataFrame,
    table: StoredTable,
    commit: Callable[[int, DataFrame], None],
) -> DataStreamWriter:
    """Build an update-mode writer that passes each batch's updated aggregates to ``commit``."""

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # This replayed batch is already committed, but Spark must run it to rebuild its state.
            updates_df.write.format("noop").mode("append").save()
        else:
            commit(batch_id, updates_df)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch)


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; queries copy them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
