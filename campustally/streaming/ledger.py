"""Streaming deduplication that handles arbitrarily late duplicates.

``dropDuplicates`` without a watermark would keep every id in streaming state indefinitely, and
would shuffle all duplicates of a line to one task. Instead, processed lines are kept in a
*ledger*, a stored table partitioned by day. Duplicates share the original timestamp, so a batch is
checked only against the partitions for its own days, and its cost does not grow with the history.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from campustally.sources.scratch import Materialized, materialize
from campustally.sources.stored import StoredTable

NewRowsCallback = Callable[[int, Materialized, list[date | None]], None]


def build_dedup_writer(
    stream_df: DataFrame,
    ledger: StoredTable,
    before_commit: NewRowsCallback | None = None,
) -> DataStreamWriter:
    """Build a writer that appends ``stream_df`` to ``ledger``, deduplicating by ``line_id``.

    ``before_commit`` is called with the batch id, the new rows and their days. It must be
    idempotent: if the job stops before the commit, it is called again with the same arguments.
    """

    def commit_batch(
        batch_id: int, new_records: Materialized, days: list[date | None]
    ) -> None:
        if before_commit:
            before_commit(batch_id, new_records, days)
        ledger.append(batch_id, new_records.rows)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if ledger.holds(batch_id):
            return
        with materialize(batch_df.distinct(), "batch") as incoming:
            by_day = incoming.rows.groupBy(ledger.partition_column)
            id_ranges = by_day.agg(F.min("line_id"), F.max("line_id")).collect()
            if not id_ranges:
                return
            days, min_ids, max_ids = map(list, zip(*id_ranges))
            # Ids increase in arrival order, so the range filter prunes most stored row groups.
            existing_df = ledger.read(days).filter(
                F.col("line_id").between(min(min_ids), max(max_ids))
            )
            if existing_df.isEmpty():
                commit_batch(batch_id, incoming, days)
                return
            seen_df = incoming.prefilter(existing_df, "line_id").hint("merge")
            with materialize(
                incoming.rows.join(seen_df, "line_id", "anti"), "batch"
            ) as new_records:
                commit_batch(batch_id, new_records, days)

    return stream_df.select(*ledger.schema.names).writeStream.foreachBatch(
        process_batch
    )
