"""Policies for handling lines that fail to parse."""

from __future__ import annotations

import logging
import threading
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campustally.functions.columns import with_pushdown_barrier
from campustally.operators.ranking import count_by
from campustally.sources.scratch import materialize, new_scratch_folder
from campustally.sources.sinks import write_parquet

ACTIONS = ("set_aside", "skip", "fail")

_APPEND_LOCK = threading.Lock()

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BadLines:
    """A policy for malformed lines.

    ``set_aside`` quarantines them by appending ``problem, line, n`` rows to the Parquet ``folder``;
    if no folder is given, it uses a new one under ``spark.checkpoint.dir`` and logs the path.
    ``skip`` drops them. ``fail`` aborts the job on the first one and includes it in the error.
    """

    action: str = "set_aside"
    folder: str | None = None

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(
                f"the action must be one of {ACTIONS}, not {self.action!r}"
            )

    def screen(self, parsed: DataFrame) -> DataFrame:
        """Apply the policy and return the valid rows, without ``line`` and ``problem``.

        Quarantining runs eagerly and requires an extra pass over the input.
        """
        is_valid = F.col("problem").isNull()
        if self.action == "fail":
            error_message = F.format_string(
                "malformed line (%s): %s", "problem", "line"
            )
            validated = parsed.filter(
                F.when(is_valid, True).otherwise(F.raise_error(error_message))
            )
            # A later filter must not be pushed down past the check, where it could hide bad lines.
            return with_pushdown_barrier(validated.drop("line", "problem"))
        if self.action == "set_aside":
            self._set_aside(parsed, copies=F.count("*"))
        return parsed.filter(is_valid).drop("line", "problem")

    def store(self, parsed: DataFrame) -> DataFrame:
        """Like ``screen``, but materialize to scratch storage to parse only once.

        Best for narrow results.
        """
        if self.action != "set_aside":
            return materialize(self.screen(parsed), "parsed").rows
        return self.screen(materialize(_nullify_valid_lines(parsed), "parsed").rows)

    def count(
        self, parsed: DataFrame, *keys: str, path: str | None = None
    ) -> DataFrame:
        """Count valid rows by ``keys``, scanning the input only once, even when quarantining.

        If ``path`` is given, the counts are written there as Parquet. Rows with a null ``problem``
        count valid lines; the others count malformed lines.
        """
        if self.action != "set_aside" and not path:
            return count_by(self.screen(parsed), *keys)
        if self.action != "set_aside":
            null_string = F.lit(None).cast("string")
            parsed = self.screen(parsed).withColumns(
                {"problem": null_string, "line": null_string}
            )
        counts = count_by(_nullify_valid_lines(parsed), *keys, "problem", "line")
        counts = (
            write_parquet(counts, path) if path else materialize(counts, "tallies").rows
        )
        if self.action == "set_aside":
            self._set_aside(counts, copies=F.sum("n"))
        return SKIP.screen(counts)

    def _set_aside(self, parsed: DataFrame, copies: Column) -> None:
        folder = (
            self.folder or new_scratch_folder(parsed.sparkSession, "malformed").path
        )
        malformed = parsed.filter("problem IS NOT NULL").groupBy("problem", "line")
        # Concurrent appends to the same folder would delete each other's temporary files.
        with _APPEND_LOCK if self.folder else nullcontext():
            malformed.agg(copies.alias("n")).write.parquet(folder, mode="append")
        logger.info("Malformed lines are set aside in %s", folder)


def _nullify_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("line", F.expr("IF(problem IS NULL, NULL, line)"))


SET_ASIDE = BadLines("set_aside")
SKIP = BadLines("skip")
FAIL = BadLines("fail")
