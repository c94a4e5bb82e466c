"""Equi-join helpers: dictionary lookups and null-safe joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campustally.sources.scratch import materialize
from campustally.sources.tables import create_dataframe

# Lookups in a map literal are linear scans, so a hash join is faster above this size.
_MAX_INLINE_ENTRIES = 32


def dictionary_lookup(
    df: DataFrame,
    key_col: str,
    dictionary: Mapping[str, str] | DataFrame,
    default: str | None,
    label_col: str = "label",
) -> DataFrame:
    """Add ``label_col`` with the dictionary value for ``key_col``, or ``default`` if missing.

    Keys are matched exactly and the row count is preserved. ``dictionary`` is a mapping or a
    two-column (key, value) DataFrame. Duplicate keys resolve to their minimum value.
    """
    if isinstance(dictionary, Mapping):
        if 0 < len(dictionary) <= _MAX_INLINE_ENTRIES:
            lookup = F.create_map(
                *[F.lit(text) for pair in dictionary.items() for text in pair]
            )
            return df.withColumn(
                label_col, F.coalesce(lookup[F.col(key_col)], F.lit(default))
            )
        dictionary = create_dataframe(
            df.sparkSession, dictionary.items(), "key string, value string"
        )
    lookup = (
        dictionary.toDF("_key", "_value")
        .groupBy("_key")
        .agg(F.min("_value").alias("_value"))
    )
    joined = df.join(
        materialize(lookup, "dictionary").for_join(),
        F.col(key_col) == F.col("_key"),
        "left",
    )
    return joined.withColumn(label_col, F.coalesce("_value", F.lit(default))).drop(
        "_key", "_value"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``join_keys``, treating null keys as equal."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
