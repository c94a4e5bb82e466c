"""Aggregate rows into vectors using JVM-native expressions."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SPARSE = 0


def collect_sparse_vector(index_col: str, value_col: str, size: int) -> Column:
    """Aggregate a group into a sparse vector. Indices must be distinct and less than ``size``.

    Spark cannot cast a struct to a vector, so the struct is serialized to JSON and parsed back.
    """
    entries = F.sort_array(F.collect_list(F.struct(index_col, value_col)))
    vector_struct = F.struct(
        F.lit(_SPARSE).alias("type"),
        F.lit(size).alias("size"),
        entries[index_col].alias("indices"),
        entries[value_col].alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def array_sums(size: int, element_sql: str) -> Column:
    """Aggregate into an array of ``size`` sums of ``element_sql``, where ``{i}`` is the index."""
    return F.expr(
        f"array({', '.join(f'sum({element_sql.format(i=i)})' for i in range(size))})"
    )
