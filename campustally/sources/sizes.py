"""In-memory row size estimates and broadcast threshold checks."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from campustally.functions.columns import quoted

BROADCAST_LIMIT = "spark.campustally.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024

_SLOT_BYTES = 8


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of ``size_bytes`` is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_LIMIT))
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, to pass explicitly where Spark must not coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_bytes(schema: StructType) -> Column:
    """Estimate a row's uncompressed size in bytes. File sizes can understate it by 100x."""
    sizes = (
        _value_bytes(F.col(quoted(field.name)), field.dataType) for field in schema
    )
    return sum(sizes, F.lit(_SLOT_BYTES).cast("long"))


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + _SLOT_BYTES
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[f.name], f.dataType) for f in data_type), _SLOT_BYTES
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        total = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _value_bytes(x, element_type)
        )
        return F.coalesce(total, F.lit(0)) + _SLOT_BYTES
    if isinstance(data_type, MapType):
        key_bytes = _value_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    return _SLOT_BYTES
