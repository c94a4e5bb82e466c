"""Run NumPy code on size-bounded slices in Spark tasks and materialize the results."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import campustally
from campustally.llm.arrays import find_runs, start_offsets
from campustally.sources.scratch import Materialized, materialize, new_scratch_folder
from campustally.sources.sizes import shuffle_partitions

Columns = Sequence[Sequence | np.ndarray | pa.Array]

_SLICE_SIZE = 1 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def add_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *input_cols: Column | str,
    slice_size: int = _SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to ``input_cols`` as Arrow arrays.

    Each call to ``func`` receives about ``slice_size`` bytes or elements of the first input.
    """
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        _release_memory()
        slices = slice_by_size(columns[0], slice_size)
        results = (func(*(column[part] for column in columns)) for part in slices)
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so a filter on its result does not make Spark evaluate it twice.
    udf = F.arrow_udf(apply_to_slices, spark_schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    fields = {name: F.col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, udf(*input_cols)).withColumns(fields).drop(result_col)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It yields columns matching ``schema``."""
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_to_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _release_memory()
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(apply_to_partition, spark_schema)


def map_slices(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Apply ``func`` to the columns of ``df`` in slices bounded by the first column's size."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(*batch[part].columns)
            for batch in batches
            for part in slice_by_size(batch[0])
        )

    return map_partitions(df, apply_to_slices, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer column ``key``.

    Unlike ``applyInArrow``, this processes thousands of small groups per call. The caller is
    responsible for bounding the group size.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffer and buffer[0][key][0] != batch[key][0]):
                yield func(pa.concat_batches([*buffer, batch[:last_group_start]]))
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield func(pa.concat_batches(buffer))

    partitioned_df = df.repartition(shuffle_partitions(df.sparkSession), key)
    return map_partitions(
        partitioned_df.sortWithinPartitions(key), apply_to_groups, schema
    )


def slice_by_size(values: pa.Array, target_size: int = _SLICE_SIZE) -> list[slice]:
    """Split binary or list ``values`` into slices at most one value over ``target_size``."""
    length_func = pc.list_value_length if values.type.num_fields else pc.binary_length
    sizes = length_func(values).fill_null(0).to_numpy()
    starts, _ = find_runs(start_offsets(sizes) // target_size)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)])]


def store(df: DataFrame, label: str) -> Materialized:
    """Materialize ``df`` and eagerly clean up its shuffle files, which are not read again."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _release_memory() -> None:
    """Release unused Arrow memory so a reused worker does not retain earlier tasks' peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors so it does not have to be installed there."""
    sc = spark.sparkContext
    root = Path(campustally.__file__).parent
    if sc in _contexts_with_package or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(root.rglob("*.py")):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    folder = new_scratch_folder(spark, "package")
    folder.publish_bytes(f"{folder.name}.zip", buffer.getvalue())
    folder.remove_at_exit()
    sc.addPyFile(f"{folder.address}/{folder.name}.zip")
    _contexts_with_package.add(sc)
