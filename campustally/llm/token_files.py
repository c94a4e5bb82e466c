"""Read and write a corpus as one compressed token id stream, sharded into files with a manifest."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.llm.files import create_folder, open_file, publishing
from campustally.llm.tasks import Columns, map_partitions, store
from campustally.llm.texts import ordering_id, text_bytes, text_variant
from campustally.llm.token_frames import (
    CorruptFrameError,
    Document,
    decode_frame,
    encode_frame,
)
from campustally.llm.tokens import ID_TYPE, DocumentEncoder
from campustally.operators.ordering import with_running_total
from campustally.sources.folders import Folder
from campustally.sources.sizes import shuffle_partitions

_FRAMES_SCHEMA = (
    "file string, byte_offset long, n_bytes long, n_docs long, n_tokens long"
)
_DOCUMENTS_PER_BATCH = 1024


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_ids: int = 4096,
    frame_ids: int = 8 << 20,
) -> DataFrame:
    """Write each document's token ids followed by ``eos_id`` to a new folder, in document order.

    Returns the manifest, which is written last, as Parquet, and has one row per frame: ``file``,
    ``byte_offset``, ``n_bytes``, ``n_docs``, ``n_tokens`` and ``start``, its token offset in the
    full stream. A null or empty text produces only ``eos_id``. Every row is written, including
    duplicates and rows with a null id. Columns other than ``doc_id`` and ``text`` are ignored.

    Larger blocks (``block_ids`` tokens each) compress better, while smaller ones are faster to
    fetch. Each task holds one frame of about ``frame_ids`` tokens in memory at a time.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder(spark, tokenizer_path, eos_id)
    folder = create_folder(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filename = f"tokens-{TaskContext.get().partitionId():08d}.ctk"
        manifest_rows = []
        with publishing(f"{folder}/{filename}") as file:
            for documents, n_tokens in _group_into_frames(
                encoder.documents(batches), frame_ids
            ):
                frame = encode_frame(documents, encoder.vocabulary_size, block_ids)
                manifest_rows.append(
                    (filename, file.tell(), len(frame), len(documents), n_tokens)
                )
                file.write(frame)
        if manifest_rows:
            yield list(zip(*manifest_rows))

    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    sort_keys = ordering_id(), text_variant()
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with store(
        map_partitions(sorted_df, write_partition, _FRAMES_SCHEMA), "frames"
    ) as frames:
        totals_df = with_running_total(frames.rows, ["file", "byte_offset"], "n_tokens")
        start = (F.col("running_total") - F.col("n_tokens")).alias("start")
        totals_df.select(*frames.rows.columns, start).write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_FRAMES_SCHEMA}, start long").parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset ``start`` and ``ids`` (little-endian uint32).

    Frames are decoded in parallel. A corrupt frame fails the job with its file and byte offset.
    """
    manifest_df = read_manifest(spark, path).repartition(shuffle_partitions(spark))
    read_partition = partial(_read_frames, Folder(spark, path).address)
    return map_partitions(
        manifest_df, read_partition, "doc_id long, start long, ids binary"
    )


def _group_into_frames(
    documents: Iterable[Document], frame_ids: int
) -> Iterator[tuple[list[Document], int]]:
    buffer, n_tokens = [], 0
    for document in documents:
        buffer.append(document)
        n_tokens += len(document[1]) // ID_TYPE.itemsize
        if n_tokens >= frame_ids:
            yield buffer, n_tokens
            buffer, n_tokens = [], 0
    if buffer:
        yield buffer, n_tokens


def _read_frames(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for frame in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{frame['file']}") as file:
            content = file.read_at(frame["n_bytes"], frame["byte_offset"])
        try:
            documents = decode_frame(content)
        except CorruptFrameError as exc:
            raise CorruptFrameError(
                f"{frame['file']}, byte {frame['byte_offset']}: {exc}"
            ) from None
        rows, start = [], frame["start"]
        for doc_id, ids in documents:
            rows.append((doc_id, start, ids))
            start += len(ids) // ID_TYPE.itemsize
        for chunk in batched(rows, _DOCUMENTS_PER_BATCH):
            yield list(zip(*chunk))
