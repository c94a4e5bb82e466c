import zlib
from contextlib import suppress
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from campustally.llm import corpus
from campustally.llm.range_coder import (
    MAX_VOCABULARY_SIZE,
    decode_blocks,
    encode_blocks,
)
from campustally.llm.token_files import read_token_files, write_token_files
from campustally.llm.token_frames import CorruptFrameError, decode_frame, encode_frame
from campustally.llm.tokens import ID_TYPE
from campustally.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, collect_in_corpus_order, make_edge_case_rows


def bits_per_id(ids):
    (encoded,) = encode_blocks(np.array([ids]), 50_000)
    return 8 * len(encoded) / len(ids)


def reference_token_stream(rows, tokenize):
    encoded = [np.array([*tokenize(text), 2], ID_TYPE) for _, text in rows]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, offset, ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, encoded)
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.sampled_from([1, 2, 999, MAX_VOCABULARY_SIZE]),
)
def test_blocks_round_trip_and_encode_independently(seed, length, vocab_size):
    rng = np.random.default_rng(seed)
    blocks = np.array([rng.integers(vocab_size, size=length) for _ in range(2)])
    skewed = [
        rng.zipf(1.3, length),
        np.arange(length) % 7,
        np.zeros(length),
        -np.ones(length),
    ]
    blocks = np.vstack([blocks, *(row.astype(np.int64) % vocab_size for row in skewed)])
    encoded = encode_blocks(blocks, vocab_size)
    assert np.array_equal(decode_blocks(encoded, length, vocab_size), blocks)
    assert encode_blocks(blocks[2:3], vocab_size) == encoded[2:3]


def test_unseen_token_after_long_run_round_trips():
    blocks = np.array([[5] * 4000 + [MAX_VOCABULARY_SIZE - 1, 5, 0]])
    encoded = encode_blocks(blocks, MAX_VOCABULARY_SIZE)
    assert np.array_equal(decode_blocks(encoded, 4003, MAX_VOCABULARY_SIZE), blocks)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(16)
    assert bits_per_id(rng.integers(16, size=4096)) < 4.5
    assert bits_per_id(np.tile(rng.permutation(16), 256)) < 0.5
    second_order_ids = [0, 1]
    while len(second_order_ids) < 4096:
        second_order_ids.append(sum(second_order_ids[-2:]) % 10)
    assert bits_per_id(second_order_ids) < 0.5


def test_corrupt_frame_never_decodes_to_wrong_ids():
    ids = np.random.default_rng(17).integers(1000, size=40).astype(ID_TYPE).tobytes()
    frame = encode_frame([(7, ids)], 1000, 16)
    for offset in range(len(frame)):
        # Corrupt one byte. Changes to an encoded block's trailing bytes may not affect decoding.
        corrupted = frame[:offset] + bytes([frame[offset] ^ 0xC1]) + frame[offset + 1 :]
        with suppress(CorruptFrameError):
            assert decode_frame(corrupted) == [(7, ids)]
        with pytest.raises(CorruptFrameError):
            decode_frame(frame[:offset])


def test_edge_case_documents_round_trip_in_order(
    spark, tmp_path, configure, tokenizer_path, tokenize
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = documents(spark, make_edge_case_rows())
    path = str(tmp_path / "odd name%")
    manifest = write_token_files(
        docs, path, tokenizer_path, 2, block_ids=100, frame_ids=300
    )
    assert manifest.count() > manifest.select("file").distinct().count() > 1
    stream = reference_token_stream(collect_in_corpus_order(docs), tokenize)
    assert_same_rows(
        read_token_files(spark, path), [(*key, ids.tobytes()) for *key, ids in stream]
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, tokenizer_path, 2)


def test_corrupt_file_error_includes_file_name(spark, tmp_path, tokenizer_path):
    write_token_files(
        documents(spark, [(1, "some words")]), f"{tmp_path}/ids", tokenizer_path, 2
    )
    (file,) = tmp_path.glob("ids/*.ctk")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match=f"{file.name}, byte 0"):
        read_token_files(spark, f"{tmp_path}/ids").collect()


def test_empty_input_writes_empty_stream(spark, tmp_path, tokenizer_path):
    assert write_token_files(
        documents(spark, []), f"{tmp_path}/ids", tokenizer_path, 2
    ).isEmpty()
    assert read_token_files(spark, f"{tmp_path}/ids").isEmpty()


def test_stored_tokens_report_matches_reference(spark, small_dir, tokenize):
    table = pq.read_table(table_path(small_dir, "documents")).sort_by("doc_id")
    stream = reference_token_stream(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())), tokenize
    )
    expected = [(*key, len(ids), zlib.crc32(ids)) for *key, ids in stream]
    assert_same_rows(corpus.stored_tokens(spark, small_dir), expected)
