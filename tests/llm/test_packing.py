import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from campustally.llm import corpus, word_cache
from campustally.llm.packing import Piece, SumOfSquaresPacker, pack, pack_documents
from campustally.llm.tokens import ID_TYPE, DocumentEncoder, resolve_vocabulary_path
from campustally.sources.tables import table_path
from tests.llm.corpora import documents, make_edge_case_rows, prose


def test_best_level_minimizes_sum_of_squares():
    rng = random.Random(12)
    packer = SumOfSquaresPacker(20)

    def placement_cost(level, length):
        counts = packer.counts.copy()
        counts[[level, level + length]] += [-1, 1]
        return (counts[1:20] ** 2).sum()

    for length in rng.choices(range(1, 21), k=500):
        levels = [
            level for level in range(21 - length) if level == 0 or packer.counts[level]
        ]
        expected = min(
            reversed(levels), key=lambda level: placement_cost(level, length)
        )
        assert packer.best_level(length) == expected
        packer.place(Piece(0, length, 0, bytes(4 * length)))


def test_short_documents_pack_densely_without_splitting():
    lengths = random.Random(13).choices(range(1, 70), k=5000)
    windows = list(
        pack(((n, bytes(4 * size)) for n, size in enumerate(lengths)), 100, 4096, 100)
    )
    assert sum(map(len, windows)) == len(lengths)
    assert sum(lengths) / (100 * len(windows)) > 0.98


@pytest.mark.parametrize(("capacity", "open_windows"), [(2048, 4096), (50, 3)])
def test_every_token_is_packed_exactly_once(
    spark, tokenizer_path, tokenize, capacity, open_windows
):
    rng = random.Random(14)
    rows = make_edge_case_rows() + [
        (100 + n, prose(rng, rng.randrange(300))) for n in range(100)
    ]
    docs = documents(spark, rows)
    sequences = pack_documents(
        docs, tokenizer_path, 1, capacity, open_windows, 4
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    actual = Counter()
    for sequence in sequences:
        ids, end_offset = np.frombuffer(sequence.ids, ID_TYPE).tolist(), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == end_offset and length > 0
            end_offset += length
            actual.update(
                (doc_id, doc_tokens, *entry)
                for entry in enumerate(ids[offset:end_offset], start)
            )
        assert end_offset == len(ids) <= capacity
    expected = [(doc_id, [*tokenize(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (key, len(ids), *entry) for key, ids in expected for entry in enumerate(ids)
    )


def test_word_cache_matches_full_text_tokenization(spark, tokenizer_path, tokenize):
    encoder = DocumentEncoder(spark, tokenizer_path, 1)
    rng = random.Random(20)
    base_fragments = [*"aAsSzZ.,'^1 \t\n\x1c\x85\xa0\u0301İΣ<", "'re", "word"]
    for fragments in base_fragments, [
        *base_fragments,
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]:
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
        ]
        batch = pa.record_batch(
            {"doc_id": range(2000), "text": [t.encode() for t in texts]}
        )
        for doc_id, ids in encoder.documents([batch]):
            assert np.frombuffer(ids, ID_TYPE).tolist() == [*tokenize(texts[doc_id]), 1]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    text = "Two  spaces,\n\nand lines. "
    (sequence,) = pack_documents(documents(spark, [(1, text)]), path, 50256).collect()
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == [*expected, 50256]


def test_word_cache_is_correct_after_eviction(monkeypatch):
    monkeypatch.setattr(word_cache, "_CAPACITY_BYTES", 200)
    rng = random.Random(15)
    id_list_type = pa.list_(pa.int32())
    cache = word_cache.WordCache(
        lambda words: pa.array(map(list, words.to_pylist()), id_list_type)
    )
    for _ in range(20):
        words = prose(rng, 30).encode().split()
        ids = cache.encode(pa.array(words), np.array([0, 0, 10])).to_pylist()
        assert ids == [[], list(b"".join(words[:10])), list(b"".join(words[10:]))]


def test_empty_input_returns_no_sequences(spark, tokenizer_path):
    assert pack_documents(documents(spark, []), tokenizer_path, 1).isEmpty()


def test_packed_pieces_report_matches_tokenized_corpus(spark, medium_dir, tokenize):
    rows = pq.read_table(table_path(medium_dir, "documents")).to_pylist()
    expected = {
        row["doc_id"]: np.array([*tokenize(row["text"]), 1], ID_TYPE) for row in rows
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = Counter()
    for piece in (
        corpus.packed_pieces(spark, medium_dir).orderBy("doc_id", "start").collect()
    ):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * len(sequence_lengths)
