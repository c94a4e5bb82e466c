"""Test the piece transducer against the SentencePiece library."""

import random
import struct
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from campustally.llm import corpus
from campustally.llm.piece_model import PieceType, parse_model
from campustally.llm.piece_transducer import PieceTransducer
from campustally.llm.sentence_pieces import decode_pieces, encode_pieces
from campustally.llm.tokens import resolve_vocabulary_path
from campustally.sources.tables import create_dataframe, table_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows

WHITESPACE_CASES = [
    " ",
    "a",
    " a",
    "a ",
    "  two  gaps   ",
    " " * 40 + "x",
    "a▁ b ▁c",
    "<s> <0x0A> Á b",
]


@cache
def given_model():
    path = resolve_vocabulary_path(corpus.PIECE_MODEL)
    transducer = PieceTransducer(parse_model(Path(path).read_bytes()))
    return path, SentencePieceProcessor(model_file=path), transducer


def encode_length_delimited(field_number, payload):
    size, varint = len(payload), b""
    while size > 0x7F:
        size, varint = size >> 7, varint + bytes([size & 0x7F | 0x80])
    return bytes([field_number << 3 | 2]) + varint + bytes([size]) + payload


def make_normaliser(rule_name, add_dummy_prefix, remove_extra_whitespaces):
    """Serialize a normalizer spec with a built-in SentencePiece rule set and whitespace options."""
    model_proto = SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto()
    fields = model_proto[
        model_proto.index(encode_length_delimited(1, rule_name.encode())) :
    ]
    return encode_length_delimited(
        3,
        fields
        + bytes(
            [3 << 3, add_dummy_prefix, 4 << 3, remove_extra_whitespaces, 5 << 3, True]
        ),
    )


def make_unigram_model(
    byte_fallback=True,
    rule_name="identity",
    add_dummy_prefix=True,
    remove_extra_whitespaces=True,
    extra=(),
):
    """Build a synthetic unigram model, serializing the protobuf field by field."""
    rng = random.Random(10)
    subwords = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    normal_pieces = ["▁", *subwords, *("▁" + subword for subword in subwords[::2])]
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        ("</s>", PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256) if byte_fallback
    ]
    pieces += [*((text, PieceType.NORMAL) for text in normal_pieces), *extra]
    serialized_pieces = b""
    for text, piece_type in pieces:
        score_and_type = struct.pack(
            "<BfBB", 2 << 3 | 5, -rng.uniform(1, 9), 3 << 3, piece_type
        )
        serialized_pieces += encode_length_delimited(
            1, encode_length_delimited(1, text.encode()) + score_and_type
        )
    trainer_spec = encode_length_delimited(2, bytes([0x98, 0x02, byte_fallback]))
    return (
        serialized_pieces
        + trainer_spec
        + make_normaliser(rule_name, add_dummy_prefix, remove_extra_whitespaces)
    )


@settings(deadline=None, max_examples=400)
@given(st.one_of(st.text(), st.text("aeinrst ▁\n=-"), st.text("a ", min_size=20)))
def test_shortest_path_encoding_matches_bpe_merges(text):
    _, reference, transducer = given_model()
    assert transducer.encode(text) == reference.encode(text)


def test_edge_case_round_trip_matches_sentencepiece(spark):
    path, reference, _ = given_model()
    rows = [*make_edge_case_rows(), *enumerate([*WHITESPACE_CASES, "xy" * 20_000])]
    encoded = encode_pieces(documents(spark, rows), path)
    expected = []
    for doc_id, text in rows:
        ids = reference.encode(text or "")
        expected.append((doc_id, ids, reference.decode(ids), "▁" not in (text or "")))
    decoded = decode_pieces(encoded, path)
    assert_same_rows(decoded.select("doc_id", "ids", "text", "lossless"), expected)


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    (path := tmp_path / "unigram.model").write_bytes(make_unigram_model())
    reference = SentencePieceProcessor(model_file=str(path))
    rng = random.Random(11)
    texts = ["".join(rng.choices("aabbcc  é", k=rng.randrange(40))) for _ in range(200)]
    decoded = decode_pieces(
        encode_pieces(documents(spark, enumerate(texts)), str(path)), str(path)
    )
    for row in decoded.collect():
        expected_ids = reference.encode(texts[row.doc_id])
        # Paths with the same pieces in a different order have equal scores, so either is valid.
        assert sorted(row.ids) == sorted(expected_ids) and row.text == reference.decode(
            expected_ids
        )


@pytest.mark.parametrize(
    "byte_fallback, rules, prefix, squeeze",
    [
        (False, "nmt_nfkc", True, True),
        (True, "nmt_nfkc_cf", False, True),
        (True, "nmt_nfkc", False, False),
        (True, "nfkc", True, False),
        (False, "identity", True, True),
    ],
)
def test_normalization_matches_sentencepiece(
    spark, tmp_path, byte_fallback, rules, prefix, squeeze
):
    model_proto = make_unigram_model(byte_fallback, rules, prefix, squeeze)
    (path := tmp_path / "rules.model").write_bytes(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(12)
    # Full-width letters, ligatures, decomposed accents and syllables, control characters and unusual spaces.
    alphabet = "abcAB  ▁\t\n\0\x01\xa0\u3000ａＢﬁ①¨ｶﾞ🙂\ufdfa\u0301\u0323\u0302\u1100\u1161\u11a8"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(500)]
    texts += [None, *WHITESPACE_CASES, "a▁", "▁", "\x01", "\n a", "ａ\u0301" * 5000]
    decoded = decode_pieces(
        encode_pieces(documents(spark, enumerate(texts)), str(path)), str(path)
    )
    rows = decoded.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        expected_ids = reference.encode(text)
        assert sorted(row.ids) == sorted(expected_ids), ascii(text)
        assert row.text == reference.decode(expected_ids), ascii(text)
        assert row.lossless == (row.text == text)


def test_decode_handles_null_special_and_invalid_ids(spark):
    path, reference, _ = given_model()
    word_ids = reference.encode("word")
    lead_byte_id = reference.piece_to_id("<0xE2>")
    cases = [
        (None, None),
        ([], ""),
        ([1], ""),
        ([1, *word_ids, 2], "word"),
        ([*word_ids, lead_byte_id], "word�"),
        ([0, None, -1, 10**9], " ⁇ " * 4),
    ]
    df = create_dataframe(spark, cases, "ids array<int>, wanted string")
    assert_same_rows(decode_pieces(df, path).select("ids", "text"), cases)


def test_empty_input_returns_no_rows(spark):
    path = given_model()[0]
    assert decode_pieces(encode_pieces(documents(spark, []), path), path).isEmpty()


def test_parse_model_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        parse_model(make_unigram_model(extra=[("<mask>", PieceType.USER_DEFINED)]))


def test_piece_ids_report_matches_sentencepiece(spark, medium_dir):
    table = pq.read_table(table_path(medium_dir, "documents"))
    encoded = given_model()[1].encode(table["text"].to_pylist())
    expected = [
        (n, len(ids), ids, True) for n, ids in zip(table["doc_id"].to_pylist(), encoded)
    ]
    assert_same_rows(corpus.piece_ids(spark, medium_dir), expected)
