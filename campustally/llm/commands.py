"""Commands that run the corpus operators on Parquet documents and return their full outputs."""

from pyspark.sql import DataFrame, SparkSession

from campustally.llm import corpus
from campustally.llm.arc_to_warc import convert_arc_to_warc
from campustally.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from campustally.llm.packing import pack_documents
from campustally.llm.sentence_pieces import decode_pieces, encode_pieces
from campustally.llm.suffix_array_dedup import remove_repeated_bytes
from campustally.llm.suffix_tree_dedup import remove_repeated_words
from campustally.llm.token_files import read_token_files, write_token_files
from campustally.llm.warc import read_warc


def drop_near_copies(
    spark: SparkSession, input_path: str, threshold: float = 0.8
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(input_path), SimilarityConfig(threshold)
    )


def cut_repeated_bytes(
    spark: SparkSession, input_path: str, min_bytes: int = 100
) -> DataFrame:
    """Remove long byte sequences that occur earlier in the corpus from each text."""
    return remove_repeated_bytes(spark.read.parquet(input_path), min_bytes).drop("kept")


def cut_repeated_words(
    spark: SparkSession, input_path: str, min_words: int = 13
) -> DataFrame:
    """Remove word sequences that also occur in an earlier document from each text."""
    return remove_repeated_words(spark.read.parquet(input_path), min_words).drop("kept")


def encode(spark: SparkSession, input_path: str, model_path: str) -> DataFrame:
    """Replace each text with its SentencePiece ids."""
    return encode_pieces(spark.read.parquet(input_path), model_path).drop("text")


def decode(spark: SparkSession, input_path: str, model_path: str) -> DataFrame:
    """Replace each row's SentencePiece ids with the decoded text."""
    return decode_pieces(spark.read.parquet(input_path), model_path).drop("ids")


def pack(
    spark: SparkSession,
    input_path: str,
    tokenizer_path: str,
    end_id: int = 1,
    capacity: int = 2048,
) -> DataFrame:
    """Tokenise documents and pack them into training sequences."""
    return pack_documents(
        spark.read.parquet(input_path), tokenizer_path, end_id, capacity
    )


def write_tokens(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    tokenizer_path: str,
    end_id: int = 2,
) -> DataFrame:
    """Tokenise documents into compressed token files, and return their manifest."""
    return write_token_files(
        spark.read.parquet(input_path), output_path, tokenizer_path, end_id
    )


def convert_crawl(
    spark: SparkSession, arc_path: str, warc_path: str, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Convert ARC files to WARC, writing later duplicates of a payload as revisit records."""
    return convert_arc_to_warc(spark, arc_path, warc_path, min_revisit_bytes)


COMMANDS = (
    drop_near_copies,
    cut_repeated_bytes,
    cut_repeated_words,
    encode,
    decode,
    pack,
    write_tokens,
    read_token_files,
    convert_crawl,
    read_warc,
    corpus.quality_scores,
    corpus.quality_verdicts,
    corpus.near_duplicates,
    corpus.repeated_bytes,
    corpus.repeated_words,
    corpus.piece_ids,
    corpus.nearest_vectors,
    corpus.packed_pieces,
    corpus.stored_tokens,
)
