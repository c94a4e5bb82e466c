"""Validation reports built by running the corpus operators on the tables in a data folder.

Texts, ids and files are summarised as sizes and checksums, so that two runs can be compared without
storing another copy of the corpus. The operators themselves return the full outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.llm.near_duplicates import find_near_duplicate_classes
from campustally.llm.packing import pack_documents
from campustally.llm.quality_classifier import fit_quality_model
from campustally.llm.quality_rules import apply_quality_rules, fit_quality_rules
from campustally.llm.sentence_pieces import encode_pieces
from campustally.llm.statistics import COUNT_COLUMNS, is_held_out
from campustally.llm.suffix_array_dedup import remove_repeated_bytes
from campustally.llm.suffix_tree_dedup import remove_repeated_words
from campustally.llm.token_files import read_token_files, write_token_files
from campustally.llm.tokens import ID_TYPE, resolve_vocabulary_path
from campustally.llm.top_k import quantize_vectors, top_k_by_inner_product
from campustally.sources.scratch import new_scratch_folder
from campustally.sources.tables import repartition_if_small, table_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

_PACKED_END_ID = 1
_STORED_END_ID = 2
_QUERY_INTERVAL = 100
_REMOVED_LENGTH_SQL = (
    "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "documents")
    return repartition_if_small(spark.read.parquet(path), path)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document labels, excluding the 25% holdout set."""
    return spark.read.parquet(table_path(data_dir, "labels")).filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated quality score and whether its label was held out."""
    docs_df = read_documents(spark, data_dir)
    scored_df = fit_quality_model(docs_df, read_training_labels(spark, data_dir)).score(
        docs_df
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the fixed and learned rules."""
    docs_df = read_documents(spark, data_dir)
    evaluated_df = apply_quality_rules(
        docs_df, fit_quality_rules(docs_df, read_training_labels(spark, data_dir))
    )
    return evaluated_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, labelled by its minimum id."""
    return find_near_duplicate_classes(read_documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and checksums after removing repeats of at least 100 bytes."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        f"length(kept) + {_REMOVED_LENGTH_SQL} AS n_bytes",
        f"{_REMOVED_LENGTH_SQL} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and checksums after removing word 13-grams seen in earlier documents."""
    return remove_repeated_words(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        f"{_REMOVED_LENGTH_SQL} AS n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_path = resolve_vocabulary_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = encode_pieces(read_documents(spark, data_dir), model_path)
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "lossless"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by quantised inner product."""
    vectors_df = quantize_vectors(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )
    return top_k_by_inner_product(
        vectors_df.filter(F.col("vec_id") % _QUERY_INTERVAL == 0), vectors_df
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 2048-token sequences."""
    # Don't repartition small tables: every partition ends with a partially filled sequence.
    docs_df = spark.read.parquet(table_path(data_dir, "documents"))
    return build_packing_layout(docs_df, tokenizer_dir).drop("ids")


def build_packing_layout(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs_df`` and return one row per chunk, with its ``ids`` sliced from the sequence."""
    sequences_df = pack_documents(
        docs_df, resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir), _PACKED_END_ID
    )
    ids_sql = f"substring(ids, int({ID_TYPE.itemsize} * offset) + 1, int({ID_TYPE.itemsize} * length))"
    return sequences_df.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({ids_sql}) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        f"{ids_sql} AS ids",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write compressed token files and read them back for each document's offset and checksum."""
    docs_df = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_scratch_folder(spark, "ids")
    tokenizer_path = resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(docs_df, folder.path, tokenizer_path, _STORED_END_ID)
    folder.remove_at_exit()
    return read_token_files(spark, folder.path).selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )
