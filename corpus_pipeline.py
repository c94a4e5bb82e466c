"""Pipeline that filters and deduplicates raw documents, then packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents`` and ``labels`` tables. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.functions.columns import quoted
from campustally.llm.corpus import (
    build_packing_layout,
    read_documents,
    read_training_labels,
)
from campustally.llm.near_duplicates import drop_near_duplicates
from campustally.llm.quality_classifier import fit_quality_model
from campustally.llm.quality_rules import apply_quality_rules, fit_quality_rules
from campustally.llm.suffix_array_dedup import remove_repeated_bytes
from campustally.llm.tasks import store


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir))
    return model.score(_wrap_rows(docs)).filter("predicted = 1").select("row.*")


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the fixed and learned rules. Null and empty texts are dropped.

    The rules are fitted on the unfiltered table, since ``docs`` has few negative examples left.
    """
    rules = fit_quality_rules(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return apply_quality_rules(_wrap_rows(docs), rules).filter("kept").select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings and recompute ``n_chars``.

    No rows are dropped, even if all of their text is removed. Null text stays null.
    """
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.length("text").cast(
            docs.schema["n_chars"].dataType
        )
    columns = [
        updated_columns.get(name, F.col(f"row.{quoted(name)}")).alias(name)
        for name in docs.columns
    ]
    return remove_repeated_bytes(_wrap_rows(docs)).select(*columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 2048-token sequence.

    Every row is packed. Null or empty text yields only the EOS token.
    """
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    previous = None
    for name, stage in STAGES:
        result = store(stage(spark, docs, sf_dir), name)
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct of all columns to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
