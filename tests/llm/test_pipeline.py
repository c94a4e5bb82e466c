import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campustally.sources.tables import create_dataframe, table_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    junk,
    make_edge_case_rows,
    prose,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Return clean texts (IDs 0-199), low-quality texts (200-299) and one case per later stage."""
    rng = random.Random(19)
    texts_by_id = {
        n: (prose if n < 200 else junk)(rng, rng.randint(100, 200)) for n in range(300)
    }
    texts_by_id[300] = f"{texts_by_id[0]} {' '.join(texts_by_id[0].split(' ')[:30])}"
    texts_by_id[301], texts_by_id[302] = texts_by_id[1], apply_random_edits(
        rng, texts_by_id[2], 1
    )
    texts_by_id[303] = f"{prose(rng, 100)} ~{texts_by_id[3][:400]}"
    return texts_by_id


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, texts) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, texts.items()).write.parquet(table_path(corpus_dir, "documents"))
    labels = create_dataframe(
        spark, [(n, int(n < 200)) for n in range(300)], "doc_id long, quality int"
    )
    labels.write.parquet(table_path(corpus_dir, "labels"))
    return corpus_dir


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, data_dir, texts, tokenize
):
    expected = {n: texts[n] for n in range(200)} | {
        303: texts[303].partition("~")[0] + "~"
    }
    token_counts = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").agg(F.sum("length"))
    )
    assert_same_rows(
        token_counts,
        [(doc_id, len(tokenize(text)) + 1) for doc_id, text in expected.items()],
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_input_schema(spark, data_dir, name):
    docs = documents(spark, make_edge_case_rows()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    result = STAGES[name](spark, docs, data_dir)
    assert result.dtypes == docs.dtypes
    rows = result.collect()
    assert rows and all(row.score == row.kept == row.row == "extra" for row in rows)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, data_dir, name):
    assert STAGES[name](spark, documents(spark, []), data_dir).isEmpty()
