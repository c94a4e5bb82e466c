"""An interpretable quality filter: two fixed rules, then a learned list of threshold rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campustally.llm.decision_lists import Rule, first_match, learn_rules
from campustally.llm.statistics import (
    FEATURE_COLUMNS,
    compute_labelled_statistics,
    with_statistics,
)
from campustally.llm.tasks import store

_HASH_RANGE = 2**62


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 200_000,
    min_coverage: int = 5,
    min_precision: float = 0.75,
) -> list[Rule]:
    """Learn rules to detect ``docs`` whose ``label_col`` in ``labels`` is 0, joined on ``doc_id``.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of the id. Null
    labels are skipped; multiple labels for one id are resolved by majority vote, with ties going
    to 1. No rules are learned unless both classes are present.
    """
    with store(
        compute_labelled_statistics(docs, labels, label_col), "labelled"
    ) as labelled:
        sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE))
        # Downsample first so that the final limit does not merge a full sample from every task.
        candidates = labelled.rows.filter(
            sample_key / _HASH_RANGE * labelled.count <= 2 * max_examples
        )
        sample = (
            candidates.orderBy(sample_key, *FEATURE_COLUMNS)
            .limit(max_examples)
            .toArrow()
        )
    features = {name: sample[name].to_numpy() for name in FEATURE_COLUMNS}
    return learn_rules(
        features, sample["label"].to_numpy() < 0.5, min_coverage, min_precision
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_words: int = 10,
    max_repeated_percent: int = 20,
) -> DataFrame:
    """Add each text's statistics, ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed`` is true if a text has too few words (including null and empty texts) or too many
    words in repeated runs. ``rejected_by`` is the text of the first matching rule, or null.
    ``kept`` is true if the document passes the base checks and matches no rule.
    """
    word_count = F.col("n_words")
    repeated_word_count = F.col("n_repeat_words")
    check_columns = {
        "base_failed": (word_count < min_words)
        | (100 * repeated_word_count > max_repeated_percent * word_count),
        "rejected_by": first_match(rules),
    }
    checked_docs = with_statistics(docs).withColumns(check_columns)
    return checked_docs.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )
