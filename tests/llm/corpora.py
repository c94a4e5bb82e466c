"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campustally.llm.texts import TextBatch, ordering_id, text_variant
from campustally.sources.tables import create_dataframe

Row = tuple[int | None, str | None]

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "é", "ön", "ri", "ve", "中"]
# Names of the operators' output and intermediate columns, plus one that needs quoting.
_CONFLICTING_COLUMNS = (
    "score predicted kept removed ids n_words id variant start digest node label row class_id "
    "_result _found _document sequence_id offset a.b"
).split()


def prose(chance: random.Random, words: int) -> str:
    parts = []
    for _ in range(words):
        word = "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        parts += word, chance.choices([" ", ". ", ".\n"], [20, 2, 1])[0]
    return "".join(parts[:-1])


def apply_random_edits(chance: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = chance.randrange(len(words))
        words[index : index + chance.randint(0, 1)] = [
            prose(chance, 1)
        ] * chance.randint(0, 1)
    return " ".join(words)


def junk(chance: random.Random, words: int) -> str:
    clean_words = prose(chance, words).split()
    variants = (
        " ".join(word + "$$$" for word in clean_words),
        " | ".join(clean_words),
        "!! ".join(clean_words).upper(),
    )
    return chance.choice(variants)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[Row]:
    """Build rows with nulls, empty, blank, long and periodic texts, and duplicate rows and IDs."""
    rng = random.Random(1)
    shared_text = prose(rng, 60)
    return [
        (-(2**63), "one"),
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, shared_text),
        (4, shared_text),
        (4, f"{prose(rng, 40)} {shared_text}"),
        (5, shared_text.replace(" ", "\t ")),
        (6, "a" * 700),
        (7, "ab " * 500),
        (8, "Zero\0byte, no break, é, 🙂, İ, ΑΣ, it's <|endoftext|> 12"),
        (9, prose(rng, long_text_words)),
        (2**63 - 2, shared_text[:-1]),
        (None, shared_text),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a documents DataFrame with extra columns chosen to expose name collisions."""
    df = create_dataframe(spark, rows, "doc_id long, text string")
    return df.withColumns({name: F.lit("extra") for name in _CONFLICTING_COLUMNS})


def collect_in_corpus_order(docs: DataFrame) -> list[Row]:
    ordered_df = docs.orderBy(ordering_id(), text_variant())
    return [tuple(row) for row in ordered_df.select("doc_id", "text").collect()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text_batch(texts: Iterable[str]) -> TextBatch:
    return TextBatch(pa.array([text.encode() for text in texts], pa.binary()))
