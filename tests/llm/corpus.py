"""Helpers for building small test corpora. All text in this directory's tests is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pulsegrid.llm.languages import LANGUAGE_PROFILES

DOCS_SCHEMA = "doc_id long, text string"
# Output and intermediate column names that could collide with a caller's input columns.
CONFLICTING_COLUMNS = (
    "a.b",
    "row",
    "document",
    "size",
    "offset",
    "position",
    "shard",
    "n_words",
    "n_lines",
    "kept",
    "spans",
    "rule",
    "host",
    "licence",
    "origin",
    "times",
    "leader",
    "repeated",
    "_salt",
    "_rank",
)


def words(n_words: int, seed: int, vocab_size: int = 10**6) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def generate_text(n_words: int, seed: int, lang: str = "en") -> str:
    """Generate sentences that mix random words with the language's common words."""
    rng = random.Random(seed)
    word_freqs = LANGUAGE_PROFILES[lang].words

    def sample_word() -> str:
        if rng.random() < sum(word_freqs.values()):
            return rng.choices(list(word_freqs), list(word_freqs.values()))[0]
        return "".join(rng.choices("abcdefghilmnoprstuw", k=rng.randint(4, 8)))

    lengths = (min(14, n_words - start) for start in range(0, n_words, 14))
    return " ".join(
        " ".join(sample_word() for _ in range(n)).capitalize() + "." for n in lengths
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the columns from ``add_conflicting_columns`` that retain their original value."""
    assert len(set(df.columns)) == len(df.columns)
    assert df.select("row", "times", *df.columns[-3:]).first()[:2] == (
        "theirs",
        "theirs",
    )
    return {name for name, value in df.first().asDict().items() if value == "theirs"}


def first_by_id(row: tuple) -> tuple:
    return row[0] is None, row[0]
