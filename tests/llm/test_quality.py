"""Test quality metrics against reference counts and filter decisions against labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from pulsegrid.llm import jobs
from pulsegrid.llm.quality import (
    fit_language_profiles,
    jensen_shannon,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    get_preserved_columns,
    add_conflicting_columns,
)
from tests.support import values

DOCS_SCHEMA = "doc_id long, text string, lang string"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts(text):
    text = text or ""
    tokens = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    freqs = Counter(trigrams)
    n_repeated = len(
        {i + k for i, gram in enumerate(trigrams) if freqs[gram] > 1 for k in range(3)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(tokens) < 50 or 2 * n_repeated > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force(frame):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "é😀 ", "#<", "\n", "\r\n", "\x0b", "\u00a0", "A\n"]
    texts = ["".join(rng.choices(fragments, k=3 * n)) for n in range(70)]
    texts += [None, " \n \n", "a a a", "a a a a", generate_text(80_000, 0), texts[9]]
    evaluated = evaluate_quality(
        frame(DOCS_SCHEMA, [(n, text, "en") for n, text in enumerate(texts)])
    )
    assert values(evaluated, *COUNT_COLUMNS, by="doc_id") == list(map(counts, texts))


def test_jensen_shannon_distance_matches_formula(frame):
    histograms = [[3, 0, 1], [2, 1, 1], [0, 0, 0]]
    reference = np.array([0.5, 0.25, 0.25])
    result = frame("counts array<int>", zip(histograms)).select(
        jensen_shannon(col("counts"), lit(reference.tolist())).alias("distance")
    )

    def entropy(p):
        return -(p[p > 0] * np.log2(p[p > 0])).sum()

    observed = np.array([0.75, 0, 0.25])
    expected = np.sqrt(
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    assert values(result, "distance") == [pytest.approx(expected), 0, None]


def test_filters_low_quality_documents(frame):
    # Generate low-quality samples by corrupting clean text.
    text = generate_text(600, 1)
    keywords = " ".join(word for word in text.split() if len(word) > 5)
    cases = {
        "clean": (text, "en", True),
        "short but clean": (generate_text(55, 2), "en", True),
        "wrong label": (generate_text(600, 3, "de"), "fr", True),
        "no reference": (keywords, "xx", True),
        "no label": (keywords, None, True),
        "keywords": (keywords, "en", False),
        "symbols": (text.replace(" ", "$$ "), None, False),
        "shouting": (text.upper(), "en", False),
        "too short": (generate_text(49, 4), "en", False),
        "repeated": (f"{text} {text}", "en", False),
        "null": (None, "en", False),
    }
    rows = [(name, text, lang) for name, (text, lang, _) in cases.items()]
    docs = add_conflicting_columns(frame("name string, text string, lang string", rows))
    filtered = filter_by_quality(docs)
    assert set(values(filtered, "name")) == {
        name for name, case in cases.items() if case[2]
    }
    assert filtered.columns == docs.columns
    assert get_preserved_columns(evaluate_quality(docs)) == set(CONFLICTING_COLUMNS) - {
        "n_words",
        "kept",
    }


def test_fitted_profile_accepts_only_matching_language(frame):
    training_docs = frame(
        DOCS_SCHEMA,
        [
            *((n, generate_text(400, n, "fr"), "own") for n in range(20)),
            (20, None, "xx"),
        ],
    )
    profiles = fit_language_profiles(training_docs, ["own", "xx"])
    assert list(profiles) == ["own"]
    assert profiles["own"].words["de"] == pytest.approx(0.05, abs=0.01)
    docs = frame(
        DOCS_SCHEMA,
        [
            (1, generate_text(900, 99, "fr"), "own"),
            (2, generate_text(900, 99, "de"), "own"),
        ],
    )
    assert values(filter_by_quality(docs, languages=profiles), "doc_id") == [1]


def test_filter_decisions_match_labels(spark, raw):
    evaluated = jobs.document_quality(spark, raw).join(
        jobs.read_table(spark, raw, "labels"), "doc_id"
    )
    rates_df = (
        evaluated.filter("n_words >= 50")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = dict(rates_df.collect())
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.05


def test_empty_table(frame):
    assert evaluate_quality(frame(DOCS_SCHEMA, [])).isEmpty()
