"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from pulsegrid.llm import groups, jaccard_join
from pulsegrid.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from pulsegrid.llm.minhash import (
    TRANSLATION_TABLE,
    SIGNATURE_DTYPE,
    SimilarityConfig,
    prune_candidate_pairs,
)
from pulsegrid.llm.words import TokenizedTexts
from tests.llm.corpus import DOCS_SCHEMA, first_by_id, add_conflicting_columns, words
from tests.support import values


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def reference_connected_components(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 5 * len(a & b) >= 4 * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    for i, row in enumerate(rows):
        visited, frontier = {i}, {i}
        while frontier := {j for node in frontier for j in adjacency[node]} - visited:
            visited |= frontier
        representative = min((rows[node] for node in visited), key=first_by_id)
        yield row[0], representative[0], len(adjacency[i]), row == representative


def apply_random_edits(tokens, n_edits, rng):
    edited = list(tokens)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"edit{rng.randrange(1000)}"
    return edited


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        apply_random_edits(words(150, 0), rng.randrange(5), rng) for _ in range(70)
    ]
    texts += [
        apply_random_edits(words(400, 5), rng.randrange(3), rng) for _ in range(70)
    ]
    texts += [words(400, 1)[start : start + 100] for start in range(0, 300, 8)]
    texts += [words(60, 2) + words(12, 100 + n) for n in range(30)]
    texts += [words(104, 3), words(84, 3), words(104, 4), words(83, 4)]
    texts += [["two", "words"], ["Two", "WORDS"], ["two"], [], [" "]]
    ids = rng.sample(range(1000), len(texts))
    rows = [(doc_id, " ".join(text)) for doc_id, text in zip(ids, texts, strict=True)]
    return [
        *rows,
        rows[0],
        (None, rows[1][1]),
        (ids[2], "same id"),
        (1000, None),
        (1001, None),
    ]


@pytest.mark.parametrize(("cell_size", "broadcast_keys"), [(768, 0), (8, 1000)])
def test_matches_brute_force(frame, rows, monkeypatch, cell_size, broadcast_keys):
    monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", broadcast_keys)
    result = cluster_near_duplicates(frame(DOCS_SCHEMA, rows), cell_size=cell_size)
    assert Counter(map(tuple, result.collect())) == Counter(
        reference_connected_components(rows)
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    screened_spy = mock.Mock(wraps=jaccard_join._screened)
    monkeypatch.setattr(jaccard_join, "_screened", screened_spy)
    text = concat_ws(
        " ", lit(" ".join(words(50, 0))), "id", lit(" ".join(words(50, 1)))
    )
    docs = spark.range(10_000).select(col("id").alias("doc_id"), text.alias("text"))
    assert set(values(cluster_near_duplicates(docs), "class_id", "n_links")) == {
        (0, 9999)
    }
    tiles, _ = screened_spy.call_args.args
    assert tiles.isEmpty()


def test_keeps_one_row_per_cluster(frame):
    tokens = words(60_000, 0)
    texts = [
        " ".join(text)
        for text in (tokens, tokens[:-9000], tokens[:20_000] + words(40_000, 1))
    ]
    rows = [
        (5, texts[0]),
        (4, texts[1]),
        (4, texts[1]),
        (3, texts[2]),
        (2, None),
        (None, "alone"),
    ]
    docs = add_conflicting_columns(frame(DOCS_SCHEMA, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id", by="doc_id") == [None, 2, 3, 4]


def test_empty_table(frame):
    assert cluster_near_duplicates(frame(DOCS_SCHEMA, [])).isEmpty()


def test_posterior_matches_normalised_likelihood_tail():
    grid = np.linspace(0, 1, 200_001)
    likelihood = grid**22 * (1 - grid) ** 10
    tail_probability = likelihood[grid >= 0.8].sum() / likelihood.sum()
    assert SimilarityConfig().posterior(22, 32) == pytest.approx(
        tail_probability, rel=1e-3
    )


@pytest.mark.parametrize(("shared_words", "survivors"), [(84, 500), (34, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, survivors
):
    config = SimilarityConfig()
    texts = [
        " ".join(words(n, seed)).encode()
        for n in (104, shared_words)
        for seed in range(500)
    ]
    signatures = np.frombuffer(
        b"".join(config.signatures(TokenizedTexts(texts, TRANSLATION_TABLE))),
        SIGNATURE_DTYPE,
    )
    pairs = np.arange(1000).reshape(2, -1)
    assert (
        len(
            prune_candidate_pairs(
                signatures.reshape(1000, -1), *pairs, config.hurdles()
            )[0]
        )
        == survivors
    )


def test_rejects_config_with_insufficient_recall():
    with pytest.raises(ValueError, match="more hashes"):
        SimilarityConfig(threshold=0.05)
