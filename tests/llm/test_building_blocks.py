"""Tests for tokenization, spans, salted joins, offsets and connected components."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from pulsegrid.llm import spans
from pulsegrid.llm.columns import WHITESPACE
from pulsegrid.llm.components import connected_components, local_connected_components
from pulsegrid.llm.groups import with_offsets
from pulsegrid.llm.words import (
    TokenizedTexts,
    build_translation_table,
    tokenize_in_chunks,
)
from pulsegrid.operators.skew import salted_join
from tests.support import values

CASE_SENSITIVE_ALPHABET = build_translation_table(WHITESPACE, fold_case=False)


@given(st.lists(st.text("ab é\0\n", max_size=40), max_size=6), st.integers(1, 3))
def test_ngram_hashes_match_iff_tokens_match(texts, n):
    token_lists = [text.encode().split() for text in texts]
    ngrams = [
        tuple(doc[i : i + n]) for doc in token_lists for i in range(len(doc) - n + 1)
    ]
    tokenized = TokenizedTexts(
        [text.encode() for text in texts], CASE_SENSITIVE_ALPHABET
    )
    hashes = tokenized.hashes(tokenized.window_starts(n), n).tolist()
    assert tokenized.counts.tolist() == list(map(len, token_lists))
    assert (
        len(set(zip(hashes, ngrams, strict=True)))
        == len(set(hashes))
        == len(set(ngrams))
    )


def test_chunking_does_not_split_texts():
    texts = pa.array([b"a " * 200_000, b"", b"x" * 300_000, b"b c"])
    counts = [
        chunk.counts.tolist()
        for chunk in tokenize_in_chunks(texts, CASE_SENSITIVE_ALPHABET)
    ]
    assert counts == [[200_000], [0, 1], [2]]


def test_merges_and_removes_spans(frame):
    rng = random.Random(0)
    text = " " + "".join(f"{n}\t " for n in range(30))
    start_lists = [[rng.randrange(26) for _ in range(n % 8)] for n in range(80)]
    cases = [
        [(start, start + rng.randint(1, 5)) for start in starts]
        for starts in start_lists
    ]
    merged = spans.merge_spans(col("spans"))
    result = frame(f"n int, spans {spans.SPANS_SCHEMA}", enumerate(cases)).select(
        "n",
        spans.total_length(merged),
        spans.remove_word_spans(lit(text), merged, WHITESPACE),
    )
    for n, length, remaining_text in result.collect():
        covered = {position for span in cases[n] for position in range(*span)}
        assert length == len(covered)
        assert remaining_text == " " + "".join(
            f"{n}\t " for n in range(30) if n not in covered
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_salted_join_and_offsets_distribute_hot_key_across_tasks(spark):
    skewed = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, id, -1) AS key")
    lookup = spark.range(-1, 15_000).selectExpr("id AS key", "id * 2 AS double")
    joined = salted_join(skewed, lookup, "key", "id", "left")
    offsets = with_offsets(skewed, ["key"], lit(2), xxhash64("id"))
    joined, offsets = (
        df.withColumn("task", spark_partition_id()).collect()
        for df in (joined, offsets)
    )
    assert sorted(row.id for row in joined) == list(range(30_000))
    assert all(
        row.double == (2 * row.key if row.key < 15_000 else None) for row in joined
    )
    assert sorted(row.offset for row in offsets if row.key == -1) == list(
        range(0, 40_000, 2)
    )
    for result in (joined, offsets):
        assert max(Counter(row.task for row in result).values()) < 30_000 / 4


def test_connected_components_on_path_and_star_graphs(frame):
    nodes = random.Random(1).sample(range(300), 300)
    components = [nodes[:70], nodes[70:72], nodes[72:]]
    edges = [
        *zip(components[0], components[0][1:]),
        tuple(components[1]),
        (nodes[0], nodes[0]),
    ]
    edges += [(max(components[2]), node) for node in components[2]]
    expected = {node: min(component) for component in components for node in component}
    assert (
        dict(enumerate(local_connected_components(300, *np.transpose(edges)).tolist()))
        == expected
    )
    actual = values(
        connected_components(frame("node int, leader int", edges)), "node", "leader"
    )
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
