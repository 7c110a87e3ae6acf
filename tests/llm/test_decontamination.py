"""Test benchmark decontamination against brute-force n-gram matching."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pulsegrid.llm import decontamination
from pulsegrid.llm.decontamination import Benchmark
from pulsegrid.llm.words import TokenizedTexts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    get_preserved_columns,
    add_conflicting_columns,
    words,
)
from tests.support import values

ITEMS_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items, ngram_size):
    tokens = split(text)
    hit_positions = set()
    hit_ids = set()
    for item_id, item_tokens in (
        (item_id, split(item_text)) for item_id, item_text in items
    ):
        n = min(ngram_size, len(item_tokens))
        ngrams = (
            [item_tokens[i : i + n] for i in range(len(item_tokens) - n + 1)]
            if item_tokens
            else []
        )
        for start in range(len(tokens)):
            if tokens[start : start + n] in ngrams:
                hit_positions |= set(range(start, start + n))
                hit_ids.add(item_id)
    return (
        len(tokens),
        len(hit_positions),
        tuple(sorted(str(hit_id) for hit_id in hit_ids - {None})),
    )


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 120])
def test_single_and_multi_pass_match_brute_force(frame, bytes_per_pass):
    rng = random.Random(0)

    def random_text(n):
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", "_", ",\n"]) for _ in range(n)
        )

    items = [(n, random_text(rng.randint(2, 9))) for n in range(14)]
    items += [(20, None), (21, "?!"), (None, "b b 7"), (3, "rare"), items[5]]
    rows = [(n, random_text(rng.randrange(40))) for n in range(80)]
    rows += [
        (80, None),
        (None, "Rare!"),
        rows[1],
        (81, " ".join([*words(60_000, 0), "rare"])),
    ]
    result = Benchmark(frame(ITEMS_SCHEMA, items), 4, bytes_per_pass).find_in(
        frame(DOCS_SCHEMA, rows)
    )
    actual = Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in result.collect()
    )
    assert actual == Counter(
        (doc_id, *reference_contamination(text, items, 4)) for doc_id, text in rows
    )


def test_removes_contaminated_spans_or_documents(frame):
    leaked_text = " ".join(words(12, 1))
    benchmark = Benchmark(frame(ITEMS_SCHEMA, [(1, leaked_text)]))
    near_miss = " ".join(words(9, 1))
    rows = [(1, f"Before: {leaked_text.upper()}.\nAfter é."), (2, near_miss), (3, None)]
    docs = add_conflicting_columns(frame(DOCS_SCHEMA, rows))
    cleaned = benchmark.cut_spans(docs)
    filtered = benchmark.drop_documents(docs)
    assert values(cleaned, "text", by="doc_id") == ["Before: After é.", near_miss, None]
    assert values(filtered, "doc_id", "text", by="doc_id") == rows[1:]
    assert cleaned.columns == filtered.columns == docs.columns
    assert get_preserved_columns(benchmark.find_in(docs)) == set(
        CONFLICTING_COLUMNS
    ) - {"n_words"}


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda _, starts, n: np.zeros(len(starts), np.uint64)
    )
    index = decontamination._NgramIndex(["1"], [b"x y"], 10)
    actual = index.findings(
        TokenizedTexts([b"a b", b"a x y"], decontamination._TRANSLATION_TABLE)
    )
    assert actual == [(2, [], []), (3, [{"start": 1, "end": 3}], ["1"])]


def test_empty_tables(frame):
    result = Benchmark(frame(ITEMS_SCHEMA, [])).find_in(
        frame(DOCS_SCHEMA, [(1, "a b")])
    )
    assert values(result, "n_words", "n_hit") == [(2, 0)]
    assert (
        Benchmark(frame(ITEMS_SCHEMA, [(1, "a")]))
        .find_in(frame(DOCS_SCHEMA, []))
        .isEmpty()
    )
