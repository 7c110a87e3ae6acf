"""Test line deduplication against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest

from pulsegrid.llm.line_dedup import apply_bitmaps, build_line_bitmaps
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    first_by_id,
    get_preserved_columns,
    add_conflicting_columns,
)
from tests.support import values


def reference_line_dedup(rows, min_documents, keep_first):
    def normalise_lines(text):
        return [line.encode().strip().lower() for line in (text or "").split("\n")]

    doc_counts = Counter(key for _, text in rows for key in set(normalise_lines(text)))
    first_seen = {}
    for row in sorted(rows, key=first_by_id):
        lines, retained = (row[1] or "").split("\n"), []
        for position, key in enumerate(normalise_lines(row[1])):
            is_first = first_seen.setdefault(key, (row, position)) == (row, position)
            if not key or doc_counts[key] < min_documents or (keep_first and is_first):
                retained.append(lines[position])
        yield row[0], row[1] and "\n".join(retained), len(lines), len(lines) - len(
            retained
        )


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(1, True), (2, True), (10, False)]
)
def test_matches_brute_force(frame, min_documents, keep_first):
    rng = random.Random(0)
    lines = [
        "Menu",
        " menu\r",
        "\x0bMENU",
        "É",
        "é",
        "",
        " \t",
        *(f"line {n}" for n in range(25)),
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(10)))) for n in range(60)]
    rows += [
        (60, None),
        (None, "Menu\nonce"),
        (3, "same id\nsame id"),
        rows[7],
        rows[7],
    ]
    rows += [(61, "\n".join(rng.choice(["menu", f"own {n}"]) for n in range(20_000)))]
    docs = frame(DOCS_SCHEMA, rows)
    deduplicated = apply_bitmaps(
        docs, build_line_bitmaps(docs, min_documents, keep_first)
    )
    actual = values(deduplicated, "doc_id", "text", "n_lines", "n_dropped")
    assert Counter(actual) == Counter(
        reference_line_dedup(rows, min_documents, keep_first)
    )


def test_bitmaps_are_run_length_encoded_and_apply_only_to_original_text(frame):
    docs = add_conflicting_columns(
        frame(DOCS_SCHEMA, [(1, "a\nb"), (2, "x\ny\na\nb\na\nz")])
    )
    bitmaps = build_line_bitmaps(docs)
    assert values(bitmaps, "keep_runs", by="document") == [[2], [2, 3, 1]]
    assert get_preserved_columns(apply_bitmaps(docs, bitmaps)) == set(
        CONFLICTING_COLUMNS
    ) - {"n_lines"}
    modified_docs = frame(DOCS_SCHEMA, [(2, "a")])
    assert values(apply_bitmaps(modified_docs, bitmaps), "text", "n_lines") == [
        ("a", None)
    ]


def test_empty_table(frame):
    docs = frame(DOCS_SCHEMA, [])
    assert apply_bitmaps(docs, build_line_bitmaps(docs)).isEmpty()
