"""Tests for quote parsing, reply linking and reply ordering. All messages are synthetic."""

import random
import textwrap
from collections import defaultdict

import pytest

from pulsegrid.llm.quotations import format_chats, link_replies, parse_quote_levels
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import values

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize(
    ("text", "lines"),
    [
        ("a > b\n > >> c\n>", [(0, "a > b"), (3, " c"), (1, "")]),
        ("On Monday, Sam wrote:\n\n> Kim wrote:\n>> x\ny", [(2, " x"), (0, "y")]),
        ("Sam wrote:\nnothing", [(0, "Sam wrote:"), (0, "nothing")]),
        ("```\n>>> 1\n```\n> q", [(0, "```"), (0, ">>> 1"), (0, "```"), (1, " q")]),
    ],
)
def test_parses_quote_levels(text, lines):
    assert parse_quote_levels(text) == lines


def traverse_depth_first(parents, node=0):
    yield node
    for child, parent in enumerate(parents):
        if parent == node:
            yield from traverse_depth_first(parents, child)


@pytest.mark.parametrize("max_in_task", [1000, 8])
def test_reconstructs_random_threads_from_rewrapped_quotes(frame, max_in_task):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id, size in enumerate([1, 2, 8, 9, 32]):
        parents = [None, *(rng.randrange(n) for n in range(1, size))]
        texts = [generate_text(20, seed=n) for n in range(size)]
        for n, parent in enumerate(parents):
            quoted, prefix = "", "> "
            while parent is not None:
                wrapped = textwrap.fill(texts[parent].upper(), 30)
                quoted = f"{textwrap.indent(wrapped, prefix)}\n{quoted}"
                parent, prefix = parents[parent], f">{prefix}"
            rows.append((conv_id, 10 * n, "user", quoted + texts[n]))
        order = list(traverse_depth_first(parents))
        positions = {n: position for position, n in enumerate(order)}
        expected[conv_id] = [
            (positions[n], 10 * n, positions.get(parents[n]), texts[n]) for n in order
        ]
    actual = defaultdict(list)
    for row in (
        link_replies(frame(MESSAGES_SCHEMA, rows), max_in_task)
        .orderBy("position")
        .collect()
    ):
        actual[row.conv_id].append((row.position, row.turn, row.reply_to, row.text))
    assert actual == expected


def test_links_and_formats_edge_case_messages(frame):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    rows = [
        (1, 0, "user", "Tea?\nOr coffee?"),
        (1, 0, "user", "Tea?\nOr coffee?"),
        (1, 1, "user", "> Said only later.\n> Never said.\nHm."),
        (1, 1, "assistant", None),
        (1, None, None, "> tea\nSaid only later."),
        (None, 0, "user", long_text),
        (None, 1, "user", "> Tea?"),
        (None, 2, "user", "> line 19999\nYes."),
    ]
    linked = link_replies(add_conflicting_columns(frame(MESSAGES_SCHEMA, rows)))
    chats = format_chats(linked, messages_per_part=3)
    columns = "conv_id", "part", "turns", "reply_to", "n_linked", "text"
    assert values(chats, *columns, by=["conv_id", "part"]) == [
        (None, 0, [0, 1, 2], [None, 0, 0], 1, f"<|user|>\n{long_text}\n<|user|>\nYes."),
        (1, 0, [0, 1, 1], [None, 0, 1], 0, "<|user|>\nTea?\nOr coffee?\n<|user|>\nHm."),
        (1, 1, [None], [0], 1, "<|unknown|>\nSaid only later."),
    ]


def test_empty_table(frame):
    assert format_chats(link_replies(frame(MESSAGES_SCHEMA, []))).isEmpty()
