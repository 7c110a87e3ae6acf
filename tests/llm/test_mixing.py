"""Test data mixing targets, scheduling and block packing against reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from pulsegrid.llm.jobs import assign_round_robin_weights
from pulsegrid.llm.mixing import mix_sources, schedule_slots
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    get_preserved_columns,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, values

DOCS_SCHEMA = "doc_id long, text string, source string"
SOURCE_WEIGHTS = {"big": 1, "middle": 2, "small": 5, None: 2, "blank": 5}
BLOCK_SIZE = 64


def reference_mixing_targets(sizes):
    capped = {}
    while True:
        uncapped_weights = {
            source: SOURCE_WEIGHTS.get(source, 0)
            for source in sizes
            if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, w in uncapped_weights.items()
            if w * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["big"] * 300 + ["middle"] * 70 + ["small"] * 5 + [None] * 35 + ["unlisted"] * 9
    )
    rows = [(n, "w " * rng.randrange(60), source) for n, source in enumerate(sources)]
    edge_cases = [
        rows[0],
        (None, "a b", "small"),
        (900, None, "blank"),
        (901, "w\n" * 3000, "big"),
    ]
    return rows + edge_cases


@pytest.fixture(scope="module")
def plan(frame):
    weights = frame("source string, weight int", SOURCE_WEIGHTS.items())
    return lambda docs: mix_sources(docs, weights, block_words=BLOCK_SIZE)


@pytest.fixture(scope="module")
def mixture(frame, rows, plan):
    return plan(add_conflicting_columns(frame(DOCS_SCHEMA, rows)))


def test_each_source_meets_target_word_count(rows, mixture):
    sizes = Counter()
    sampled_words = Counter()
    usage = mixture.usage().collect()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = reference_mixing_targets(sizes)
    assert Counter(row.doc_id for row in usage) == Counter(row[0] for row in rows)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_slots_are_full_blocks_in_target_proportions(mixture):
    slot_sizes, slot_sources = Counter(), {}
    for segment in mixture.pieces.orderBy("slot", "place").collect():
        assert segment.place == slot_sizes[segment.slot]
        assert slot_sources.setdefault(segment.slot, segment.origin) == segment.origin
        assert (
            0
            <= segment.first_word
            < segment.first_word + segment.n_words
            <= segment.size
        )
        slot_sizes[segment.slot] += segment.n_words
    partial_blocks = Counter(
        slot_sources[slot] for slot, size in slot_sizes.items() if size != BLOCK_SIZE
    )
    assert set(partial_blocks.values()) == {1}
    totals = Counter(slot_sources.values())
    running_counts = Counter()
    for n, source in enumerate(slot_sources.values(), 1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[s] - n * total / len(slot_sources)) < 4
            for s, total in totals.items()
        )


def test_document_repeat_counts_match_rounded_usage(mixture):
    expected = Counter()
    for row in mixture.usage().filter("size > 0").collect():
        expected[row.doc_id] += int(row.taken / row.size + 0.5)
    mixed = mixture.documents()
    assert mixed.columns == mixture.docs.columns
    assert get_preserved_columns(mixed) == set(CONFLICTING_COLUMNS)
    assert Counter(values(mixed, "doc_id")) == +expected
    assert set(expected.values()) == {0, 1, 2, 3}


def test_mixture_is_independent_of_partitioning(frame, rows, plan, mixture, configure):
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(
        plan(frame(DOCS_SCHEMA, rows[::-1]).repartition(5)).usage(), mixture.usage()
    )


def test_schedule_ranks_van_der_corput_points(frame):
    ranges = [(0, 1), (1, 1), (1, 7001), (7001, 7004), (7004, 9999)]
    expected = defaultdict(list)
    for slot in range(1 << 14):
        point = int(f"{slot:014b}"[::-1], 2)
        for low, high in ranges:
            if low <= point < high:
                expected[low].append(slot)
    ranked = [
        (s, low, rank)
        for low, slots in expected.items()
        for rank, s in enumerate(slots)
    ]
    result = schedule_slots(frame("low long, high long", ranges))
    assert values(result, "slot", "low", "rank", by="slot") == sorted(ranked)


def test_assigns_weights_round_robin_in_code_point_order(frame):
    docs = frame("source string", zip(["b", None, "é", "B", "a", "a"]))
    assert dict(assign_round_robin_weights(docs).collect()) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


@pytest.mark.parametrize("nothing", [[], [(1, " ", "big")]])
def test_empty_or_blank_input_produces_empty_mixture(frame, plan, nothing):
    mixture = plan(frame(DOCS_SCHEMA, nothing))
    assert values(mixture.usage(), "target", "taken") == [(0, 0)] * len(nothing)
    assert mixture.documents().isEmpty()
