"""Compare operators with brute-force references on data with skew, ties, duplicates and nulls."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from pulsegrid.operators import ordering, reshape, splits, statistics, temporal
from tests.support import values
from tests.ward import timestamp_at

pytestmark = pytest.mark.usefixtures("like_a_cluster")
BUCKET_WIDTHS = [timedelta(minutes=7), timedelta(hours=1), timedelta(days=2)]


def generate_keyed_timestamps(count, seed):
    rng = random.Random(seed)
    keys = [1, 1, 1, 2, 3, None]
    offsets = [0, 0, 1, -1]
    return [
        (
            rng.choice(keys),
            timestamp_at(rng.randrange(200) / 4, microseconds=rng.choice(offsets)),
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_asof_join(frame, width):
    rng = random.Random(0)
    left = [
        *generate_keyed_timestamps(150, 1),
        (1, None),
        (1, timestamp_at(9)),
        (1, timestamp_at(9)),
    ]
    right = [
        (*event, rng.choice([None, 1, 2]), rng.choice([None, None, 3]))
        for event in generate_keyed_timestamps(90, 2)
    ]
    tolerances = {"a": timedelta(hours=2), "b": timedelta(hours=4)}

    def find_latest_match(key, time, col_index, tolerance):
        if key is None or time is None:
            return None, None
        in_window = [
            row for row in right if row[0] == key and time - tolerance <= row[1] <= time
        ]
        non_null = [
            (row[1], row[col_index]) for row in in_window if row[col_index] is not None
        ]
        return max(non_null, default=(None, None))[::-1]

    joined = temporal.asof_join(
        frame("k int, t timestamp_ntz", left),
        frame("k int, t timestamp_ntz, a double, b double", right),
        ["k"],
        "t",
        tolerances,
        width,
    )
    expected = [
        (
            *row,
            *find_latest_match(*row, 2, tolerances["a"]),
            *find_latest_match(*row, 3, tolerances["b"]),
        )
        for row in left
    ]
    assert Counter(map(tuple, joined.collect())) == Counter(expected)


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_lag_within_gap(frame, width):
    gap = timedelta(hours=1)
    rows = [
        (*event, n if n % 5 else None)
        for n, event in enumerate(dict.fromkeys(generate_keyed_timestamps(300, 3)))
    ]

    def find_previous_value(key, time):
        recent = [(t, x) for k, t, x in rows if k == key and time - gap < t < time]
        return max(recent, default=(None, None))[1]

    lagged = temporal.previous_within(
        frame("k int, t timestamp_ntz, x int", rows), ["k"], "t", ["x"], gap, width
    )
    assert set(map(tuple, lagged.collect())) == {
        (k, t, x, find_previous_value(k, t)) for k, t, x in rows
    }


@pytest.mark.parametrize("salts", [3, 1024])
def test_interval_join(frame, salts):
    events = [
        *generate_keyed_timestamps(300, 4),
        (1, timestamp_at(5)),
        (1, timestamp_at(30)),
        (1, None),
    ]
    intervals = [
        (1, timestamp_at(5), timestamp_at(30)),
        (1, timestamp_at(20), timestamp_at(21)),
        (2, timestamp_at(10), timestamp_at(days=2_000_000)),
        (2, timestamp_at(days=-200_000), timestamp_at(20)),
        (3, timestamp_at(30), timestamp_at(10)),
        (3, None, timestamp_at(40)),
    ]
    joined = temporal.interval_join(
        frame("k int, t timestamp_ntz", events),
        frame("k int, a timestamp_ntz, b timestamp_ntz", intervals),
        ["k"],
        "t",
        "a",
        "b",
        timedelta(hours=2),
        salts,
    )
    expected = [
        (k, t, a, b)
        for k, t in events
        for key, a, b in intervals
        if k == key and t and a and a < t < b
    ]
    assert Counter(map(tuple, joined.collect())) == Counter(expected)


def test_explode_range_skips_descending_and_null_ranges(frame):
    ranges = frame("a int, b int", [(-1, 1), (5, 5), (3, 2), (None, 4)])
    exploded = temporal.explode_range(ranges, "n", col("a"), col("b"))
    assert values(exploded, "n", by="n") == [-1, 0, 1, 5]


def test_with_row_number_sorts_nulls_last_and_breaks_ties(frame):
    rng = random.Random(5)
    rows = [
        (rng.choice([1, 1, 1, 2, None]), rng.choice([None, *range(9)]), n)
        for n in range(200)
    ]
    numbered = ordering.sequence_number(
        frame("k int, c int, id int", rows), "n", ["k"], col("c"), ["id"]
    )
    key_counts, expected = Counter(), {}
    for key, _, row_id in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2])
    ):
        key_counts[key] += 1
        expected[row_id] = key_counts[key]
    assert dict(values(numbered, "id", "n")) == expected


def test_running_aggregates_across_partitions(frame):
    rng = random.Random(6)
    groups = ["a"] * 8 + ["b", None]
    rows = [(rng.choice(groups), n, rng.randrange(9), rng.random()) for n in range(300)]
    result = ordering.with_running_aggregates(
        frame("g string, n int, x int, y double", rows),
        ["g"],
        [desc("n")],
        ["x"],
        ["y"],
    )
    expected = [
        (
            sum(x for g, n, x, _ in rows if g == group and n >= position),
            sum(x for g, _, x, _ in rows if g == group),
            max(y for g, n, _, y in rows if g == group and n >= position),
        )
        for group, position, _, _ in rows
    ]
    assert values(result, "x_so_far", "x_overall", "y_so_far", by="n") == expected


def test_first_per_group_with_and_without_ties(frame):
    df = frame("k int, x int", [(1, 5), (1, 5), (1, 3), (2, 1)])
    for keep_ties, expected in ((False, [5, 1]), (True, [5, 5, 1])):
        first_rows = ordering.first_per_group(df, ["k"], [desc("x")], keep_ties)
        assert values(first_rows, "x", by="k") == expected


@pytest.mark.parametrize(
    ("rows", "expected"), [(9, [1, 2, 3, 8, 9]), (4, [1, 2, 3, 4]), (0, [])]
)
def test_head_and_tail_returns_no_duplicates(spark, rows, expected):
    result = ordering.head_and_tail(spark.range(1, rows + 1), ["id"], head=3, tail=2)
    assert values(result, "row_no", "id", by="id") == [(n, n) for n in expected]


def test_describe_matches_numpy(frame):
    rng = np.random.default_rng(7)
    groups = {
        "ties": rng.integers(0, 9, 501),
        "far": 1e9 + rng.random(400),
        "even": [1, 2, 3, 10],
    }
    rows = [(name, float(x)) for name, xs in groups.items() for x in xs]
    rows += [("ties", None), ("empty", None), ("one", 4.0), *[("same", 0.1)] * 3]
    summary = statistics.describe(frame("g string, x double", rows), ["g"], "x")
    stats_by_group = {row.g: row[1:] for row in summary.collect()}
    for name, xs in groups.items():
        quantiles = np.quantile(xs, [0, 0.25, 0.5, 0.75, 1])
        expected = (
            len(xs),
            int(name == "ties"),
            np.mean(xs),
            np.std(xs, ddof=1),
            *quantiles,
        )
        assert stats_by_group[name] == pytest.approx(expected, rel=1e-9)
    assert stats_by_group["empty"] == (0, 1, *[None] * 7)
    assert stats_by_group["one"] == (1, 0, 4, None, 4, 4, 4, 4, 4)
    assert stats_by_group["same"] == (3, 0, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1)


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([-50, 1, 2, 3, 4, 5, 6, 12, 13], (9, 2, 4, 6, 1, 12, 1, 1)),
        ([0, 0, 0, 100], (4, 0, 0, 25, 0, 25, 0, 1)),
        ([], (0, None, None, None, None, None, 0, 0)),
    ],
)
def test_compute_boxplot_stats(frame, numbers, expected):
    stats = statistics.compute_boxplot_stats(
        frame("x bigint", [(x,) for x in numbers]), "x"
    )
    assert tuple(stats.first()) == expected


def test_summarize_by_key_breaks_ties_by_smallest_value(frame):
    rows = [(1, 5, "b"), (1, 7, "a"), (1, None, None), (1, 2, None), (2, None, None)]
    summary = statistics.summarize_by_key(
        frame("k int, x int, s string", rows), "k", ["x"], "s"
    )
    assert values(summary, "n", "x", "s", by="k") == [(4, 7, "a"), (1, None, None)]


def test_sequence_matrices_zero_pad_missing_steps(frame):
    df = frame(
        "k int, s int, a double, b double", [(1, 2, 5, 6), (1, 0, 1, 2), (1, 9, 7, 7)]
    )
    matrices = reshape.build_sequence_matrices(
        df, ["k"], "s", range(3), ["a", "b"], "m"
    )
    assert values(matrices, "m") == [[[1, 2], [0, 0], [5, 6]]]


def test_random_split_is_deterministic_and_respects_fractions(spark):
    def get_test_ids(df, seed):
        split = splits.random_split("id", {"train": 0.8, "test": 0.2}, seed)
        return set(values(df.filter(split == "test"), "id"))

    test_ids = get_test_ids(spark.range(10_000), 200)
    assert abs(len(test_ids) - 2000) < 200
    assert test_ids == get_test_ids(spark.range(10_000).repartition(5), 200)
    assert test_ids != get_test_ids(spark.range(10_000), 0)
    with pytest.raises(ValueError, match="sum to 1"):
        splits.random_split("id", {"train": 0.8, "test": 0.3}, 0)


def test_folds_differ_by_at_most_one_row_per_stratum(spark):
    df = spark.range(1006).selectExpr("id", "id < 3 AS rare")
    sizes = (
        splits.assign_stratified_folds(df, "id", ["rare"], 5)
        .groupBy("rare", "fold")
        .count()
    )
    assert values(sizes, "count", by=["rare", "fold"]) == [
        201,
        201,
        201,
        200,
        200,
        1,
        1,
        1,
    ]
