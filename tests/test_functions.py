"""Boundary tests for column expressions."""

import math

import pytest
from pyspark.sql.functions import col, expr, lit

from pulsegrid.clinical import concepts
from pulsegrid.functions import clock, scores
from pulsegrid.functions.readings import Range, contains_any, to_flag, normalize_reading
from tests.support import values
from tests.ward import timestamp_at


@pytest.fixture
def apply(frame):
    def evaluate(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return values(frame(schema, rows).select(expression.alias("result")), "result")

    return evaluate


def test_ceil_hour_ignores_seconds(apply):
    times = [
        timestamp_at(1),
        timestamp_at(1, seconds=30),
        timestamp_at(1, minutes=1),
        timestamp_at(22, minutes=5),
        None,
    ]
    expected = [
        timestamp_at(1),
        timestamp_at(1),
        timestamp_at(2),
        timestamp_at(23),
        None,
    ]
    assert apply(clock.ceil_hour(col("t")), "t timestamp_ntz", times) == expected


def test_hour_buckets_are_right_closed(apply):
    times = [timestamp_at(minutes=m) for m in (-60, -59, 0, 1, 60, 61)] + [
        timestamp_at(2, microseconds=1),
        None,
    ]
    rows = [(time, timestamp_at()) for time in times]
    schema = "t timestamp_ntz, origin timestamp_ntz"
    t = col("t")
    origin = col("origin")
    expected = [-1, 0, 0, 1, 1, 2, 3, None]
    assert apply(clock.hours_since(t, origin), schema, rows) == expected
    hour_offset = clock.ceil_hour_index("t") - clock.hour_index("origin")
    assert apply(hour_offset, schema, rows) == [hr for hr in expected if hr is not None]


def test_hour_buckets_are_right_closed_before_unix_epoch(apply):
    times = [timestamp_at(days=-100_000, microseconds=offset) for offset in (-1, 0, 1)]
    before, at_boundary, after = apply(
        clock.ceil_hour_index("t"), "t timestamp_ntz", times
    )
    assert before == at_boundary == after - 1


@pytest.mark.parametrize(
    ("valid", "expected"),
    [
        (Range(0, 100), [0, 1, 0, 0, 0]),
        (Range(0, 100, closed="high"), [0, 1, 1, 0, 0]),
        (Range(0, 100, closed="both"), [1, 1, 1, 0, 0]),
        (Range(low=0), [0, 1, 1, 0, 0]),
        (Range(), [1, 1, 1, 0, 0]),
    ],
)
def test_range_bounds_and_missing_values(apply, valid, expected):
    in_range = to_flag(expr(valid.condition("x")))
    assert apply(in_range, "x double", [0, 50, 100, math.nan, None]) == expected


def test_fio2_is_range_checked_before_unit_conversion(apply):
    rows = [(223835, x) for x in (0.2, 0.21, 1, 10, 21, 100)] + [
        (190, 0.2),
        (190, 50),
        (1, 50),
    ]
    percent = apply(
        normalize_reading(concepts.FIO2_RULES), "itemid bigint, valuenum double", rows
    )
    assert percent == [None, 21, 100, None, 21, None, None, None, None]


def test_contains_any_ignores_case_but_not_whitespace(apply):
    matches = to_flag(contains_any(col("s"), ["organ doner"]))
    assert apply(matches, "s string", ["X ORGAN Doner", "organ  doner", "", None]) == [
        1,
        0,
        0,
        0,
    ]


def test_arterial_model_with_only_po2(apply):
    terms = concepts.ARTERIAL_TERMS
    rows = [(po2, *[None] * (len(terms) - 1)) for po2 in (40, 100, None)]
    score = scores.logistic_score(concepts.ARTERIAL_INTERCEPT, terms)
    probabilities = apply(score, ", ".join(f"{name} double" for name in terms), rows)
    assert probabilities == pytest.approx([0.688426, 0.972120, None], abs=1e-6)


def test_oxygenation_indices(apply):
    po2 = lit(100.0)
    pco2 = lit(40.0)
    fio2 = col("fio2")
    assert apply(scores.aa_gradient(po2, pco2, fio2), "fio2 double", [50, None]) == [
        206.5,
        None,
    ]
    assert apply(scores.pf_ratio(po2, fio2), "fio2 double", [50, 0, None]) == [
        200,
        None,
        None,
    ]


def test_discretize_lower_bounds_are_inclusive(apply):
    classes = scores.discretize(col("h"), concepts.DEATH_CLASS_CUTOFFS)
    assert apply(classes, "h int", [0, 23, 24, 167, 168, None]) == [0, 0, 1, 1, 2, None]


def test_grade_upper_bounds_are_inclusive(apply):
    grades = scores.grade(col("x"), concepts.OXYGENATION_GRADES)
    expected = ["severe", "moderate", "mild", "none"]
    assert apply(grades, "x double", [100, 100.5, 300, 301]) == expected
