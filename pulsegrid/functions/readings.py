"""Rules that map coded event rows to named, range-validated readings.

A rule table compiles to one SQL expression per measure, which Spark parses in a single call.
Building it from Column objects would take seconds of JVM round trips for the full vocabulary.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnan, lit, lower, when

# Unit conversions, as SQL templates with a placeholder for the value.
NO_CONVERSION = "{}"
FAHRENHEIT_TO_CELSIUS = "({} - 32) / 1.8D"
FRACTION_TO_PERCENT = "{} * 100"


@dataclass(frozen=True)
class Range:
    """The valid range of a reading. ``closed`` specifies which bounds are inclusive."""

    low: float | None = None
    high: float | None = None
    closed: Literal["neither", "low", "high", "both"] = "neither"

    def condition(self, column: str) -> str:
        """Build a SQL range predicate. It rejects null and NaN, although Spark sorts NaN last."""
        lower_op = ">=" if self.closed in ("low", "both") else ">"
        upper_op = "<=" if self.closed in ("high", "both") else "<"
        is_number = f"{column} IS NOT NULL AND NOT isnan({column})"
        upper_check = (
            is_number if self.high is None else f"{column} {upper_op} {self.high}D"
        )
        return (
            upper_check
            if self.low is None
            else f"{column} {lower_op} {self.low}D AND {upper_check}"
        )


@dataclass(frozen=True)
class Rule:
    """Item codes that record ``measure`` in one unit. ``valid`` applies before ``convert``."""

    measure: str
    codes: tuple[int, ...]
    valid: Range = Range()
    convert: str = NO_CONVERSION


def _code_condition(codes: Iterable[int]) -> str:
    return f"itemid IN ({', '.join(f'{code:d}' for code in codes)})"


def has_code(codes: Iterable[int]) -> Column:
    """Check whether ``itemid`` is in ``codes``. Supports Parquet predicate pushdown."""
    return expr(_code_condition(codes))


def get_item_codes(rules: Iterable[Rule]) -> list[int]:
    return sorted({code for rule in rules for code in rule.codes})


def measure_name(rules: Iterable[Rule]) -> Column:
    """Map a row's ``itemid`` to its measure name."""
    cases = (
        f"WHEN {_code_condition(rule.codes)} THEN '{rule.measure}'" for rule in rules
    )
    return expr(f"CASE {' '.join(cases)} END")


def _reading_sql(rules: Iterable[Rule], column: str) -> str:
    cases = (
        f"WHEN {_code_condition(rule.codes)} AND {rule.valid.condition(column)}"
        f" THEN {rule.convert.format(column)}"
        for rule in rules
    )
    return f"CASE {' '.join(cases)} END"


def normalize_reading(rules: Iterable[Rule], column: str = "valuenum") -> Column:
    """Convert a value to its measure's unit, or to null if it is out of range for its item code."""
    return expr(_reading_sql(rules, column))


def get_measure_names(rules: Iterable[Rule]) -> list[str]:
    return list(dict.fromkeys(rule.measure for rule in rules))


def get_rules_for_measures(
    rules: Iterable[Rule], measures: Sequence[str]
) -> list[Rule]:
    return [rule for rule in rules if rule.measure in measures]


def pivot_aggregates(
    agg_func: str, rules: Sequence[Rule], column: str = "valuenum", prefix: str = ""
) -> list[Column]:
    """Build one SQL ``agg_func`` aggregate of valid readings per measure, pivoting long to wide."""
    return [
        expr(
            f"{agg_func}({_reading_sql(get_rules_for_measures(rules, [measure]), column)}) AS {prefix}{measure}"
        )
        for measure in get_measure_names(rules)
    ]


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value paired with the first true condition, or null if none match."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def has_no_error_flag(error_flag: str) -> Column:
    """Return true unless the flag is 1. Source systems without this flag leave it null."""
    return expr(f"{error_flag} IS DISTINCT FROM 1")


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def recode_sentinels(
    text: Column, value: Column, sentinels: Mapping[int, str], replacement: float
) -> Column:
    """Return ``replacement`` where ``text`` equals its item code's sentinel, else ``value``."""
    matches = (
        has_code([code]) & (text == sentinel) for code, sentinel in sentinels.items()
    )
    return when(any_of(matches), replacement).otherwise(value)


def signed_volume(volume: Column, inflow_codes: Iterable[int]) -> Column:
    """Negate positive volumes with an inflow code so they are subtracted from total output."""
    return when(has_code(inflow_codes) & (volume > 0), -volume).otherwise(volume)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_present(*columns: str) -> Column:
    """Check whether all columns are non-null. Supports Parquet predicate pushdown."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the phrases, ignoring case but not whitespace."""
    lowered = lower(text)
    return any_of(lowered.contains(phrase.lower()) for phrase in phrases)


def to_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)
