"""Aggregate lab results by hour. Lab events have an admission ID but no stay ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from pulsegrid.clinical.concepts import LABS, POSITIVE
from pulsegrid.clinical.hours import CLOCK_HOUR, with_clock_hour, to_stay_hours
from pulsegrid.functions.readings import (
    Rule,
    all_present,
    get_item_codes,
    has_code,
    get_measure_names,
    pivot_aggregates,
)


def _group_results_by_hour(labevents: DataFrame, rules: Sequence[Rule]) -> GroupedData:
    valid_results = labevents.filter(
        has_code(get_item_codes(rules))
        & all_present("hadm_id", "charttime")
        & expr(POSITIVE.condition("valuenum"))
    )
    return with_clock_hour(valid_results).groupBy("hadm_id", CLOCK_HOUR)


def hourly_labs_by_stay(
    labevents: DataFrame, stays: DataFrame, rules: Sequence[Rule] = LABS
) -> DataFrame:
    """Compute the mean of each analyte per stay and hour, using only results from that hour."""
    means = _group_results_by_hour(labevents, rules).agg(
        *pivot_aggregates("avg", rules)
    )
    return to_stay_hours(means, stays, "hadm_id")


def hourly_labs(
    labevents: DataFrame, stays: DataFrame, rules: Sequence[Rule] = LABS
) -> DataFrame:
    """Compute the mean of each analyte per admission and hour.

    Each result counts once per stay in the admission, and rows with the same ``hr`` are pooled
    across stays. Sums and counts are aggregated separately so every result has equal weight.
    """
    totals = _group_results_by_hour(labevents, rules).agg(
        *pivot_aggregates("sum", rules), *pivot_aggregates("count", rules, prefix="n_")
    )
    means = (
        expr(f"try_divide(sum({m}), sum(n_{m})) AS {m}")
        for m in get_measure_names(rules)
    )
    return to_stay_hours(totals, stays, "hadm_id").groupBy("hadm_id", "hr").agg(*means)
