"""Vital signs from the bedside chart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulsegrid.clinical.concepts import VITALS
from pulsegrid.clinical.hours import CLOCK_HOUR, with_clock_hour, to_stay_hours
from pulsegrid.functions.readings import (
    Rule,
    all_present,
    get_item_codes,
    has_code,
    measure_name,
    has_no_error_flag,
    pivot_aggregates,
    normalize_reading,
)


def filter_valid_chart_rows(
    chartevents: DataFrame, rules: Sequence[Rule], key: str = "icustay_id"
) -> DataFrame:
    """Keep rows with one of the rules' item codes, a non-null key and time, and no error flag."""
    return chartevents.filter(
        has_code(get_item_codes(rules))
        & all_present(key, "charttime")
        & has_no_error_flag("error")
    )


def clean_readings(chartevents: DataFrame, rules: Sequence[Rule] = VITALS) -> DataFrame:
    """Return each valid chart row's ``vital`` name and ``reading`` (null if out of range)."""
    return filter_valid_chart_rows(chartevents, rules).select(
        "row_id",
        "icustay_id",
        "charttime",
        measure_name(rules).alias("vital"),
        normalize_reading(rules).alias("reading"),
    )


def vitals_by_clock_hour(
    chartevents: DataFrame, rules: Sequence[Rule] = VITALS
) -> DataFrame:
    """Average each vital's in-range readings per stay and clock hour."""
    readings = with_clock_hour(filter_valid_chart_rows(chartevents, rules))
    return readings.groupBy("icustay_id", CLOCK_HOUR).agg(
        *pivot_aggregates("avg", rules)
    )


def hourly_vitals(chartevents: DataFrame, stays: DataFrame) -> DataFrame:
    """Average each vital's in-range readings per stay and hour. ``chartevents`` may be a stream."""
    return to_stay_hours(vitals_by_clock_hour(chartevents), stays)
