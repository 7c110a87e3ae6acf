"""Urine output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from pulsegrid.clinical.concepts import IRRIGANT_INFLOW_CODES, URINE_CODES
from pulsegrid.clinical.hours import CLOCK_HOUR, with_clock_hour, to_stay_hours
from pulsegrid.functions.readings import (
    all_present,
    has_code,
    nan_to_null,
    has_no_error_flag,
    signed_volume,
)


def clean_urine_entries(outputevents: DataFrame) -> DataFrame:
    """Return valid urine rows, with bladder irrigant inflow as a negative ``volume``."""
    valid_events = outputevents.filter(
        has_code(URINE_CODES)
        & all_present("icustay_id", "charttime")
        & has_no_error_flag("iserror")
    )
    volume = signed_volume(nan_to_null(col("value")), IRRIGANT_INFLOW_CODES)
    return valid_events.select(
        "row_id", "icustay_id", "charttime", volume.alias("volume")
    )


def totals_by_clock_hour(entries: DataFrame) -> DataFrame:
    """Return net volume and entry count per stay and clock hour. Supports streaming input."""
    grouped = with_clock_hour(entries).groupBy("icustay_id", CLOCK_HOUR)
    return grouped.agg(
        F.sum("volume").alias("urineoutput"), count("*").alias("n_entries")
    )


def hourly_urine(outputevents: DataFrame, stays: DataFrame) -> DataFrame:
    totals = totals_by_clock_hour(clean_urine_entries(outputevents))
    return to_stay_hours(totals.drop("n_entries"), stays)
