"""Bucket events by hour and align them to the start of each stay.

Hour ``hr`` of a stay ends ``hr`` hours after monitoring starts and is end-inclusive. Monitoring
starts on an hour boundary, so events can be pre-aggregated by clock hour before joining to the
cohort. This limits the join input to one row per stay and hour, regardless of event volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from pulsegrid.functions.clock import HOUR, ceil_hour_index, hour_index
from pulsegrid.operators.joins import force_sort_merge_join
from pulsegrid.operators.temporal import explode_range

CLOCK_HOUR = "clock_hour"
HOURS_BEFORE_STAY = 24
STAY_KEYS = ("subject_id", "hadm_id", "icustay_id")


def with_clock_hour(events: DataFrame) -> DataFrame:
    """Add the ``CLOCK_HOUR`` column from ``charttime`` if it is not already present."""
    if CLOCK_HOUR in events.columns:
        return events
    return events.withColumn(CLOCK_HOUR, ceil_hour_index("charttime"))


def filter_to_stay_window(
    events: DataFrame,
    stays: DataFrame,
    join_key: str,
    hours: range | None,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Filter events to the given ``hours`` of any matching stay, extended back by ``lookback``.

    Joining on ``join_key`` and clock hour avoids skew from long stays and produces the
    partitioning needed by the downstream hourly aggregation.
    """
    if hours is None:
        return events
    first_hr = hours[0] - math.ceil(lookback / HOUR)
    last_hr = hours[-1]
    stay_hours = explode_range(
        stays,
        CLOCK_HOUR,
        hour_index("intime") + first_hr,
        hour_index("intime") + last_hr,
    )
    return with_clock_hour(events).join(
        force_sort_merge_join(stay_hours), [join_key, CLOCK_HOUR], "left_semi"
    )


def to_stay_hours(
    hourly: DataFrame, stays: DataFrame, join_key: str = "icustay_id"
) -> DataFrame:
    """Convert clock hours to ``icustay_id`` and ``hr`` for each stay matching on ``join_key``."""
    key_cols = list(dict.fromkeys(["icustay_id", join_key]))
    stay_starts = stays.select(*key_cols, hour_index("intime").alias("_start"))
    value_cols = [name for name in hourly.columns if name not in (join_key, CLOCK_HOUR)]
    joined = hourly.join(force_sort_merge_join(stay_starts), join_key)
    return joined.selectExpr(*key_cols, f"{CLOCK_HOUR} - _start AS hr", *value_cols)


def build_hourly_grid(
    stays: DataFrame, hours: range | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one row per stay and hour, from a day before monitoring to its end, within ``hours``.

    ``keep`` lists extra output columns: any column of ``stays``, or ``CLOCK_HOUR``.
    """
    start_hour = hour_index("intime")
    first_hr = -HOURS_BEFORE_STAY
    last_hr = hour_index("outtime") - start_hour
    if hours is not None:
        first_hr = max(first_hr, hours[0])
        last_hr = least(last_hr, lit(hours[-1]))
    grid = explode_range(stays, "hr", lit(first_hr), last_hr).withColumn(
        CLOCK_HOUR, start_hour + col("hr")
    )
    return grid.selectExpr(*STAY_KEYS, "hr", *keep)


def filter_hours(hourly: DataFrame, hours: range | None) -> DataFrame:
    return (
        hourly
        if hours is None
        else hourly.filter(f"hr BETWEEN {hours[0]} AND {hours[-1]}")
    )
