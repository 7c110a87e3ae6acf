"""Compute Glasgow Coma Scale (GCS) scores from chart events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc

from pulsegrid.clinical.concepts import GCS_COMPONENTS, GCS_LOOKBACK, GCS_TUBE_TEXTS
from pulsegrid.clinical.hours import CLOCK_HOUR, with_clock_hour, to_stay_hours
from pulsegrid.clinical.vitals import filter_valid_chart_rows
from pulsegrid.functions.readings import to_flag, pivot_aggregates, recode_sentinels
from pulsegrid.functions.scores import GCS_NORMAL, GCS_TUBE, count_present, gcs_total
from pulsegrid.operators.ordering import first_per_group
from pulsegrid.operators.temporal import previous_within

GCS_MEASURES = ("gcs", "gcseyes", "gcsverbal", "gcsmotor", "endotrachflag")


def aggregate_gcs_components(chartevents: DataFrame) -> DataFrame:
    """Compute the maximum eye, verbal and motor scores per stay and timestamp.

    ``chartevents`` may be a streaming DataFrame.
    """
    score = recode_sentinels(col("value"), col("valuenum"), GCS_TUBE_TEXTS, GCS_TUBE)
    return (
        filter_valid_chart_rows(chartevents, GCS_COMPONENTS)
        .withColumn("score", score)
        .groupBy("icustay_id", "charttime")
        .agg(*pivot_aggregates("max", GCS_COMPONENTS, "score"))
    )


def score_assessments(components: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute the GCS score for each assessment.

    Missing components are filled from the previous assessment if it is within ``GCS_LOOKBACK``.
    """
    component_names = list(GCS_NORMAL)
    current = {name: col(name) for name in component_names}
    previous = {name: col(f"previous_{name}") for name in component_names}
    filled = [coalesce(current[name], previous[name]) for name in component_names]
    return previous_within(
        components, ["icustay_id"], "charttime", component_names, GCS_LOOKBACK
    ).select(
        "icustay_id",
        "charttime",
        gcs_total(current, previous).alias("gcs"),
        *(
            value.alias(f"gcs{name}")
            for name, value in zip(component_names, filled, strict=True)
        ),
        count_present(filled).alias("components_measured"),
        to_flag(current["verbal"] == GCS_TUBE).alias("endotrachflag"),
        *keep,
    )


def select_hourly_assessments(assessments: DataFrame) -> DataFrame:
    """Select one assessment per stay and clock hour.

    Prefer the most complete, then non-intubated, then the lowest score, then the latest.
    """
    hourly_assessments = first_per_group(
        with_clock_hour(assessments),
        ["icustay_id", CLOCK_HOUR],
        [desc("components_measured"), "endotrachflag", "gcs", desc("charttime")],
    )
    return hourly_assessments.select("icustay_id", CLOCK_HOUR, *GCS_MEASURES)


def gcs_by_clock_hour(chartevents: DataFrame) -> DataFrame:
    return select_hourly_assessments(
        score_assessments(aggregate_gcs_components(chartevents))
    )


def hourly_gcs(chartevents: DataFrame, stays: DataFrame) -> DataFrame:
    return to_stay_hours(gcs_by_clock_hour(chartevents), stays)
