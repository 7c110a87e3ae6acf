"""Build blood-gas samples, join bedside oxygen readings and select hourly arterial samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, hour, when

from pulsegrid.clinical import concepts
from pulsegrid.clinical.hours import (
    CLOCK_HOUR,
    with_clock_hour,
    to_stay_hours,
    filter_hours,
)
from pulsegrid.clinical.vitals import filter_valid_chart_rows
from pulsegrid.functions.clock import hour_index
from pulsegrid.functions.readings import (
    Rule,
    all_present,
    get_item_codes,
    has_code,
    pivot_aggregates,
    normalize_reading,
)
from pulsegrid.functions.scores import aa_gradient, logistic_score, pf_ratio
from pulsegrid.operators.ordering import first_per_group
from pulsegrid.operators.temporal import asof_join

SAMPLE_KEYS = ("hadm_id", "charttime")
MATCH_COLUMNS = (
    *SAMPLE_KEYS,
    "po2",
    "spo2",
    "spo2_time",
    "fio2_chartevents",
    "fio2_time",
)
ARTERIAL_COLUMNS = (
    "hadm_id",
    "hr",
    "charttime",
    "specimen",
    "specimen_pred",
    "specimen_prob",
    "po2",
    "so2",
    "spo2",
    "pco2",
    "fio2",
    "fio2_chartevents",
    "aado2",
    "aado2_calc",
    "pao2fio2ratio",
    "requiredo2",
    "peep",
    "o2flow",
    "ph",
    "baseexcess",
    "bicarbonate",
    "totalco2",
    "hematocrit",
    "hemoglobin",
    "carboxyhemoglobin",
    "methemoglobin",
    "chloride",
    "calcium",
    "sodium",
    "potassium",
    "lactate",
    "glucose",
    "temperature",
    "intubated",
    "tidalvolume",
    "ventilationrate",
    "ventilator",
)


def filter_blood_gas_results(
    labevents: DataFrame, rules: Sequence[Rule] = concepts.BLOOD_GAS
) -> DataFrame:
    """Return lab events with a blood-gas item code and a non-null ``charttime``."""
    codes = [*get_item_codes(rules), *concepts.BLOOD_GAS_OTHER_CODES]
    return labevents.filter(has_code(codes) & all_present("charttime"))


def sample_aggregates(rules: Sequence[Rule] = concepts.BLOOD_GAS) -> list[Column]:
    """Return one sample-level aggregate expression per rule, plus an ``ambiguous`` flag.

    Multiple specimen records at one timestamp suggest separate samples whose results cannot be
    distinguished.
    """
    aggregates = []
    for rule in rules:
        if rule.measure not in concepts.BLOOD_GAS_TEXTS:
            aggregates += pivot_aggregates("avg", [rule])
            continue
        text_value = when(has_code(rule.codes), col("value"))
        aggregates.append(F.max(text_value).alias(rule.measure))
        if rule.measure == "specimen":
            aggregates.append((count(text_value) > 1).alias("ambiguous"))
    return aggregates


def build_blood_gas_samples(
    labevents: DataFrame, rules: Sequence[Rule] = concepts.BLOOD_GAS
) -> DataFrame:
    """Pivot results to one row per admission and timestamp, dropping ambiguous samples."""
    samples = (
        filter_blood_gas_results(labevents, rules)
        .groupBy(*SAMPLE_KEYS)
        .agg(*sample_aggregates(rules))
    )
    return samples.filter(~col("ambiguous")).drop("ambiguous")


def filter_oxygen_readings(chartevents: DataFrame) -> DataFrame:
    """Return charted SpO2 and FiO2 readings within their valid ranges, normalized to percent."""
    valid_events = filter_valid_chart_rows(
        chartevents, [concepts.SATURATION, *concepts.FIO2_RULES], "hadm_id"
    )
    return valid_events.select(
        *SAMPLE_KEYS,
        normalize_reading([concepts.SATURATION]).alias("spo2"),
        normalize_reading(concepts.FIO2_RULES).alias("fio2_chartevents"),
    ).filter(coalesce("spo2", "fio2_chartevents").isNotNull())


def oxygen_aggregates() -> list[Column]:
    """Return aggregate expressions for ``filter_oxygen_readings`` rows sharing a timestamp."""
    return [
        avg("spo2").alias("spo2"),
        F.max("fio2_chartevents").alias("fio2_chartevents"),
    ]


def aggregate_charted_oxygen(chartevents: DataFrame) -> DataFrame:
    """Compute the mean SpO2 and maximum FiO2 per admission and timestamp."""
    return (
        filter_oxygen_readings(chartevents)
        .groupBy(*SAMPLE_KEYS)
        .agg(*oxygen_aggregates())
    )


def _filter_samples_with_po2(samples: DataFrame) -> DataFrame:
    return samples.filter(all_present("hadm_id", "po2"))


def match_oxygen(samples: DataFrame, oxygen: DataFrame) -> DataFrame:
    """As-of join inpatient samples that have a PO2 to oxygen readings in the lookback window."""
    matched = asof_join(
        _filter_samples_with_po2(samples),
        oxygen,
        ["hadm_id"],
        "charttime",
        concepts.OXYGEN_LOOKBACK,
    )
    return matched.withColumnRenamed("fio2_chartevents_time", "fio2_time")


def estimate_specimen(samples: DataFrame) -> DataFrame:
    """Add the arterial probability and the specimen type (recorded if present, else predicted)."""
    probability = logistic_score(concepts.ARTERIAL_INTERCEPT, concepts.ARTERIAL_TERMS)
    return samples.withColumn("specimen_prob", probability).withColumn(
        "specimen_pred",
        coalesce("specimen", when(is_likely_arterial(), concepts.ARTERIAL)),
    )


def is_recorded_arterial() -> Column:
    return col("specimen") == concepts.ARTERIAL


def is_likely_arterial() -> Column:
    return col("specimen_prob") > concepts.ARTERIAL_THRESHOLD


def hourly_arterial(
    samples: DataFrame, oxygen: DataFrame, stays: DataFrame, hours: range | None = None
) -> DataFrame:
    """Return the latest sample per admission and hour, if arterial, with oxygenation indices.

    Hours are relative to the admission's latest stay starting at or before the sample, falling
    back to its first stay.
    """
    # A sample exactly on the hour may belong to a new stay, so keep it as a separate candidate
    # until stay hours are assigned.
    hourly = with_clock_hour(_filter_samples_with_po2(samples)).withColumn(
        "_begun", hour("charttime")
    )
    candidates = _get_latest_samples(hourly, ["hadm_id", CLOCK_HOUR, "_begun"]).drop(
        "_begun"
    )
    latest = _get_latest_samples(
        _assign_to_current_stay(candidates, stays), ["hadm_id", "hr"]
    )
    return _filter_arterial_samples(filter_hours(latest, hours), oxygen).select(
        *ARTERIAL_COLUMNS
    )


def hourly_arterial_by_stay(
    samples: DataFrame, oxygen: DataFrame, stays: DataFrame, hours: range | None = None
) -> DataFrame:
    """Like ``hourly_arterial``, but join samples to every stay, with ``hr`` relative to each."""
    latest = _get_latest_samples(
        with_clock_hour(_filter_samples_with_po2(samples)), ["hadm_id", CLOCK_HOUR]
    )
    stay_samples = to_stay_hours(
        _filter_arterial_samples(latest, oxygen), stays, "hadm_id"
    )
    return filter_hours(stay_samples, hours).select("icustay_id", *ARTERIAL_COLUMNS)


def _get_latest_samples(samples: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return first_per_group(samples, group_keys, [desc("charttime")])


def _assign_to_current_stay(candidates: DataFrame, stays: DataFrame) -> DataFrame:
    """Add ``hr`` relative to the current stay.

    Each admission's window partition has at most two samples and one stay start per hour.
    """
    stay_starts = stays.select(
        "hadm_id",
        col("intime").alias("charttime"),
        hour_index("intime").alias("_start"),
    ).distinct()
    running_window = Window.partitionBy("hadm_id").orderBy("charttime")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start_hour = coalesce(
        F.max("_start").over(running_window), F.min("_start").over(full_window)
    )
    return (
        candidates.unionByName(stay_starts, allowMissingColumns=True)
        .withColumn("hr", col(CLOCK_HOUR) - start_hour)
        .filter(all_present("hr"))
        .drop("_start", CLOCK_HOUR)
    )


def _filter_arterial_samples(samples: DataFrame, oxygen: DataFrame) -> DataFrame:
    scored_samples = estimate_specimen(match_oxygen(samples, oxygen))
    po2 = col("po2")
    fio2 = coalesce("fio2", "fio2_chartevents")
    return scored_samples.filter(
        is_recorded_arterial() | is_likely_arterial()
    ).withColumns(
        {
            "aado2_calc": aa_gradient(po2, col("pco2"), fio2),
            "pao2fio2ratio": pf_ratio(po2, fio2),
        }
    )
