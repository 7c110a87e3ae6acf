"""Build the cohort of monitored ICU stays with demographics, outcomes and exclusion flags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pulsegrid.clinical.concepts import DEATH_CLASS_CUTOFFS, HEART_RATE_CODES
from pulsegrid.functions.clock import (
    HOUR,
    age_years,
    ceil_hour,
    days_between,
    hours_since,
    is_within_duration,
)
from pulsegrid.functions.readings import contains_any, to_flag, has_code
from pulsegrid.functions.scores import discretize
from pulsegrid.operators.joins import force_sort_merge_join
from pulsegrid.operators.ordering import sequence_number
from pulsegrid.operators.temporal import interval_join

EXCLUSIONS = ("adult", "valid_data", "short_stay_4hr", "short_stay_1hr", "organ_donor")


@dataclass(frozen=True)
class CohortRules:
    """Inclusion and exclusion criteria for the study cohort."""

    # Tolerance around the administrative in/out times when matching heart rates to a stay.
    clerical_slack: timedelta = timedelta(hours=12)
    older_than: float = 16
    not_older_than: float = 89
    # Diagnosis phrases for organ-donor accounts. The misspelling matches the study definition.
    donor_phrases: tuple[str, ...] = ("organ doner", "doner account")
    # Flags that exclude a stay; the rest are informational only.
    enforced: tuple[str, ...] = ("adult", "valid_data", "short_stay_1hr", "organ_donor")


STUDY_RULES = CohortRules()


def observed_bounds(
    icustays: DataFrame, chartevents: DataFrame, rules: CohortRules = STUDY_RULES
) -> DataFrame:
    """Compute the first and last monitored hour and ``n_readings`` per stay with heart-rate data.

    Any heart-rate row shows that a monitor was attached, so values and error flags are ignored.
    ``chartevents`` may be a streaming DataFrame.
    """
    stay_intervals = icustays.select(
        "icustay_id",
        (col("intime") - rules.clerical_slack).alias("opens"),
        (col("outtime") + rules.clerical_slack).alias("closes"),
    )
    heart_rates = chartevents.filter(has_code(HEART_RATE_CODES)).select(
        "icustay_id", "charttime"
    )
    return (
        interval_join(
            heart_rates, stay_intervals, ["icustay_id"], "charttime", "opens", "closes"
        )
        .groupBy("icustay_id")
        .agg(
            ceil_hour(F.min("charttime")).alias("intime"),
            ceil_hour(F.max("charttime")).alias("outtime"),
            count("*").alias("n_readings"),
        )
    )


def join_observed_bounds(icustays: DataFrame, bounds: DataFrame) -> DataFrame:
    """Replace in/out times with observed bounds (null if none) and number each patient's stays."""
    stays = icustays.drop("intime", "outtime").join(
        force_sort_merge_join(bounds.select("icustay_id", "intime", "outtime")),
        "icustay_id",
        "left",
    )
    numbered_stays = sequence_number(
        stays, "icustay_num", ["subject_id"], coarse=col("intime"), fine=["icustay_id"]
    )
    return numbered_stays.withColumn("icustay_num", col("icustay_num").cast("int"))


def build_cohort(
    patients: DataFrame,
    admissions: DataFrame,
    icustays: DataFrame,
    bounds: DataFrame,
    rules: CohortRules = STUDY_RULES,
) -> DataFrame:
    """Build one row per stay that has observed bounds and a matching admission and patient.

    ``bounds`` is the output of ``observed_bounds``.
    """
    stays = (
        join_observed_bounds(icustays, bounds)
        .filter("intime IS NOT NULL")
        .join(force_sort_merge_join(admissions.drop("subject_id")), "hadm_id")
        .join(force_sort_merge_join(patients), "subject_id")
        .withColumn("age", age_years(col("admittime"), col("dob")))
    )
    intime = col("intime")
    admittime = col("admittime")
    death_date = col("dod")
    flags = {
        name: to_flag(condition)
        for name, condition in _exclusion_conditions(rules).items()
    }
    return stays.select(
        "subject_id",
        "hadm_id",
        "icustay_id",
        "dbsource",
        "intime",
        "outtime",
        "age",
        "gender",
        "ethnicity",
        "admission_type",
        "icustay_num",
        "hospital_expire_flag",
        "expire_flag",
        to_flag(is_within_duration(death_date, admittime, timedelta(days=30))).alias(
            "thirtyday_expire_flag"
        ),
        col("los").alias("icu_los"),
        days_between(admittime, col("dischtime")).alias("hosp_los"),
        hours_since(col("deathtime"), intime).alias("hosp_deathtime_hours"),
        hours_since(death_date, intime).alias("deathtime_hours"),
        col("deathtime").alias("deathtime_check"),
        *(flags[name].alias(f"exclusion_{name}") for name in EXCLUSIONS),
        to_flag(sum((flags[name] for name in rules.enforced), lit(0)) > 0).alias(
            "excluded"
        ),
    )


def _exclusion_conditions(rules: CohortRules) -> dict[str, Column]:
    age = col("age")
    intime = col("intime")
    outtime = col("outtime")
    has_donor_diagnosis = contains_any(col("diagnosis"), rules.donor_phrases)
    return {
        "adult": (age <= rules.older_than) | (age > rules.not_older_than),
        "valid_data": col("has_chartevents_data") == 0,
        "short_stay_4hr": is_within_duration(outtime, intime, 4 * HOUR),
        "short_stay_1hr": is_within_duration(outtime, intime, HOUR),
        "organ_donor": col("deathtime").isNotNull() & has_donor_diagnosis,
    }


def filter_included_stays(cohort: DataFrame) -> DataFrame:
    """Return the stays that are not excluded from the study."""
    return cohort.filter("excluded = 0")


def add_mortality_label(stays: DataFrame) -> DataFrame:
    """Add in-hospital mortality as ``label``, dropping rows with an unknown outcome."""
    outcome = col("hospital_expire_flag")
    return stays.filter(outcome.isin(0, 1)).withColumn("label", outcome)


def select_decedents(
    stays: DataFrame, cutoffs: Sequence[float] = DEATH_CLASS_CUTOFFS
) -> DataFrame:
    """Filter to in-hospital deaths at or after the start of monitoring and add ``death_class``."""
    hours_to_death = col("hosp_deathtime_hours")
    decedents = stays.filter((col("hospital_expire_flag") == 1) & (hours_to_death >= 0))
    return decedents.withColumn("death_class", discretize(hours_to_death, cutoffs))
