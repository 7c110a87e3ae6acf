"""Boundary tests for the clinical rules, with hand-computed expected values."""

import math
from dataclasses import replace

import pytest

from pulsegrid.clinical.cohort import STUDY_RULES
from pulsegrid.clinical.study import Study
from pulsegrid.plans import datasets, tables
from pulsegrid.sources.records import RawTableCatalog
from tests.support import values
from tests.ward import timestamp_at


def test_unmonitored_stays_have_null_times_and_are_numbered_last(spark, ward):
    ward.stay(1, patient=1, monitored=False)
    ward.chart(211, timestamp_at(-12), 80, stay=1)
    ward.stay(2, start=100, patient=1, monitored=False)
    ward.chart(220045, timestamp_at(88, minutes=1), stay=2, error=1)
    ward.stay(3, patient=1, intime=None)
    bounds = tables.monitoring_bounds(spark, ward.save())
    expected = [(None, 2), (timestamp_at(89), 1), (None, 3)]
    assert values(bounds, "intime", "icustay_num", by="icustay_id") == expected


def test_age_limits(spark, ward):
    for stay_id, age_days in enumerate([5843, 5844, 32506, 32507, None], start=1):
        ward.stay(stay_id, dob=age_days and timestamp_at(days=-age_days))
    flags = tables.cohort_exclusions(spark, ward.save())
    expected = [(15.9976, 1), (16.0004, 0), (88.9985, 0), (89.0013, 1), (None, 0)]
    assert values(flags, "age", "excluded", by="icustay_id") == expected


def test_only_stays_below_minimum_duration_are_excluded(spark, ward):
    for hours in (1, 2, 4, 5):
        ward.stay(hours, hours=hours)
    flags = tables.cohort_exclusions(spark, ward.save())
    expected = [(1, 1), (1, 0), (1, 0), (0, 0)]
    assert (
        values(flags, "exclusion_short_stay_4hr", "excluded", by="icustay_id")
        == expected
    )


def test_donor_phrases_are_configurable(spark, ward):
    ward.stay(1, diagnosis="ORGAN DONOR", deathtime=timestamp_at(40))
    ward.stay(2, diagnosis="ORGAN DONER", deathtime=timestamp_at(40))
    ward.stay(3, diagnosis="ORGAN DONER")
    catalog = RawTableCatalog(spark, ward.save())
    custom_rules = replace(STUDY_RULES, donor_phrases=("organ donor",))
    assert values(Study(catalog).cohort, "excluded", by="icustay_id") == [0, 1, 0]
    assert values(Study(catalog, custom_rules).cohort, "excluded", by="icustay_id") == [
        1,
        0,
        0,
    ]


def test_hourly_grid_starts_24_hours_before_stay(spark, ward):
    ward.stay(hours=2)
    assert values(tables.hourly_grid(spark, ward.save()), "hr", by="hr") == list(
        range(-24, 3)
    )


def test_vitals_average_valid_readings_after_unit_conversion(spark, ward):
    ward.stay()
    for rate, error in ((80, None), (100, 0), (120, 1), (300, 0), (math.nan, 0)):
        ward.chart(211, timestamp_at(0.5), rate, error=error)
    ward.chart(678, timestamp_at(1), 98.6)
    ward.chart(676, timestamp_at(0.1), 38)
    ward.chart(211, timestamp_at(1, microseconds=1), 0)
    means = values(
        tables.hourly_vitals(spark, ward.save()), "hr", "heartrate", "tempc", by="hr"
    )
    assert means == [(1, 90, pytest.approx(37.5)), (2, None, None)]


def test_gcs_lookback_is_limited_to_previous_assessment(spark, ward):
    histories = {
        1: [(1, 2, 3, 4), (2, 3, None, None), (3, None, None, 5)],
        2: [(1, 1, "tube", 1), (2, 2, None, None)],
        3: [(1, 1, "tube", 1), (2, None, 4, None)],
        4: [(1, 2, 3, 4), (7, 3, None, None)],
    }
    for stay_id, history in histories.items():
        ward.stay(stay_id)
        for hour, *components in history:
            ward.assessment(timestamp_at(hour), *components, stay=stay_id)
    scored = tables.gcs_assessments(spark, ward.save())
    assert values(scored, "gcs", "endotrachflag", by=["icustay_id", "charttime"]) == [
        *[(9, 0), (10, 0), (13, 0)],
        *[(15, 1), (15, 0)],
        *[(15, 1), (14, 0)],
        *[(9, 0), (14, 0)],
    ]


def test_spo2_matches_within_two_hours_before_unambiguous_sample(spark, ward):
    for admission_id, minutes in enumerate([-120, -121, 1, 0, 0], start=1):
        ward.sample(timestamp_at(5), 100, admission=admission_id)
        ward.chart(646, timestamp_at(5, minutes=minutes), 95, admission=admission_id)
    ward.lab(50800, timestamp_at(5), admission=5, value="ART")
    matches = tables.gas_oxygen_match(spark, ward.save())
    assert values(matches, "spo2", by="hadm_id") == [95, None, None, 95]


def test_later_venous_sample_supersedes_arterial_sample_in_same_hour(spark, ward):
    ward.stay()
    ward.sample(timestamp_at(1.1), 100)
    ward.sample(timestamp_at(1.9), 40, "VEN")
    ward.sample(timestamp_at(3), 100, "VEN")
    assert values(tables.arterial_blood_gas(spark, ward.save()), "hr", "specimen") == [
        (3, "VEN")
    ]


def test_sample_is_assigned_to_most_recently_started_stay(spark, ward):
    ward.stay(1, admission=1)
    ward.stay(2, start=48, admission=1)
    for hour in (-2, 47.5, 48):
        ward.sample(timestamp_at(hour), 100)
    samples = tables.arterial_blood_gas(spark, ward.save())
    assert values(samples, "hr", by="charttime") == [-2, 48, 0]


@pytest.mark.parametrize(
    ("by_stay", "expected"),
    [(False, [(140, 90), (140, 90)]), (True, [(130, 80), (150, 90)])],
)
def test_results_are_grouped_by_admission_unless_by_stay(
    spark, ward, by_stay, expected
):
    for stay_id, start, sodium, po2 in ((1, 0, 130, 80), (2, 48, 150, 90)):
        ward.stay(stay_id, start, admission=1)
        ward.lab(50983, timestamp_at(start + 1), sodium)
        ward.sample(timestamp_at(start + 1), po2)
    study = Study(RawTableCatalog(spark, ward.save()), by_stay=by_stay)
    panel = study.panel(["sodium", "bg_po2"], range(1, 2))
    assert values(panel, "sodium", "bg_po2", by="icustay_id") == expected


def test_lab_result_above_upper_bound_is_nulled_but_row_is_kept(spark, ward):
    ward.stay()
    for hour, albumin in enumerate([0, 10, 11, math.nan]):
        ward.lab(50862, timestamp_at(hour), albumin)
    labs = tables.hourly_labs(spark, ward.save())
    assert values(labs, "hr", "albumin", by="hr") == [(1, 10), (2, None)]


def test_bladder_irrigation_is_subtracted_from_urine_output(spark, ward):
    ward.stay()
    for item_id, volume in ((226559, 100), (227488, 300), (227489, 350)):
        ward.output(item_id, timestamp_at(1), volume)
    ward.output(227488, timestamp_at(2), -20)
    ward.output(226559, timestamp_at(3), math.nan)
    volumes = tables.hourly_urine_output(spark, ward.save())
    assert values(volumes, "urineoutput", by="hr") == [150, -20, None]


def test_features_aggregate_hourly_values_from_preferred_source(spark, ward):
    ward.stay()
    for hour, rate in ((0.5, 60), (1, 80), (6, 100), (6.1, 200), (-1, 200)):
        ward.chart(618, timestamp_at(hour), rate / 10)
    ward.chart(807, timestamp_at(2), 120)
    ward.sample(timestamp_at(2), 100)
    ward.lab(50809, timestamp_at(2), 110)
    features = tables.stay_features(spark, ward.save())
    assert len(features.columns) == 131
    summary = values(
        features, "resprate_mean", "resprate_min", "resprate_max", "glucose_mean"
    )
    assert summary == [(8.5, 7, 10, 110)]


def test_sequences_are_imputed_with_training_median_and_zero_padded(spark, ward):
    ward.stay(1, hours=2)
    ward.chart(211, timestamp_at(0), 80)
    ward.chart(211, timestamp_at(2), 90)
    ward.stay(2, start=20_000)
    ward.chart(211, timestamp_at(20_001), 200, stay=2)
    pivoted = datasets.vital_hour_pivot(spark, ward.save()).filter(
        "vital = 'heartrate'"
    )
    assert values(pivoted, *(f"h{hr}" for hr in range(7)), by="icustay_id") == [
        (80, 85, 90, 0, 0, 0, 0),
        (85, 200, 85, 85, 85, 85, 85),
    ]
