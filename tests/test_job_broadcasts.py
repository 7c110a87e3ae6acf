"""End-to-end checks that jobs do not broadcast tables that grow with the number of stays."""

import re

import pytest

from pulsegrid.plans import datasets, profile, quality, tables, validation


@pytest.mark.usefixtures("no_room_for_broadcasts")
@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (tables.hourly_labs, 1),
        (tables.hourly_gcs, 1),
        (datasets.vital_sequences, 1),
        (datasets.vital_hour_pivot, 6),
        (profile.vital_trends_by_outcome, 25 * 6),
        (tables.arterial_blood_gas, 1),
        (profile.category_shares, 4),
        (profile.cohort_profile, 42),
        (profile.death_time_box_stats, 1),
        (profile.death_time_histogram, 1),
        (profile.death_time_labels, 1),
        (datasets.holdout_split, 1),
        (tables.hourly_panel, 24 + 31),
        (
            datasets.approx_feature_medians,
            3 * (8 * 3 + 3),
        ),  # +3: urine output, age, stay number.
        (datasets.feature_matrix, 1),
        (quality.feature_summary, 3 * 120),
    ],
)
def test_job_runs_without_broadcast(spark, one_death, job, n_rows):
    assert len(job(spark, one_death).collect()) == n_rows


def test_gcs_assessments_use_sort_merge_join_with_stays(spark, one_death, capsys):
    assessments = tables.gcs_assessments(spark, one_death)
    assert [row.gcs for row in assessments.collect()] == [12]
    assessments.explain()
    assert set(re.findall(r"(\w+Join) .*LeftSemi", capsys.readouterr().out)) == {
        "SortMergeJoin"
    }


def test_drift_report_uses_sort_merge_join_to_split_stays(spark, one_death, stay_joins):
    validation.feature_drift_report(spark, one_death)
    assert stay_joins() == {"SortMergeJoin"}
