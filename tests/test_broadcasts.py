"""Check that tables much larger in memory than on disk are not broadcast."""

import re

import pytest

from pulsegrid.clinical.hours import filter_to_stay_window
from pulsegrid.clinical.study import Study
from pulsegrid.sources.records import RawTableCatalog
from pulsegrid.streaming.risk import _aggregate_sequence_vitals


@pytest.fixture
def records(spark, ward):
    ward.stay()
    return RawTableCatalog(spark, ward.save())


@pytest.mark.parametrize(
    "step",
    [
        lambda raw: Study(raw).cohort,
        lambda raw: filter_to_stay_window(
            raw["chartevents"], raw["icustays"], "icustay_id", range(25)
        ),
        lambda raw: _aggregate_sequence_vitals(raw["chartevents"], raw["icustays"]),
    ],
)
def test_stays_with_small_files_are_not_broadcast(records, capsys, step):
    step(records).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert "BroadcastExchange" not in plan


def test_features_use_sort_merge_join_with_wide_stay_rows(records, capsys):
    Study(records).features(measures=["heartrate"]).explain()
    assert re.search(r"\w+Join", capsys.readouterr().out)[0] == "SortMergeJoin"
