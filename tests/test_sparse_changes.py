"""Tests that sparse updates to a large table do not shuffle its unchanged rows."""

import pytest

from pulsegrid.operators import joins
from tests.support import values
from tests.ward import timestamp_at

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize(("words", "most_doubtful"), [(1, 2001), (1000, 110)])
def test_split_by_keys_preserves_rows_without_false_negatives(
    frame, monkeypatch, words, most_doubtful
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    keys = [None, *range(-1000, 1000)]
    lookup_keys = [None, *range(-1000, 1000, 20)]
    split_dfs = joins.split_by_keys(
        frame("k long", zip(keys)), frame("k int", zip(lookup_keys)), ["k"]
    )
    candidate_keys, unmatched_keys = (values(df, "k") for df in split_dfs)
    assert sorted(candidate_keys + unmatched_keys, key=str) == sorted(keys, key=str)
    assert set(lookup_keys) <= set(candidate_keys)
    assert len(candidate_keys) <= most_doubtful
