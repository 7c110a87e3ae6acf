"""Tests for batch jobs that are interrupted, rerun or given new input."""

import pyarrow.parquet as pq
import pytest
from pulsegrid.plans.analyst import sequence_input
from pulsegrid.plans.refresh import late_rows_refresh
from pulsegrid.plans.tables import hourly_vitals
from pulsegrid.sources.schemas import SchemaError
from pulsegrid.sources.store import Store
from pulsegrid.streaming.aggregates import stream_hourly_vitals
from tests.support import (
    Stopped,
    assert_same_rows,
    run_reference_sql,
    stop_before_publishing,
    values,
)
from tests.ward import timestamp_at

FEATURE_TABLES = {"stay_features_6h", "stay_features_12h", "stay_features_24h"}


def test_late_heart_rates_update_stay_bounds_membership_and_order(spark, ward):
    def add_late_heart_rate(stay, hour):
        ward.chart(
            211,
            timestamp_at(hour),
            70,
            stay=stay,
            storetime=timestamp_at(hour + 6, seconds=1),
        )

    ward.stay(1)
    ward.chart(211, timestamp_at(1), 90, stay=1)
    add_late_heart_rate(1, -3)
    ward.stay(2, patient=2, monitored=False)
    add_late_heart_rate(2, 0)
    add_late_heart_rate(2, 5)
    ward.stay(3, start=100, patient=2)
    ward.chart(211, timestamp_at(101), 90, stay=3, storetime=timestamp_at(107))
    ward.stay(4, hours=1)
    add_late_heart_rate(4, 4)
    data_dir = ward.save()

    with stop_before_publishing("hourly_vitals", after=1), pytest.raises(Stopped):
        late_rows_refresh(spark, data_dir, data_dir)
    for _ in range(2):
        vitals_df = late_rows_refresh(spark, data_dir, data_dir)
        assert values(
            vitals_df, "icustay_id", "hr", "refreshed", by=["icustay_id", "hr"]
        ) == [
            *[(1, 0, True), (1, 4, True)],
            *[(2, 0, True), (2, 5, True)],
            (3, 1, False),
            (4, 4, True),
        ]
        cohort_df = Store(spark, data_dir).table("icu_cohort").read()
        assert_same_rows(cohort_df, run_reference_sql("icu_cohort", data_dir))


@pytest.mark.parametrize(
    "job", [hourly_vitals, late_rows_refresh, stream_hourly_vitals]
)
def test_missing_column_raises_schema_error(spark, ward, job):
    data_dir = ward.save()
    chart_path = ward.folder / "chartevents.parquet"
    pq.write_table(pq.read_table(chart_path).drop_columns("error"), chart_path)
    with pytest.raises(SchemaError, match="chartevents: error is missing"):
        job(spark, data_dir)
