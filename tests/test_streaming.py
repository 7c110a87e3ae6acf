"""Tests that streaming tables converge to their reference results regardless of how rows arrive."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pulsegrid.functions.clock import hour_index
from pulsegrid.streaming import aggregates, lookback, risk
from tests.support import values
from tests.ward import make_arrow_table, timestamp_at

STREAM_CASES = [
    (aggregates.stream_monitoring_bounds, "observed_bounds", "live_monitoring_bounds"),
    (aggregates.stream_hourly_vitals, "hourly_vitals", "live_hourly_vitals"),
    (aggregates.stream_urine_once, "urine_counted_once", "live_urine_output"),
    (lookback.stream_hourly_gcs, "hourly_gcs", "live_hourly_gcs"),
    (lookback.stream_gas_oxygen_match, "gas_oxygen_match", "live_gas_oxygen_match"),
    (risk.stream_risk_scores, "lstm_batch_scoring", "live_risk_scores"),
]
EVENT_TABLES = ("chartevents", "labevents", "outputevents")


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def expect_stream_failure():
    return pytest.raises(StreamingQueryException, match="Stopped")


def write_feed_file(feed_dir, table_name, rows):
    table_dir = feed_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), file_path)
    return file_path


def test_match_is_updated_by_closer_reading_and_retracted_when_ambiguous(
    spark, ward, tmp_path
):
    feed_dir = tmp_path / "feed"

    def process_pending_events():
        for table_name in EVENT_TABLES:
            if ward.rows[table_name]:
                write_feed_file(feed_dir, table_name, ward.rows[table_name])
                ward.rows[table_name].clear()
        matches_df = lookback.stream_gas_oxygen_match(
            spark, str(feed_dir), str(tmp_path / "live")
        )
        return values(matches_df, "spo2", "fio2_chartevents")

    assert process_pending_events() == []
    ward.sample(timestamp_at(5), 100)
    ward.chart(646, timestamp_at(3), 90)
    assert process_pending_events() == [(90, None)]
    ward.chart(3420, timestamp_at(1), 40)
    assert process_pending_events() == [(90, 40)]
    ward.chart(646, timestamp_at(4), 95)
    assert process_pending_events() == [(95, 40)]
    ward.lab(50800, timestamp_at(5), value="VEN")
    assert process_pending_events() == []


def test_hour_index_remains_relative_to_initial_cohort(spark, ward, tmp_path):
    def process_reading(hour, heart_rate):
        ward.chart(211, timestamp_at(hour), heart_rate)
        write_feed_file(tmp_path / "feed", "chartevents", ward.rows["chartevents"][-1:])
        job_dirs = ward.save(), str(tmp_path / "live"), str(tmp_path / "feed")
        return values(
            aggregates.stream_hourly_vitals(spark, *job_dirs),
            "hr",
            "heartrate",
            by="hr",
        )

    ward.stay()
    assert process_reading(1, 80) == [(1, 80)]
    assert process_reading(-2, 60) == [(-2, 60), (1, 80)]
