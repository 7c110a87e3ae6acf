from __future__ import annotations

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pulsegrid.session import build_session
from pulsegrid.sources.scratch import create_lookup_df
from tests.support import get_test_data_dir
from tests.ward import RawDataBuilder, timestamp_at


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "3g",
        # The suite runs thousands of jobs too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins to keep small data distributed."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def no_room_for_broadcasts(configure):
    """Leave broadcast joins enabled, but fail any job that uses one."""
    configure({"spark.sql.maxBroadcastTableSize": "1b"})


@pytest.fixture
def stay_joins(monkeypatch, capsys):
    """Return a callable that reports the ``icustay_id`` join strategies in Parquet write plans."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: set(re.findall(r"(\w+Join) \[icustay_id", capsys.readouterr().out))


@pytest.fixture(scope="session")
def frame(spark):
    return lambda schema, rows: create_lookup_df(spark, rows, schema)


@pytest.fixture
def ward(tmp_path):
    return RawDataBuilder(tmp_path / "ward")


@pytest.fixture
def one_death(ward):
    """Return a directory with one synthetic stay that ends in death and covers every panel source."""
    attributes = {"gender": "F", "ethnicity": "WHITE", "admission_type": "URGENT"}
    ward.stay(hospital_expire_flag=1, deathtime=timestamp_at(30), **attributes)
    ward.chart(211, timestamp_at(1), 80)
    ward.assessment(timestamp_at(1), eyes=3, verbal=4, motor=5)
    ward.sample(timestamp_at(1), 90)
    ward.lab(50862, timestamp_at(1), 4)
    ward.output(40055, timestamp_at(1), 100)
    return ward.save()


@pytest.fixture(scope="session")
def raw():
    return get_test_data_dir("sf0.01")
