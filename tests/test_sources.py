"""Tests for stored tables, CSV input and database input."""

import gzip
import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error
from pulsegrid.session import CHECKPOINT_DIR_KEY, get_checkpoint_dir
from pulsegrid.sources import scratch
from pulsegrid.sources.store import Store
from tests.support import values
from tests.ward import timestamp_at

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.fixture
def table(spark, tmp_path):
    return Store(spark, tmp_path).table("t")


def test_failed_write_preserves_previous_version(frame, table):
    table.replace(frame(KEY_VALUE_SCHEMA, [(1, "old")]))
    with pytest.raises(Exception, match="lost"):
        table.replace(table.read().withColumn("v", raise_error("lost").cast("string")))
    assert values(table.read(), "v") == ["old"]
    assert values(table.replace(frame(KEY_VALUE_SCHEMA, [(1, "new")])), "v") == ["new"]
    assert table.superseded()[0].endswith("00000001")


def test_upserts_replace_all_rows_per_key_across_compactions(frame, table):
    table.MAX_PENDING_CHANGES = 2
    steps = [
        ([(1, "a"), (1, "b"), (2, "c"), (3, "d")], [], "abcd"),
        ([(1, "e")], [1, 2], "de"),
        ([(2, "f"), (2, "g")], [], "defg"),
        ([], [1, 9], "dfg"),
        ([(1, "h"), (3, "i")], [], "fghi"),
    ]
    for rows, deleted_keys, expected in steps:
        table.upsert(
            frame(KEY_VALUE_SCHEMA, rows),
            ["k"],
            clear=frame("k int", [(k,) for k in deleted_keys]),
        )
        assert "".join(values(table.read(), "v", by="v")) == expected
    table.append(frame(KEY_VALUE_SCHEMA, [(1, "j")]), stamp="last")
    assert "".join(values(table.read(), "v", by="v")) == "fghij"
    assert table.stamp() == "last"


def test_upserts_do_not_rewrite_base_files(frame, table):
    table.MAX_PENDING_CHANGES = 2
    base_files = set(
        table.replace(
            frame(KEY_VALUE_SCHEMA, [(k, "old") for k in range(9)])
        ).inputFiles()
    )
    for k in range(4):
        table.upsert(
            frame(KEY_VALUE_SCHEMA, [(k, "new")]),
            ["k"],
            clear=frame("k int", [(8 - k,)]),
        )
    assert values(table.read(), "v", by="k") == ["new"] * 4 + ["old"]
    assert base_files < set(table.read().inputFiles())
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) == 2


def test_partitioned_upserts_match_reference_dict(frame, table):
    table.MAX_PENDING_CHANGES, rng, expected = 2, random.Random(0), {}
    for step in range(8):
        updates, deleted_key = {
            k: str(step) for k in rng.sample(range(12), step % 4)
        }, rng.randrange(12)
        expected = {k: v for k, v in expected.items() if k != deleted_key} | updates
        deletes_df = frame("k int", [(deleted_key,)])
        table.upsert(
            frame(KEY_VALUE_SCHEMA, updates.items()),
            ["k"],
            deletes_df,
            partition=col("k") % 3,
        )
        assert values(table.read(), "k", "v", by="k") == sorted(expected.items())
    assert dict(table.read([1, 7]).collect()) == {
        k: v for k, v in expected.items() if k % 3 == 1
    }
    table.upsert(frame(KEY_VALUE_SCHEMA, [(1, "last")]), ["k"])
    assert dict(table.read().collect()) == expected | {1: "last"}


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    file_path, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in file_path


def test_scratch_cleanup_deletes_only_current_process_files(spark, monkeypatch):
    other_process_df = scratch.materialize(spark.range(3))
    monkeypatch.setattr(scratch, "_OWN_FOLDER", "released")
    scratch_path = Path(scratch.new_scratch_path(spark, "rows"))
    spark.range(3).write.parquet(str(scratch_path))
    scratch.cleanup_scratch_dir(spark)
    assert not scratch_path.exists()
    assert other_process_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


# The patient files below are synthetic test data.
PATIENTS_CSV_HEADER = "ROW_ID,GENDER,SUBJECT_ID,DOB,DOD,EXPIRE_FLAG\r\n"
