"""Test the jobs against their SQL definitions and run the pipeline end to end."""

import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import corpus_pipeline
from pulsegrid.definitions import load_sql_definition
from pulsegrid.llm import jobs
from pulsegrid.llm.__main__ import run_command
from pulsegrid.sources.scratch import materialize
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import assert_same_rows, get_test_data_dir, values

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.mark.parametrize(
    "job", [jobs.benchmark_contamination, jobs.url_verdicts, jobs.boilerplate_lines]
)
def test_job_matches_sql_definition(spark, raw, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{raw}/{table}.parquet").create_view(table)
        expected = connection.sql(
            load_sql_definition(job.__name__, Path(jobs.__file__).parent / "sql")
        )
        assert_same_rows(job(spark, raw), expected.to_arrow_table())


def test_shard_assignment_cli(spark, raw, tmp_path):
    texts = dict(values(jobs.read_table(spark, raw, "documents"), "doc_id", "text"))
    run_command(["shard_assignment", "--data", raw, "--output", f"{tmp_path}/result"])
    rows = spark.read.parquet(f"{tmp_path}/result").collect()
    expected = [
        (n, len(t.encode()) + 16, zlib.crc32(t.encode())) for n, t in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(jobs.N_SHARDS) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_each_stage_produces_expected_rows(spark, frame, tmp_path):
    leaked_text = generate_text(30, 0)
    frame("item_id long, text string", [(1, leaked_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    clean = [(n, generate_text(100, n), "en", "b") for n in range(10, 22)]
    clean += [
        (None, generate_text(100, 1), None, None),
        (1, generate_text(100, 2), "en", "a"),
    ]
    low_quality = [
        (2, None, "en", "a"),
        (3, "", "en", "a"),
        (4, "spam " * 50_000, "en", "a"),
    ]
    duplicates = [
        clean[0],
        (30, clean[1][1], "en", "a"),
        (31, f"{clean[2][1]} More.", "en", "a"),
    ]
    contaminated = [(5, f"{generate_text(100, 3)} {leaked_text}", "en", "a")]
    docs = add_conflicting_columns(
        frame(DOCS_SCHEMA, clean + low_quality + duplicates + contaminated)
    )

    ids_by_stage, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage.append(Counter(values(docs, "doc_id")))
    expected_by_stage = [clean + duplicates + contaminated, clean + contaminated, clean]
    assert ids_by_stage[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert Counter(values(docs, "source")) == {"a": 3, "b": 8, None: 3}
    assert ids_by_stage[4] == ids_by_stage[3]
    assert len(set(values(docs, "shard", "position"))) == 14


def test_each_stage_handles_empty_table(spark, frame, raw):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(DOCS_SCHEMA, []), raw).isEmpty()


def test_pipeline_returns_unchanged_documents(spark):
    data_dir = get_test_data_dir("sf0.001")
    docs = jobs.read_table(spark, data_dir, "documents")
    result = corpus_pipeline.run(spark, data_dir)
    row_counts = Counter(result.select(docs.columns).collect())
    assert set(row_counts) < set(docs.collect())
    assert max(row_counts.values()) == 3
