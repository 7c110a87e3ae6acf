"""Tests for shard balancing, rebalancing and writing."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import count_distinct

from pulsegrid.llm.sharding import (
    ShardMapStore,
    assign_shards,
    with_positions,
    write_shards,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    get_preserved_columns,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, values


@pytest.fixture
def maps(spark, tmp_path):
    return ShardMapStore(spark, str(tmp_path / "maps"))


@pytest.fixture
def docs(spark):
    """Return skewed documents: one third share the same text and the rest are duplicate pairs."""
    text_expr = (
        "if(id % 3 = 0, repeat('x', 200), repeat(string(id div 3), 1 + id div 3 % 90))"
    )
    return spark.range(12_000).selectExpr("id AS doc_id", f"{text_expr} AS text")


def assert_balanced(assigned, n_shards):
    shard_sizes = dict(assigned.groupBy("shard").sum("size").collect())
    assert sorted(shard_sizes) == list(range(n_shards))
    assert max(shard_sizes.values()) < 1.03 * min(shard_sizes.values())


def test_balances_bytes_and_colocates_duplicates_except_in_hot_slot(maps, docs):
    shard_map = maps.balance(docs, 10)
    assigned = assign_shards(docs, shard_map)
    assert_balanced(assigned, 10)
    multi_shard_texts = (
        assigned.groupBy("text").agg(count_distinct("shard").alias("n")).filter("n > 1")
    )
    assert dict(multi_shard_texts.collect())["x" * 200] == 10
    unsalted = assign_shards(
        docs.join(multi_shard_texts, "text"), replace(shard_map, crowded=[])
    )
    (hot_slot,) = shard_map.crowded
    assert set(values(unsalted, "virtual_slot")) == {hot_slot}


def test_rebalancing_limits_data_movement_and_retains_all_versions(maps, docs):
    initial, unchanged, scaled_up, scaled_down = (
        maps.balance(docs, n_shards) for n_shards in (10, 10, 11, 9)
    )
    assert [maps.load(version) for version in maps.versions()] == [
        initial,
        unchanged,
        scaled_up,
        scaled_down,
    ]
    assert unchanged.moved_since(initial) == []
    assert_balanced(assign_shards(docs, scaled_up), 11)
    assert_balanced(assign_shards(docs, scaled_down), 9)
    slot_sizes = Counter(
        dict(assign_shards(docs, initial).groupBy("virtual_slot").sum("size").collect())
    )
    assert (
        sum(slot_sizes[slot] for slot in scaled_up.moved_since(unchanged))
        < 1.25 * slot_sizes.total() / 11
    )
    assert {
        scaled_up.shard_of[slot] for slot in scaled_down.moved_since(scaled_up)
    } == {9, 10}


def test_positions_are_contiguous_deterministic_and_preserved_on_write(
    spark, maps, docs, tmp_path
):
    shard_map = maps.balance(docs, 4)
    positioned = with_positions(assign_shards(docs, shard_map))
    write_shards(
        with_positions(assign_shards(docs.repartition(3), shard_map)), f"{tmp_path}/out"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), positioned)
    positions_by_shard = defaultdict(list)
    for shard, position in values(positioned, "shard", "position", by="position"):
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_handles_edge_case_rows(frame, maps):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (4, "x" * 2_000_000),
        (5, "twice"),
        (5, "twice"),
    ]
    docs = add_conflicting_columns(frame(DOCS_SCHEMA, rows))
    result = with_positions(assign_shards(docs, maps.balance(docs, 3)))
    assert values(result, "size", by="doc_id") == [18, 16, 16, 2_000_016, 21, 21]
    assert len(set(values(result, "shard", "position"))) == len(rows)
    assert get_preserved_columns(result) == set(CONFLICTING_COLUMNS) - {
        "size",
        "shard",
        "position",
    }


def test_empty_table_produces_uniform_shard_map(frame, maps):
    docs = frame(DOCS_SCHEMA, [])
    shard_map = maps.balance(docs, 4)
    assert set(Counter(shard_map.shard_of).values()) == {1024}
    assert with_positions(assign_shards(docs, shard_map)).isEmpty()
