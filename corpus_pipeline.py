"""Pipeline that transforms raw documents into training shards.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Nulls,
duplicate rows and extra columns are handled as documented by the stage's operator. All stages
except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.llm.decontamination import Benchmark
from pulsegrid.llm.jaccard_join import drop_near_duplicates
from pulsegrid.llm.jobs import N_SHARDS, read_table, assign_round_robin_weights
from pulsegrid.llm.mixing import mix_sources
from pulsegrid.llm.quality import filter_by_quality
from pulsegrid.llm.sharding import ShardMapStore, assign_shards, with_positions
from pulsegrid.sources.scratch import materialize, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or not prose-like."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark table in ``sf_dir``."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights; each document appears zero to three times."""
    return mix_sources(docs, assign_round_robin_weights(docs)).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards, adding ``size``, ``virtual_slot``, ``shard`` and ``position``."""
    shard_map = ShardMapStore(spark, new_scratch_path(spark, "shard-maps")).balance(
        docs, N_SHARDS
    )
    return with_positions(assign_shards(docs, shard_map))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
