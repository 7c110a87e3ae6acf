"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    crc32,
    lit,
    row_number,
    sha2,
    size,
)

from pulsegrid.llm.columns import null_to_empty
from pulsegrid.llm.decontamination import Benchmark
from pulsegrid.llm.jaccard_join import cluster_near_duplicates
from pulsegrid.llm.line_dedup import apply_bitmaps, build_line_bitmaps
from pulsegrid.llm.mixing import mix_sources
from pulsegrid.llm.passage_dedup import PassageSearch
from pulsegrid.llm.quality import evaluate_quality
from pulsegrid.llm.sharding import ShardMapStore, assign_shards, with_positions
from pulsegrid.llm.url_filters import apply_url_rules
from pulsegrid.sources.scratch import create_lookup_df, new_scratch_path

BOILERPLATE_MIN_DOCUMENTS = 10
N_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` to sources round-robin, in code-point order with nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_idx % len(SOURCE_WEIGHTS)]
    return docs.select("source").distinct().withColumn("weight", weight)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, and a count and digest of matched items."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    scanned = benchmark.find_in(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching rule in ``URL_RULES``."""
    rules = create_lookup_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def shard_assignment(
    spark: SparkSession, data_dir: str, maps_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of ``N_SHARDS`` shards of roughly equal size in bytes.

    ``slot`` is its position in the shard. An existing shard map in ``maps_dir`` is rebalanced.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    map_store = ShardMapStore(spark, maps_dir or new_scratch_path(spark, "shard-maps"))
    assigned = assign_shards(docs, map_store.balance(docs, N_SHARDS))
    with_checksums = assigned.withColumn("text_crc32", crc32(null_to_empty())).drop(
        "text"
    )
    return with_positions(with_checksums).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return PassageSearch().remove(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by many documents and return line counts and a digest of each cleaned text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = apply_bitmaps(
        docs, build_line_bitmaps(docs, BOILERPLATE_MIN_DOCUMENTS, keep_first=False)
    )
    digest = sha2(null_to_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count (Jaccard threshold 0.8, five-word shingles)."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs).drop("text", "lang")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document when mixing by ``SOURCE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_round_robin_weights(docs)).usage()
