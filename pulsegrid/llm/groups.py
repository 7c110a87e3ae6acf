"""Skew-resistant lookups, group aggregates and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftright,
    struct,
    xxhash64,
)

from pulsegrid.operators.ordering import first_per_group
from pulsegrid.operators.skew import compute_group_sizes, salted_join
from pulsegrid.session import get_salt_count
from pulsegrid.sources.scratch import materialize

# About 60 MB as a hash table.
MAX_BROADCAST_KEYS = 2_000_000


def join_texts(subset: DataFrame, corpus: DataFrame, key: str) -> DataFrame:
    """Join a small subset of documents to their ``text`` in ``corpus``, which may have duplicates.

    Runs a count on ``subset``. If its keys are few enough to broadcast, a semi join filters
    ``corpus`` before the shuffle; otherwise the final join drops the unmatched texts.
    """
    subset = materialize(subset)
    if subset.count() <= MAX_BROADCAST_KEYS:
        key_hashes = broadcast(subset.select(xxhash64(key).alias("_hash")))
        corpus = corpus.join(key_hashes, xxhash64(key) == col("_hash"), "left_semi")
    return subset.join(first_per_group(corpus, [key], [octet_length("text")]), key)


def filter_groups(
    df: DataFrame,
    key: str,
    salt_by: str | Column,
    having: str = "true",
    **aggregates: Column,
) -> DataFrame:
    """Return rows whose group satisfies ``having``, adding ``group_size`` and ``aggregates``."""
    groups = materialize(compute_group_sizes(df, key, **aggregates).filter(having))
    return salted_join(df, groups, key, salt_by, sizes=groups)


def with_offsets(
    df: DataFrame,
    by: Sequence[str],
    weight: Column,
    draw: Column,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``, the total ``weight`` of the preceding rows in each group.

    Rows are ordered by ``draw``, a 64-bit hash, then by ``ties``. The leading bits of ``draw`` split
    a group into evenly sized buckets, so only one subtotal per bucket is combined across the group.
    """
    prefix_bits = get_salt_count(df.sparkSession).bit_length()
    bucket = struct(*by, shiftright("_draw", 64 - prefix_bits).alias("_range"))
    bucketed = df.withColumns({"_draw": draw, "_weight": weight}).withColumn(
        "_piece", bucket
    )

    def sum_preceding_weights(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("_weight").over(window) - col("_weight")

    bucket_totals = bucketed.groupBy(*by, "_piece").agg(
        F.sum("_weight").alias("_weight")
    )
    bucket_offsets = bucket_totals.select(
        "_piece", sum_preceding_weights(by, ["_piece"]).alias("_start")
    )
    offset = col("_start") + sum_preceding_weights(["_piece"], ["_draw", *ties])
    return bucketed.join(bucket_offsets, "_piece").select(
        *df.columns, offset.alias("offset")
    )
