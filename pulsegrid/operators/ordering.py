"""Ranking and running aggregates that avoid sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    first,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from pulsegrid.session import get_salt_count
from pulsegrid.sources.scratch import materialize

_SLICE = "_slice"


def first_per_group(
    df: DataFrame,
    by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    keep_ties: bool = False,
) -> DataFrame:
    """Return the first row of each group, or all rows tied for first if ``keep_ties`` is set.

    Spark applies the rank limit within each input partition before the shuffle, so a large group
    shuffles only one row per partition.
    """
    rank = F.rank() if keep_ties else F.row_number()
    ranked = df.withColumn(
        "_rank", rank.over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter("_rank = 1").drop("_rank")


def sequence_number(
    df: DataFrame,
    output_col: str,
    by: Sequence[str],
    coarse: Column,
    fine: Sequence[str | Column],
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``coarse`` (nulls last), then ``fine``.

    ``coarse`` defines buckets and must have bounded cardinality, e.g. whole hours or a hash prefix.
    Rows are numbered within each bucket, then offset by the group's row count in preceding buckets.
    The offset is computed on the bucket's first row and propagated to the rest. Only window
    functions are used, so Spark can prune the whole computation if the row number is unused.
    """
    bucket = Window.partitionBy(*by, _SLICE)
    numbered = df.withColumn(_SLICE, coarse).withColumns(
        {
            "_place": F.row_number().over(bucket.orderBy(*fine)),
            "_peers": count("*").over(bucket),
        }
    )
    non_first_row_key = when(col("_place") > 1, struct(_SLICE))
    preceding_buckets = (
        Window.partitionBy(*by, non_first_row_key)
        .orderBy(asc_nulls_last(_SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = numbered.withColumn(
        "_earlier", when(col("_place") == 1, F.sum("_peers").over(preceding_buckets))
    )
    row_number = coalesce(F.max("_earlier").over(bucket), lit(0)) + col("_place")
    return with_offsets.select(*df.columns, row_number.alias(output_col))


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and maxima per group. Rows must be unique on ``by`` and ``order_by``.

    Each aggregated column gets ``<column>_so_far``, which includes the current row, and
    ``<column>_overall``. Rows are range-partitioned roughly evenly, regardless of group size. Each
    partition is scanned independently, starting from a seed row that aggregates all preceding
    partitions. Range boundaries are sampled, so the partitioned data is materialized to keep both
    downstream branches consistent.
    """
    aggs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(_SLICE, spark_partition_id())
    )

    group_window = Window.partitionBy(*by).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_aggs = partitioned.groupBy(*by, _SLICE).agg(
        *(f(c).alias(c) for c, f in aggs.items())
    )
    seeds = partial_aggs.select(
        *by,
        _SLICE,
        lit(True).alias("_is_seed"),
        *(f(c).over(preceding_window).alias(c) for c, f in aggs.items()),
        *(f(c).over(full_window).alias(f"{c}_overall") for c, f in aggs.items()),
    )

    running_window = (
        Window.partitionBy(*by, _SLICE)
        .orderBy(desc_nulls_last("_is_seed"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = {f"{c}_so_far": f(c).over(running_window) for c, f in aggs.items()}
    overall = {f"{c}_overall": first(f"{c}_overall").over(running_window) for c in aggs}
    return (
        partitioned.unionByName(seeds, allowMissingColumns=True)
        .repartitionById(max(1, len(partitioned.inputFiles())), _SLICE)
        .withColumns(running | overall)
        .filter(col("_is_seed").isNull())
        .drop(_SLICE, "_is_seed")
    )


def with_lead(
    df: DataFrame, by: Sequence[str], seq_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<column>`` from the row in the same group whose ``seq_col`` is one higher.

    Implements ``lead`` for already numbered rows as a self-join to avoid skew.
    """
    next_rows = df.select(
        struct(*by, (col(seq_col) - 1).alias(seq_col)).alias("_link"),
        *(col(name).alias(f"next_{name}") for name in columns),
    )
    with_join_key = df.withColumn("_link", struct(*by, seq_col))
    return with_join_key.join(next_rows, "_link", "left").drop("_link")


def add_group_sums(
    df: DataFrame, by: Sequence[str], seq_col: str, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add the group-level sum of each expression in ``exprs`` to every row.

    The sums are joined back on a key salted with the row number in ``seq_col`` to avoid skew.
    """
    salt = pmod(seq_col, get_salt_count(df.sparkSession)).alias("salt")
    salted = df.withColumn("_piece", struct(*by, salt))
    partial_sums = salted.groupBy(*by, "_piece").agg(
        *(F.sum(v).alias(n) for n, v in exprs.items())
    )
    window = Window.partitionBy(*by)
    sums = partial_sums.select(
        "_piece", *(F.sum(name).over(window).alias(name) for name in exprs)
    )
    return salted.join(sums, "_piece").drop("_piece")


def top_k(
    df: DataFrame, order_by: Sequence[str | Column], k: int, output_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each partition emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def head_and_tail(
    df: DataFrame, keys: Sequence[str], head: int, tail: int
) -> DataFrame:
    """Return the first and last rows by unique ``keys``, without overlap, numbered as ``row_no``."""
    row_no = col("row_no").cast("long")
    head_df = top_k(df, keys, head, "row_no").withColumn("row_no", row_no)
    tail_df = top_k(df, [desc(key) for key in keys], tail, "row_no")
    tail_df = tail_df.withColumn("row_no", df.count() + 1 - row_no).filter(
        row_no > head
    )
    return head_df.unionByName(tail_df).select("row_no", *df.columns)
