"""Exact descriptive statistics.

Spark's built-in exact percentile collects all of a group's values in one task. This module computes
value counts first and accumulates them over balanced range partitions to support any group size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from pulsegrid.operators.ordering import with_running_aggregates
from pulsegrid.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_counts(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Count occurrences of each value per group as ``n``, including nulls."""
    return df.groupBy(*by, column).agg(count("*").alias("n"))


def describe(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute summary statistics per group.

    Returns ``n``, ``n_null``, ``mean``, sample ``std``, ``minimum``, quantiles and ``maximum``.
    Quantile p is interpolated at sorted position p * (n - 1). All-null groups are retained.
    """
    return describe_value_counts(value_counts(df, by, column), by, column, quantiles)


def describe_value_counts(
    counts: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the ``describe`` statistics from precomputed ``value_counts``."""
    x = col("x")
    n = col("n")
    total = col("n_overall")
    weighted = counts.select(
        *by, col(column).cast("double").alias("x"), "n"
    ).withColumns(
        {
            "n": when(x.isNotNull(), n).otherwise(0),
            "n_null": when(x.isNull(), n).otherwise(0),
            "mass": x * n,
        }
    )
    ranked = with_running_aggregates(
        weighted, by, [asc_nulls_last("x")], sums=["n", "mass"]
    )

    mean = try_divide("mass_overall", total)
    is_constant = F.min(x) == F.max(x)
    sum_of_squares = when(is_constant, 0.0).otherwise(
        F.sum(n * (x - mean) * (x - mean))
    )
    return ranked.groupBy(*by).agg(
        coalesce(F.sum(n), lit(0)).alias("n"),
        coalesce(F.sum("n_null"), lit(0)).alias("n_null"),
        when(is_constant, F.min(x)).otherwise(F.max(mean)).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum(n) - 1)).alias("std"),
        F.min(x).alias("minimum"),
        *(
            _interpolate_quantile(x, (total - 1) * p).alias(name)
            for name, p in quantiles.items()
        ),
        F.max(x).alias("maximum"),
    )


def _interpolate_quantile(value: Column, position: Column) -> Column:
    lower = F.min(when(col("n_so_far") > floor(position), value))
    upper = F.min(when(col("n_so_far") > ceil(position), value))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)


def compute_boxplot_stats(
    df: DataFrame, column: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Return one row with the quartiles, whiskers and outlier counts for a box plot.

    Whiskers extend to the furthest value within ``iqr_factor`` * IQR of the box, never inside it.
    """
    counts = materialize(value_counts(df, [], column))
    stats = describe_value_counts(counts, [], column).first()
    x = col(column)
    p25, p50, p75 = (lit(stats[name]).cast("double") for name in QUARTILES)
    low_fence = p25 - iqr_factor * (p75 - p25)
    high_fence = p75 + iqr_factor * (p75 - p25)

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("n"))), lit(0))

    return counts.agg(
        count_where(x.isNotNull()).alias("n"),
        p25.alias("p25"),
        p50.alias("p50"),
        p75.alias("p75"),
        least(F.min(when(x >= low_fence, x)), p25).alias("whisker_low"),
        greatest(F.max(when(x <= high_fence, x)), p75).alias("whisker_high"),
        count_where(x < low_fence).alias("n_low"),
        count_where(x > high_fence).alias("n_high"),
    )


def histogram(df: DataFrame, column: str, bin_width: float, bin_col: str) -> DataFrame:
    """Count values per bin as ``n``. Bins are indexed from 0 and empty bins are omitted."""
    bins = df.select(floor(col(column) / bin_width).cast("int").alias(bin_col))
    return value_counts(bins.dropna(), [], bin_col)


def value_proportions(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Return ``n``, ``share`` and descending count rank ``place`` per group and non-null value."""
    counts = value_counts(df.filter(col(column).isNotNull()), by, column)
    ranked = with_running_aggregates(
        counts.withColumn("one", lit(1)), by, [desc("n"), column], sums=["n", "one"]
    )
    return ranked.select(
        *counts.columns,
        (col("n") / col("n_overall")).alias("share"),
        col("one_so_far").cast("int").alias("place"),
    )


def summarize_by_key(
    df: DataFrame, key: str, max_cols: Sequence[str], mode_col: str
) -> DataFrame:
    """Compute the row count ``n``, maxima of ``max_cols`` and mode of ``mode_col`` per key.

    The maxima and mode ignore nulls. Ties for the mode resolve to the smallest value.
    """
    maxima = [F.max(name).alias(name) for name in max_cols]
    per_value = df.groupBy(key, mode_col).agg(count("*").alias("n"), *maxima)
    sort_key = when(col(mode_col).isNotNull(), struct(-col("n"), mode_col))
    return per_value.groupBy(key).agg(
        F.sum("n").alias("n"), *maxima, F.min(sort_key)[mode_col].alias(mode_col)
    )
