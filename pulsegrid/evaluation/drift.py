"""Exact distribution drift metrics between training and test data.

Input rows have a ``split`` of 'train' or 'test' and a ``value``. Rows are aggregated by value
first, so only distinct values are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, nvl2, try_divide, xxhash64

from pulsegrid.operators.ordering import with_running_aggregates, add_group_sums

SPLITS = ("train", "test")


def value_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``train`` and ``test`` rows per group and ``value``, including nulls."""
    counts = (count_if(col("split") == split).alias(split) for split in SPLITS)
    return df.groupBy(*by, "value").agg(*counts)


def compute_missingness(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the non-null count ``n_<split>`` and null rate ``missing_<split>`` per group."""
    non_null_counts = {split: F.sum(nvl2("value", split, lit(0))) for split in SPLITS}
    return counts.groupBy(*by).agg(
        *(non_null_counts[split].alias(f"n_{split}") for split in SPLITS),
        *(
            try_divide(F.sum(s) - non_null_counts[s], F.sum(s)).alias(f"missing_{s}")
            for s in SPLITS
        ),
    )


def ordered_drift(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance and count test values outside the training range."""
    cumulative_counts = with_running_aggregates(
        counts.dropna(subset=["value"]), by, ["value"], sums=SPLITS
    )
    train_cdf, test_cdf = (
        try_divide(f"{split}_so_far", f"{split}_overall") for split in SPLITS
    )
    out_of_range_count = expr(
        "if(train = 0 AND train_so_far IN (0, train_overall), test, 0)"
    )
    return cumulative_counts.groupBy(*by).agg(
        F.max(F.abs(train_cdf - test_cdf)).alias("drift"),
        F.sum(out_of_range_count).alias("n_unseen"),
    )


def categorical_drift(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the total variation distance and count test values not seen in training."""
    non_null_counts = counts.dropna(subset=["value"]).withColumn(
        "number", xxhash64("value")
    )
    totals = add_group_sums(
        non_null_counts, by, "number", {f"{s}_overall": col(s) for s in SPLITS}
    )
    train_freq, test_freq = (try_divide(split, f"{split}_overall") for split in SPLITS)
    return totals.groupBy(*by).agg(
        (F.sum(F.abs(train_freq - test_freq)) / 2).alias("drift"),
        expr("sum(if(train = 0, test, 0)) AS n_unseen"),
    )
