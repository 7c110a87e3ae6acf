"""Salted joins for skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pulsegrid.operators.joins import force_sort_merge_join
from pulsegrid.session import get_salt_count

# Use at most one salt per this many rows, so replicated lookup rows add little to the shuffle.
_ROWS_PER_SALT = 64


def compute_group_sizes(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Return one row per ``key`` with its ``group_size`` and any additional aggregates."""
    aliased_aggs = (expr.alias(name) for name, expr in aggs.items())
    return df.groupBy(key).agg(count("*").alias("group_size"), *aliased_aggs)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str | Column,
    how: str = "inner",
    sizes: DataFrame | None = None,
    large_lookup: bool = False,
) -> DataFrame:
    """Perform an inner, left or semi join, salting hot keys with a hash of ``salt_by``.

    Only the ``get_salt_count`` most frequent keys are salted, which bounds the broadcast size; any
    other key holds less than an eighth of an average partition. Pass ``sizes`` to reuse the result
    of ``compute_group_sizes`` for ``df``. Set ``large_lookup`` to shuffle the lookup table
    regardless of Spark's size estimate.
    """
    max_salts = get_salt_count(df.sparkSession)
    sizes = compute_group_sizes(df, key) if sizes is None else sizes
    salts_per_key = least(ceil(col("group_size") / _ROWS_PER_SALT), lit(max_salts))
    hot_keys = (
        sizes.filter(salts_per_key > 1)
        .orderBy(desc("group_size"), key)
        .limit(max_salts)
    )
    hot_keys = broadcast(
        hot_keys.select(col(key).alias("_key"), salts_per_key.alias("_pieces"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, col(key).eqNullSafe(col("_key")), "left")
        # Spark misplaces a generator's unused input if a struct before it is pruned later.
        return (
            joined.select("_pieces", *side.columns)
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    num_salts = coalesce("_pieces", lit(1))
    salted = add_salt(df, pmod(xxhash64(salt_by), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    if large_lookup:
        replicated_lookup = force_sort_merge_join(replicated_lookup)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
