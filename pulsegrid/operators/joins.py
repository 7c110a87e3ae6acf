"""Helpers for controlling join strategy and shuffle volume."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Bloom filter sizing for ``split_by_keys``: max 64-bit words broadcast, and bits set per key.
_FILTER_WORDS = 1_000_000
_BITS_PER_KEY = 3


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Force the next join of ``df`` to use sort-merge, which holds neither side in memory.

    Spark estimates size from compressed files and ignores rows added by ``explode``, so it can
    estimate a multi-gigabyte table at a few megabytes.
    """
    return df.hint("merge")


def split_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be in ``lookup`` and rows that cannot match.

    Only the candidate matches need to be shuffled for an exact join. Uses a bounded-size Bloom
    filter: more lookup keys raise the false positive rate, but there are no false negatives.
    """
    row_hash = xxhash64(*keys)
    lookup_hash = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    bloom = lookup.groupBy(pmod(lookup_hash, _FILTER_WORDS).alias("_word")).agg(
        bit_or(_bits(lookup_hash)).alias("_bits")
    )
    joined = df.join(
        broadcast(bloom), pmod(row_hash, _FILTER_WORDS) == col("_word"), "left"
    )
    is_hit = coalesce("_bits", lit(0)).bitwiseAND(_bits(row_hash)) == _bits(row_hash)
    return joined.filter(is_hit).drop(*bloom.columns), joined.filter(~is_hit).drop(
        *bloom.columns
    )


def _bits(key_hash: Column) -> Column:
    offsets = (
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("long")
    masks = (call_function("shiftleft", one, offset.cast("int")) for offset in offsets)
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
