"""Deterministic random splits.

Assignment is based on a hash of the seed and a key. It is stable across retries and repartitioning,
and rows with the same key always land in the same split.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, floor, lit, md5, substring

from pulsegrid.functions.readings import first_match
from pulsegrid.operators.ordering import sequence_number
from pulsegrid.session import get_salt_count


def uniform_hash(key: str, seed: int | str) -> Column:
    """Hash the seed and the key's value to a deterministic number in [0, 1)."""
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(1 << 32)


def random_split(key: str, weights: Mapping[str, float], seed: int) -> Column:
    """Return the name of the split assigned to each key."""
    if not math.isclose(sum(weights.values()), 1) or min(weights.values()) < 0:
        raise ValueError(
            f"shares must be non-negative and sum to 1, got {dict(weights)}"
        )
    hashed = uniform_hash(key, seed)
    bounds = [*list(accumulate(weights.values()))[:-1], 1.0]
    return first_match(
        (hashed < bound, name) for name, bound in zip(weights, bounds, strict=True)
    )


def assign_stratified_folds(
    df: DataFrame, key: str, strata: Sequence[str], num_folds: int, seed: int = 0
) -> DataFrame:
    """Assign ``fold`` round-robin in hash order; a stratum's fold sizes differ by at most one."""
    hashed = uniform_hash(key, f"fold-{seed}")
    bucket = floor(hashed * get_salt_count(df.sparkSession))
    numbered = sequence_number(df, "fold", strata, bucket, [hashed, key])
    return numbered.withColumn("fold", ((col("fold") - 1) % num_folds).cast("int"))
