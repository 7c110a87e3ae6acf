"""Temporal joins and lag operators.

A monitor feed can heavily skew the data toward one key. Each operator therefore partitions by key
*and* time bucket, and passes only the required values between buckets.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pulsegrid.functions.clock import HOUR, period_index
from pulsegrid.functions.readings import all_present, any_of
from pulsegrid.operators.joins import force_sort_merge_join

_TIME_BUCKET_COL = "_slice"


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Emit one row per integer from ``start`` to ``end`` inclusive, or none if ``end < start``."""
    return df.withColumn(output_col, explode(when(start <= end, sequence(start, end))))


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    on: str,
    start_col: str,
    end_col: str,
    bucket_width: timedelta = timedelta(days=1),
    max_buckets: int = 1024,
    num_salts: int = 8,
) -> DataFrame:
    """Join each event to the intervals with the same key that strictly contain its timestamp.

    The join key includes the event's time bucket and one of ``num_salts`` salts hashed from the
    event, so hot buckets are split too. Each interval is replicated for every bucket and salt it
    covers. Bucket indices wrap around, so an extreme end time spans at most ``max_buckets``.
    """
    first = period_index(start_col, bucket_width)
    last = least(period_index(end_col, bucket_width), first + max_buckets - 1)
    salted_bucket = period_index(on, bucket_width) * num_salts + pmod(
        xxhash64(*events.columns), num_salts
    )
    replicated_intervals = explode_range(
        intervals.filter(f"{start_col} < {end_col}"),
        _TIME_BUCKET_COL,
        first * num_salts,
        (last + 1) * num_salts - 1,
    ).withColumn(_TIME_BUCKET_COL, pmod(_TIME_BUCKET_COL, max_buckets * num_salts))
    return (
        events.withColumn(
            _TIME_BUCKET_COL, pmod(salted_bucket, max_buckets * num_salts)
        )
        .join(force_sort_merge_join(replicated_intervals), [*by, _TIME_BUCKET_COL])
        .filter(f"{start_col} < {on} AND {on} < {end_col}")
        .drop(_TIME_BUCKET_COL)
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    on: str,
    tolerances: Mapping[str, timedelta],
    bucket_width: timedelta = HOUR,
) -> DataFrame:
    """Join each left row to the latest non-null right values within each column's tolerance.

    For each right column in ``tolerances``, the result has that column and ``<column>_time``, taken
    from ``[time - tolerance, time]`` for the same key, or null if there is no match. Timestamp ties
    resolve to the larger value.

    To avoid a many-to-many join, each left row emits a narrow probe row for every time bucket in
    its lookback range. One sorted pass per bucket resolves all probes, and each row keeps its
    latest match. The right side, which is expected to be larger, is shuffled once.
    """
    timestamp = col(on)
    value_cols = list(tolerances)
    bucket = period_index(on, bucket_width)
    lookback = sequence(
        bucket - math.ceil(max(tolerances.values()) / bucket_width), bucket
    )
    probes = left.withColumn(_TIME_BUCKET_COL, explode_outer(lookback)).select(
        *by,
        on,
        _TIME_BUCKET_COL,
        lit(True).alias("_is_probe"),
        when(col(_TIME_BUCKET_COL).eqNullSafe(bucket), struct(*left.columns)).alias(
            "_row"
        ),
    )
    candidates = right.filter(all_present(*by, on)).select(
        *by,
        on,
        bucket.alias(_TIME_BUCKET_COL),
        lit(False).alias("_is_probe"),
        *(
            expr(f"nvl2({name}, struct({on}, {name}), NULL) AS {name}")
            for name in value_cols
        ),
    )

    running_window = (
        Window.partitionBy(*by, _TIME_BUCKET_COL)
        .orderBy(on, "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    probe_results = (
        probes.unionByName(candidates, allowMissingColumns=True)
        .repartition(*by, _TIME_BUCKET_COL)
        .withColumns({name: F.max(name).over(running_window) for name in value_cols})
        .filter(col("_is_probe") & any_of(map(all_present, ["_row", *value_cols])))
    )
    row_window = Window.partitionBy(*by, on)
    latest = probe_results.withColumns(
        {name: F.max(name).over(row_window) for name in value_cols}
    )

    match_cols = []
    for name, tolerance in tolerances.items():
        valid_match = when(col(name)[on] >= timestamp - tolerance, col(name))
        match_cols += [
            valid_match[name].alias(name),
            valid_match[on].alias(f"{name}_time"),
        ]
    return latest.filter(all_present("_row")).select("_row.*", *match_cols)


def previous_within(
    df: DataFrame,
    by: Sequence[str],
    on: str,
    columns: Sequence[str],
    gap: timedelta,
    bucket_width: timedelta = HOUR,
) -> DataFrame:
    """Add ``previous_<column>`` from the key's preceding row if it is less than ``gap`` earlier.

    Rows must be unique per key and timestamp. Most lags resolve within a time bucket. Only the
    first and last row of each bucket enter the per-key window, so its size is bounded by the key's
    time range rather than its row count.
    """
    row = struct(on, *columns)
    window = Window.partitionBy(*by, _TIME_BUCKET_COL).orderBy(on)
    bucketed = (
        df.withColumn(_TIME_BUCKET_COL, period_index(on, bucket_width))
        .repartition(*by, _TIME_BUCKET_COL)
        .withColumns(
            {"_before": lag(row).over(window), "_after": lead(on).over(window)}
        )
    )
    interior_bucket = when(all_present("_before", "_after"), col(_TIME_BUCKET_COL))
    boundary_window = Window.partitionBy(*by, interior_bucket).orderBy(on)
    lagged = bucketed.withColumn(
        "_before", coalesce("_before", lag(row).over(boundary_window))
    )
    prev = when(col("_before")[on] > col(on) - gap, col("_before"))
    return lagged.select(
        *df.columns, *(prev[name].alias(f"previous_{name}") for name in columns)
    )
