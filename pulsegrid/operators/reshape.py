"""Reshaping between long and wide formats."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from pulsegrid.sources.scratch import create_lookup_df


def melt(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``columns`` to long format, keeping nulls and coercing values to a common type.

    Exploding a single array keeps the generated code small, even for hundreds of columns.
    """
    exploded = df.selectExpr(
        *ids, f"posexplode(array({', '.join(columns)})) AS (_position, {value_col})"
    )
    quoted_names = ", ".join(f"'{column}'" for column in columns)
    return exploded.selectExpr(
        *ids, f"array({quoted_names})[_position] AS {name_col}", value_col
    )


def replicate_rows(df: DataFrame, output_col: str, values: Iterable) -> DataFrame:
    """Replicate each row once per value, storing the value in ``output_col``."""
    return df.withColumn(output_col, explode(lit(list(values))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def add_placeholder_rows(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Append one row per value, null in all other columns, so every group is represented."""
    dtype = df.schema[column].dataType.simpleString()
    rows = create_lookup_df(
        df.sparkSession, [(value,) for value in values], f"{column} {dtype}"
    )
    return df.unionByName(rows, allowMissingColumns=True)


def build_sequence_matrices(
    df: DataFrame,
    by: Sequence[str],
    step_col: str,
    steps: range,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Build a ``steps`` by ``columns`` matrix per group, zero-padding missing steps.

    Rows must be unique per group and step, which bounds the size of each group's collected list.
    """
    entries = collect_list(struct(step_col, array(*columns)))
    step_maps = (
        df.filter(col(step_col).between(steps[0], steps[-1]))
        .groupBy(*by)
        .agg(map_from_entries(entries).alias(output_col))
    )
    padding = array_repeat(lit(0.0), len(columns))
    rows = (coalesce(try_element_at(output_col, lit(step)), padding) for step in steps)
    return step_maps.withColumn(output_col, array(*rows))
