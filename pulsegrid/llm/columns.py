"""Column expressions and row helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    spark_partition_id,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from pulsegrid.operators.ordering import first_per_group

# Word delimiters, each written as the body of a regex character class.
WHITESPACE = r"\x20\x09-\x0D"
NOT_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def null_to_empty(text: str | Column = "text") -> Column:
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"[^{WHITESPACE}]+"), 0)


def lowercase_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses the much faster ``lower``."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def fingerprint(text: Column) -> Column:
    """Return a 16-byte hash of the text; 8 bytes would collide among a few billion texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_key() -> Column:
    """Build a key that distinguishes documents even when ids are null or duplicated.

    Keys sort by id with nulls last.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        col("doc_id").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def argsort_document_keys(keys: pa.StructArray | pa.ChunkedArray) -> np.ndarray:
    """Return the indices that sort ``document_key`` values in Spark's order, within a task."""
    table = pa.Table.from_struct_array(keys)
    return pc.sort_indices(
        table, [(name, "ascending") for name in table.column_names]
    ).to_numpy()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column) -> Column:
    return struct(*(column.alias(name) for name, column in fields.items()))


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that the optimizer cannot inline into later filters or projections.

    The condition is always true, but Spark never moves or duplicates partition-dependent
    expressions.
    """
    always_true = spark_partition_id() >= 0
    return df.withColumns(
        {name: when(always_true, column) for name, column in columns.items()}
    )


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return df.select(
        struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unpack_row(packed_df: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Unpack ``row`` and add the result columns, overwriting any with the same name."""
    results = {name: col(name) for name in names} | columns
    row_col, results_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    structs_df = packed_df.select(
        col("row").alias(row_col), named_struct(**results).alias(results_col)
    )
    unpacked_df = structs_df.select(f"{row_col}.*", results_col)
    return unpacked_df.withColumns(
        {name: col(results_col)[name] for name in results}
    ).drop(results_col)


def deduplicate_packed_rows(packed_df: DataFrame, *keys: str) -> DataFrame:
    """Deterministically keep one packed row per ``keys``. Assumes duplicates have the same text."""
    non_text_fields = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() != "text"
    ]
    tie_breaker = (
        col("row").dropFields("text").cast("string") if non_text_fields else lit("")
    )
    return first_per_group(packed_df, keys, [tie_breaker])
