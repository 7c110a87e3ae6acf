"""Helpers for processing Arrow batches with NumPy on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

NamedVectors = Iterable[tuple[str, np.ndarray]]

MAX_PARTIAL_SUMS = 8192


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a non-empty column of equal-length, possibly nested lists to one matrix row each."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    while pa.types.is_list(values.type):
        values = values.flatten()
    return values.to_numpy().reshape(len(column), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_batches(
    df: DataFrame, aggregate_batch: Callable[[pa.RecordBatch], NamedVectors]
) -> dict[str, np.ndarray]:
    """Apply ``aggregate_batch`` to each batch of ``df`` and sum the resulting vectors by name.

    The driver collects at most ``MAX_PARTIAL_SUMS`` vectors per name, regardless of row count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = _sum_by_name(
            pair for batch in batches for pair in aggregate_batch(batch)
        )
        for name, total in totals.items():
            yield pa.record_batch({"name": [name], "total": [total]})

    schema = "name string, total array<double>"
    return _sum_by_name(
        df.coalesce(MAX_PARTIAL_SUMS).mapInArrow(sum_partition, schema).collect()
    )


def _sum_by_name(vectors: NamedVectors) -> dict[str, np.ndarray]:
    totals = {}
    for name, vector in vectors:
        totals[name] = totals.get(name, 0.0) + np.ravel(vector)
    return totals
