"""Helpers shared by the tests."""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pulsegrid.definitions import load_sql_definition
from pulsegrid.sources.files import Folder
from pulsegrid.sources.schemas import SCHEMAS


def get_test_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table in (*SCHEMAS, "documents", "benchmark", "pages"):
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(load_sql_definition(name)).to_arrow_table()


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match in any order, with floats within ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), f"columns differ in {set(actual.column_names) ^ set(expected.column_names)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    for field in scalar_fields:
        assert (
            field.type == expected[field.name].type
        ), f"{field} is {expected[field.name].type}"
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for i, (actual_value, expected_value) in enumerate(pairs):
            assert _is_close(
                actual_value, expected_value, tolerance
            ), f"{name} is {actual_value!r}, expected {expected_value!r}, in {actual.slice(i, 1).to_pylist()}"


def values(df: DataFrame, *columns: str, by: str | list[str] | None = None) -> list:
    """Collect one column as a list, or several as a list of tuples, sorted on ``by`` if given."""
    rows = (df.orderBy(by) if by else df).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_publishing(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` versions of ``table`` to commit, then raise ``Stopped`` during the next."""
    original_publish = Folder.publish_text
    attempts = itertools.count()

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.location.endswith(f"/{table}") and next(attempts) >= after:
            raise Stopped(table)
        original_publish(folder, name, text)

    with mock.patch.object(Folder, "publish_text", publish_or_fail):
        yield
