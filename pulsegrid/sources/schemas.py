"""Schema definitions and validation for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Columns and Spark types of each input, in file order. The first column is the primary key.
SCHEMAS: dict[str, dict[str, str]] = {
    "patients": {
        "subject_id": "bigint",
        "gender": "string",
        "dob": "timestamp_ntz",
        "dod": "timestamp_ntz",
        "expire_flag": "int",
    },
    "admissions": {
        "hadm_id": "bigint",
        "subject_id": "bigint",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        "deathtime": "timestamp_ntz",
        "admission_type": "string",
        "ethnicity": "string",
        "diagnosis": "string",
        "hospital_expire_flag": "int",
        "has_chartevents_data": "int",
    },
    "icustays": {
        "icustay_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "dbsource": "string",
        "intime": "timestamp_ntz",
        "outtime": "timestamp_ntz",
        "los": "double",
    },
    "chartevents": {
        "row_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "icustay_id": "bigint",
        "itemid": "bigint",
        "charttime": "timestamp_ntz",
        "storetime": "timestamp_ntz",
        "value": "string",
        "valuenum": "double",
        "valueuom": "string",
        "error": "int",
    },
    "labevents": {
        "row_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "itemid": "bigint",
        "charttime": "timestamp_ntz",
        "value": "string",
        "valuenum": "double",
        "valueuom": "string",
    },
    "outputevents": {
        "row_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "icustay_id": "bigint",
        "itemid": "bigint",
        "charttime": "timestamp_ntz",
        "storetime": "timestamp_ntz",
        "value": "double",
        "valueuom": "string",
        "iserror": "int",
    },
    "chart_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "d_items": {
        "itemid": "bigint",
        "label": "string",
        "dbsource": "string",
        "linksto": "string",
        "category": "string",
        "unitname": "string",
    },
    "d_labitems": {
        "itemid": "bigint",
        "label": "string",
        "category": "string",
        "fluid": "string",
    },
}

RAW_TABLES = (
    "patients",
    "admissions",
    "icustays",
    "chartevents",
    "labevents",
    "outputevents",
)
DICTIONARY_TABLES = ("d_items", "d_labitems")

# For each table, maps its foreign key columns to the table whose primary key they reference.
FOREIGN_KEYS: dict[str, dict[str, str]] = {
    "admissions": {"subject_id": "patients"},
    "icustays": {"subject_id": "patients", "hadm_id": "admissions"},
    "chartevents": {
        "subject_id": "patients",
        "hadm_id": "admissions",
        "icustay_id": "icustays",
        "itemid": "d_items",
    },
    "labevents": {
        "subject_id": "patients",
        "hadm_id": "admissions",
        "itemid": "d_labitems",
    },
    "outputevents": {
        "subject_id": "patients",
        "hadm_id": "admissions",
        "icustay_id": "icustays",
        "itemid": "d_items",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )


def get_primary_key(table: str) -> str:
    """Return the primary key column of a raw table."""
    return next(iter(SCHEMAS[table]))


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise unless ``df`` has the columns and types declared for ``table``.

    An ``int`` column is accepted where ``bigint`` is declared.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in SCHEMAS[table].items()
        if actual_types.get(name) != dtype
        and (actual_types.get(name), dtype) != ("int", "bigint")
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
