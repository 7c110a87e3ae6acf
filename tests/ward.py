"""Helpers for building small raw test datasets. All patients and readings are synthetic."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pulsegrid.clinical import concepts
from pulsegrid.functions.readings import get_item_codes
from pulsegrid.sources.schemas import SCHEMAS

# Daylight saving time starts on this night in North America; results must not be affected.
BASE_TIME = datetime(2203, 3, 13, 1)
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours, **timedelta_kwargs)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table_name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def make_chart_csv_line(
    row_id="1",
    chart_time="2203-03-13 02:00:00",
    store_time="",
    text="",
    number="",
    error="",
):
    """Return a raw CSV line containing a heart rate reading for stay 1."""
    return f"{row_id},1,1,1,211,{chart_time},{store_time},{text},{number},,{error}"


class RawDataBuilder:
    """Accumulate rows and write them as Parquet tables. Patient, admission and stay IDs default to 1."""

    def __init__(self, data_dir: Path):
        self.folder = data_dir
        self.rows: dict[str, list[dict]] = {table_name: [] for table_name in SCHEMAS}
        self._row_ids = itertools.count(1)

    def stay(
        self,
        stay=1,
        start=0,
        hours=30,
        patient=None,
        admission=None,
        monitored=True,
        **overrides,
    ):
        """Add an adult ICU stay.

        If monitored, two heart rate rows set its bounds. They are flagged as errors so that
        they do not contribute to any other output.
        """
        record = {
            "icustay_id": stay,
            "subject_id": patient or admission or stay,
            "hadm_id": admission or stay,
            "dob": timestamp_at(days=-50 * 365),
            "admittime": timestamp_at(start),
            "intime": timestamp_at(start),
            "outtime": timestamp_at(start + hours),
            "hospital_expire_flag": 0,
            **overrides,
        }
        for table_name in ("patients", "admissions", "icustays"):
            primary_key = next(iter(SCHEMAS[table_name]))
            if all(
                row[primary_key] != record[primary_key] for row in self.rows[table_name]
            ):
                self.rows[table_name].append(record)
        if monitored:
            for hour in (start, start + hours):
                self.chart(
                    211, timestamp_at(hour), stay=stay, admission=admission, error=1
                )

    def chart(
        self, item_id, chart_time, number=None, stay=1, admission=None, **overrides
    ):
        self._add(
            "chartevents",
            item_id,
            chart_time,
            stay,
            admission or stay,
            valuenum=number,
            **overrides,
        )

    def lab(self, item_id, chart_time, number=None, admission=1, **overrides):
        self._add(
            "labevents",
            item_id,
            chart_time,
            None,
            admission,
            valuenum=number,
            **overrides,
        )

    def output(self, item_id, chart_time, volume, stay=1, **overrides):
        self._add(
            "outputevents", item_id, chart_time, stay, stay, value=volume, **overrides
        )

    def assessment(self, chart_time, eyes=None, verbal=None, motor=None, stay=1):
        for item_id, score in ((184, eyes), (723, verbal), (454, motor)):
            if score == "tube":
                self.chart(item_id, chart_time, 1, stay, value="1.0 ET/Trach")
            elif score is not None:
                self.chart(item_id, chart_time, score, stay)

    def sample(self, chart_time, po2, specimen="ART", admission=1):
        self.lab(50821, chart_time, po2, admission)
        self.lab(50800, chart_time, admission=admission, value=specimen)

    def line(self, text, file_name="a.csv", line_no=2):
        lines = self.rows["chart_csv_lines"]
        lines.append(
            {
                "line_id": len(lines),
                "file_name": file_name,
                "line_no": line_no,
                "line_text": text,
            }
        )

    def _add(self, table_name, item_id, chart_time, stay, admission, **overrides):
        ids = {"row_id": next(self._row_ids), "subject_id": 1, "hadm_id": admission}
        timestamps = {"charttime": chart_time, "storetime": chart_time}
        self.rows[table_name].append(
            {**ids, "icustay_id": stay, "itemid": item_id, **timestamps, **overrides}
        )

    def save(self) -> str:
        self.folder.mkdir(exist_ok=True)
        for table_name, rows in self.rows.items():
            pq.write_table(
                make_arrow_table(table_name, rows),
                self.folder / f"{table_name}.parquet",
            )
        return str(self.folder)


def add_edge_case_records(builder: RawDataBuilder, seed: int = 0) -> None:
    """Add overlapping stays with readings at or near time boundaries and value thresholds."""
    rng = random.Random(seed)
    numbers = [
        None,
        math.nan,
        -1,
        0,
        0.2,
        0.21,
        1,
        3,
        10,
        21,
        50,
        70,
        98.5,
        100,
        120,
        300,
        801,
    ]
    offsets_us = [0, 0, 0, 1, -1, 30_000_000, 60_000_000, 1_800_000_000]
    chart_codes = (
        get_item_codes([*concepts.VITALS, *concepts.FIO2_RULES]) + [646, 223835] * 8
    )
    gcs_codes = get_item_codes(concepts.GCS_COMPONENTS)
    texts = [None, None, "", "1.0 ET/Trach", "No Response-ETT", "no response-ett"]
    for stay in range(1, 25):
        admission = (stay + 2) // 3
        start = rng.randrange(20)
        hours = rng.choice([1, 2, 5, 9, 30])
        builder.stay(
            stay,
            start,
            hours,
            patient=(admission + 1) // 2,
            admission=admission,
            monitored=stay % 11 != 0,
            hospital_expire_flag=[1, 0, 1, None][admission % 4],
            deathtime=timestamp_at(rng.choice([-5, 20, 100, 500])),
            ethnicity=rng.choice(
                [None, "", "WHITE", "White", "MÉTIS", "\U0001d400", "Ａ"]
            ),
            admission_type=rng.choice([None, "URGENT", "ELECTIVE"]),
        )
        for _ in range(60):
            chart_time = timestamp_at(
                start + rng.randrange(-3, hours + 3),
                microseconds=rng.choice(offsets_us),
            )
            error_flag = rng.choice([None, 0, 0, 1, 2])
            overrides = {
                "storetime": chart_time + timedelta(hours=rng.choice([0] * 40 + [6, 7]))
            }
            for item_id in (
                rng.choice(chart_codes),
                rng.choice(gcs_codes),
                rng.choice(gcs_codes),
            ):
                number = rng.choice(numbers)
                text = rng.choice(texts)
                builder.chart(
                    item_id,
                    chart_time,
                    number,
                    stay,
                    admission,
                    value=text,
                    error=error_flag,
                    **overrides,
                )
            for item_id in (
                rng.choice(get_item_codes(concepts.LABS)),
                rng.randrange(50801, 50829),
            ):
                builder.lab(
                    item_id,
                    chart_time,
                    rng.choice(numbers),
                    rng.choice([admission] * 9 + [None]),
                )
            if rng.random() < 0.4:
                specimen = rng.choice(["ART", "ART", "VEN", "art", None])
                builder.sample(chart_time, rng.choice(numbers), specimen, admission)
            item_id = rng.choice([40055, 227488, 227489, 1])
            output_time = rng.choice([chart_time] * 9 + [None])
            builder.output(
                item_id, output_time, rng.choice(numbers), stay, iserror=error_flag
            )
    for table_name in ("chartevents", "labevents", "outputevents"):
        builder.rows[table_name] += rng.sample(builder.rows[table_name], 100)
        rng.shuffle(builder.rows[table_name])
