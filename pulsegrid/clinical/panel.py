"""Build the hourly panel: a wide table of all measures with one row per stay and hour."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pulsegrid.clinical.hours import CLOCK_HOUR, STAY_KEYS
from pulsegrid.operators.joins import force_sort_merge_join

# Panel measures in column order, each mapped to its ``source.column`` inputs in priority order.
PANEL_MEASURES: dict[str, tuple[str, ...]] = {
    "heartrate": ("vitals.heartrate",),
    "sysbp": ("vitals.sysbp",),
    "diabp": ("vitals.diabp",),
    "meanbp": ("vitals.meanbp",),
    "resprate": ("vitals.resprate",),
    "gcs": ("coma.gcs",),
    "gcseyes": ("coma.gcseyes",),
    "gcsverbal": ("coma.gcsverbal",),
    "gcsmotor": ("coma.gcsmotor",),
    "endotrachflag": ("coma.endotrachflag",),
    "bg_po2": ("gas.po2",),
    "bg_pco2": ("gas.pco2",),
    "bg_pao2fio2ratio": ("gas.pao2fio2ratio",),
    "bg_ph": ("gas.ph",),
    "bg_baseexcess": ("gas.baseexcess",),
    "bg_totalco2": ("gas.totalco2",),
    "bg_carboxyhemoglobin": ("gas.carboxyhemoglobin",),
    "bg_methemoglobin": ("gas.methemoglobin",),
    "aniongap": ("labs.aniongap",),
    "albumin": ("labs.albumin",),
    "bands": ("labs.bands",),
    "bicarbonate": ("labs.bicarbonate", "gas.bicarbonate"),
    "bilirubin": ("labs.bilirubin",),
    "bun": ("labs.bun",),
    "calcium": ("gas.calcium",),
    "chloride": ("labs.chloride", "gas.chloride"),
    "creatinine": ("labs.creatinine",),
    "glucose": ("labs.glucose", "gas.glucose", "vitals.glucose"),
    "hematocrit": ("labs.hematocrit", "gas.hematocrit"),
    "hemoglobin": ("labs.hemoglobin", "gas.hemoglobin"),
    "inr": ("labs.inr",),
    "lactate": ("labs.lactate", "gas.lactate"),
    "platelet": ("labs.platelet",),
    "potassium": ("labs.potassium", "gas.potassium"),
    "ptt": ("labs.ptt",),
    "sodium": ("labs.sodium", "gas.sodium"),
    "spo2": ("gas.so2", "vitals.spo2"),
    "tempc": ("gas.temperature", "vitals.tempc"),
    "wbc": ("labs.wbc",),
    "urineoutput": ("urine.urineoutput",),
}
ALL_MEASURES = tuple(PANEL_MEASURES)


def get_required_columns(measures: Sequence[str]) -> dict[str, list[str]]:
    """Return the columns required for the given measures, grouped by source."""
    required_cols: dict[str, list[str]] = {}
    for measure in measures:
        for qualified_name in PANEL_MEASURES[measure]:
            source, column = qualified_name.split(".")
            required_cols.setdefault(source, []).append(column)
    return required_cols


def join_panel(
    grid: DataFrame,
    sources: Mapping[str, DataFrame],
    measures: Sequence[str] = ALL_MEASURES,
) -> DataFrame:
    """Left join hourly sources to the grid and coalesce each measure in priority order.

    The result has exactly the grid's rows. A source without ``icustay_id`` joins to every stay in
    the admission. A source without ``hr`` joins on ``CLOCK_HOUR``, which the grid must then
    include, and reuses the partitioning from its aggregation. Sources with the same join keys are
    joined consecutively.
    """
    required_cols = get_required_columns(measures)
    join_keys = {
        source: _get_join_keys(sources[source].columns) for source in required_cols
    }
    panel = grid
    for source in sorted(required_cols, key=join_keys.get, reverse=True):
        # Sources are sparse, so pack the columns into a struct to store one null per unmatched hour.
        struct_expr = f"struct({', '.join(required_cols[source])}) AS {source}"
        hourly = sources[source].selectExpr(*join_keys[source], struct_expr)
        panel = panel.join(force_sort_merge_join(hourly), join_keys[source], "left")
    measure_exprs = (
        f"coalesce({', '.join(PANEL_MEASURES[name])}) AS {name}" for name in measures
    )
    return panel.selectExpr(*STAY_KEYS, "hr", *measure_exprs)


def _get_join_keys(columns: Sequence[str]) -> list[str]:
    id_col = "icustay_id" if "icustay_id" in columns else "hadm_id"
    return [id_col, "hr" if "hr" in columns else CLOCK_HOUR]
