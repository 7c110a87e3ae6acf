"""Clinical concept definitions: item codes, valid ranges, units and fixed coefficients.

Codes below 200000 come from the legacy charting system or the laboratory, the others from the
modern charting system.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pulsegrid.functions.readings import (
    FAHRENHEIT_TO_CELSIUS,
    FRACTION_TO_PERCENT,
    Range,
    Rule,
)
from pulsegrid.functions.scores import Term

POSITIVE = Range(low=0)


def positive_up_to(limit: float) -> Range:
    """Return the range ``(0, limit]``."""
    return Range(0, limit, closed="high")


HEART_RATE_CODES = (211, 220045)
SATURATION = Rule("spo2", (646, 220277), positive_up_to(100))

# Bedside vital signs: chart item codes and valid ranges.
VITALS = (
    Rule("heartrate", HEART_RATE_CODES, Range(0, 300)),
    Rule("sysbp", (51, 442, 455, 6701, 220050, 220179), Range(0, 400)),
    Rule("diabp", (8368, 8440, 8441, 8555, 220051, 220180), Range(0, 300)),
    Rule("meanbp", (52, 443, 456, 6702, 220052, 220181, 225312), Range(0, 300)),
    Rule("resprate", (615, 618, 220210, 224690), Range(0, 70)),
    SATURATION,
    Rule("glucose", (807, 811, 1529, 3744, 3745, 220621, 225664, 226537), POSITIVE),
    Rule("tempc", (676, 223762), Range(10, 50)),
    Rule("tempc", (678, 223761), Range(70, 120), FAHRENHEIT_TO_CELSIUS),
)

# Chart item codes for GCS components, and the verbal responses that indicate intubation.
GCS_COMPONENTS = (
    Rule("eyes", (184, 220739)),
    Rule("verbal", (723, 223900)),
    Rule("motor", (454, 223901)),
)
GCS_TUBE_TEXTS = {723: "1.0 ET/Trach", 223900: "No Response-ETT"}
GCS_LOOKBACK = timedelta(hours=6)

# Chart item codes for FiO2, recorded as a fraction or a percentage.
FIO2_RULES = (
    Rule(
        "fio2_chartevents", (190,), Range(0.20, 1, closed="high"), FRACTION_TO_PERCENT
    ),
    Rule("fio2_chartevents", (3420, 3422), Range(0, 100)),
    Rule(
        "fio2_chartevents",
        (223835,),
        Range(0.21, 1, closed="both"),
        FRACTION_TO_PERCENT,
    ),
    Rule("fio2_chartevents", (223835,), Range(21, 100, closed="low")),
)
# Lookback windows for matching bedside readings to a blood-gas sample.
OXYGEN_LOOKBACK = {"spo2": timedelta(hours=2), "fio2_chartevents": timedelta(hours=4)}

# Lab item codes for blood-gas samples. Specimen and intubated are text; the rest are numeric.
BLOOD_GAS = (
    Rule("specimen", (50800,)),
    Rule("aado2", (50801,), POSITIVE),
    Rule("baseexcess", (50802,), POSITIVE),
    Rule("bicarbonate", (50803,), POSITIVE),
    Rule("totalco2", (50804,), POSITIVE),
    Rule("carboxyhemoglobin", (50805,), POSITIVE),
    Rule("chloride", (50806,), POSITIVE),
    Rule("calcium", (50808,), POSITIVE),
    Rule("glucose", (50809,), POSITIVE),
    Rule("hematocrit", (50810,), Range(high=100, closed="high")),
    Rule("hemoglobin", (50811,), POSITIVE),
    Rule("intubated", (50812,)),
    Rule("lactate", (50813,), POSITIVE),
    Rule("methemoglobin", (50814,), POSITIVE),
    Rule("o2flow", (50815,), positive_up_to(70)),
    Rule("fio2", (50816,), positive_up_to(100)),
    Rule("so2", (50817,), positive_up_to(100)),
    Rule("pco2", (50818,), POSITIVE),
    Rule("peep", (50819,), POSITIVE),
    Rule("ph", (50820,), POSITIVE),
    Rule("po2", (50821,), Range(high=800, closed="high")),
    Rule("potassium", (50822,), POSITIVE),
    Rule("requiredo2", (50823,), POSITIVE),
    Rule("sodium", (50824,), POSITIVE),
    Rule("temperature", (50825,), POSITIVE),
    Rule("tidalvolume", (50826,), POSITIVE),
    Rule("ventilationrate", (50827,), POSITIVE),
    Rule("ventilator", (50828,), POSITIVE),
)
BLOOD_GAS_TEXTS = ("specimen", "intubated")
# Item codes that indicate a sample was drawn but have no output column.
BLOOD_GAS_OTHER_CODES = (50807, 51545)

# Logistic regression for arterial specimens. Each term has a coefficient, plus a mean and an
# offset used for missing values.
ARTERIAL_INTERCEPT = -0.02544
ARTERIAL_TERMS = {
    "po2": Term(0.04598),
    "spo2": Term(-0.15356, 97.49420, 0.13429),
    "fio2_chartevents": Term(0.00621, 51.49550, -0.24958),
    "hemoglobin": Term(0.10559, 10.32307, 0.05954),
    "so2": Term(0.13251, 93.66539, -0.23172),
    "pco2": Term(-0.01511, 42.08866, -0.01630),
    "fio2": Term(0.01480, 63.97836, -0.31142),
    "aado2": Term(-0.00200, 442.21186, -0.01328),
    "bicarbonate": Term(-0.03220, 22.96894, -0.06535),
    "totalco2": Term(0.05384, 24.72632, -0.01405),
    "lactate": Term(0.08202, 3.06436, 0.06038),
    "ph": Term(0.10956, 7.36233, -0.00617),
    "o2flow": Term(0.00848, 7.59362, -0.35803),
}
ARTERIAL = "ART"
ARTERIAL_THRESHOLD = 0.75

# Maximum PaO2/FiO2 ratio for each severity grade of respiratory failure.
OXYGENATION_GRADES = {"severe": 100, "moderate": 200, "mild": 300, "none": math.inf}

# Lab analytes: item codes and maximum valid values.
LABS = (
    Rule("aniongap", (50868,), positive_up_to(10000)),
    Rule("albumin", (50862,), positive_up_to(10)),
    Rule("bands", (51144,), positive_up_to(100)),
    Rule("bicarbonate", (50882,), positive_up_to(10000)),
    Rule("bilirubin", (50885,), positive_up_to(150)),
    Rule("creatinine", (50912,), positive_up_to(150)),
    Rule("chloride", (50902,), positive_up_to(10000)),
    Rule("glucose", (50931,), positive_up_to(10000)),
    Rule("hematocrit", (51221,), positive_up_to(100)),
    Rule("hemoglobin", (51222,), positive_up_to(50)),
    Rule("lactate", (50813,), positive_up_to(50)),
    Rule("platelet", (51265,), positive_up_to(10000)),
    Rule("potassium", (50971,), positive_up_to(30)),
    Rule("ptt", (51275,), positive_up_to(150)),
    Rule("inr", (51237,), positive_up_to(50)),
    Rule("pt", (51274,), positive_up_to(150)),
    Rule("sodium", (50983,), positive_up_to(200)),
    Rule("bun", (51006,), positive_up_to(300)),
    Rule("wbc", (51300, 51301), positive_up_to(1000)),
)

# Urine output item codes by route, followed by irrigant inflow (227488) and outflow (227489).
URINE_CODES = (
    40055,
    40056,
    40057,
    40069,
    40085,
    40086,
    40094,
    40096,
    40405,
    40428,
    40473,
    40651,
    40715,
    43175,
    226557,
    226558,
    226559,
    226560,
    226561,
    226563,
    226564,
    226565,
    226567,
    226584,
    227488,
    227489,
)
IRRIGANT_INFLOW_CODES = (227488,)

# Time-to-death class boundaries in hours: within a day, within a week, or later.
DEATH_CLASS_CUTOFFS = (24, 168)
DEATH_CLASSES = (0, 1, 2)
