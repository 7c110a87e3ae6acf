"""Build sequence model inputs from six vital signs over the first hours of each stay."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, posexplode

from pulsegrid.clinical.features import horizon_hours
from pulsegrid.operators.reshape import build_sequence_matrices

SEQUENCE_VITALS = ("heartrate", "sysbp", "diabp", "meanbp", "resprate", "spo2")
SEQUENCE_HOURS = horizon_hours(6)


def build_sequences(
    hourly: DataFrame, fill_values: Mapping[str, float], keep: Sequence[str] = ()
) -> DataFrame:
    """Build one row per stay with a ``vitals`` matrix (hours x signals) and the ``keep`` columns.

    Nulls within a stay are imputed from ``fill_values``. Hours after the stay ends are zero-padded.
    """
    imputed = hourly.withColumns(
        {name: coalesce(name, lit(x)) for name, x in fill_values.items()}
    )
    return build_sequence_matrices(
        imputed,
        ["icustay_id", *keep],
        "hr",
        SEQUENCE_HOURS,
        list(fill_values),
        "vitals",
    )


def pivot_hours(
    sequences: DataFrame,
    keep: Sequence[str] = (),
    signals: Sequence[str] = SEQUENCE_VITALS,
) -> DataFrame:
    """Pivot sequences to one row per stay and ``vital``, with an ``h<hr>`` column per hour."""
    exploded = sequences.select(
        "*", posexplode(lit(list(signals))).alias("signal", "vital")
    )
    hour_exprs = (
        f"vitals[{step}][signal] AS h{hr}" for step, hr in enumerate(SEQUENCE_HOURS)
    )
    return exploded.selectExpr("icustay_id", "vital", *keep, *hour_exprs)
