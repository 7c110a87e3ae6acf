"""Clinical scores and indices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, exp, expr, lit, try_divide, when

from pulsegrid.functions.readings import first_match

# The maximum score for each component of the Glasgow Coma Scale.
GCS_NORMAL = {"eyes": 4.0, "verbal": 5.0, "motor": 6.0}
# The verbal score assigned to an intubated patient.
GCS_TUBE = 0.0

# Alveolar gas equation: sea-level pressure minus water vapour in mmHg, and the CO2/O2 exchange ratio.
DRY_AIR_PRESSURE = 760 - 47
RESPIRATORY_QUOTIENT = 0.8


def gcs_total(current: Mapping[str, Column], previous: Mapping[str, Column]) -> Column:
    """Compute the total GCS, forward-filling missing components from the previous assessment.

    Intubated patients cannot be assessed and are scored as normal. After extubation, scores taken
    under sedation are not carried forward. Components that are still missing default to normal.
    """
    is_intubated = coalesce(current["verbal"], previous["verbal"]) == GCS_TUBE
    can_forward_fill = ~previous["verbal"].eqNullSafe(GCS_TUBE)
    total = sum(
        coalesce(
            current[component], when(can_forward_fill, previous[component]), lit(normal)
        )
        for component, normal in GCS_NORMAL.items()
    )
    return when(is_intubated, sum(GCS_NORMAL.values())).otherwise(total)


def count_present(values: Sequence[Column]) -> Column:
    """Count the non-null values."""
    return sum(value.isNotNull().cast("int") for value in values)


class Term(NamedTuple):
    """One input of a logistic model. If missing, it contributes ``weight * mean + offset``."""

    weight: float
    mean: float | None = None
    offset: float = 0.0


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def logistic_score(intercept: float, terms: Mapping[str, Term]) -> Column:
    """Return a fixed logistic model's probability, or null if an input with no mean is missing."""
    summands = [f"{intercept}D"]
    for name, term in terms.items():
        fallback = (
            "NULL" if term.mean is None else f"{term.weight * term.mean + term.offset}D"
        )
        summands.append(f"coalesce({name} * {term.weight}D, {fallback})")
    return sigmoid(expr(" + ".join(summands)))


def aa_gradient(po2: Column, pco2: Column, fio2: Column) -> Column:
    """Compute the alveolar-arterial oxygen gradient in mmHg, with ``fio2`` in percent."""
    return fio2 / 100 * DRY_AIR_PRESSURE - pco2 / RESPIRATORY_QUOTIENT - po2


def pf_ratio(po2: Column, fio2: Column) -> Column:
    """Compute the PaO2/FiO2 ratio, with ``fio2`` in percent."""
    return try_divide(po2, fio2 * 0.01)


def discretize(value: Column, cutoffs: Sequence[float]) -> Column:
    """Return the bin index: 0 below the first cutoff, 1 from there to below the second, etc."""
    return sum((value >= cutoff).cast("int") for cutoff in cutoffs)


def grade(value: Column, upper_bounds: Mapping[str, float]) -> Column:
    """Return the name of the first inclusive upper bound that the value does not exceed."""
    return first_match(
        (value <= upper_bound, name) for name, upper_bound in upper_bounds.items()
    )
