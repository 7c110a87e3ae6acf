"""Aggregate the first hours of each stay into features and define the model input columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pulsegrid.clinical.hours import STAY_KEYS, filter_hours
from pulsegrid.clinical.panel import ALL_MEASURES
from pulsegrid.operators.joins import force_sort_merge_join
from pulsegrid.operators.reshape import replicate_rows
from pulsegrid.sources.scratch import create_lookup_df

HORIZONS = (6, 12, 24)

OUTCOMES = (
    "expire_flag",
    "hospital_expire_flag",
    "deathtime_hours",
    "hosp_deathtime_hours",
)
DEMOGRAPHICS = ("age", "gender", "ethnicity", "admission_type", "icustay_num")
STAY_COLUMNS = (*STAY_KEYS, "dbsource", *OUTCOMES, *DEMOGRAPHICS)


def feature_aggregates(measures: Sequence[str]) -> dict[str, str]:
    """Map feature names to SQL aggregates: sum for urine output, otherwise mean, max and min."""
    features = {}
    for measure in measures:
        if measure == "urineoutput":
            features[measure] = f"sum({measure})"
        else:
            base_name = measure.removeprefix("bg_")
            features |= {
                f"{base_name}_{agg}": f"{agg}({measure})"
                for agg in ("mean", "max", "min")
            }
    return features


CATEGORICAL_INPUTS = ("ethnicity", "gender", "admission_type")
NUMERIC_INPUTS = tuple(
    sorted(["age", "icustay_num", *feature_aggregates(ALL_MEASURES)])
)


def horizon_hours(horizon: int) -> range:
    """Return hours 0 through ``horizon``, inclusive. Hour 0 ends at the start of monitoring."""
    return range(horizon + 1)


def create_horizons_df(spark: SparkSession) -> DataFrame:
    """Create a lookup DataFrame of horizons so reports can include those with no stays."""
    return create_lookup_df(spark, [(horizon,) for horizon in HORIZONS], "horizon int")


def build_horizon_features(
    panel: DataFrame,
    stays: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    measures: Sequence[str] = ALL_MEASURES,
) -> DataFrame:
    """Aggregate hourly values (not raw readings) into one row per ``horizon`` and stay.

    All horizons share a single shuffle of each stay's few hourly rows, which are narrower than
    partial aggregates would be.
    """
    aggregates = (
        expr(f"{sql} AS {name}") for name, sql in feature_aggregates(measures).items()
    )
    hourly = filter_hours(panel, horizon_hours(max(horizons))).repartition("icustay_id")
    features = (
        replicate_rows(hourly, "horizon", horizons)
        .filter("hr <= horizon")
        .groupBy("icustay_id", "horizon")
        .agg(*aggregates)
    )
    joined = features.join(force_sort_merge_join(stays), "icustay_id")
    return joined.selectExpr("horizon", *STAY_COLUMNS, *feature_aggregates(measures))
