"""Baseline scores for model comparison, plus arterial-sample model evaluation and refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pulsegrid.clinical.blood_gas import (
    SAMPLE_KEYS,
    is_likely_arterial,
    is_recorded_arterial,
)
from pulsegrid.clinical.cohort import add_mortality_label
from pulsegrid.clinical.concepts import ARTERIAL_TERMS
from pulsegrid.clinical.features import NUMERIC_INPUTS, create_horizons_df
from pulsegrid.clinical.study import open_study
from pulsegrid.evaluation.metrics import binary_metrics
from pulsegrid.evaluation.roc import roc_auc, roc_curve
from pulsegrid.models.logistic import fit_logistic
from pulsegrid.operators.reshape import melt
from pulsegrid.sources.scratch import create_lookup_df, materialize
from pulsegrid.sources.store import Store

# Round before ranking so that means differing only by floating-point error are treated as ties.
_RANKING_DECIMALS = 9


def mortality_roc_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mortality ROC curves for the shock index (max heart rate / min systolic pressure)."""
    features = add_mortality_label(
        open_study(spark, data_dir).features(measures=["heartrate", "sysbp"])
    )
    shock_index = F.round(col("heartrate_max") / col("sysbp_min"), _RANKING_DECIMALS)
    scored = features.select("horizon", "label", shock_index.alias("score"))
    return roc_curve(scored, ["horizon"], "score", groups=create_horizons_df(spark))


def feature_auc_screen(
    spark: SparkSession, data_dir: str, horizon: int = 6
) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature for predicting mortality."""
    features = add_mortality_label(open_study(spark, data_dir).features([horizon]))
    long_df = melt(features, ["label"], NUMERIC_INPUTS, "feature", "value")
    scored = long_df.withColumn("value", F.round("value", _RANKING_DECIMALS))
    return (
        create_lookup_df(spark, [(name,) for name in NUMERIC_INPUTS], "feature string")
        .join(roc_auc(scored, ["feature"], "value"), "feature", "left")
        .withColumnsRenamed({"n_positive": "n_died", "n_negative": "n_survived"})
        .fillna(0, ["n_died", "n_survived"])
    )


def _load_labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = open_study(spark, data_dir).matched_samples()
    return samples.withColumn("label", is_recorded_arterial().cast("int"))


def specimen_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fixed arterial-sample model against the recorded specimen types."""
    scored = _load_labelled_samples(spark, data_dir).select(
        "label", is_likely_arterial().cast("int").alias("prediction"), "specimen_prob"
    )
    return binary_metrics(
        materialize(scored.dropna(subset=["label"])), [], "specimen_prob"
    )


def specimen_model_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.005,
) -> DataFrame:
    """Refit the arterial-sample model on recorded specimen types, save it and score all samples."""
    samples = _load_labelled_samples(spark, data_dir).select(
        *SAMPLE_KEYS, "label", *ARTERIAL_TERMS
    )
    samples = materialize(samples)
    model = fit_logistic(
        samples, {name: t.mean for name, t in ARTERIAL_TERMS.items()}, penalty
    )
    model.save(Store(spark, output_dir).model("arterial_sample"))
    return samples.select(
        *SAMPLE_KEYS, "label", model.probability().alias("probability")
    )
