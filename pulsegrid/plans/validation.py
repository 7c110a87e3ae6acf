"""Model validation reports: feature drift and performance by patient subgroup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct

from pulsegrid.clinical.cohort import add_mortality_label
from pulsegrid.clinical.features import CATEGORICAL_INPUTS, HORIZONS, NUMERIC_INPUTS
from pulsegrid.clinical.study import open_study
from pulsegrid.evaluation import drift, roc
from pulsegrid.models.networks import SequenceModel, predict_sequences
from pulsegrid.operators.reshape import melt, union_all, add_placeholder_rows
from pulsegrid.plans.datasets import TEST_START_DATE, build_features_with_split
from pulsegrid.plans.networks import prepare_sequences_and_model
from pulsegrid.session import map_concurrently
from pulsegrid.sources.scratch import materialize

GROUP_ATTRIBUTES = ("gender", "ethnicity", "admission_type", "dbsource")
# Round to this precision so that ties do not depend on floating-point summation order.
_DECIMALS = 9


def feature_drift_report(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Measure the drift of each feature between the training stays and later stays.

    ``drift`` is the Kolmogorov-Smirnov statistic for numeric features and the total variation
    distance for categorical features. It is null if either split has no values.
    """
    features = materialize(
        build_features_with_split(open_study(spark, data_dir), HORIZONS, test_from)
    )
    stays = add_placeholder_rows(features, "horizon", HORIZONS)
    group_cols = ["horizon", "feature"]
    drift_specs = {
        "numeric": (NUMERIC_INPUTS, F.round("value", _DECIMALS), drift.ordered_drift),
        "categorical": (CATEGORICAL_INPUTS, col("value"), drift.categorical_drift),
    }

    def build_report(kind: str) -> DataFrame:
        feature_cols, value_expr, drift_fn = drift_specs[kind]
        long_df = melt(stays, ["horizon", "split"], feature_cols, "feature", "value")
        counts = materialize(
            drift.value_counts(long_df.withColumn("value", value_expr), group_cols)
        )
        metrics = drift.compute_missingness(counts, group_cols).join(
            drift_fn(counts, group_cols), group_cols, "left"
        )
        return metrics.select(
            *group_cols, lit(kind).alias("kind"), *metrics.columns[len(group_cols) :]
        )

    return union_all(map_concurrently(spark, build_report, drift_specs)).fillna(
        0, ["n_unseen"]
    )


def risk_validation_by_group(
    spark: SparkSession,
    data_dir: str,
    scores: DataFrame | None = None,
    model: SequenceModel | None = None,
) -> DataFrame:
    """Report observed and expected deaths, Brier score and AUC with standard error per subgroup.

    ``scores`` must have ``icustay_id`` and ``probability`` columns. If omitted, stays are scored
    with ``model``, which defaults to the untrained sine network. Stays with an unknown outcome
    are excluded.
    """
    study = open_study(spark, data_dir)
    if scores is None:
        scores = predict_sequences(
            *prepare_sequences_and_model(study, model), ["icustay_id"]
        )
    risks = scores.select(
        "icustay_id", F.round("probability", _DECIMALS).alias("probability")
    )
    labeled_df = add_mortality_label(study.shared_cohort).join(risks, "icustay_id")
    stays = materialize(labeled_df.select("label", "probability", *GROUP_ATTRIBUTES))

    attributes = [*GROUP_ATTRIBUTES, "all"]
    stays = stays.withColumn("all", lit("all"))
    long_df = melt(stays, ["label", "probability"], attributes, "attribute", "category")
    long_df = long_df.withColumn("stratum", struct("attribute", "category"))
    calibration = long_df.groupBy("stratum").agg(
        count("*").alias("n_stays"),
        F.sum("label").alias("n_died"),
        F.sum("probability").alias("expected_deaths"),
        avg((col("probability") - col("label")) ** 2).alias("brier"),
    )
    report = calibration.join(
        roc.auc_with_standard_error(long_df, ["stratum"]), "stratum", "left"
    )
    return report.select("stratum.*", *report.columns[1:])
