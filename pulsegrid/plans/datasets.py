"""Splits, encodings and reshaping that turn the feature tables into model input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from pulsegrid.clinical.cohort import filter_included_stays, add_mortality_label
from pulsegrid.clinical.features import CATEGORICAL_INPUTS, HORIZONS, NUMERIC_INPUTS
from pulsegrid.clinical.hours import build_hourly_grid
from pulsegrid.clinical.sequences import (
    SEQUENCE_HOURS,
    SEQUENCE_VITALS,
    build_sequences,
    pivot_hours,
)
from pulsegrid.clinical.study import Study, open_study
from pulsegrid.models import preparation
from pulsegrid.operators.joins import force_sort_merge_join
from pulsegrid.operators.reshape import melt, add_placeholder_rows
from pulsegrid.operators.splits import assign_stratified_folds, random_split
from pulsegrid.sources.scratch import materialize
from pulsegrid.sources.store import Store

MODEL_INPUTS = preparation.FeatureSpec(CATEGORICAL_INPUTS, NUMERIC_INPUTS)
# Start of the test period for the temporal split: train on earlier stays, evaluate on later ones.
TEST_START_DATE = "2205-01-01"
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def train_test_split(seed: int = 200, key: str = "icustay_id") -> Column:
    """Return a ``split`` column for a random 80/20 train/test split."""
    return random_split(key, {"train": 0.8, "test": 0.2}, seed).alias("split")


def train_val_test_split(seed: int = 0, key: str = "icustay_id") -> Column:
    """Return a ``split`` column for a random 60/20/20 train/validation/test split."""
    return random_split(
        key, {"train": 0.6, "validation": 0.2, "test": 0.2}, seed
    ).alias("split")


def temporal_split(test_from: str = TEST_START_DATE) -> Column:
    """Return a ``split`` column: train for stays that began before ``test_from``, else test."""
    is_before_cutoff = col("intime") < lit(test_from).cast("timestamp_ntz")
    return when(is_before_cutoff, "train").otherwise("test").alias("split")


def _load_labelled_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_mortality_label(
        filter_included_stays(open_study(spark, data_dir).cohort)
    )


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 200) -> DataFrame:
    """Randomly split the labelled stays into 80% training and 20% test sets."""
    return _load_labelled_stays(spark, data_dir).select(
        "icustay_id", "label", train_test_split(seed)
    )


def patient_grouped_split(
    spark: SparkSession, data_dir: str, seed: int = 200
) -> DataFrame:
    """Split stays 80/20 by patient, so that no patient appears in both sets."""
    stays = _load_labelled_stays(spark, data_dir)
    return stays.select(
        "icustay_id", "subject_id", "label", train_test_split(seed, key="subject_id")
    )


def sequence_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Split the sequence hours 60/20/20, keeping each stay's hours in the same set."""
    hourly_grid = build_hourly_grid(
        _load_labelled_stays(spark, data_dir), SEQUENCE_HOURS, keep=["label"]
    )
    return hourly_grid.select("icustay_id", "hr", "label", train_val_test_split(seed))


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign the labelled stays to folds stratified by mortality."""
    stays = _load_labelled_stays(spark, data_dir).select("icustay_id", "label")
    return assign_stratified_folds(stays, "icustay_id", ["label"], folds)


def build_features_with_split(
    study: Study, horizons: tuple[int, ...], test_from: str
) -> DataFrame:
    """Return the included stays' features with a temporal ``split`` column."""
    splits = study.stays.select("icustay_id", temporal_split(test_from))
    return study.features(horizons).join(force_sort_merge_join(splits), "icustay_id")


def _screen_empty_features(study: Study, test_from: str) -> DataFrame:
    train_df = build_features_with_split(study, HORIZONS, test_from).filter(IS_TRAIN)
    counts = preparation.count_present(
        add_placeholder_rows(train_df, "horizon", HORIZONS),
        ["horizon"],
        [*CATEGORICAL_INPUTS, *NUMERIC_INPUTS],
    )
    feature_type = when(
        col("feature").isin(*CATEGORICAL_INPUTS), "categorical"
    ).otherwise("numeric")
    has_values = col("n_present") > 0
    return counts.select(
        "horizon",
        "feature",
        feature_type.alias("kind"),
        "n_present",
        has_values.alias("kept"),
    )


def empty_feature_screen(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Count non-missing training values per feature and flag empty features as unusable."""
    return _screen_empty_features(open_study(spark, data_dir), test_from)


def encoded_input_counts(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Count inputs, dropped inputs and encoded dimensions per horizon and feature type."""
    study = open_study(spark, data_dir)
    train_df = study.stays.select(
        *CATEGORICAL_INPUTS, temporal_split(test_from)
    ).filter(IS_TRAIN)
    categories = melt(
        train_df, [], CATEGORICAL_INPUTS, "feature", "category"
    ).distinct()
    feature_stats = _screen_empty_features(study, test_from).join(
        categories.groupBy("feature").agg(count("*").alias("n_categories")),
        "feature",
        "left",
    )
    return (
        feature_stats.withColumn("kind", explode(array("kind", lit("all"))))
        .groupBy("horizon", "kind")
        .agg(
            expr("int(count(*)) AS n_inputs"),
            expr("int(count_if(NOT kept)) AS n_dropped"),
            expr("sum(if(kept, coalesce(n_categories, 1), 0)) AS n_encoded"),
        )
    )


def approx_feature_medians(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Estimate training medians for imputation, using sketches to avoid shuffling the values."""
    train_df = build_features_with_split(
        open_study(spark, data_dir), HORIZONS, test_from
    ).filter(IS_TRAIN)
    return preparation.approximate_medians(train_df, ["horizon"], NUMERIC_INPUTS)


def median_imputation(
    spark: SparkSession,
    data_dir: str,
    test_from: str = TEST_START_DATE,
    horizon: int = 6,
) -> DataFrame:
    """Return each stay's numeric features, imputing missing values with the training medians."""
    features = materialize(
        build_features_with_split(open_study(spark, data_dir), (horizon,), test_from)
    )
    medians = preparation.learn_medians(features.filter(IS_TRAIN), NUMERIC_INPUTS)[()]
    return preparation.impute_medians_long(features, "icustay_id", medians)


def _load_stays_and_fit_categories(
    spark: SparkSession, data_dir: str, test_from: str
) -> tuple:
    stays = filter_included_stays(open_study(spark, data_dir).cohort)
    stays = materialize(
        stays.select("icustay_id", *CATEGORICAL_INPUTS, temporal_split(test_from))
    )
    return (
        stays,
        preparation.learn_categories(stays.filter(IS_TRAIN), CATEGORICAL_INPUTS)[()],
    )


def one_hot_encoding(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """One-hot encode each stay's categorical features using the categories seen in training."""
    stays, categories = _load_stays_and_fit_categories(spark, data_dir, test_from)
    return preparation.one_hot_encode_long(stays, "icustay_id", categories)


def ordinal_encoding(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Ordinal-encode each stay's categorical features; categories unseen in training get -1."""
    stays, categories = _load_stays_and_fit_categories(spark, data_dir, test_from)
    encoded_cols = (
        preparation.ordinal_encode(c, levels).alias(f"{c}_code")
        for c, levels in categories.items()
    )
    return stays.select("icustay_id", *encoded_cols)


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_from: str = TEST_START_DATE,
    horizon: int = 6,
) -> DataFrame:
    """Fit a preprocessor on the training set, save it and return one feature vector per stay."""
    features = materialize(
        build_features_with_split(open_study(spark, data_dir), (horizon,), test_from)
    )
    preprocessor = preparation.fit_preprocessor(features.filter(IS_TRAIN), MODEL_INPUTS)
    preprocessor.save(Store(spark, output_dir).model(f"preparation_{horizon}h"))
    label = col("hospital_expire_flag").alias("label")
    return features.select(
        "icustay_id", "split", label, preprocessor.vector().alias("features")
    )


def select_sequence_panel(study: Study) -> DataFrame:
    """Return the hourly panel restricted to the vitals and hours used in sequences."""
    return study.panel(SEQUENCE_VITALS, SEQUENCE_HOURS)


def build_sequences_with_split(
    panel: DataFrame,
    stays: DataFrame,
    split_col: Column,
    fill_values: dict[str, float] | None = None,
) -> tuple[DataFrame, dict[str, float]]:
    """Return the sequences of ``stays`` with their split and outcome, and the fill values used.

    ``fill_values`` defaults to the training medians, with 0 for vitals that have no training data.
    """
    stay_metadata = force_sort_merge_join(
        stays.select("icustay_id", split_col, "hospital_expire_flag")
    )
    hourly_df = panel.select("icustay_id", "hr", *SEQUENCE_VITALS).join(
        stay_metadata, "icustay_id"
    )
    if fill_values is None:
        hourly_df = materialize(hourly_df)
        medians = preparation.learn_medians(
            hourly_df.filter(IS_TRAIN), SEQUENCE_VITALS
        )[()]
        fill_values = {vital: median or 0.0 for vital, median in medians.items()}
    return (
        build_sequences(hourly_df, fill_values, ["split", "hospital_expire_flag"]),
        fill_values,
    )


def vital_sequences(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Build one matrix of 7 hours by 6 vitals per included stay."""
    study = open_study(spark, data_dir)
    return build_sequences_with_split(
        select_sequence_panel(study), study.stays, temporal_split(test_from)
    )[0]


def vital_hour_pivot(
    spark: SparkSession, data_dir: str, test_from: str = TEST_START_DATE
) -> DataFrame:
    """Pivot hours 0 to 6 into seven columns, with one row per included stay and vital."""
    return pivot_hours(
        vital_sequences(spark, data_dir, test_from), ["hospital_expire_flag"]
    )
