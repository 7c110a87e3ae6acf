"""LSTM models that predict in-hospital mortality from vital signs in the first hours of a stay."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsegrid.clinical.cohort import add_mortality_label
from pulsegrid.clinical.features import (
    NUMERIC_INPUTS,
    build_horizon_features,
    feature_aggregates,
)
from pulsegrid.clinical.panel import ALL_MEASURES
from pulsegrid.clinical.sequences import SEQUENCE_HOURS, SEQUENCE_VITALS
from pulsegrid.clinical.study import Study, open_study
from pulsegrid.evaluation.metrics import accuracy
from pulsegrid.evaluation.roc import roc_auc
from pulsegrid.models import networks
from pulsegrid.models.networks import TrainingConfig
from pulsegrid.models.search import Search, tune
from pulsegrid.models.trees import Settings
from pulsegrid.plans.datasets import (
    IS_TEST,
    IS_TRAIN,
    MODEL_INPUTS,
    temporal_split,
    select_sequence_panel,
    build_sequences_with_split,
    train_val_test_split,
)
from pulsegrid.session import map_concurrently
from pulsegrid.sources.scratch import create_lookup_df, materialize
from pulsegrid.sources.store import Store

ENSEMBLE_SETTINGS = Settings(
    trees=500,
    criterion="entropy",
    max_depth=10,
    max_features="sqrt",
    bootstrap=False,
    min_leaf=3,
)
_STAY_COLUMNS = ("icustay_id", "split", "label")


def _build_labelled_sequences(
    panel: DataFrame, stays: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Return the labelled stays' sequences, split 60/20/20, and their fill values."""
    sequences, fill_values = build_sequences_with_split(
        panel, add_mortality_label(stays), train_val_test_split()
    )
    return materialize(add_mortality_label(sequences)), fill_values


def _train_sequence_model(
    sequences: DataFrame,
    fill_values: dict[str, float],
    per_signal: bool,
    training: TrainingConfig,
) -> networks.SequenceModel:
    train_df = sequences.filter(IS_TRAIN)
    initial_model = networks.init_random_model(
        train_df, fill_values, per_signal, hidden=training.hidden_size
    )
    return networks.train_mini_batch(train_df, initial_model, training)


def _train_and_score(
    study: Study, store: Store, name: str, per_signal: bool, training: TrainingConfig
) -> DataFrame:
    sequences, fill_values = _build_labelled_sequences(
        select_sequence_panel(study), study.stays
    )
    model = _train_sequence_model(sequences, fill_values, per_signal, training)
    model.save(store.model(name), training)
    predictions = materialize(
        networks.predict_sequences(sequences, model, _STAY_COLUMNS)
    )
    group_cols = ["vital", "split"] if per_signal else ["split"]
    store.table(f"{name}_accuracy").replace(accuracy(predictions, group_cols))
    return predictions


def lstm_mortality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = TrainingConfig.epochs,
    batches: int = TrainingConfig.batches,
    hidden_size: int = TrainingConfig.hidden_size,
    learning_rate: float = TrainingConfig.learning_rate,
) -> DataFrame:
    """Train, save and evaluate a single LSTM on seven hours of six vitals."""
    study = open_study(spark, data_dir)
    store = Store(spark, output_dir)
    training = TrainingConfig(epochs, batches, hidden_size, learning_rate)
    return _train_and_score(
        study, store, "lstm_mortality", per_signal=False, training=training
    )


def lstm_per_vital(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = TrainingConfig.epochs,
    batches: int = TrainingConfig.batches,
    hidden_size: int = TrainingConfig.hidden_size,
    learning_rate: float = TrainingConfig.learning_rate,
) -> DataFrame:
    """Train, save and evaluate one LSTM per vital; all six share the same passes over the data."""
    study = open_study(spark, data_dir)
    store = Store(spark, output_dir)
    training = TrainingConfig(epochs, batches, hidden_size, learning_rate)
    return _train_and_score(
        study, store, "lstm_per_vital", per_signal=True, training=training
    )


def lstm_settings_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hidden_sizes: Sequence[int] = (5, 20),
    batch_counts: Sequence[int] = (4, 16),
    learning_rate: float = 0.01,
    epochs: int = TrainingConfig.epochs,
) -> DataFrame:
    """Grid-search hidden size and batch count by validation loss; save and test the best model."""
    study = open_study(spark, data_dir)
    sequences, fill_values = _build_labelled_sequences(
        select_sequence_panel(study), study.stays
    )
    param_grid = dict.fromkeys(product(hidden_sizes, batch_counts))
    candidates = [
        TrainingConfig(epochs, batches, size, learning_rate)
        for size, batches in param_grid
    ]

    def predict_split(model: networks.SequenceModel, split: str) -> DataFrame:
        return networks.predict_sequences(
            sequences.filter(col("split") == split), model, _STAY_COLUMNS
        )

    def compute_accuracy(predictions: DataFrame) -> float | None:
        return (
            accuracy(predictions, []).selectExpr("try_divide(n_correct, n)").first()[0]
        )

    def run_trial(training: TrainingConfig) -> tuple:
        model = _train_sequence_model(
            sequences, fill_values, per_signal=False, training=training
        )
        results = networks.mean_loss_and_gradient(
            sequences.filter(f"NOT {IS_TEST}"), model
        )
        losses = {split: loss.item() for split, (loss, _) in results.items()}
        validation_accuracy = compute_accuracy(predict_split(model, "validation"))
        return model, losses.get("train"), losses.get("validation"), validation_accuracy

    models, *metrics = zip(*map_concurrently(spark, run_trial, candidates), strict=True)
    validation_losses = [math.inf if loss is None else loss for loss in metrics[1]]
    best_index = validation_losses.index(min(validation_losses))
    models[best_index].save(
        Store(spark, output_dir).model("lstm_best"), candidates[best_index]
    )
    test_predictions = materialize(predict_split(models[best_index], "test"))
    best_result = (
        True,
        compute_accuracy(test_predictions),
        roc_auc(test_predictions, []).first().roc_auc,
    )
    rows = [
        (
            config.hidden_size,
            config.batches,
            *trial_metrics,
            *(best_result if i == best_index else (False, None, None)),
        )
        for i, (config, *trial_metrics) in enumerate(
            zip(candidates, *metrics, strict=True)
        )
    ]
    schema = (
        "hidden_size int, n_batches int, train_loss double, validation_loss double,"
        " validation_accuracy double, best boolean, test_accuracy double, test_auc double"
    )
    return create_lookup_df(spark, rows, schema)


def lstm_forest_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = TrainingConfig.epochs,
    batches: int = TrainingConfig.batches,
    hidden_size: int = TrainingConfig.hidden_size,
    learning_rate: float = TrainingConfig.learning_rate,
    settings: Settings = ENSEMBLE_SETTINGS,
) -> DataFrame:
    """Predict mortality with a random forest stacked on the per-vital LSTMs.

    The LSTM risk scores replace the aggregate features of those vitals.
    """
    study = open_study(spark, data_dir)
    store = Store(spark, output_dir)
    panel = materialize(study.panel(hours=SEQUENCE_HOURS))
    training = TrainingConfig(epochs, batches, hidden_size, learning_rate)
    sequences, fill_values = _build_labelled_sequences(panel, study.stays)
    model = _train_sequence_model(
        sequences, fill_values, per_signal=True, training=training
    )
    risk_cols = {
        f"{vital}_risk": col("probabilities")[i]
        for i, vital in enumerate(SEQUENCE_VITALS)
    }
    risk_scores = networks.score_sequences(sequences, model, _STAY_COLUMNS).withColumns(
        risk_cols
    )

    horizon = SEQUENCE_HOURS[-1]
    other_measures = [
        measure for measure in ALL_MEASURES if measure not in SEQUENCE_VITALS
    ]
    features = build_horizon_features(panel, study.stays, [horizon], other_measures)
    examples = materialize(features.join(risk_scores, "icustay_id"))
    numeric_cols = [
        name
        for name in NUMERIC_INPUTS
        if name not in feature_aggregates(SEQUENCE_VITALS)
    ]
    search = Search(
        replace(MODEL_INPUTS, numeric=(*numeric_cols, *risk_cols)),
        2,
        (settings,),
        "roc_auc",
    )
    forest = tune(examples.filter(IS_TRAIN), search, [horizon])[horizon].forest
    model.save(store.model("ensemble_networks"), training)
    forest.save(store.model("ensemble_forest"))
    return forest.score(examples, _STAY_COLUMNS)


def prepare_sequences_and_model(
    study: Study, model: networks.SequenceModel | None
) -> tuple[DataFrame, networks.SequenceModel]:
    """Return the included stays' sequences, imputed with the model's fill values, and the model.

    ``model`` defaults to a sine-initialised model that uses the training medians.
    """
    fill_values = model.fills if model else None
    sequences, fill_values = build_sequences_with_split(
        select_sequence_panel(study), study.stays, temporal_split(), fill_values
    )
    return sequences, model or networks.init_sine_model(fill_values)


def lstm_batch_scoring(
    spark: SparkSession, data_dir: str, model: networks.SequenceModel | None = None
) -> DataFrame:
    """Score every included stay with ``model``, by default an untrained sine-initialised one."""
    sequences, model = prepare_sequences_and_model(open_study(spark, data_dir), model)
    return networks.predict_sequences(sequences, model, ["icustay_id"])


def sequence_accuracy_by_split(
    spark: SparkSession, data_dir: str, model: networks.SequenceModel | None = None
) -> DataFrame:
    """Compute the model's accuracy on the training and test sets of the temporal split."""
    sequences, model = prepare_sequences_and_model(open_study(spark, data_dir), model)
    predictions = networks.predict_sequences(
        add_mortality_label(sequences), model, _STAY_COLUMNS
    )
    return accuracy(predictions, ["split"]).withColumnRenamed("n", "n_stays")


def lstm_training_steps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: networks.SequenceModel | None = None,
    epochs: int = 10,
) -> DataFrame:
    """Run reproducible full-batch training, save the model and return the losses per epoch."""
    sequences, initial_model = prepare_sequences_and_model(
        open_study(spark, data_dir), model
    )
    trained_model, history = networks.train_full_batch(
        add_mortality_label(sequences), initial_model, epochs
    )
    trained_model.save(Store(spark, output_dir).model("lstm_full_batch"))
    rows = [
        (epoch, loss.get("train"), loss.get("test"))
        for epoch, loss in enumerate(history)
    ]
    return create_lookup_df(
        spark, rows, "epoch int, train_loss double, test_loss double"
    )
