"""Compare the LSTM models and logistic regression refit with single-node reference calculations."""

import numpy as np
import pytest

from pulsegrid.clinical.concepts import ARTERIAL_TERMS
from pulsegrid.models import lstm
from pulsegrid.models.logistic import fit_logistic
from pulsegrid.models.networks import (
    SequenceModel,
    mean_loss_and_gradient,
    predict_sequences,
    init_random_model,
    init_sine_model,
    train_full_batch,
)
from pulsegrid.plans import networks
from tests.support import pairwise_auc, values

FILL_VALUES = {"a": 0.0, "b": 0.0}
SEQUENCES_SCHEMA = "split string, label int, vitals array<array<double>>"


def numerical_gradient(loss_fn, weights, step=1e-5):
    deltas = np.eye(len(weights)) * step
    return np.array(
        [(loss_fn(weights + d) - loss_fn(weights - d)) / (2 * step) for d in deltas]
    )


def cross_entropy(labels, probabilities):
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


@pytest.mark.parametrize(("steps", "inputs"), [(7, 6), (1, 7)])
def test_gradient_matches_finite_differences(steps, inputs):
    rng = np.random.default_rng(0)
    batch = rng.normal(size=(9, steps, inputs))
    labels = rng.integers(0, 2, 9)
    weights = rng.normal(0, 0.5, sum(lstm.block_sizes(inputs, 5)))

    def compute_total_loss(candidate_weights):
        return 9 * cross_entropy(
            labels, lstm.predict_probabilities(candidate_weights, batch, 5)
        )

    loss, gradient = lstm.loss_and_gradient(weights, batch, labels, 5)
    assert loss == pytest.approx(compute_total_loss(weights))
    np.testing.assert_allclose(
        gradient, numerical_gradient(compute_total_loss, weights), atol=1e-7
    )


@pytest.fixture
def sequences(frame):
    matrices = np.random.default_rng(1).normal(size=(40, 4, 2)).tolist()
    rows = [
        ("train" if n % 3 else "test", n % 2, matrix)
        for n, matrix in enumerate(matrices)
    ]
    return frame(SEQUENCES_SCHEMA, rows)


def test_gradient_is_independent_of_partitioning_and_arrow_batch_size(
    sequences, configure
):
    model = init_random_model(sequences, FILL_VALUES, per_signal=True)
    single_partition = mean_loss_and_gradient(sequences.coalesce(1), model)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    repartitioned = mean_loss_and_gradient(sequences.repartition(60), model)
    for split in ("train", "test"):
        np.testing.assert_allclose(
            repartitioned[split][1], single_partition[split][1], atol=1e-14
        )


def test_per_signal_network_ignores_other_signals(frame, sequences):
    model = init_random_model(sequences, FILL_VALUES, per_signal=True)
    test_df = frame(SEQUENCES_SCHEMA, [("test", 0, [[1, b]] * 4) for b in (0, 5)])
    distinct_predictions = predict_sequences(test_df, model, []).distinct()
    assert values(distinct_predictions, "vital", by="vital") == ["a", "b", "b"]


def test_weights_are_unchanged_without_training_data(sequences):
    initial_model = init_sine_model(FILL_VALUES)
    model, history = train_full_batch(
        sequences.filter("split = 'test'"), initial_model, epochs=2
    )
    assert model == initial_model
    assert history == [{"test": history[0]["test"]}] * 3


def assert_holdout_performance(scored, min_auc):
    holdout = scored[scored.split != "train"]
    assert pairwise_auc(holdout.label, holdout.probability) > min_auc
    assert cross_entropy(holdout.label, holdout.probability) < 0.6


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([1, 1, 1, 0, None], 0.75), ([1, 1, None], None), ([None], None)],
)
def test_logistic_model_without_informative_features(frame, labels, expected):
    df = frame(
        "label int, x double",
        [(label, 9 if label is None else 0.1) for label in labels],
    )
    scored = df.select(fit_logistic(df, {"x": 0.0}).probability().alias("p"))
    assert values(scored, "p") == pytest.approx([expected] * len(labels))
