"""Data-parallel training and scoring of recurrent networks over vital-sign sequences.

Sequences stay partitioned. In each step, the few hundred weights are serialized with the tasks,
each partition returns one summed gradient, and Adam updates the weights on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    pmod,
    posexplode,
    stddev_pop,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from pulsegrid.models.arrays import NamedVectors, sum_over_batches, to_lists, to_matrix
from pulsegrid.models.lstm import block_sizes, loss_and_gradient, predict_probabilities
from pulsegrid.operators.reshape import replicate_rows
from pulsegrid.sources.scratch import materialize
from pulsegrid.sources.store import Versions

HIDDEN_UNITS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters. ``batches`` is the number of updates per epoch."""

    epochs: int = 10
    batches: int = 3
    hidden_size: int = HIDDEN_UNITS
    learning_rate: float = 0.05

    def __post_init__(self):
        if min(self.epochs, self.batches, self.hidden_size) < 1:
            raise ValueError("epochs, batches and hidden_size must be positive")


@dataclass(frozen=True)
class SequenceModel:
    """Weights and preprocessing parameters for one joint network or one network per signal.

    The joint network uses one time step per hour. A per-signal network takes all hours in a single
    step. ``fills`` maps signal names, in order, to the values used to impute missing readings.
    """

    weights: list[list[float]]
    fills: dict[str, float]
    per_signal: bool = False
    center: list[float] | float = 0.0
    scale: list[float] | float = 1.0
    hidden: int = HIDDEN_UNITS

    def save(self, target: Versions, config: TrainingConfig | None = None) -> None:
        target.publish({"model": asdict(self), "training": config and asdict(config)})

    @staticmethod
    def load(source: Versions) -> SequenceModel:
        return SequenceModel(**source.manifest()["model"])


def _network_inputs(model: SequenceModel, batch: pa.RecordBatch) -> Iterator[tuple]:
    """Pair each network's weights with its standardized inputs from the batch."""
    matrices = to_matrix(batch["vitals"]).reshape(len(batch), -1, len(model.fills))
    scaled = (matrices - model.center) / model.scale
    inputs = scaled.transpose(2, 0, 1)[:, :, None, :] if model.per_signal else [scaled]
    return zip(np.array(model.weights), inputs, strict=True)


def init_sine_model(
    fill_values: dict[str, float], hidden: int = HIDDEN_UNITS
) -> SequenceModel:
    """Initialize a joint network deterministically, setting weight k to a multiple of sin(k).

    The input weights are small enough for unscaled vital signs.
    """
    sizes = block_sizes(len(fill_values), hidden)
    divisors = np.repeat([100, 2, 2, 2, 2, np.inf], sizes)
    weights = np.sin(np.arange(1, sum(sizes) + 1)) / divisors
    return SequenceModel([weights.tolist()], fill_values, hidden=hidden)


def init_random_model(
    train_df: DataFrame,
    fill_values: dict[str, float],
    per_signal: bool,
    seed: int = 0,
    hidden: int = HIDDEN_UNITS,
) -> SequenceModel:
    """Initialize random networks that standardize inputs and predict roughly the mortality rate."""
    hourly_vitals = train_df.select("label", posexplode("vitals"))
    signals = [col("col")[position] for position in range(len(fill_values))]
    n_steps, mortality_rate, center, stddevs = hourly_vitals.agg(
        F.max("pos") + 1,
        (F.sum("label") + 1) / (count("*") + 2),
        array(*map(avg, signals)),
        array(*map(stddev_pop, signals)),
    ).first()
    if n_steps is None:
        raise ValueError("there are no training stays to learn from")
    n_networks, input_size = (
        (len(fill_values), n_steps) if per_signal else (1, len(fill_values))
    )
    shape = n_networks, sum(block_sizes(input_size, hidden))
    weights = np.random.default_rng(seed).uniform(-1, 1, shape) / math.sqrt(hidden)
    weights[:, -1] = math.log(mortality_rate / (1 - mortality_rate))
    scale = [stddev or 1.0 for stddev in stddevs]
    return SequenceModel(
        weights.tolist(), fill_values, per_signal, center, scale, hidden
    )


def score_sequences(
    sequences: DataFrame, model: SequenceModel, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and ``probabilities`` (one per network) without a shuffle."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                predict_probabilities(*pair, model.hidden)
                for pair in _network_inputs(model, batch)
            ]
            column = to_lists(np.column_stack(scores))
            yield batch.drop_columns("vitals").append_column("probabilities", column)

    input_df = sequences.select(*keep_cols, "vitals")
    schema = StructType(
        [*input_df.schema[:-1], StructField("probabilities", ArrayType(DoubleType()))]
    )
    return input_df.mapInArrow(score_batches, schema)


def predict_sequences(
    sequences: DataFrame, model: SequenceModel, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``probability`` and ``prediction`` per sequence, and per ``vital`` if per-signal."""
    scored = score_sequences(sequences, model, keep_cols).select(
        *keep_cols, posexplode("probabilities").alias("network", "probability")
    )
    vital_cols = (
        [lit(list(model.fills))[col("network")].alias("vital")]
        if model.per_signal
        else []
    )
    prediction = (col("probability") >= 0.5).cast("int")
    return scored.select(
        *vital_cols, *keep_cols, "probability", prediction.alias("prediction")
    )


def mean_loss_and_gradient(
    sequences: DataFrame, model: SequenceModel
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Compute each network's mean loss and gradient per non-empty ``split`` in a single pass."""

    def aggregate_batch(batch: pa.RecordBatch) -> NamedVectors:
        splits = batch["split"].to_numpy(zero_copy_only=False)
        for split in set(splits):
            split_batch = batch.filter(splits == split)
            labels = split_batch["label"].to_numpy()
            sums = [
                np.hstack(
                    [len(split_batch), *loss_and_gradient(*pair, labels, model.hidden)]
                )
                for pair in _network_inputs(model, split_batch)
            ]
            yield split, np.array(sums)

    results = {}
    totals = sum_over_batches(
        sequences.select("split", "label", "vitals"), aggregate_batch
    )
    for split, total in totals.items():
        n, loss, gradient = np.hsplit(total.reshape(len(model.weights), -1), [1, 2])
        results[split] = loss / n, gradient / n
    return results


class Adam:
    """The Adam optimizer with bias correction (Kingma and Ba, 2015)."""

    def __init__(
        self,
        learning_rate: float,
        decay: tuple[float, float] = (0.9, 0.999),
        epsilon: float = 1e-8,
    ):
        self.rate = learning_rate
        self.decay = decay
        self.epsilon = epsilon
        self._steps = 0
        self._mean = 0.0
        self._square = 0.0

    def step(self, model: SequenceModel, gradient: np.ndarray) -> SequenceModel:
        beta1, beta2 = self.decay
        self._steps += 1
        self._mean = beta1 * self._mean + (1 - beta1) * gradient
        self._square = beta2 * self._square + (1 - beta2) * gradient**2
        mean = self._mean / (1 - beta1**self._steps)
        rms = np.sqrt(self._square / (1 - beta2**self._steps))
        weights = model.weights - self.rate * mean / (rms + self.epsilon)
        return replace(model, weights=weights.tolist())


def train_full_batch(
    sequences: DataFrame,
    model: SequenceModel,
    epochs: int = 10,
    learning_rate: float = 0.001,
) -> tuple[SequenceModel, list[dict[str, float]]]:
    """Train with one update per epoch on the entire 'train' split.

    Return the trained model and the mean loss of every split before training and after each epoch.
    """
    sequences = materialize(sequences.select("split", "label", "vitals"))
    optimizer, history = Adam(learning_rate), []
    for epoch in range(epochs + 1):
        results = mean_loss_and_gradient(sequences, model)
        history.append(
            {split: float(loss.mean()) for split, (loss, _) in results.items()}
        )
        if epoch < epochs and "train" in results:
            model = optimizer.step(model, results["train"][1])
    return model, history


def train_mini_batch(
    train_df: DataFrame, model: SequenceModel, config: TrainingConfig
) -> SequenceModel:
    """Train with one update per mini-batch, randomly reassigning stays to batches each epoch.

    Each batch is materialized as its own partition, so an update reads only its own sequences.
    """
    epochs, n_batches = config.epochs, config.batches
    step = col("epoch") * n_batches + pmod(
        xxhash64("icustay_id", "epoch"), lit(n_batches)
    )
    batched_df = replicate_rows(train_df, "epoch", range(epochs)).select(
        lit("train").alias("split"), "label", "vitals", step.alias("step")
    )
    materialized_df = materialize(batched_df, partition_by="step")
    optimizer = Adam(config.learning_rate)
    for step_index in range(epochs * n_batches):
        batch = materialized_df.filter(col("step") == step_index)
        for _, gradient in mean_loss_and_gradient(batch, model).values():
            model = optimizer.step(model, gradient)
    return model
