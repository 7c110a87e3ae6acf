"""Ridge logistic regression on a few standardized features, scored as a column expression.

With so few features, the full Hessian is a small aggregate. Newton's method then converges to full
precision in about eight passes over the data, whereas L-BFGS needs several dozen.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop, when

from pulsegrid.functions.scores import sigmoid
from pulsegrid.models.arrays import NamedVectors, sum_over_batches, to_matrix
from pulsegrid.sources.store import Versions

MAX_PASSES = 100


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights and preprocessing parameters.

    ``fills`` maps feature names, in order, to the values used to impute nulls. If the training
    data did not contain both classes, the model has no intercept and predicts null.
    """

    fills: dict[str, float | None]
    center: list[float]
    scale: list[float]
    weights: list[float]
    intercept: float | None = None

    def standardised(self) -> list[Column]:
        """Return imputed, standardized features. Those constant in training are always 0."""
        features = zip(_impute_inputs(self.fills), self.center, self.scale, strict=True)
        return [
            (x - center) / scale if scale else lit(0.0) for x, center, scale in features
        ]

    def probability(self) -> Column:
        terms = (
            x * weight
            for x, weight in zip(self.standardised(), self.weights, strict=True)
        )
        return sigmoid(sum(terms, lit(self.intercept).cast("double")))

    def save(self, target: Versions) -> None:
        target.publish({"model": asdict(self)})

    @staticmethod
    def load(source: Versions) -> LogisticModel:
        return LogisticModel(**source.manifest()["model"])


def _impute_inputs(fill_values: Mapping[str, float | None]) -> list[Column]:
    return [coalesce(name, lit(value)) for name, value in fill_values.items()]


def fit_logistic(
    df: DataFrame, fill_values: Mapping[str, float | None], penalty: float = 0.005
) -> LogisticModel:
    """Fit a model by minimizing mean cross-entropy plus ``penalty`` times the squared weights.

    Rows with a null ``label`` are ignored. ``df`` is scanned repeatedly, so materialize it first.
    """
    train_df = df.filter(col("label").isNotNull())
    features = _impute_inputs(fill_values)
    has_both_classes, center, scale = train_df.agg(
        F.min("label") < F.max("label"),
        array(*map(avg, features)),
        array(
            *(when(F.min(x) < F.max(x), stddev_pop(x)).otherwise(0.0) for x in features)
        ),
    ).first()
    model = LogisticModel(dict(fill_values), center, scale, [0.0] * len(fill_values))
    if not has_both_classes:
        return model
    design_df = train_df.select(
        "label", array(*model.standardised(), lit(1.0)).alias("inputs")
    )
    *weights, intercept = _minimise(
        design_df, ridge=np.array([2 * penalty] * len(fill_values) + [0.0])
    )
    return replace(model, weights=weights, intercept=intercept)


def _compute_derivatives(weights: np.ndarray, batch: pa.RecordBatch) -> NamedVectors:
    features = to_matrix(batch["inputs"])
    labels = batch["label"].to_numpy()
    logits = features @ weights
    probabilities = np.exp(-np.logaddexp(0, -logits))
    yield "n", np.array(len(labels))
    yield "loss", (np.logaddexp(0, logits) - labels * logits).sum()
    yield "gradient", features.T @ (probabilities - labels)
    yield "curvature", (features.T * probabilities * (1 - probabilities)) @ features


def _minimise(design_df: DataFrame, ridge: np.ndarray) -> list[float]:
    """Minimize the regularized loss with Newton's method, halving any step that increases it."""
    weights = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_objective = np.inf
    for _ in range(MAX_PASSES):
        candidate = weights - step
        totals = sum_over_batches(design_df, partial(_compute_derivatives, candidate))
        mean = {name: total / totals["n"] for name, total in totals.items()}
        objective = mean["loss"][0] + ridge @ candidate**2 / 2
        if objective > best_objective + 1e-12:
            step /= 2
            continue
        weights, best_objective = candidate, objective
        hessian = mean["curvature"].reshape(len(ridge), -1) + np.diag(ridge)
        step = np.linalg.solve(hessian, mean["gradient"] + ridge * weights)
        if np.abs(step).max() < 1e-7:
            return (weights - step).tolist()
    raise ArithmeticError(f"the logistic model did not converge in {MAX_PASSES} passes")
