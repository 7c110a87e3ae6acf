"""Evaluation metrics over rows with a ``label`` and a ``prediction``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    try_divide,
    var_pop,
    when,
)

from pulsegrid.evaluation.roc import MICRO, roc_auc

_CLASS_SCORES = ("precision", "recall", "f1")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _confusion_count(label: int, prediction: int) -> Column:
    return count_if((col("label") == label) & (col("prediction") == prediction))


def _class_scores(tp: Column, predicted: Column, actual: Column) -> dict[str, Column]:
    scores = (
        _safe_divide(tp, predicted),
        _safe_divide(tp, actual),
        _safe_divide(2 * tp, predicted + actual),
    )
    return dict(zip(_CLASS_SCORES, scores, strict=True))


def argmax_class(scores: str | Column) -> Column:
    """Return the index of an array's highest score, breaking ties by lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def binary_metrics(
    predictions: DataFrame, by: Sequence[str], score_col: str = "probability"
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and ROC AUC per group.

    Class 1 is the positive class.
    """
    count_exprs = {
        "tp": _confusion_count(1, 1),
        "fp": _confusion_count(0, 1),
        "fn": _confusion_count(1, 0),
        "tn": _confusion_count(0, 0),
    }
    counts = predictions.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    # Union and re-aggregate, because a join would become a cross join when ``by`` is empty.
    unioned = counts.unionByName(
        roc_auc(predictions, by, score_col), allowMissingColumns=True
    )
    merged = unioned.groupBy(*by).agg(
        *(F.max(name).alias(name) for name in [*count_exprs, "roc_auc"])
    )
    tp, fp, fn, tn = (col(name) for name in count_exprs)
    n = tp + fp + fn + tn
    return merged.select(
        *by,
        n.alias("n"),
        *count_exprs,
        _safe_divide(tp + tn, n).alias("accuracy"),
        *(
            value.alias(name)
            for name, value in _class_scores(tp, tp + fp, tp + fn).items()
        ),
        "roc_auc",
    )


def confusion_matrix(
    predictions: DataFrame,
    by: Sequence[str],
    classes: Sequence[int],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return the count ``n`` of each (label, prediction) pair per group, including zero counts.

    ``groups`` lists groups to include even if they have no input rows.
    """
    df = predictions.select(*by, "label", "prediction")
    if groups is not None:
        df = df.unionByName(groups, allowMissingColumns=True)
    cells_sql = ", ".join(
        f"struct({label} AS label, {prediction} AS prediction,"
        f" count_if(label = {label} AND prediction = {prediction}) AS n)"
        for label, prediction in product(classes, repeat=2)
    )
    return (
        df.groupBy(*by)
        .agg(F.expr(f"array({cells_sql}) AS cells"))
        .select(*by, inline("cells"))
    )


def class_report(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support per ``item``, along with the group's accuracy.

    The items are the classes that occur as a label or prediction, plus the ``micro``, ``macro`` and
    ``weighted`` averages. Confusion counts are aggregated once, leaving only one row per class.
    """
    label = col("label")
    prediction = col("prediction")
    item = col("item")

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    tp, support = col("hits"), col("support")
    group_window = Window.partitionBy(*by)
    per_class = (
        predictions.groupBy(*by, label, prediction)
        .count()
        .withColumn("item", explode(array_distinct(array(label, prediction))))
        .groupBy(*by, item)
        .agg(
            sum_counts_if(label == prediction).alias("hits"),
            sum_counts_if(prediction == item).alias("predicted"),
            sum_counts_if(label == item).alias("support"),
        )
        .withColumns(_class_scores(tp, col("predicted"), support))
        .withColumn(
            "accuracy", F.sum(tp).over(group_window) / F.sum(support).over(group_window)
        )
    )
    items = array(item.cast("string"), lit(MICRO), lit("macro"), lit("weighted"))
    weight = when(item == "weighted", support).otherwise(1)
    averages = (
        when(item == MICRO, F.max("accuracy"))
        .otherwise(F.sum(weight * col(name)) / F.sum(weight))
        .alias(name)
        for name in _CLASS_SCORES
    )
    return (
        per_class.withColumn("item", explode(items))
        .groupBy(*by, item)
        .agg(
            *averages,
            F.sum(support).alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def accuracy(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``n_correct`` and ``accuracy_pct`` (rounded to two decimals) per group."""
    n_correct = count_if(col("label") == col("prediction"))
    return predictions.groupBy(*by).agg(
        count("*").alias("n"),
        n_correct.alias("n_correct"),
        F.round(try_divide(100 * n_correct, count("*")), 2).alias("accuracy_pct"),
    )


def regression_errors(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, mean absolute error ``mae`` and ``r2`` per group.

    ``r2`` is null for constant labels.
    """
    label = col("label").cast("double")
    error = label - col("prediction")
    r2 = 1 - try_divide(avg(error * error), var_pop(label))
    return predictions.groupBy(*by).agg(
        count("*").alias("n"),
        avg(F.abs(error)).alias("mae"),
        when(F.min(label) < F.max(label), r2).alias("r2"),
    )
