"""Exact ROC curves and AUC, without binning.

Input rows have a ``label`` of 1 or 0 and a score. Equal scores are aggregated before the shuffle,
and cumulative counts are computed in balanced partitions, so no single task handles a whole curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from pulsegrid.functions.readings import all_present, to_flag
from pulsegrid.operators.ordering import (
    with_running_aggregates,
    add_group_sums,
    with_lead,
)
from pulsegrid.operators.reshape import replicate_rows
from pulsegrid.sources.scratch import materialize

MICRO = "micro"


def _steps(predictions: DataFrame, by: Sequence[str], score_col: str) -> DataFrame:
    """Count true and false positives per distinct score, accumulating in descending score order."""
    label = col("label")
    counts = (
        predictions.filter(label.isin(0, 1) & all_present(score_col))
        .groupBy(*by, col(score_col).cast("double").alias("threshold"))
        .agg(count_if(label == 1).alias("tp"), count_if(label == 0).alias("fp"))
        .withColumn("points", lit(1))
    )
    return with_running_aggregates(
        counts, by, [desc("threshold")], sums=["tp", "fp", "points"]
    )


def _concordant_pairs() -> Column:
    """Count the pairs in which a positive outranks a negative at this threshold. Ties count 0.5."""
    return col("fp") * (col("tp_so_far") - col("tp") / 2)


def _auc_from_pairs(
    concordant_pairs: Column, positives: Column, negatives: Column
) -> Column:
    return try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
        "roc_auc"
    )


def roc_auc(
    predictions: DataFrame, by: Sequence[str], score_col: str = "probability"
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``roc_auc`` (null if either is 0) per group.

    AUC is the fraction of positive-negative pairs that are concordant, with ties counting 0.5.
    """
    positives, negatives = (coalesce(F.sum(name), lit(0)) for name in ("tp", "fp"))
    auc = _auc_from_pairs(F.sum(_concordant_pairs()), positives, negatives)
    groups = _steps(predictions, by, score_col).groupBy(*by)
    return groups.agg(positives.alias("n_positive"), negatives.alias("n_negative"), auc)


def auc_with_standard_error(
    predictions: DataFrame, by: Sequence[str], score_col: str = "probability"
) -> DataFrame:
    """Compute ``roc_auc`` and its standard error ``auc_se`` per group (DeLong et al., 1988).

    A row's placement value is the fraction of opposite-label rows it is ranked correctly against.
    The standard error uses the variances of these values, so it needs at least two rows per label.
    """
    placements = {
        "tp": 1 - try_divide(col("fp_so_far") - col("fp") / 2, "fp_overall"),
        "fp": try_divide(col("tp_so_far") - col("tp") / 2, "tp_overall"),
    }

    def variance_of_mean(count_col: str) -> Column:
        n = F.sum(count_col)
        placement = when(col(count_col) > 0, placements[count_col])
        mean, mean_square = (
            try_divide(F.sum(col(count_col) * placement**k), n) for k in (1, 2)
        )
        has_variance = (F.min(placement) < F.max(placement)).cast("int")
        return try_divide(has_variance * F.abs(mean_square - mean**2), n - 1)

    standard_error = sqrt(variance_of_mean("tp") + variance_of_mean("fp")).alias(
        "auc_se"
    )
    auc = _auc_from_pairs(F.sum(_concordant_pairs()), F.sum("tp"), F.sum("fp"))
    return _steps(predictions, by, score_col).groupBy(*by).agg(auc, standard_error)


def roc_curve(
    predictions: DataFrame,
    by: Sequence[str],
    score_col: str = "probability",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute each group's ROC curve: the origin, then a point per distinct score, highest first.

    ``groups`` lists the expected curves, so a group with no input rows still gets its origin.
    """
    threshold_counts = _steps(predictions, by, score_col)
    curve_groups = (
        threshold_counts.filter("points_so_far = 1") if groups is None else groups
    )
    origins = curve_groups.selectExpr(
        *by, "0 AS points_so_far", "0 AS tp_so_far", "0 AS fp_so_far"
    )
    points = threshold_counts.unionByName(origins, allowMissingColumns=True)
    sums = {"positives": col("tp"), "negatives": col("fp"), "won": _concordant_pairs()}
    return add_group_sums(points, by, "points_so_far", sums).select(
        *by,
        col("points_so_far").alias("point_no"),
        "threshold",
        col("tp_so_far").alias("tp"),
        col("fp_so_far").alias("fp"),
        try_divide("tp_so_far", "positives").alias("tpr"),
        try_divide("fp_so_far", "negatives").alias("fpr"),
        _auc_from_pairs(col("won"), col("positives"), col("negatives")),
    )


def class_roc_curves(
    predictions: DataFrame,
    by: Sequence[str],
    classes: Sequence[int],
    scores_col: str = "probabilities",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Compute a one-vs-rest ``curve`` per class, plus the pooled ``micro`` curve.

    ``scores_col`` names an array column indexed by class.
    """
    per_class = predictions.select(
        *by, "label", posexplode(scores_col).alias("class", "score")
    )
    one_vs_rest = per_class.select(
        *by,
        explode(array(col("class").cast("string"), lit(MICRO))).alias("curve"),
        (col("label") == col("class")).cast("int").alias("label"),
        "score",
    )
    if groups is not None:
        groups = replicate_rows(groups, "curve", [*map(str, classes), MICRO])
    return roc_curve(one_vs_rest, [*by, "curve"], "score", groups)


def macro_roc_curve(
    curves: DataFrame,
    by: Sequence[str],
    classes: Sequence[int],
    drop_intermediate: bool = True,
) -> DataFrame:
    """Macro-average the ``class_roc_curves`` at every false positive rate (FPR) in any of them.

    A group is omitted if any class lacks positives or negatives. With ``drop_intermediate``, a
    point halfway between its two neighbours contributes no FPR. The AUC is the area under the
    mean curve, which may differ from the mean of the per-class AUCs.
    """
    class_names = [str(class_id) for class_id in classes]
    segments = _build_segments(
        curves.filter(col("curve").isin(class_names) & all_present("roc_auc")),
        by,
        drop_intermediate,
    )
    segment_exprs = {
        f"segment_{n}": when(col("curve") == n, col("segment")) for n in class_names
    }
    per_fpr = segments.groupBy(*by, "fpr").agg(
        F.max("points").alias("points"),
        *(F.max(c).alias(name) for name, c in segment_exprs.items()),
    )
    forward_filled = with_running_aggregates(
        per_fpr, by, ["fpr"], sums=["points"], maxima=list(segment_exprs)
    )
    mean_tpr = sum(
        _interpolate_tpr(col(f"{name}_so_far")) for name in segment_exprs
    ) / len(class_names)
    points = materialize(
        forward_filled.withColumn("tpr", mean_tpr)
        .filter("points = 1 AND tpr IS NOT NULL")
        .selectExpr(*by, "points_so_far - 1 AS point_no", "fpr", "tpr")
    )
    trapezoid_area = (col("next_fpr") - col("fpr")) * (col("next_tpr") + col("tpr")) / 2
    with_next_point = with_lead(points, by, "point_no", ["fpr", "tpr"])
    with_auc = add_group_sums(
        with_next_point, by, "point_no", {"roc_auc": trapezoid_area}
    )
    return with_auc.select(*points.columns, "roc_auc")


def _build_segments(
    curves: DataFrame, by: Sequence[str], drop_intermediate: bool
) -> DataFrame:
    """Build the segment from each point to the next. ``points`` flags the points to keep."""
    offsets = {"before": 1, "here": 0, "after": -1}
    point = struct("tp", "fp", "tpr", "fpr")
    with_neighbours = (
        curves.withColumn("offset", explode(lit(list(offsets.values()))))
        .groupBy(*by, "curve", (col("point_no") + col("offset")).alias("point_no"))
        .agg(
            *(
                F.max(when(col("offset") == k, point)).alias(n)
                for n, k in offsets.items()
            )
        )
        .filter(all_present("here"))
    )
    previous, current, following = (col(name) for name in offsets)
    is_midpoint = (previous.tp + following.tp == 2 * current.tp) & (
        previous.fp + following.fp == 2 * current.fp
    )
    is_redundant = lit(drop_intermediate) & (col("point_no") > 1) & is_midpoint
    slope = coalesce(
        try_divide(following.tpr - current.tpr, following.fpr - current.fpr), lit(0.0)
    )
    fpr = current.fpr.alias("fpr")
    segment = struct(fpr, current.tpr.alias("tpr"), slope.alias("slope")).alias(
        "segment"
    )
    return with_neighbours.select(
        *by, "curve", fpr, (1 - to_flag(is_redundant)).alias("points"), segment
    )


def _interpolate_tpr(segment: Column) -> Column:
    return segment.tpr + (col("fpr") - segment.fpr) * segment.slope
