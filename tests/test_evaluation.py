"""Compare evaluation metrics with reference calculations."""

import numpy as np
import pytest

from pulsegrid.evaluation import metrics, roc
from tests.support import pairwise_auc, values

pytestmark = pytest.mark.usefixtures("like_a_cluster")
PREDICTIONS_SCHEMA = "g int, label int, prediction int"


def brute_force_roc_curve(labels, scores):
    thresholds = [np.inf, *np.unique(scores)[::-1]]
    return np.array(
        [[(scores[labels == label] >= t).sum() for label in (0, 1)] for t in thresholds]
    )


def test_roc_curve_has_a_point_per_distinct_score(frame):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 500)
    scores = np.round(rng.normal(labels), 1)
    rows = [(1, *pair) for pair in zip(labels, scores, strict=True)]
    rows += [(1, None, 0.5), (1, 1, None), (2, 1, 0.5)]
    scored = frame("g int, label int, probability double", rows)
    curves = roc.roc_curve(scored, ["g"], groups=frame("g int", [(1,), (2,), (3,)]))
    two_class = curves.filter("g = 1")
    degenerate = curves.filter("g > 1")
    counts = values(two_class, "fp", "tp", by="point_no")
    assert np.array_equal(counts, brute_force_roc_curve(labels, scores))
    np.testing.assert_allclose(
        values(two_class, "roc_auc"), pairwise_auc(labels, scores)
    )
    assert values(
        degenerate, "point_no", "tpr", "fpr", "roc_auc", by=["g", "point_no"]
    ) == [
        (0, 0, None, None),
        (1, 1, None, None),
        (0, None, None, None),
    ]


@pytest.mark.parametrize("drop_intermediate", [True, False])
def test_macro_curve_is_the_mean_of_interpolated_curves(frame, drop_intermediate):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 3, 120)
    scores = np.round(rng.normal(np.eye(3)[labels]), 2)
    rows = [(1, label, list(row)) for label, row in zip(labels, scores, strict=True)]
    rows += [(2, 0, [1, 0, 0]), (2, 1, [0, 1, 0])]
    scored = frame("g int, label int, probabilities array<double>", rows)
    curves = roc.class_roc_curves(scored, ["g"], range(3))
    macro = roc.macro_roc_curve(curves, ["g"], range(3), drop_intermediate)

    reference_curves = []
    for label in range(3):
        counts = brute_force_roc_curve(labels == label, scores[:, label])
        if drop_intermediate:
            counts = counts[
                [True, True, *np.diff(counts[1:], 2, axis=0).any(axis=1), True]
            ]
        reference_curves.append((counts / counts[-1]).T)
    fpr_grid = sorted({fpr for curve in reference_curves for fpr in curve[0]})
    mean_tpr = np.mean(
        [np.interp(fpr_grid, *curve) for curve in reference_curves], axis=0
    )
    auc = np.trapezoid(mean_tpr, fpr_grid)
    expected = [
        (1, n, *point, auc)
        for n, point in enumerate(zip(fpr_grid, mean_tpr, strict=True))
    ]
    np.testing.assert_allclose(values(macro, *macro.columns, by="point_no"), expected)
    micro_auc = curves.filter("g = 1 AND curve = 'micro'").first().roc_auc
    assert micro_auc == pytest.approx(
        pairwise_auc(np.eye(3)[labels].ravel(), scores.ravel())
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [(0, 0, 0.1), (0, 1, 0.5), (1, 1, 0.5), (1, 1, 0.9)],
            (4, 2, 1, 0, 1, 0.75, 2 / 3, 1, 0.8, 0.875),
        ),
        ([(0, 0, 0.1)], (1, 0, 0, 0, 1, 1, 0, 0, 0, None)),
        ([], (0, 0, 0, 0, 0, 0, 0, 0, 0, None)),
    ],
)
def test_binary_metrics(frame, rows, expected):
    scored = frame("label int, prediction int, probability double", rows)
    assert tuple(metrics.binary_metrics(scored, []).first()) == expected


def test_class_report_includes_averages(frame):
    rows = [(1, 0, 0), (1, 0, 0), (1, 0, 1), (1, 1, 1), (2, 0, 2)]
    report = metrics.class_report(frame(PREDICTIONS_SCHEMA, rows), ["g"])
    assert dict(values(report.filter("g = 1"), "item", "f1")) == pytest.approx(
        {"0": 0.8, "1": 2 / 3, "micro": 0.75, "macro": 11 / 15, "weighted": 23 / 30}
    )
    supports = dict(values(report.filter("g = 2"), "item", "support"))
    assert supports == {"0": 1, "2": 0, "micro": 1, "macro": 1, "weighted": 1}


def test_confusion_matrix_includes_empty_cells_and_groups(frame):
    scored = frame(PREDICTIONS_SCHEMA, [(1, 0, 1), (1, 0, 1), (1, 1, 1)])
    matrix = metrics.confusion_matrix(
        scored, ["g"], (0, 1), frame("g int", [(1,), (2,)])
    )
    assert values(matrix, "n", by=["g", "label", "prediction"]) == [
        0,
        2,
        0,
        1,
        0,
        0,
        0,
        0,
    ]


def test_regression_errors(frame):
    scored = frame(PREDICTIONS_SCHEMA, [(1, 1, 3), (1, 3, 1), (2, 5, 4), (2, 5, 5)])
    errors = metrics.regression_errors(scored, ["g"])
    assert values(errors, "n", "mae", "r2", by="g") == [(2, 2, -3), (2, 0.5, None)]


def test_accuracy_rounds_half_up(frame):
    scored = frame(PREDICTIONS_SCHEMA, [(1, 1, 1)] + [(1, 1, 0)] * 31)
    assert values(metrics.accuracy(scored, ["g"]), "accuracy_pct") == [3.13]
