"""Tests for fitting and applying the feature preprocessor."""

import pytest

from pulsegrid.models import preparation
from pulsegrid.models.preparation import FeatureSpec, Preprocessor, fit_preprocessor
from pulsegrid.sources.store import Store
from tests.support import values

FEATURES_SCHEMA = "kind string, unused string, x double, empty double"
TRAIN_ROWS = [
    ("b", None, 1, None),
    ("a", None, 2, None),
    (None, None, 3, None),
    ("", None, 10, None),
]
TEST_ROWS = [("a", "z", None, 7), (None, None, 0, None), ("unseen", None, -4, None)]


@pytest.mark.parametrize(
    ("encoding", "names", "vectors"),
    [
        (
            "one_hot",
            ["kind=", "kind=a", "kind=b", "kind", "x"],
            [[0, 1, 0, 0, 2.5], [0, 0, 0, 1, 0], [0, 0, 0, 0, -4]],
        ),
        ("ordinal", ["kind", "x"], [[1, 2.5], [3, 0], [-1, -4]]),
    ],
)
def test_saved_preprocessor_transforms_new_rows(
    spark, frame, tmp_path, encoding, names, vectors
):
    feature_spec = FeatureSpec(("kind", "unused"), ("empty", "x"), encoding)
    artifact = Store(spark, tmp_path).model("preparation")
    fit_preprocessor(frame(FEATURES_SCHEMA, TRAIN_ROWS), feature_spec).save(artifact)
    preprocessor = Preprocessor.load(artifact)
    assert [name for name, _ in preprocessor.positions()] == names
    assert (
        values(
            frame(FEATURES_SCHEMA, TEST_ROWS).select(preprocessor.vector().alias("v")),
            "v",
        )
        == vectors
    )


def test_rejects_high_cardinality_categorical_column(spark):
    df = spark.range(preparation.MAX_CATEGORIES + 1).selectExpr("string(id) AS note")
    with pytest.raises(ValueError, match="note"):
        preparation.learn_categories(df, ["note"])
