"""Feature vectorization for ICU stays, with categories and medians fitted on training data only."""

from __future__ import annotations

import json
import operator
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    from_json,
    least,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from pulsegrid.operators.reshape import melt
from pulsegrid.operators.statistics import describe
from pulsegrid.session import map_concurrently
from pulsegrid.sources.store import Versions

# Each category adds a vector dimension, so a column above this cardinality is considered free text.
MAX_CATEGORIES = 10_000

_FITTED_PARAMS_SCHEMA = (
    "struct<categories: array<array<string>>, medians: array<double>>"
)

Encoding = Literal["one_hot", "ordinal"]


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input columns and the encoding used for the categorical ones."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    encoding: Encoding = "one_hot"
    max_categories: int = MAX_CATEGORIES


@dataclass(frozen=True)
class Preprocessor:
    """A fitted encoder and imputer. Features unobserved in training lack categories or a median."""

    encoding: Encoding
    categories: dict[str, list[str | None]]
    medians: dict[str, float | None]

    def positions(self) -> list[tuple[str, str]]:
        """Return the feature name and type for each position in the vector."""
        if self.encoding == "ordinal":
            encoded = [column for column, levels in self.categories.items() if levels]
        else:
            encoded = [
                column if category is None else f"{column}={category}"
                for column, levels in self.categories.items()
                for category in levels
            ]
        imputed = [
            column for column, median in self.medians.items() if median is not None
        ]
        return [(name, "categorical") for name in encoded] + [
            (name, "numeric") for name in imputed
        ]

    def vector(self) -> Column:
        """Return a null-free array of encoded categorical features, then imputed numeric ones."""
        return build_feature_vector([self], lit(0))

    def save(self, target: Versions) -> None:
        target.publish({"preparation": asdict(self), "positions": self.positions()})

    @staticmethod
    def load(source: Versions) -> Preprocessor:
        return Preprocessor(**source.manifest()["preparation"])


def build_feature_vector(
    preprocessors: Sequence[Preprocessor], index: Column
) -> Column:
    """Build each row's feature vector using the preprocessor at ``index``.

    Fitted parameters are embedded as a single literal, so the query plan doesn't grow with the
    number of preprocessors. All preprocessors must share the same input features.
    """
    all_params = [
        {"categories": list(p.categories.values()), "medians": list(p.medians.values())}
        for p in preprocessors
    ]
    params = _typed_literal(all_params, f"array<{_FITTED_PARAMS_SCHEMA}>")[index]
    template = preprocessors[0]
    parts = []
    for position, column in enumerate(template.categories):
        levels = params["categories"][position]
        if template.encoding == "ordinal":
            parts.append(
                array_repeat(
                    _category_index(column, levels), least(size(levels), lit(1))
                )
            )
        else:
            parts.append(_category_indicators(column, levels))
    imputed = zip_with(
        _to_double_array(template.medians), params["medians"], _impute_median
    )
    return concat(
        *(part.cast("array<double>") for part in parts), array_compact(imputed)
    )


def _to_double_array(columns: Iterable[str]) -> Column:
    return expr(f"CAST(array({', '.join(columns)}) AS array<double>)")


def _impute_median(value: Column, median: Column) -> Column:
    """Replace null or NaN with the median. Always return null if the feature has no median."""
    return when(median.isNotNull(), coalesce(nanvl(value, median), median))


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _category_indicators(column: str, categories: Column) -> Column:
    return transform(categories, lambda category: category.eqNullSafe(col(column)))


def _category_index(column: str, categories: Column) -> Column:
    return (array_position(_category_indicators(column, categories), True) - 1).cast(
        "int"
    )


def ordinal_encode(column: str, categories: Sequence[str | None]) -> Column:
    """Return the index of the column's value in ``categories``, or -1 for an unknown category."""
    return _category_index(column, _typed_literal(categories, "array<string>"))


def one_hot_encode_long(
    df: DataFrame, key: str, categories: Mapping[str, Sequence[str | None]]
) -> DataFrame:
    """One-hot encode in long format, with one row per input row, ``feature`` and category."""
    long_df = melt(df, [key], list(categories), "feature", "value")
    levels = _typed_literal(categories, "map<string, array<string>>")[col("feature")]
    exploded = long_df.select("*", posexplode(levels).alias("category_no", "category"))
    indicator = col("category").eqNullSafe(col("value")).cast("int")
    return exploded.select(
        key, "feature", "category_no", "category", indicator.alias("indicator")
    )


def impute_medians_long(
    df: DataFrame, key: str, medians: Mapping[str, float | None]
) -> DataFrame:
    """Impute medians in long format: one row per input row and ``feature`` that has a median."""
    entries = [{"feature": name, "median": median} for name, median in medians.items()]
    entry = _typed_literal(entries, "array<struct<feature: string, median: double>>")[
        col("pos")
    ]
    return (
        df.select(key, posexplode(_to_double_array(medians)))
        .filter(entry["median"].isNotNull())
        .select(
            key,
            entry["feature"].alias("feature"),
            coalesce("col", entry["median"]).alias("feature_value"),
            col("col").isNull().alias("imputed"),
        )
    )


def count_present(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count non-null values per group and ``feature`` as ``n_present``."""
    flags = df.selectExpr(*by, *(f"{name} IS NOT NULL AS {name}" for name in columns))
    long_df = melt(flags, by, columns, "feature", "present")
    return long_df.groupBy(*by, "feature").agg(count_if("present").alias("n_present"))


def learn_categories(
    train: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    max_categories: int = MAX_CATEGORIES,
) -> dict[tuple, dict[str, list[str | None]]]:
    """Collect each column's distinct values per training group, in code-point order, nulls last.

    Raises ``ValueError`` if a column's cardinality exceeds ``max_categories`` in any group.
    """
    categories_by_group = defaultdict(lambda: {column: [] for column in columns})
    if not columns:
        return categories_by_group
    distinct_values = melt(train, by, columns, "feature", "category").distinct()
    largest = (
        distinct_values.groupBy(*by, "feature").count().orderBy(desc("count")).first()
    )
    if largest and largest["count"] > max_categories:
        raise ValueError(
            f"{largest['feature']} has {largest['count']} values, too many to encode"
        )
    for *group, column, category in distinct_values.collect():
        categories_by_group[tuple(group)][column].append(category)
    for categories in categories_by_group.values():
        for levels in categories.values():
            levels.sort(key=lambda category: (category is None, category))
    return categories_by_group


def learn_medians(
    train: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, dict[str, float | None]]:
    """Compute each column's exact median per training group, or None if all values are missing."""
    long_df = melt(train, by, columns, "feature", "value").dropna(subset=["value"])
    stats = describe(long_df, [*by, "feature"], "value", {"median": 0.5})
    medians_by_group = defaultdict(lambda: dict.fromkeys(columns))
    for *group, column, median in stats.select(*by, "feature", "median").collect():
        medians_by_group[tuple(group)][column] = median
    return medians_by_group


def approximate_medians(
    train: DataFrame, by: Sequence[str], columns: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Return the count ``n`` and approximate median ``fill_value`` per group and ``feature``.

    Uses a mergeable sketch with rank error at most ``n / accuracy``. Omits features with no values.
    """
    long_df = melt(train, by, columns, "feature", "value").dropna(subset=["value"])
    median = percentile_approx(col("value").cast("double"), 0.5, accuracy)
    return long_df.groupBy(*by, "feature").agg(
        count("*").alias("n"), median.alias("fill_value")
    )


def fit_preprocessors[Group: tuple](
    train: DataFrame, spec: FeatureSpec, by: Sequence[str], groups: Sequence[Group]
) -> dict[Group, Preprocessor]:
    """Fit one preprocessor per group, sharing the scans of ``train`` across all ``groups``."""
    tasks = [
        partial(learn_categories, train, spec.categorical, by, spec.max_categories),
        partial(learn_medians, train, spec.numeric, by),
    ]
    categories, medians = map_concurrently(train.sparkSession, operator.call, tasks)
    return {
        group: Preprocessor(
            spec.encoding,
            {
                name: [] if levels == [None] else levels
                for name, levels in categories[group].items()
            },
            medians[group],
        )
        for group in groups
    }


def fit_preprocessor(train: DataFrame, spec: FeatureSpec) -> Preprocessor:
    return fit_preprocessors(train, spec, [], [()])[()]
