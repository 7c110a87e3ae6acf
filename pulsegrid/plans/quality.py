"""Reports on the quality and coverage of raw records and features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnan,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    year,
)

from pulsegrid.clinical.concepts import VITALS
from pulsegrid.clinical.features import HORIZONS, NUMERIC_INPUTS
from pulsegrid.clinical.panel import ALL_MEASURES
from pulsegrid.clinical.study import open_study
from pulsegrid.functions.readings import (
    all_present,
    get_item_codes,
    first_match,
    has_code,
    nan_to_null,
    has_no_error_flag,
    normalize_reading,
)
from pulsegrid.operators.audit import constraint_violations
from pulsegrid.operators.reshape import melt, union_all, add_placeholder_rows
from pulsegrid.operators.statistics import describe
from pulsegrid.sources.records import RawTableCatalog
from pulsegrid.sources.schemas import DICTIONARY_TABLES, FOREIGN_KEYS, RAW_TABLES
from pulsegrid.sources.scratch import create_lookup_df

READING_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def raw_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, null foreign keys and orphaned foreign keys in the raw tables."""
    catalog = RawTableCatalog(spark, data_dir)
    tables = {name: catalog[name] for name in (*RAW_TABLES, *DICTIONARY_TABLES)}
    return constraint_violations(tables, FOREIGN_KEYS)


def lab_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lab item code with its name and its result and admission counts."""
    catalog = RawTableCatalog(spark, data_dir)
    count_exprs = {
        "n_rows": count("*"),
        "n_numeric": count(nan_to_null(col("valuenum"))),
        "n_admissions": count_distinct("hadm_id"),
    }
    item_counts = (
        catalog["labevents"]
        .groupBy("itemid")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        catalog["d_labitems"]
        .join(item_counts, "itemid", "left")
        .fillna(0, list(count_exprs))
    )


def vital_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid chart rows and rows rejected by each cleaning rule, per vital-sign code."""
    catalog = RawTableCatalog(spark, data_dir)
    status_conditions = {
        "n_error": ~has_no_error_flag("error"),
        "n_unplaced": ~all_present("icustay_id", "charttime"),
        "n_missing": nan_to_null(col("valuenum")).isNull(),
        "n_implausible": normalize_reading(VITALS).isNull(),
        "n_valid": lit(True),
    }
    counts = (
        catalog["chartevents"]
        .filter(has_code(get_item_codes(VITALS)))
        .withColumn(
            "fate",
            first_match(
                (condition, i) for i, condition in enumerate(status_conditions.values())
            ),
        )
        .groupBy("itemid")
        .agg(
            count("*").alias("n_rows"),
            *(
                count_if(col("fate") == i).alias(name)
                for i, name in enumerate(status_conditions)
            ),
        )
    )
    vital_codes = [(code, rule.measure) for rule in VITALS for code in rule.codes]
    return (
        create_lookup_df(spark, vital_codes, "itemid bigint, vital string")
        .join(catalog["d_items"].select("itemid", "label"), "itemid", "left")
        .join(counts, "itemid", "left")
        .fillna(0, ["n_rows", *status_conditions])
    )


def panel_coverage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stays in each panel hour and how many have a value for each measure."""
    counts = (
        open_study(spark, data_dir)
        .panel()
        .groupBy("hr")
        .agg(
            count("*").alias("n_stays"),
            *(F.expr(f"count({m}) AS {m}") for m in ALL_MEASURES),
        )
    )
    return melt(
        counts, ["hr", "n_stays"], ALL_MEASURES, "measure", "n_present"
    ).selectExpr(
        "hr", "measure", "n_stays", "n_present", "n_present / n_stays AS share"
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, mean, spread and exact quartiles per numeric feature and horizon."""
    features = add_placeholder_rows(
        open_study(spark, data_dir).features(), "horizon", HORIZONS
    )
    long_df = melt(features, ["horizon"], NUMERIC_INPUTS, "feature", "value")
    stats = describe(long_df, ["horizon", "feature"], "value")
    # Subtract the placeholder row, which adds one null to each group.
    return stats.withColumn("n_null", col("n_null") - 1)


def approx_reading_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 5000
) -> DataFrame:
    """Estimate quantiles of every numeric chart and lab item, to review the plausibility limits.

    Quantiles come from mergeable sketches, with a rank error of at most ``n / accuracy``.
    """
    catalog = RawTableCatalog(spark, data_dir)
    sources = {
        "chartevents": catalog["chartevents"].filter(has_no_error_flag("error")),
        "labevents": catalog["labevents"],
    }
    quantiles = percentile_approx(
        "valuenum", list(READING_QUANTILES.values()), accuracy
    )
    return union_all(
        events.filter(all_present("itemid", "valuenum") & ~isnan("valuenum"))
        .groupBy("itemid")
        .agg(
            count("*").alias("n"),
            F.min("valuenum").alias("minimum"),
            *(quantiles[i].alias(name) for i, name in enumerate(READING_QUANTILES)),
            F.max("valuenum").alias("maximum"),
        )
        .select(lit(table_name).alias("table_name"), "*")
        for table_name, events in sources.items()
    )


def approx_item_reach(
    spark: SparkSession, data_dir: str, sketch_bits: int = 13
) -> DataFrame:
    """Estimate the number of distinct patients and stays per chart item and year.

    A Theta sketch keeps the ``2 ** sketch_bits`` smallest ID hashes, so it is unaffected by
    duplicates and row order. With 13 bits the standard error is about 1%.
    """

    def estimate_distinct_count(column: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(column, sketch_bits))

    return (
        RawTableCatalog(spark, data_dir)["chartevents"]
        .filter(all_present("itemid", "charttime"))
        .groupBy("itemid", year("charttime").alias("chart_year"))
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct_count("subject_id").alias("n_patients"),
            estimate_distinct_count("icustay_id").alias("n_stays"),
        )
    )
