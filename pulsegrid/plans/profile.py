"""Descriptive statistics for the study population."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from pulsegrid.clinical.cohort import (
    EXCLUSIONS,
    select_decedents,
    filter_included_stays,
    add_mortality_label,
)
from pulsegrid.clinical.concepts import (
    DEATH_CLASS_CUTOFFS,
    DEATH_CLASSES,
    OXYGENATION_GRADES,
)
from pulsegrid.clinical.features import horizon_hours
from pulsegrid.clinical.sequences import SEQUENCE_VITALS
from pulsegrid.clinical.study import Study, open_study
from pulsegrid.functions.scores import grade
from pulsegrid.operators import statistics
from pulsegrid.operators.joins import force_sort_merge_join
from pulsegrid.operators.reshape import melt, union_all, add_placeholder_rows
from pulsegrid.sources.scratch import materialize
from pulsegrid.sources.store import Store

_HOURS_TO_DEATH_COL = "hosp_deathtime_hours"


def _summarize_patients(stays: DataFrame) -> DataFrame:
    max_cols = ["age", "icustay_num", "gender", "ethnicity"]
    summary = statistics.summarize_by_key(
        stays, "subject_id", max_cols, "admission_type"
    )
    return summary.withColumnRenamed("n", "n_stays")


def _compute_category_proportions(
    stays: DataFrame, patients: DataFrame, top_ethnicities: int = 5
) -> DataFrame:
    per_patient = melt(
        patients, [], ["gender", "ethnicity", "admission_type"], "attribute", "category"
    )
    per_stay = stays.selectExpr(
        "'stay_admission_type' AS attribute", "admission_type AS category"
    )
    proportions = statistics.value_proportions(
        per_patient.unionByName(per_stay), ["attribute"], "category"
    )
    return proportions.filter(
        (col("attribute") != "ethnicity") | (col("place") <= top_ethnicities)
    )


def _compute_time_to_death_boxplot(stays: DataFrame) -> DataFrame:
    return statistics.compute_boxplot_stats(
        select_decedents(stays), _HOURS_TO_DEATH_COL
    )


def _compute_time_to_death_histogram(stays: DataFrame) -> DataFrame:
    daily_counts = statistics.histogram(
        select_decedents(stays), _HOURS_TO_DEATH_COL, 24, "death_day"
    )
    return daily_counts.withColumnRenamed("n", "n_stays")


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the included stays to one row per patient."""
    return _summarize_patients(
        filter_included_stays(open_study(spark, data_dir).cohort)
    )


def category_shares(
    spark: SparkSession, data_dir: str, top_ethnicities: int = 5
) -> DataFrame:
    """Compute counts, proportions and ranks for gender, admission type and the top ethnicities."""
    stays = open_study(spark, data_dir).stays
    return _compute_category_proportions(
        stays, _summarize_patients(stays), top_ethnicities
    )


def death_time_labels(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[float] = DEATH_CLASS_CUTOFFS
) -> DataFrame:
    """Return the hours to death and time-to-death class for stays with an in-hospital death."""
    decedents = select_decedents(
        filter_included_stays(open_study(spark, data_dir).cohort), cutoffs
    )
    return decedents.select(
        "icustay_id", "subject_id", _HOURS_TO_DEATH_COL, "death_class"
    )


def death_time_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the hours to death."""
    return _compute_time_to_death_boxplot(
        filter_included_stays(open_study(spark, data_dir).cohort)
    )


def death_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stays by the number of whole days from the start of monitoring to death."""
    return _compute_time_to_death_histogram(
        filter_included_stays(open_study(spark, data_dir).cohort)
    )


def cohort_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cohort's summary statistics, category proportions and time-to-death reports."""
    study = open_study(spark, data_dir)
    store = Store(spark, output_dir)
    stays = study.stays
    patients = materialize(_summarize_patients(stays))
    reports = {
        "profile": lambda: _compute_population_counts(study, patients).unionByName(
            _compute_distribution_stats(stays, patients)
        ),
        "category_shares": lambda: _compute_category_proportions(stays, patients),
        "death_time_box_stats": lambda: _compute_time_to_death_boxplot(stays),
        "death_time_histogram": lambda: _compute_time_to_death_histogram(stays),
    }
    store.write_reports("cohort", reports)
    return store.table("cohort_profile").read()


def _compute_population_counts(study: Study, patients: DataFrame) -> DataFrame:
    outcome = col("hospital_expire_flag")
    row_count = count("*")

    def aggregate_stats(topic: str, df: DataFrame, **agg_exprs: Column) -> DataFrame:
        wide_df = df.agg(
            *(expr.cast("double").alias(name) for name, expr in agg_exprs.items())
        )
        long_df = melt(wide_df, [], list(agg_exprs), "statistic", "figure")
        return long_df.select(lit(topic).alias("topic"), "*")

    def outcome_rate(value: int) -> Column:
        return F.round(try_divide(count_if(outcome == value), count(outcome)), 3)

    class_counts = {
        f"class_{c}": count_if(col("death_class") == c) for c in DEATH_CLASSES
    }
    return union_all(
        [
            aggregate_stats(
                "population", study.records["icustays"], all_stays=row_count
            ),
            aggregate_stats(
                "population", study.records["patients"], all_patients=row_count
            ),
            aggregate_stats(
                "population",
                study.stays,
                study_stays=row_count,
                deaths=count_if(outcome == 1),
            ),
            aggregate_stats("population", patients, study_patients=row_count),
            aggregate_stats(
                "mortality", study.stays, died=outcome_rate(1), survived=outcome_rate(0)
            ),
            aggregate_stats(
                "death_class", select_decedents(study.stays), **class_counts
            ),
        ]
    )


def _compute_distribution_stats(stays: DataFrame, patients: DataFrame) -> DataFrame:
    sources = [
        patients.select("age", "icustay_num"),
        select_decedents(stays).selectExpr(
            f"{_HOURS_TO_DEATH_COL} AS death_hours",
            f"{_HOURS_TO_DEATH_COL} / 24 AS death_days",
        ),
    ]
    long_df = union_all(
        melt(source, [], source.columns, "topic", "value") for source in sources
    )
    long_df = add_placeholder_rows(
        long_df, "topic", [c for source in sources for c in source.columns]
    )
    stats = statistics.describe(long_df, ["topic"], "value").drop("n_null")
    renamed_stats = stats.withColumnsRenamed(
        {"n": "count", "minimum": "min", "maximum": "max"}
    )
    return melt(
        renamed_stats, ["topic"], renamed_stats.columns[1:], "statistic", "figure"
    )


def exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ICU stays and patients flagged by each exclusion rule, and those that remain."""
    study = open_study(spark, data_dir)
    stage_conditions = {
        "all": "true",
        "not_in_cohort": "excluded IS NULL",
        **{name: f"exclusion_{name} = 1" for name in EXCLUSIONS},
        "excluded": "excluded = 1",
        "included": "excluded = 0",
    }
    matched_stages = array_compact(
        array(*(when(F.expr(c), name) for name, c in stage_conditions.items()))
    )
    stays = study.records["icustays"].select("icustay_id", "subject_id")
    stays_with_flags = stays.join(study.cohort.drop("subject_id"), "icustay_id", "left")
    stay_stages = stays_with_flags.select(
        "subject_id", explode(matched_stages).alias("stage")
    )
    counts = (
        add_placeholder_rows(stay_stages, "stage", list(stage_conditions))
        .groupBy("stage")
        .agg(
            count("subject_id").alias("n_stays"),
            count_distinct("subject_id").alias("n_patients"),
        )
    )
    total_stays = stays.agg(count("*")).scalar()
    return counts.withColumn("share", try_divide("n_stays", total_stays))


def oxygenation_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's lowest PaO2/FiO2 ratio with its severity grade and outcome."""
    study = open_study(spark, data_dir)
    ratios = study.arterial_gas().selectExpr(
        "hadm_id", "round(pao2fio2ratio, 6) AS ratio", "hr"
    )
    worst_ratios = (
        ratios.dropna()
        .groupBy("hadm_id")
        .agg(count("*").alias("n_hours"), F.min(struct("ratio", "hr")).alias("worst"))
    )
    return worst_ratios.join(study.records["admissions"], "hadm_id").select(
        "hadm_id",
        "n_hours",
        col("worst.ratio").alias("worst_ratio"),
        col("worst.hr").alias("worst_hr"),
        grade(col("worst.ratio"), OXYGENATION_GRADES).alias("severity"),
        "hospital_expire_flag",
    )


def vital_trends_by_outcome(
    spark: SparkSession, data_dir: str, horizon: int = 24
) -> DataFrame:
    """Compute the hourly mean and quartiles of six vitals for survivors and non-survivors."""
    study = open_study(spark, data_dir)
    outcomes = force_sort_merge_join(
        add_mortality_label(study.stays).select("icustay_id", "hospital_expire_flag")
    )
    hourly_df = study.panel(SEQUENCE_VITALS, horizon_hours(horizon)).join(
        outcomes, "icustay_id"
    )
    group_cols = ["hr", "hospital_expire_flag"]
    long_df = melt(hourly_df, group_cols, SEQUENCE_VITALS, "vital", "value")
    stats = statistics.describe(long_df, ["vital", *group_cols], "value")
    return stats.select("vital", *group_cols, "n", "mean", *statistics.QUARTILES)
