"""Jobs that build clinical tables and their intermediate results from the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.clinical import (
    blood_gas,
    cohort,
    coma,
    concepts,
    hours,
    labs,
    urine,
    vitals,
)
from pulsegrid.clinical.study import Study, feature_table_name, open_study
from pulsegrid.operators.ordering import head_and_tail
from pulsegrid.operators.skew import compute_group_sizes, salted_join
from pulsegrid.sources.records import RawTableCatalog
from pulsegrid.sources.store import Store


def _stored(df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    return Store(df.sparkSession, output_dir).table(name).replace(df)


def _get_included_stays(catalog: RawTableCatalog) -> DataFrame:
    return cohort.filter_included_stays(Study(catalog).cohort)


def monitoring_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's first and last monitored hour and its per-patient sequence number."""
    catalog = RawTableCatalog(spark, data_dir)
    bounds = cohort.observed_bounds(catalog["icustays"], catalog["chartevents"])
    stays = cohort.join_observed_bounds(catalog["icustays"], bounds)
    return stays.select("icustay_id", "subject_id", "intime", "outtime", "icustay_num")


def cohort_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exclusion flags for each monitored stay."""
    flag_cols = (f"exclusion_{name}" for name in cohort.EXCLUSIONS)
    return Study(RawTableCatalog(spark, data_dir)).cohort.select(
        "icustay_id", "age", *flag_cols, "excluded"
    )


def icu_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monitored stays with demographics, outcomes and exclusion flags."""
    return _stored(
        Study(RawTableCatalog(spark, data_dir)).cohort, "icu_cohort", output_dir
    )


def hourly_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per included stay and hour, from a day before monitoring to its end."""
    return _stored(
        hours.build_hourly_grid(_get_included_stays(RawTableCatalog(spark, data_dir))),
        "hourly_grid",
        output_dir,
    )


def clean_vital_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map chart rows to named vital signs in standard units, setting implausible values to null."""
    return vitals.clean_readings(RawTableCatalog(spark, data_dir)["chartevents"])


def hourly_vitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hourly means of eight vital signs per included stay."""
    catalog = RawTableCatalog(spark, data_dir)
    hourly_means = vitals.hourly_vitals(
        catalog["chartevents"], _get_included_stays(catalog)
    )
    return _stored(hourly_means, "hourly_vitals", output_dir)


def gcs_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Glasgow Coma Scale (GCS) score for every assessment of an included stay."""
    catalog = RawTableCatalog(spark, data_dir)
    assessments = coma.score_assessments(
        coma.aggregate_gcs_components(catalog["chartevents"])
    )
    gcs_rows = vitals.filter_valid_chart_rows(
        catalog["chartevents"], concepts.GCS_COMPONENTS
    )
    stay_ids = _get_included_stays(catalog).select("icustay_id")
    group_sizes = compute_group_sizes(gcs_rows, "icustay_id")
    return salted_join(
        assessments,
        stay_ids,
        "icustay_id",
        "charttime",
        "left_semi",
        group_sizes,
        large_lookup=True,
    )


def hourly_gcs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the highest-priority GCS assessment per included stay and hour."""
    catalog = RawTableCatalog(spark, data_dir)
    return _stored(
        coma.hourly_gcs(catalog["chartevents"], _get_included_stays(catalog)),
        "hourly_gcs",
        output_dir,
    )


def blood_gas_samples(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per blood-gas sample, with a column for each of its 28 measures."""
    samples = blood_gas.build_blood_gas_samples(
        RawTableCatalog(spark, data_dir)["labevents"]
    )
    return _stored(samples, "blood_gas_samples", output_dir)


def charted_oxygen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charted SpO2 and FiO2, in percent, per admission and chart time."""
    return blood_gas.aggregate_charted_oxygen(
        RawTableCatalog(spark, data_dir)["chartevents"]
    )


def gas_oxygen_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each blood-gas sample to the latest SpO2 and FiO2 charted before it."""
    return (
        Study(RawTableCatalog(spark, data_dir))
        .matched_samples()
        .select(*blood_gas.MATCH_COLUMNS)
    )


def specimen_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blood-gas sample's arterial probability and recorded or predicted specimen type."""
    samples = Study(RawTableCatalog(spark, data_dir)).matched_samples()
    return samples.select(
        *blood_gas.SAMPLE_KEYS, "specimen", "specimen_prob", "specimen_pred"
    )


def arterial_blood_gas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each hour's last blood-gas sample if it is arterial, with oxygenation indices."""
    catalog = RawTableCatalog(spark, data_dir)
    samples = blood_gas.build_blood_gas_samples(catalog["labevents"])
    oxygen_readings = blood_gas.aggregate_charted_oxygen(catalog["chartevents"])
    arterial_samples = blood_gas.hourly_arterial(
        samples, oxygen_readings, _get_included_stays(catalog)
    )
    return _stored(arterial_samples, "arterial_blood_gas", output_dir)


def hourly_labs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hourly means of 19 laboratory analytes per admission."""
    catalog = RawTableCatalog(spark, data_dir)
    return _stored(
        labs.hourly_labs(catalog["labevents"], _get_included_stays(catalog)),
        "hourly_labs",
        output_dir,
    )


def hourly_labs_by_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly lab means per stay, without leaking later stays' results into earlier ones."""
    catalog = RawTableCatalog(spark, data_dir)
    return labs.hourly_labs_by_stay(catalog["labevents"], _get_included_stays(catalog))


def hourly_urine_output(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the net urine volume per included stay and hour."""
    catalog = RawTableCatalog(spark, data_dir)
    volumes = urine.hourly_urine(catalog["outputevents"], _get_included_stays(catalog))
    return _stored(volumes, "hourly_urine_output", output_dir)


def hourly_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a wide table of all 40 measures, with one row per included stay and hour."""
    return _stored(
        Study(RawTableCatalog(spark, data_dir)).panel(), "hourly_panel", output_dir
    )


def panel_sorted_preview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    head: int = 15,
    tail: int = 5,
) -> DataFrame:
    """Write the hourly panel sorted by patient, stay and hour; return its first and last rows."""
    sort_cols = [*hours.STAY_KEYS, "hr"]
    panel = _stored(
        open_study(spark, data_dir).panel().orderBy(*sort_cols),
        "sorted_panel",
        output_dir,
    )
    return head_and_tail(panel.select(*sort_cols, "heartrate"), sort_cols, head, tail)


def stay_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 6
) -> DataFrame:
    """Write one row of 131 columns per included stay, aggregating hours 0 to ``horizon``."""
    features = (
        Study(RawTableCatalog(spark, data_dir)).features([horizon]).drop("horizon")
    )
    return _stored(features, feature_table_name(horizon), output_dir)


def stay_features_12h(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the per-stay features for the first 12 hours."""
    return stay_features(spark, data_dir, output_dir, horizon=12)


def stay_features_24h(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the per-stay features for the first 24 hours."""
    return stay_features(spark, data_dir, output_dir, horizon=24)


def stay_features_unshared(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the features for all horizons, with lab and blood-gas values scoped to each stay."""
    features = Study(RawTableCatalog(spark, data_dir), by_stay=True).features()
    return _stored(features, "stay_features_unshared", output_dir)
