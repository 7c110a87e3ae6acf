"""Incremental refresh of stored tables with late-arriving chart rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from pulsegrid.clinical.cohort import (
    build_cohort,
    filter_included_stays,
    observed_bounds,
)
from pulsegrid.clinical.concepts import HEART_RATE_CODES, VITALS
from pulsegrid.clinical.vitals import hourly_vitals
from pulsegrid.functions.clock import HOUR
from pulsegrid.functions.readings import get_item_codes, has_code
from pulsegrid.operators.skew import salted_join
from pulsegrid.sources.records import RawTableCatalog
from pulsegrid.sources.scratch import materialize
from pulsegrid.sources.store import Store


def write_cohort_and_vitals(
    store: Store, catalog: RawTableCatalog, chartevents: DataFrame
) -> None:
    """Fully rebuild ``icu_cohort`` and ``hourly_vitals`` from the given chart rows."""
    stays = catalog["icustays"]
    bounds = observed_bounds(stays, chartevents)
    cohort = build_cohort(catalog["patients"], catalog["admissions"], stays, bounds)
    cohort = store.table("icu_cohort").replace(cohort)
    store.table("hourly_vitals").replace(
        hourly_vitals(chartevents, filter_included_stays(cohort))
    )


def select_vital_rows_for_stays(
    chartevents: DataFrame, stay_ids: DataFrame
) -> DataFrame:
    """Select the chart rows needed to compute bounds and vitals for the given stays.

    The join is salted to mitigate skew from long stays.
    """
    vital_rows = chartevents.filter(
        has_code(sorted({*HEART_RATE_CODES, *get_item_codes(VITALS)}))
    )
    projected_df = vital_rows.select(
        "icustay_id", "itemid", "charttime", "valuenum", "error"
    )
    salt_source = struct("itemid", "charttime", "valuenum")
    return salted_join(
        projected_df,
        stay_ids.select("icustay_id"),
        "icustay_id",
        salt_source,
        "left_semi",
    )


def refresh_stays(store: Store, catalog: RawTableCatalog, stay_ids: DataFrame) -> None:
    """Recompute the given stays from all their chart rows and upsert the cohort and vitals.

    A new heart rate reading can shift a stay's start time and every hourly bucket, so all of the
    stay's hourly rows are replaced. The patient's other stays may be renumbered; they keep their
    stored bounds and need no chart rows. Both upserts replace by key, so an interrupted refresh
    is safe to retry.
    """
    cohort_table = store.table("icu_cohort")
    vitals_table = store.table("hourly_vitals")
    vital_rows = materialize(
        select_vital_rows_for_stays(catalog["chartevents"], stay_ids)
    )
    affected_stays = catalog["icustays"].join(stay_ids, "icustay_id", "left_semi")
    affected_patients = affected_stays.select("subject_id").distinct()

    bounds_cols = ["icustay_id", "intime", "outtime"]
    patient_stays = cohort_table.read().join(
        affected_patients, "subject_id", "left_semi"
    )
    unchanged_bounds = patient_stays.join(stay_ids, "icustay_id", "left_anti").select(
        bounds_cols
    )
    cohort_updates = materialize(
        build_cohort(
            catalog["patients"],
            catalog["admissions"],
            catalog["icustays"].join(affected_patients, "subject_id", "left_semi"),
            observed_bounds(affected_stays, vital_rows)
            .select(bounds_cols)
            .unionByName(unchanged_bounds),
        )
    )
    cohort_table.upsert(cohort_updates, ["icustay_id"], clear=stay_ids)
    vitals_table.upsert(
        hourly_vitals(vital_rows, filter_included_stays(cohort_updates)),
        ["icustay_id"],
        clear=stay_ids,
    )


def late_rows_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_after_hours: float = 6,
) -> DataFrame:
    """Update the stored cohort and hourly vitals with late-arriving chart rows.

    Missing tables are first built from the on-time rows. A digest of each stay's late rows is
    stored, and only stays whose digest has changed are recomputed. Return the stored hourly
    vitals, with ``refreshed`` flagging the stays that have any late row.
    """
    catalog = RawTableCatalog(spark, data_dir)
    store = Store(spark, output_dir)
    chartevents = catalog["chartevents"]
    vitals_table = store.table("hourly_vitals")
    is_late = (
        col("storetime") > col("charttime") + late_after_hours * HOUR
    ).eqNullSafe(True)
    late_rows = chartevents.filter(is_late).dropna(subset=["icustay_id"])
    row_hash = xxhash64("row_id", "itemid", "charttime", "valuenum", "error").cast(
        "decimal(38, 0)"
    )
    digests = materialize(
        late_rows.groupBy("icustay_id").agg(F.sum(row_hash).alias("digest"))
    )

    state_table = store.table("applied_late_rows")
    if not (store.table("icu_cohort").exists() and vitals_table.exists()):
        state_table.replace(digests.limit(0))
        write_cohort_and_vitals(store, catalog, chartevents.filter(~is_late))
    applied_digests = state_table.read_or_build(lambda: digests.limit(0))
    changed_digests = materialize(
        digests.join(applied_digests, digests.columns, "left_anti")
    )
    if not changed_digests.isEmpty():
        refresh_stays(store, catalog, changed_digests.select("icustay_id"))
        state_table.upsert(changed_digests, ["icustay_id"])
    refreshed_flags = digests.select("icustay_id", lit(True).alias("refreshed"))
    return (
        vitals_table.read()
        .join(refreshed_flags, "icustay_id", "left")
        .fillna({"refreshed": False})
    )
