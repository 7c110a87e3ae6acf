"""Entry point for a hospital's clinical tables, either derived on demand or precomputed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulsegrid.clinical import blood_gas, coma, concepts, labs, urine, vitals
from pulsegrid.clinical.cohort import (
    STUDY_RULES,
    CohortRules,
    build_cohort,
    filter_included_stays,
    observed_bounds,
)
from pulsegrid.clinical.features import (
    HORIZONS,
    STAY_COLUMNS,
    horizon_hours,
    build_horizon_features,
    feature_aggregates,
)
from pulsegrid.clinical.hours import (
    CLOCK_HOUR,
    STAY_KEYS,
    filter_to_stay_window,
    build_hourly_grid,
    filter_hours,
)
from pulsegrid.clinical.panel import ALL_MEASURES, get_required_columns, join_panel
from pulsegrid.functions.readings import get_rules_for_measures
from pulsegrid.operators.reshape import union_all
from pulsegrid.session import map_concurrently
from pulsegrid.sources.lineage import validate_freshness
from pulsegrid.sources.records import RawTableCatalog
from pulsegrid.sources.scratch import materialize
from pulsegrid.sources.store import Store

# Filters stays on columns shared by the cohort and feature tables, e.g. ``select_decedents``.
Selection = Callable[[DataFrame], DataFrame]


def everyone(stays: DataFrame) -> DataFrame:
    return stays


def feature_table_name(horizon: int) -> str:
    return f"stay_features_{horizon}h"


class Study:
    """Derives the clinical tables from raw tables, reading only what each request needs.

    With ``by_stay``, lab and blood gas values are aggregated per stay. By default, stays in the
    same admission share their hourly values.
    """

    def __init__(
        self,
        records: RawTableCatalog,
        rules: CohortRules = STUDY_RULES,
        by_stay: bool = False,
    ):
        self.records = records
        self.rules = rules
        self.by_stay = by_stay

    @cached_property
    def cohort(self) -> DataFrame:
        """All monitored stays as a lazy DataFrame, the cheapest option for a single use."""
        raw_tables = self.records
        bounds = observed_bounds(
            raw_tables["icustays"], raw_tables["chartevents"], self.rules
        )
        return build_cohort(
            raw_tables["patients"],
            raw_tables["admissions"],
            raw_tables["icustays"],
            bounds,
            self.rules,
        )

    @cached_property
    def shared_cohort(self) -> DataFrame:
        """The cohort, materialized once for reuse across a job's joins."""
        return materialize(self.cohort)

    @cached_property
    def stays(self) -> DataFrame:
        """The stays in ``shared_cohort`` that meet the inclusion criteria."""
        return filter_included_stays(self.shared_cohort)

    def matched_samples(self) -> DataFrame:
        """Return all blood gas samples with bedside readings and probability of being arterial."""
        samples = blood_gas.build_blood_gas_samples(self.records["labevents"])
        oxygen = blood_gas.aggregate_charted_oxygen(self.records["chartevents"])
        return blood_gas.estimate_specimen(blood_gas.match_oxygen(samples, oxygen))

    def arterial_gas(self, hours: range | None = None) -> DataFrame:
        select_hourly = (
            blood_gas.hourly_arterial_by_stay
            if self.by_stay
            else blood_gas.hourly_arterial
        )
        max_lookback = max(concepts.OXYGEN_LOOKBACK.values())
        labevents = filter_to_stay_window(
            self.records["labevents"], self.stays, "hadm_id", hours
        )
        chartevents = filter_to_stay_window(
            self.records["chartevents"], self.stays, "hadm_id", hours, max_lookback
        )
        samples = blood_gas.build_blood_gas_samples(labevents)
        oxygen = blood_gas.aggregate_charted_oxygen(chartevents)
        return select_hourly(samples, oxygen, self.stays, hours)

    def panel(
        self, measures: Sequence[str] = ALL_MEASURES, hours: range | None = None
    ) -> DataFrame:
        """Return the hourly panel, optionally limited to the given measures and hours."""
        return self._panel_of(self.stays, measures, hours)

    def features(
        self,
        horizons: Sequence[int] = HORIZONS,
        measures: Sequence[str] = ALL_MEASURES,
        stay_filter: Selection = everyone,
    ) -> DataFrame:
        """Return one row per ``horizon`` and included stay. ``stay_filter`` runs before joins."""
        stays = stay_filter(self.stays)
        panel = self._panel_of(stays, measures, horizon_hours(max(horizons)))
        return build_horizon_features(panel, stays, horizons, measures)

    def _panel_of(
        self, stays: DataFrame, measures: Sequence[str], hours: range | None
    ) -> DataFrame:
        grid = build_hourly_grid(stays, hours, [CLOCK_HOUR])
        required_columns = get_required_columns(measures)
        # Each source's plan takes hundreds of JVM calls, so build the plans concurrently.
        sources = map_concurrently(
            grid.sparkSession,
            lambda name: self._source(name, required_columns[name], stays, hours),
            required_columns,
        )
        return join_panel(
            grid, dict(zip(required_columns, sources, strict=True)), measures
        )

    def _source(
        self, source: str, columns: Sequence[str], stays: DataFrame, hours: range | None
    ) -> DataFrame:
        """Build one panel source, filtering events to ``hours`` before aggregating."""
        raw_tables = self.records
        if source == "vitals":
            chartevents = filter_to_stay_window(
                raw_tables["chartevents"], stays, "icustay_id", hours
            )
            return vitals.vitals_by_clock_hour(
                chartevents, get_rules_for_measures(concepts.VITALS, columns)
            )
        if source == "coma":
            chartevents = filter_to_stay_window(
                raw_tables["chartevents"],
                stays,
                "icustay_id",
                hours,
                concepts.GCS_LOOKBACK,
            )
            return coma.gcs_by_clock_hour(chartevents)
        if source == "urine":
            entries = urine.clean_urine_entries(raw_tables["outputevents"])
            return urine.totals_by_clock_hour(
                filter_to_stay_window(entries, stays, "icustay_id", hours)
            )
        # Lab results are aligned using all of an admission's included stays, even unselected ones.
        if source == "labs":
            aggregate_labs = (
                labs.hourly_labs_by_stay if self.by_stay else labs.hourly_labs
            )
            labevents = filter_to_stay_window(
                raw_tables["labevents"], self.stays, "hadm_id", hours
            )
            rules = get_rules_for_measures(concepts.LABS, columns)
            return filter_hours(aggregate_labs(labevents, self.stays, rules), hours)
        return self.arterial_gas(hours)


class BuiltStudy(Study):
    """Reads the tables of a completed feature build instead of the raw events."""

    def __init__(self, records: RawTableCatalog, store: Store):
        super().__init__(records)
        self._store = store

    @cached_property
    def cohort(self) -> DataFrame:
        return self._store.table("icu_cohort").read()

    @cached_property
    def shared_cohort(self) -> DataFrame:
        return self.cohort

    def arterial_gas(self, hours: range | None = None) -> DataFrame:
        return filter_hours(self._store.table("arterial_blood_gas").read(), hours)

    def features(
        self,
        horizons: Sequence[int] = HORIZONS,
        measures: Sequence[str] = ALL_MEASURES,
        stay_filter: Selection = everyone,
    ) -> DataFrame:
        if not set(horizons) <= set(HORIZONS):
            return super().features(horizons, measures, stay_filter)
        stored_features = union_all(
            self._store.table(feature_table_name(horizon))
            .read()
            .withColumn("horizon", lit(horizon))
            for horizon in horizons
        )
        return stay_filter(stored_features).selectExpr(
            "horizon", *STAY_COLUMNS, *feature_aggregates(measures)
        )

    def _panel_of(
        self, stays: DataFrame, measures: Sequence[str], hours: range | None
    ) -> DataFrame:
        panel = filter_hours(self._store.table("hourly_panel").read(), hours)
        if stays is not self.stays:
            panel = panel.join(stays, "icustay_id", "left_semi")
        return panel.select(*STAY_KEYS, "hr", *measures)


def open_study(spark: SparkSession, data_dir: str) -> Study:
    """Open the study in ``data_dir`` from a completed feature build, or else from raw tables.

    Raises ``StaleTableError`` if a table has changed since its downstream tables were built.
    """
    records = RawTableCatalog(spark, data_dir)
    store = Store(spark, data_dir)
    feature_tables = [feature_table_name(horizon) for horizon in HORIZONS]
    if not all(store.table(name).stamp() for name in feature_tables):
        return Study(records)
    validate_freshness(records, store, feature_tables)
    return BuiltStudy(records, store)
