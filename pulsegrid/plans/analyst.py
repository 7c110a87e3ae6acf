"""Ad hoc SQL queries over the raw and derived tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.clinical.panel import ALL_MEASURES
from pulsegrid.clinical.sequences import SEQUENCE_VITALS
from pulsegrid.clinical.study import BuiltStudy, open_study
from pulsegrid.plans.build import recipes
from pulsegrid.sources.schemas import SCHEMAS
from pulsegrid.sources.store import Store

FIRST_HOURS_WITH_OUTCOME_SQL = """
    SELECT icustay_id, hr, heartrate, sysbp, diabp, meanbp, resprate, spo2, hospital_expire_flag
    FROM hourly_panel JOIN icu_cohort USING (icustay_id)
    WHERE hr BETWEEN 0 AND 6
"""


def run_sql(
    spark: SparkSession, data_dir: str, sql: str, measures: Sequence[str] = ALL_MEASURES
) -> DataFrame:
    """Run a SQL query, registering the raw and derived tables it references as temporary views.

    Derived tables are read from ``data_dir`` if already built there, and computed otherwise.
    Pass ``measures`` to compute only the ``hourly_panel`` measures that the query needs.
    """
    study = open_study(spark, data_dir)
    store = Store(spark, data_dir)
    table_recipes = {
        name: recipe for stage in recipes() for name, recipe in stage.items()
    }

    @cache
    def resolve_table(name: str) -> DataFrame:
        if name in SCHEMAS:
            return study.records[name]
        if isinstance(study, BuiltStudy):
            return store.table(name).read()
        if name == "icu_cohort":
            return study.shared_cohort
        if name == "hourly_panel":
            return study.panel(measures)
        return table_recipes[name].derive(
            *map(resolve_table, table_recipes[name].inputs)
        )

    for name in {*SCHEMAS, *table_recipes}.intersection(
        re.findall(r"\w+", sql.lower())
    ):
        resolve_table(name).createOrReplaceTempView(name)
    return spark.sql(sql)


def sequence_input(
    spark: SparkSession, data_dir: str, sql: str = FIRST_HOURS_WITH_OUTCOME_SQL
) -> DataFrame:
    """Run a SQL query that by default returns six vitals for hours 0 to 6 with the outcome."""
    measures = SEQUENCE_VITALS if sql == FIRST_HOURS_WITH_OUTCOME_SQL else ALL_MEASURES
    return run_sql(spark, data_dir, sql, measures)
