"""Live tables whose rows depend on earlier events within a lookback window.

A streaming aggregation keeps state per key and timestamp, and updated rows are upserted into a
timeline table. An update affects only the next few hours, so only those hours are recomputed,
using the batch logic on the timeline partitions that cover their lookback windows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pulsegrid.clinical import blood_gas, coma, concepts
from pulsegrid.clinical.hours import CLOCK_HOUR, with_clock_hour, to_stay_hours
from pulsegrid.functions.clock import HOUR, hour_index
from pulsegrid.functions.readings import get_rules_for_measures
from pulsegrid.operators.temporal import explode_range
from pulsegrid.sources.records import RawTableCatalog
from pulsegrid.sources.scratch import materialize
from pulsegrid.sources.store import Store, StoredTable
from pulsegrid.streaming.runner import (
    BYTES_PER_BATCH,
    run_available_batches,
    get_or_create_stays_snapshot,
    hour_to_partition,
    get_affected_partitions,
)


def _make_lookback_handler(
    timeline: StoredTable,
    key: str,
    lookback: timedelta,
    recompute_fn: Callable[[DataFrame], None],
) -> Callable[[DataFrame, int], None]:
    """Build a batch handler that upserts changes and calls ``recompute_fn`` on nearby events.

    The ``affected`` column flags events whose result may have changed. The other events are
    included only as lookback context.
    """
    lookback_hours = math.ceil(lookback / HOUR)
    hour_col = col(CLOCK_HOUR)
    event_hour = hour_index("charttime")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            timeline.upsert(
                batch_df, [key, "charttime"], partition=hour_to_partition(event_hour)
            )
            scan_hours = batch_df.select(event_hour.alias(CLOCK_HOUR)).distinct()
            scan_hours = explode_range(
                scan_hours,
                CLOCK_HOUR,
                hour_col - lookback_hours - 1,
                hour_col + lookback_hours + 1,
            )
            changed_hours = with_clock_hour(batch_df).select(key, CLOCK_HOUR).distinct()
            window_hours = (
                explode_range(
                    changed_hours, "offset", lit(-lookback_hours), lit(lookback_hours)
                )
                .groupBy(key, (hour_col + col("offset")).alias(CLOCK_HOUR))
                .agg((F.max("offset") >= 0).alias("affected"))
            )
            events = with_clock_hour(
                timeline.read(get_affected_partitions(scan_hours, hour_col))
            )
            recompute_fn(events.join(window_hours, [key, CLOCK_HOUR]).drop(CLOCK_HOUR))
        finally:
            batch_df.unpersist()

    return process_batch


def stream_hourly_gcs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly GCS scores from components that arrive separately and out of order."""
    store = Store(spark, output_dir)
    stays = get_or_create_stays_snapshot(store, data_dir)
    gcs_table = store.table("live_hourly_gcs")

    def recompute_scores(components: DataFrame) -> None:
        assessments = coma.score_assessments(components, keep=["affected"]).filter(
            "affected"
        )
        hourly_assessments = coma.select_hourly_assessments(assessments)
        gcs_table.upsert(to_stay_hours(hourly_assessments, stays), ["icustay_id", "hr"])

    chart_events = RawTableCatalog(spark, feed_dir or data_dir).stream(
        "chartevents", bytes_per_batch
    )
    timeline = store.table("live_gcs_components")
    handler = _make_lookback_handler(
        timeline, "icustay_id", concepts.GCS_LOOKBACK, recompute_scores
    )
    return run_available_batches(
        coma.aggregate_gcs_components(chart_events), gcs_table, handler
    )


def stream_gas_oxygen_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Match streaming blood-gas results to oxygen readings, regardless of arrival order.

    A reading closer in time replaces the previous match. Samples that become ambiguous are deleted.
    """
    store = Store(spark, output_dir)
    catalog = RawTableCatalog(spark, feed_dir or data_dir)
    match_table = store.table("live_gas_oxygen_match")
    keys = list(blood_gas.SAMPLE_KEYS)

    def recompute_matches(window_df: DataFrame) -> None:
        events = materialize(window_df)
        samples = events.filter("affected AND NOT ambiguous").select(*keys, "po2")
        matched_df = blood_gas.match_oxygen(samples, events).select(
            *blood_gas.MATCH_COLUMNS
        )
        match_table.upsert(
            matched_df, keys, clear=events.filter("affected AND ambiguous")
        )

    rules = get_rules_for_measures(concepts.BLOOD_GAS, ["specimen", "po2"])
    gas_results = blood_gas.filter_blood_gas_results(
        catalog.stream("labevents", bytes_per_batch), rules
    )
    oxygen_readings = blood_gas.filter_oxygen_readings(
        catalog.stream("chartevents", bytes_per_batch)
    )
    events = (
        gas_results.dropna(subset=["hadm_id"])
        .unionByName(oxygen_readings, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*blood_gas.sample_aggregates(rules), *blood_gas.oxygen_aggregates())
        .drop("specimen")
    )
    lookback = max(concepts.OXYGEN_LOOKBACK.values())
    handler = _make_lookback_handler(
        store.table("live_oxygen_timeline"), "hadm_id", lookback, recompute_matches
    )
    return run_available_batches(events, match_table, handler)
