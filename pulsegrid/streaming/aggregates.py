"""Live tables that each use a single streaming aggregation shared with the batch pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.clinical.cohort import observed_bounds
from pulsegrid.clinical.hours import to_stay_hours
from pulsegrid.clinical.urine import totals_by_clock_hour, clean_urine_entries
from pulsegrid.clinical.vitals import hourly_vitals
from pulsegrid.sources.records import RawTableCatalog
from pulsegrid.sources.store import Store
from pulsegrid.streaming.runner import (
    BYTES_PER_BATCH,
    upsert_available_batches,
    get_or_create_stays_snapshot,
)


def stream_monitoring_bounds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Update each stay's first and last monitored hour as chart events arrive."""
    chart_events = RawTableCatalog(spark, feed_dir or data_dir).stream(
        "chartevents", bytes_per_batch
    )
    bounds = observed_bounds(RawTableCatalog(spark, data_dir)["icustays"], chart_events)
    table = Store(spark, output_dir).table("live_monitoring_bounds")
    return upsert_available_batches(bounds, table, ["icustay_id"])


def stream_hourly_vitals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly vital-sign means, updating past hours when late events arrive."""
    chart_events = RawTableCatalog(spark, feed_dir or data_dir).stream(
        "chartevents", bytes_per_batch
    )
    store = Store(spark, output_dir)
    means = hourly_vitals(chart_events, get_or_create_stays_snapshot(store, data_dir))
    return upsert_available_batches(
        means, store.table("live_hourly_vitals"), ["icustay_id", "hr"]
    )


def stream_urine_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain hourly urine totals, deduplicating redelivered entries by ``row_id``."""
    output_events = RawTableCatalog(spark, feed_dir or data_dir).stream(
        "outputevents", bytes_per_batch
    )
    entries = clean_urine_entries(output_events).dropDuplicates(["row_id"])
    store = Store(spark, output_dir)
    totals = to_stay_hours(
        totals_by_clock_hour(entries), get_or_create_stays_snapshot(store, data_dir)
    )
    return upsert_available_batches(
        totals, store.table("live_urine_output"), ["icustay_id", "hr"]
    )
