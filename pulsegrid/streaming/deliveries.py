"""Streaming ingestion of chart CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.sources.csv_lines import (
    accepted_rows,
    check_chart_lines,
    load_report,
    rejected_lines,
)
from pulsegrid.sources.records import RawTableCatalog
from pulsegrid.sources.store import Store
from pulsegrid.streaming.runner import BYTES_PER_BATCH, run_available_batches


def stream_chart_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Append valid lines to a typed table, quarantine the rest and update a per-file load report.

    Writes are idempotent: each table is stamped with its last batch ID, so replays are skipped.
    """
    store = Store(spark, output_dir)
    report_table = store.table("live_load_report")
    append_sinks = {
        store.table("live_chart_rows"): accepted_rows,
        store.table("live_chart_quarantine"): rejected_lines,
    }

    def accumulate_counts(batch_counts: DataFrame) -> DataFrame:
        if not report_table.exists():
            return batch_counts
        previous_counts = report_table.read().join(
            batch_counts, "file_name", "left_semi"
        )
        sum_exprs = (F.sum(name).alias(name) for name in batch_counts.columns[1:])
        return (
            batch_counts.unionByName(previous_counts)
            .groupBy("file_name")
            .agg(*sum_exprs)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stamp = f"batch {batch_id}"
        batch_df.persist()
        try:
            for table, select_rows in append_sinks.items():
                if table.stamp() != stamp:
                    table.append(select_rows(batch_df), stamp)
            if report_table.stamp() != stamp:
                report_table.upsert(
                    accumulate_counts(load_report(batch_df)), ["file_name"], stamp=stamp
                )
        finally:
            batch_df.unpersist()

    lines = RawTableCatalog(spark, data_dir).stream("chart_csv_lines", bytes_per_batch)
    return run_available_batches(check_chart_lines(lines), report_table, process_batch)
