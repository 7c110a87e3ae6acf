"""Run Structured Streaming queries that write to stored tables.

Late data is never dropped, so the streams have no watermark and their state is unbounded. State is
therefore kept in RocksDB, off the executor heap. Offsets and state are checkpointed alongside the
output, so rerunning a job with the same output directory resumes with the unprocessed files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor

from pulsegrid.clinical.cohort import filter_included_stays
from pulsegrid.clinical.hours import STAY_KEYS
from pulsegrid.clinical.study import open_study
from pulsegrid.sources.store import Store, StoredTable

BYTES_PER_BATCH = 64 << 30
# Partition width, in clock hours, for tables that a stream rereads in every micro-batch.
HOURS_PER_PARTITION = 30 * 24

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_or_create_stays_snapshot(store: Store, data_dir: str) -> DataFrame:
    """Return the snapshot of included stays, creating it on the first run.

    Stored hours are relative to each stay's start time, so later runs must use the same cohort.
    """

    def select_stays() -> DataFrame:
        stays = filter_included_stays(open_study(store.spark, data_dir).cohort)
        return stays.select(*STAY_KEYS, "intime", "outtime", "hospital_expire_flag")

    return store.table("live_stays").read_or_build(select_stays)


def hour_to_partition(clock_hour: Column) -> Column:
    return floor(clock_hour / HOURS_PER_PARTITION)


def get_affected_partitions(df: DataFrame, clock_hour: Column) -> list[int]:
    """Collect the distinct partition values for ``df`` (about 12 per year of data)."""
    return [
        period
        for (period,) in df.select(hour_to_partition(clock_hour)).distinct().collect()
    ]


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_batches(
    stream_df: DataFrame,
    table: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Process all available input in micro-batches and return the contents of ``table``.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    spark = stream_df.sparkSession
    with _apply_state_store_defaults(spark):
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", table.folder / "_checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(process_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        process_batch(spark.createDataFrame([], stream_df.schema), -1)
    return table.read()


def upsert_available_batches(
    stream_df: DataFrame, table: StoredTable, keys: list[str]
) -> DataFrame:
    """Upsert the latest value for each key of a streaming aggregate into ``table``."""
    return run_available_batches(
        stream_df, table, lambda batch_df, _: table.upsert(batch_df, keys)
    )
