"""Streaming mortality risk scoring from vital signs in the first hours of a stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsegrid.clinical.blood_gas import (
    aggregate_charted_oxygen,
    build_blood_gas_samples,
    hourly_arterial,
)
from pulsegrid.clinical.concepts import VITALS
from pulsegrid.clinical.hours import CLOCK_HOUR, with_clock_hour, build_hourly_grid
from pulsegrid.clinical.panel import join_panel
from pulsegrid.clinical.sequences import (
    SEQUENCE_HOURS,
    SEQUENCE_VITALS,
    build_sequences,
)
from pulsegrid.clinical.vitals import filter_valid_chart_rows
from pulsegrid.functions.readings import pivot_aggregates, get_rules_for_measures
from pulsegrid.models.networks import SequenceModel, predict_sequences, init_sine_model
from pulsegrid.operators.joins import force_sort_merge_join
from pulsegrid.plans.datasets import temporal_split, build_sequences_with_split
from pulsegrid.sources.records import RawTableCatalog
from pulsegrid.sources.store import Store
from pulsegrid.streaming.runner import (
    BYTES_PER_BATCH,
    run_available_batches,
    get_or_create_stays_snapshot,
    hour_to_partition,
    get_affected_partitions,
)


def _aggregate_sequence_vitals(chart_events: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute hourly vital-sign means within the sequence window.

    Including the hour in the join key reduces skew from long stays.
    """
    rules = get_rules_for_measures(VITALS, SEQUENCE_VITALS)
    grid = build_hourly_grid(stays, SEQUENCE_HOURS, [CLOCK_HOUR])
    return (
        with_clock_hour(filter_valid_chart_rows(chart_events, rules))
        .join(force_sort_merge_join(grid), ["icustay_id", CLOCK_HOUR])
        .groupBy("icustay_id", CLOCK_HOUR, "hr")
        .agg(*pivot_aggregates("avg", rules))
    )


def _get_arterial_saturations(catalog: RawTableCatalog, stays: DataFrame) -> DataFrame:
    """Return arterial saturations in the sequence window, which override bedside readings."""
    samples = build_blood_gas_samples(catalog["labevents"])
    oxygen = aggregate_charted_oxygen(catalog["chartevents"])
    return hourly_arterial(samples, oxygen, stays, SEQUENCE_HOURS).select(
        "hadm_id", "hr", "so2"
    )


def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
    model: SequenceModel | None = None,
) -> DataFrame:
    """Maintain a risk score for each cohort stay, rescoring it when its sequence changes.

    Each stay is first scored on a sequence with no bedside readings. The cohort, blood gases and
    model (by default the untrained sine network) are snapshotted on the first run.
    """
    catalog = RawTableCatalog(spark, data_dir)
    store = Store(spark, output_dir)
    scores_table = store.table("live_risk_scores")
    vitals_table = store.table("live_early_vitals")
    all_stays = get_or_create_stays_snapshot(store, data_dir)
    saturations = store.table("live_saturations").read_or_build(
        lambda: _get_arterial_saturations(catalog, all_stays)
    )

    def build_panel(stays: DataFrame, vitals: DataFrame) -> DataFrame:
        grid = build_hourly_grid(stays, SEQUENCE_HOURS)
        return join_panel(grid, {"vitals": vitals, "gas": saturations}, SEQUENCE_VITALS)

    def build_untrained_model() -> SequenceModel:
        historical_panel = build_panel(
            all_stays, _aggregate_sequence_vitals(catalog["chartevents"], all_stays)
        )
        return init_sine_model(
            build_sequences_with_split(historical_panel, all_stays, temporal_split())[1]
        )

    model_artifact = store.model("live_risk")
    if not model_artifact.exists():
        (model or build_untrained_model()).save(model_artifact)
    saved_model = SequenceModel.load(model_artifact)
    if model not in (None, saved_model):
        raise ValueError(f"{store.location} holds the scores of another network")

    def score_stays(stays: DataFrame, vitals: DataFrame) -> DataFrame:
        sequences = build_sequences(build_panel(stays, vitals), saved_model.fills)
        return predict_sequences(sequences, saved_model, ["icustay_id"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        start_hour = col(CLOCK_HOUR) - col("hr")
        batch_df.persist()
        try:
            vitals_table.upsert(
                batch_df, ["icustay_id", "hr"], partition=hour_to_partition(start_hour)
            )
            stays = all_stays.join(batch_df, "icustay_id", "left_semi")
            vitals = vitals_table.read(
                get_affected_partitions(batch_df, start_hour)
            ).join(batch_df, "icustay_id", "left_semi")
            scores_table.upsert(score_stays(stays, vitals), ["icustay_id"])
        finally:
            batch_df.unpersist()

    chart_events = RawTableCatalog(spark, feed_dir or data_dir).stream(
        "chartevents", bytes_per_batch
    )
    if not scores_table.exists():
        empty_vitals = _aggregate_sequence_vitals(
            spark.createDataFrame([], chart_events.schema).limit(0), all_stays
        )
        scores_table.replace(score_stays(all_stays, empty_vitals))
    return run_available_batches(
        _aggregate_sequence_vitals(chart_events, all_stays), scores_table, process_batch
    )
