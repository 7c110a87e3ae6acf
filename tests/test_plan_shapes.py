"""Check the physical plan properties that jobs rely on to scale on a cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, to_date
from pulsegrid.clinical.study import Study
from pulsegrid.evaluation.roc import roc_curve
from pulsegrid.functions.clock import HOUR
from pulsegrid.operators import ordering, temporal
from pulsegrid.plans import refresh, tables
from pulsegrid.sources.records import RawTableCatalog
from tests.ward import timestamp_at

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_features_avoid_python_udfs_forced_broadcasts_and_single_partitions(
    spark, raw, plan
):
    study = Study(RawTableCatalog(spark, raw))
    for df in (study.cohort, study.features()):
        assert not re.search(
            "Python|InArrow|Broadcast|Cartesian|SinglePartition", plan(df)
        )


def test_panel_scans_only_required_source_tables(spark, raw):
    files = "".join(
        Study(RawTableCatalog(spark, raw)).panel(["heartrate"]).inputFiles()
    )
    assert "chartevents" in files
    assert "labevents" not in files and "outputevents" not in files


def test_refresh_filters_to_affected_stays_with_salted_join(spark, raw):
    chartevents = RawTableCatalog(spark, raw)["chartevents"]
    largest_stay = (
        chartevents.groupBy("icustay_id").count().orderBy(desc("count")).limit(1)
    )
    vitals = refresh.select_vital_rows_for_stays(chartevents, largest_stay)
    partition_counts = Counter(
        vitals.select("icustay_id", spark_partition_id()).collect()
    )
    assert {stay_id for stay_id, _ in partition_counts} == {
        largest_stay.first().icustay_id
    }
    assert max(partition_counts.values()) < partition_counts.total() / 3


@pytest.mark.parametrize(
    ("measure", "aggregate"),
    [
        ("heartrate", "partial_avg"),
        ("gcs", "partial_max"),
        ("urineoutput", "partial_sum"),
        ("albumin", "partial_count"),
        ("bg_po2", "partial_avg"),
    ],
)
def test_hour_filter_is_applied_before_aggregation(
    spark, raw, plan, measure, aggregate
):
    plan_text = plan(Study(RawTableCatalog(spark, raw)).panel([measure], range(7)))
    aggregate_subplans = re.findall(f"{aggregate}.*?FileScan", plan_text, re.DOTALL)
    assert aggregate_subplans
    assert all("LeftSemi" in subplan for subplan in aggregate_subplans)


def max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    with_partition_ids = df.select("*", spark_partition_id().alias("task")).toArrow()
    return max(Counter(with_partition_ids["task"].to_pylist()).values()) / len(
        with_partition_ids
    )


def get_time_ranges_by_key(df):
    return df.groupBy("k").agg(F.min("t").alias("a"), F.max("t").alias("b"))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: temporal.interval_join(
            df, get_time_ranges_by_key(df), ["k"], "t", "a", "b"
        ),
        lambda df: temporal.asof_join(df.drop("x"), df, ["k"], "t", {"x": HOUR}),
        lambda df: temporal.previous_within(df, ["k"], "t", ["x"], HOUR, HOUR),
        lambda df: ordering.sequence_number(df, "n", ["k"], to_date("t"), ["t"]),
        lambda df: ordering.with_running_aggregates(df, ["k"], ["t"], sums=["x"]),
        lambda df: roc_curve(df.withColumn("label", col("x") % 2), ["k"], "x"),
    ],
    ids=[
        "interval_join",
        "asof_join",
        "previous_within",
        "sequence_number",
        "cumulative",
        "roc",
    ],
)
def test_hot_key_is_distributed_across_partitions(spark, operator):
    timestamp_expr = (
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2203-01-01 00:00:00') AS t"
    )
    df = spark.range(100_000).selectExpr(
        "id DIV 100000 AS k", timestamp_expr, "id AS x"
    )
    assert max_partition_fraction(operator(df)) < 1 / 3


def test_hot_key_within_one_day_is_distributed_across_partitions(spark):
    timestamp_expr = (
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2203-01-01 06:00:00') AS t"
    )
    df = spark.range(30_000).selectExpr("id DIV 30000 AS k", timestamp_expr)
    assert (
        max_partition_fraction(
            temporal.interval_join(df, get_time_ranges_by_key(df), ["k"], "t", "a", "b")
        )
        < 0.4
    )


def test_gcs_cohort_join_distributes_long_stay_across_partitions(
    spark, ward, configure
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    ward.stay()
    for minute in range(2000):
        ward.assessment(timestamp_at(minutes=minute), eyes=4)
    assessments = tables.gcs_assessments(spark, ward.save())
    assert assessments.count() == 2000
    assert max_partition_fraction(assessments) < 1 / 3
