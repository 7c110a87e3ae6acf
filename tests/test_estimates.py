"""Check that sketch-based reports stay within their documented error bounds."""

import numpy as np
import pytest

from pulsegrid.plans import quality
from pulsegrid.sources.schemas import SCHEMAS, to_ddl
from tests.support import connect_duckdb


def assert_near_quantile(readings, estimate, p, error):
    margin = 1e-9 * abs(estimate)
    assert (readings < estimate - margin).sum() <= (p + error) * len(readings) + 1
    assert (readings > estimate + margin).sum() <= (1 - p + error) * len(readings) + 1


def test_approx_reading_quantiles_are_within_error_bounds(spark, raw):
    sql = """
        SELECT table_name, itemid, list(valuenum) FROM (
            SELECT 'labevents' AS table_name, itemid, valuenum FROM labevents UNION ALL
            SELECT 'chartevents', itemid, valuenum FROM chartevents WHERE ifnull(error, 0) <> 1
        ) WHERE itemid IS NOT NULL AND NOT isnan(valuenum) GROUP BY ALL
    """
    with connect_duckdb(raw) as connection:
        readings_by_item = {
            row[:2]: np.array(row[2]) for row in connection.sql(sql).fetchall()
        }
    for row in quality.approx_reading_quantiles(spark, raw).collect():
        readings = readings_by_item.pop(row[:2])
        assert (row.n, row.minimum, row.maximum) == (
            len(readings),
            readings.min(),
            readings.max(),
        )
        for name, p in quality.READING_QUANTILES.items():
            assert_near_quantile(readings, row[name], p, error=0.001)
    assert not readings_by_item


def test_approx_distinct_counts_are_within_error_bounds(spark, raw):
    sql = """
        SELECT itemid, year(charttime), count(*),
               count(DISTINCT subject_id), count(DISTINCT icustay_id)
        FROM chartevents WHERE itemid IS NOT NULL AND charttime IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    with connect_duckdb(raw) as connection:
        exact = np.array(connection.sql(sql).fetchall())
    estimated = np.array(sorted(quality.approx_item_reach(spark, raw).collect()))
    assert np.array_equal(estimated[:, :3], exact[:, :3])
    assert (np.abs(estimated - exact) <= np.maximum(2, 0.05 * exact)).all()


def test_high_cardinality_estimate_ignores_duplicates_and_partitioning(spark, tmp_path):
    df = spark.range(100_000).selectExpr(
        "id AS subject_id",
        "1L AS itemid",
        "TIMESTAMP_NTZ '2203-01-01 00:00:00' AS charttime",
    )
    empty_chartevents = spark.createDataFrame([], to_ddl(SCHEMAS["chartevents"])).limit(
        0
    )
    df = df.unionByName(empty_chartevents, allowMissingColumns=True)
    variants = {"once": df.coalesce(1), "twice": df.union(df).repartition(7)}
    estimates = set()
    for name, variant_df in variants.items():
        variant_df.write.parquet(str(tmp_path / name / "chartevents.parquet"))
        estimates.add(
            quality.approx_item_reach(spark, str(tmp_path / name)).first()[3:]
        )
    assert list(estimates) == [(pytest.approx(100_000, rel=0.05), 0)]
