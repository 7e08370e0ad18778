"""Check sketch-based estimates and random sampling against exact results."""

from collections import Counter

import numpy as np
import pytest
from pytest import approx

from gaugecast.operators.duplicates import draw_duplicate
from gaugecast.operators.summaries import daily_cardinality, describe
from gaugecast.plans import exploration
from tests.support import assert_same_rows, to_dicts, run_sql, tuples


@pytest.fixture(params=["small", "odd"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def is_near_quantile(estimate: float, values: list[float], q: float) -> bool:
    n = len(values)
    n_below = np.less(values, estimate).sum()
    n_at_or_below = np.less_equal(values, estimate).sum()
    return (
        estimate in values
        and n_below <= (q + 0.005) * n + 1
        and n_at_or_below >= (q - 0.005) * n - 1
    )


def index_by_key(table) -> dict[tuple, tuple]:
    return {row[:2]: row[2:] for row in tuples(table)}


def test_exact_quantiles_of_edge_case_distributions(cramped):
    distributions = """id % 3, IF(id % 2 = 0, 7, xxhash64(id) % 1000), exp(id / 900), -id,
                IF(id < 2001, id * id, NULL), IF(id = 0, 4, NULL)"""
    samples = (
        cramped.range(40_000)
        .selectExpr(f"posexplode(array({distributions})) AS (shape, value)")
        .dropna()
    )
    quantiles = {
        "lowest": 0.0,
        "p25": 0.25,
        "third": 1 / 3,
        "p50": 0.5,
        "p999": 0.999,
        "highest": 1.0,
    }
    groups = samples.toArrow().to_pandas().groupby("shape")["value"]
    expected = [
        (int(shape), *values.quantile(list(quantiles.values())))
        for shape, values in groups
    ]
    assert_same_rows(
        describe(samples, ["shape"], quantiles).select("shape", *quantiles), expected
    )


def test_approx_describe_samples(spark, tables):
    exact = index_by_key(
        run_sql(
            tables,
            "SELECT metric, namespace, list(value) FROM {{finite_samples}} GROUP BY ALL",
        )
    )
    estimated = index_by_key(exploration.approx_describe_samples(spark, tables))
    assert estimated.keys() == exact.keys()
    for group, (values,) in exact.items():
        assert estimated[group][:4] == approx(
            (len(values), np.mean(values), min(values), max(values))
        )
        assert all(
            map(is_near_quantile, estimated[group][4:], [values] * 3, (0.25, 0.5, 0.75))
        )


def test_approx_memory_percentiles(spark, tables):
    sql = """WITH memory AS (
                 SELECT container, ts::DATE AS day, value / 1048576 AS mib FROM {{finite_samples}}
                 WHERE metric = 'container_memory_usage_bytes'
             )
             SELECT container, days.day, list(mib)
             FROM (SELECT DISTINCT container, day FROM memory) days JOIN memory USING (container)
             WHERE days.day - memory.day BETWEEN 0 AND 6
             GROUP BY ALL"""
    exact = index_by_key(run_sql(tables, sql))
    estimated = index_by_key(exploration.approx_memory_percentiles(spark, tables))
    assert estimated.keys() == exact.keys()
    for group, (values,) in exact.items():
        n, peak, median, p95 = estimated[group]
        assert (n, peak) == (len(values), max(values))
        assert is_near_quantile(median, values, 0.5) and is_near_quantile(
            p95, values, 0.95
        )


def test_approx_series_cardinality(spark, tables):
    sql = """WITH dated AS (SELECT *, ts::DATE AS day FROM {{samples}})
             SELECT metric, day, count(*), count(DISTINCT series_id), count(DISTINCT pod),
                    (SELECT count(DISTINCT series_id) FROM dated b WHERE b.metric = a.metric AND b.day <= a.day)
             FROM dated a
             GROUP BY metric, day"""
    exact = index_by_key(run_sql(tables, sql))
    estimated = index_by_key(exploration.approx_series_cardinality(spark, tables))
    assert estimated.keys() == exact.keys()
    for group, (n_rows, *distinct_counts) in exact.items():
        assert estimated[group][0] == n_rows
        assert estimated[group][1:] == approx(distinct_counts, rel=0.03)


def test_cardinality_is_unaffected_by_duplicates_and_repartitioning(spark):
    columns = (
        "id % 50000 AS series_id",
        "string(id) AS pod",
        "timestamp_seconds(id div 30000 * 86400) AS ts",
    )
    samples = spark.range(90_000).selectExpr(*columns)
    baseline = tuples(daily_cardinality(samples, []).drop("n_rows"))
    assert (
        tuples(
            daily_cardinality(samples.union(samples).repartition(37), []).drop("n_rows")
        )
        == baseline
    )
    exact = [30_000, 30_000, 30_000, *[30_000, 30_000, 50_000] * 2]
    assert [estimate for row in baseline for estimate in row[1:]] == approx(
        exact, rel=0.025
    )


def test_sample_duplicates(spark, tables):
    sql = """SELECT metric, pod, (sum(count(*) - 1) OVER (PARTITION BY metric, pod))::BIGINT, ts, count(*) - 1
             FROM {{chunk_samples}} WHERE pod IS NOT NULL GROUP BY metric, pod, ts HAVING count(*) > 1"""
    candidates = tuples(run_sql(tables, sql))
    sampled = tuples(exploration.sample_duplicates(spark, tables))
    assert set(sampled) <= set(candidates)
    assert sorted(row[:2] for row in sampled) == sorted({row[:2] for row in candidates})


def test_inspect_duplicate_counts_all_rows_at_sampled_timestamp(spark, odd):
    sql = """SELECT metric, ts, count(*) FROM {{chunk_samples}} WHERE pod ^@ 'net-access'
             GROUP BY ALL HAVING count(*) > 1"""
    duplicates = tuples(run_sql(odd, sql))
    inspected = tuples(
        exploration.inspect_duplicate(spark, odd, seed=1)
        .groupBy("metric", "ts")
        .sum("n_samples")
    )
    assert set(inspected) <= set(duplicates)
    assert sorted(row[0] for row in inspected) == sorted({row[0] for row in duplicates})


def test_duplicate_sampling_is_weighted_and_deterministic_per_seed(spark):
    timestamps_expr = (
        "array(0L, 1000L, 1001L, 2000L, 2001L, 2002L, 2003L) AS timestamps"
    )
    chunks = spark.range(4000).selectExpr(
        "id", timestamps_expr, "array_repeat(1D, 7) AS sample_values"
    )
    sampled = draw_duplicate(chunks, ["id"], seed=3)
    assert Counter(row["extra"] for row in to_dicts(sampled)) == approx(
        {1: 1000, 3: 3000}, abs=100
    )
    assert tuples(draw_duplicate(chunks.repartition(5), ["id"], seed=3)) == tuples(
        sampled
    )
    assert tuples(draw_duplicate(chunks, ["id"], seed=4)) != tuples(sampled)
