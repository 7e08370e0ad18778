import random
from collections import defaultdict
from itertools import accumulate

import pytest

from gaugecast.operators import ordering
from gaugecast.operators.joins import (
    find_skewed_keys,
    null_safe_join,
    lookup_join,
    skew_join,
)
from gaugecast.operators.ordering import order_series
from tests.support import assert_same_rows, make_df, physical_plan, settings

NO_COALESCING = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def make_skewed_rows() -> list[tuple]:
    """Generate rows with a skewed null key, a skewed key of exact duplicates, and many low-frequency keys."""
    rng = random.Random(1)
    rows = [
        (None, rng.randrange(200), rng.choice([None, 1, 2, 3])) for _ in range(500)
    ] + [("copies", 5, 1)] * 400
    rows += [
        (f"k{rng.randrange(30)}", rng.randrange(50), rng.randrange(9))
        for _ in range(300)
    ]
    rng.shuffle(rows)
    return rows


def brute_force_windows(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for key, t, v in sorted(rows, key=lambda row: (row[1], row[2] is None, row[2])):
        groups[key].append((t, v))
    result = []
    for key, points in groups.items():
        values = [v for _, v in points]
        running_sums = list(accumulate(v or 0 for v in values))
        for pos, (t, v) in enumerate(points):
            lag, lead = (
                values[i] if 0 <= i < len(values) else None for i in (pos - 40, pos + 2)
            )
            result.append(
                (
                    key,
                    t,
                    v,
                    pos,
                    len(points),
                    lag,
                    lead,
                    running_sums[-1],
                    running_sums[pos],
                )
            )
    return result


def apply_ordering_steps(df, keys):
    series = order_series(df, keys, ["t", "v"]).with_lags(
        back=("v", 40), ahead=("v", -2)
    )
    result = series.with_totals(total="sum(v)").with_running(
        "so_far", "sum", "nvl(v, 0)"
    )
    return result, result.rows.select(
        "key", "t", "v", "pos", "n", "back", "ahead", "total", "so_far"
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_short_and_long_series_paths_match_brute_force(request, session):
    df = make_df(
        request.getfixturevalue(session), make_skewed_rows(), "key string, t int, v int"
    )
    series, result_df = apply_ordering_steps(df, ["key"])
    assert (series.long is not None) == (session == "cramped")
    assert_same_rows(result_df, brute_force_windows(make_skewed_rows()))


def test_no_partition_keys_orders_rows_globally(cramped):
    rows = [("all", t, v) for _, t, v in make_skewed_rows()]
    assert_same_rows(
        apply_ordering_steps(make_df(cramped, rows, "key string, t int, v int"), [])[1],
        brute_force_windows(rows),
    )


def test_too_many_skewed_keys_falls_back_to_sorting_all_series(cramped, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_HEAVY_KEYS", 2)
    series, result_df = apply_ordering_steps(
        make_df(cramped, make_skewed_rows(), "key string, t int, v int"), ["key"]
    )
    assert series.short is None
    assert_same_rows(result_df, brute_force_windows(make_skewed_rows()))


def test_short_series_need_one_shuffle(spark):
    _, result_df = apply_ordering_steps(
        make_df(spark, make_skewed_rows(), "key string, t int, v int"), ["key"]
    )
    assert physical_plan(result_df).count("Exchange") == 1


def test_duplicate_rows_are_sorted_across_multiple_partitions(cramped):
    duplicates_df = cramped.range(3000, numPartitions=6).selectExpr(
        "id div 9999 AS key", "id div 9999 AS t"
    )
    with settings(cramped, NO_COALESCING):
        numbered_df = ordering.with_row_numbers(duplicates_df, ["key"], ["t"])
    assert sum("/sorted-" in path for path in numbered_df.inputFiles()) == 3
    assert_same_rows(numbered_df.select("pos"), [(pos,) for pos in range(3000)])


def test_find_skewed_keys_returns_row_counts(spark):
    df = make_df(spark, make_skewed_rows(), "key string, t int, v int")
    assert sorted(find_skewed_keys(df, ["key"], limit=100).values()) == [400, 500]
    assert sorted(find_skewed_keys(df, ["key"], limit=100, share=0.4).values()) == [500]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_null_safe_join(cramped, how):
    df = make_df(cramped, make_skewed_rows(), "key string, t int, v int")
    lookup_df = make_df(
        cramped, [(None, 1), (None, 2), ("k3", 3), ("absent", 4)], "key string, tag int"
    )
    assert_same_rows(
        skew_join(df, lookup_df, ["key"], how),
        null_safe_join(df, lookup_df, ["key"], how),
    )


def test_skew_join_distributes_skewed_key_across_partitions(spark):
    df = spark.range(8000).selectExpr("IF(id < 7000, 0, id) AS key", "id")
    with settings(spark, NO_COALESCING):
        joined_df = skew_join(df, spark.range(8000).toDF("key"), ["key"], limit=100)
        partition_sizes = (
            joined_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_sizes) < 2500


def test_lookup_join_broadcasts_only_below_size_threshold(spark, cramped):
    for session, expected in ((spark, True), (cramped, False)):
        with settings(session, NO_COALESCING):
            plan = physical_plan(
                lookup_join(session.range(50), session.range(5), ["id"])
            )
        assert ("BroadcastHashJoin" in plan) == expected
