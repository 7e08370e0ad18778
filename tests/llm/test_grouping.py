from itertools import accumulate, pairwise, product
from random import Random

from gaugecast.llm.corpus import collect_labelled_sample
from gaugecast.llm.grouping import (
    connected_components,
    in_tiles,
    with_exclusive_prefix_sum,
)
from tests.llm.support import corpus
from tests.support import assert_same_rows, make_df, settings


def test_prefix_sum_carries_across_range_partitions(cramped):
    sizes = {None: 40, "hot": 500, "z": 3}
    rows = [(key, n) for key, size in sizes.items() for n in range(size)]
    with settings(
        cramped,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 7,
        },
    ):
        actual = with_exclusive_prefix_sum(
            make_df(cramped, rows, "key string, n long"), ["key"], ["n"], "n"
        )
    expected = [
        (key, n, total - n)
        for key, size in sizes.items()
        for n, total in enumerate(accumulate(range(size)))
    ]
    assert_same_rows(actual, expected)


def test_each_left_right_pair_shares_exactly_one_tile(spark):
    members = spark.range(30).selectExpr(
        "0 AS club", "id", "id < 20 AS is_left", "id >= 10 AS is_right"
    )
    tiles = in_tiles(members, "club", "id", "3L", "4L")
    left_df, right_df = (
        tiles.where(f"is_{side}").selectExpr("tile", f"id AS {side}")
        for side in ("left", "right")
    )
    assert_same_rows(
        left_df.join(right_df, "tile").drop("tile"),
        list(product(range(20), range(10, 30))),
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = Random(0).sample(range(-30, 30), 60)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 400)), (50, 50)]
    expected = [(node, -30) for node in range(-29, 30)] + [
        (node, 100) for node in (999, *range(101, 400))
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "node long, other long")), expected
    )


def test_training_sample_is_bounded_and_balanced(spark):
    docs = corpus(
        spark,
        [(k, "x" * 100, "rare" if k < 9 else "usual") for k in range(400)],
        "label string",
    )
    texts, labels = collect_labelled_sample(
        docs, docs, max_rows=12, max_chars=10**6, balanced=True
    )
    assert sorted(labels) == ["rare"] * 6 + ["usual"] * 6 and set(texts) == {"x" * 100}
    assert (
        len(collect_labelled_sample(docs, docs, max_rows=300, max_chars=950)[0]) == 10
    )
