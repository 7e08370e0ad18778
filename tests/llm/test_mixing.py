from collections import Counter
from random import Random

import pytest
from pytest import approx

from gaugecast.llm.mixing import measure_documents, mix_documents, plan_mix
from tests.llm.support import corpus
from tests.support import assert_same_rows, to_dicts, make_df, settings

DOC_METRICS_SCHEMA = "doc_id long, source string, size long, quality double"


def test_source_targets_are_capped_redistributed_and_approximately_met(cramped):
    """Source weights in code point order are 5, 2, 1, 5, 2. 'a' reaches its cap only after 'B' and the empty 'é' do."""
    rng = Random(0)
    source_sizes = {"B": 100, "a": 2000, "b": 25_900, "é": 0, None: 8000}
    rows = []
    for source, remaining in source_sizes.items():
        rows.append((len(rows), source, None, None))
        while remaining:
            size = min(remaining, rng.choice((1, 10, 30, 900)))
            rows.append(
                (len(rows), source, size, rng.choice((0.0, 0.5, 1.0, float("nan"))))
            )
            remaining -= size
    with settings(cramped, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        plan_df = plan_mix(make_df(cramped, rows, DOC_METRICS_SCHEMA), (5, 2, 1))
    plan_rows = to_dicts(plan_df)
    for source, target in {
        "B": 300,
        "a": 6000,
        "b": 9900,
        "é": 0,
        None: 19_800,
    }.items():
        source_rows = [row for row in plan_rows if row["source"] == source]
        assert all(
            (row["source_size"], row["target"])
            == approx((source_sizes[source], target))
            for row in source_rows
        )
        assert sum(row["taken"] for row in source_rows) == approx(
            target, abs=450 if target % max(source_sizes[source], 1) else 0
        )
        assert {
            row["copies"] - target // max(source_sizes[source], 1)
            for row in source_rows
        } <= {0, 1}
    assert len(plan_rows) == len(rows) and max(row["copies"] for row in plan_rows) == 3
    assert_same_rows(
        plan_mix(
            make_df(cramped, rows[::-1], DOC_METRICS_SCHEMA).repartition(5), (5, 2, 1)
        ),
        plan_df,
    )


def test_sampling_probability_follows_quality_weights(spark):
    columns = (
        "id AS doc_id",
        "'web' AS source",
        "1 AS size",
        "1 + id % 2 * 3 AS quality",
    )
    metrics_df = spark.range(40_000).selectExpr(*columns)
    sampled_rows = to_dicts(
        plan_mix(metrics_df, {"web": 1, "missing": 9}, budget_share=0.025).where(
            "copies > 0"
        )
    )
    assert len(sampled_rows) == 1000 and sum(
        row["doc_id"] % 2 for row in sampled_rows
    ) == approx(800, abs=45)


def test_measure_documents_counts_words_and_downweights_low_quality_text(spark):
    rows = [
        (1, "fine\vwords\xa0here", "a"),
        (2, "go go go GO", "a"),
        (3, "a### b$$$", None),
        (4, None, "a"),
    ]
    metrics_df = measure_documents(
        corpus(spark, [*rows, (5, "so on " * 300_000, "a")], "source string")
    )
    expected = [
        (1, "a", 2, 1.0),
        (2, "a", 4, 0.25),
        (3, None, 2, 0.25),
        (4, "a", 0, 0.0),
        (5, "a", 600_000, 1.0),
    ]
    assert_same_rows(metrics_df, expected)


def test_mix_upsamples_and_drops_whole_rows(spark):
    rows = [
        (1, "a b", "wanted"),
        (1, "a b", "wanted"),
        (2, "c d e f", "unnamed"),
        (None, "no id", "wanted"),
    ]
    docs_df = corpus(spark, rows, "source string")
    mixed_df = mix_documents(docs_df, {"wanted": 1})
    assert mixed_df.columns == docs_df.columns and Counter(
        row["doc_id"] for row in to_dicts(mixed_df)
    ) == {1: 3, None: 1}
    with pytest.raises(ValueError):
        mix_documents(docs_df, [1, -1])
