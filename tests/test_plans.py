"""Test the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from gaugecast.models import arima, lstm
from gaugecast.operators.joins import Lookup
from gaugecast.operators.preparation import ADDITIVE
from gaugecast.plans import baselines, common, exploration, extracts, preparation, usage
from gaugecast.sources import dumps
from tests.support import make_df, physical_plan, settings


@pytest.fixture(autouse=True)
def unabridged(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield


def get_scan_attribute(df, name: str) -> str:
    return re.search(rf"{name}: (\[.*?]|struct<.*>)", physical_plan(df))[1]


@pytest.mark.parametrize(
    "job",
    [
        extracts.cpu_rate,
        exploration.traces_by_cgroup,
        preparation.minmax_scale,
        preparation.lookback_windows,
        preparation.cv_folds,
        preparation.series_readiness,
        preparation.scrape_gaps,
        baselines.baseline_forecast_errors,
        baselines.rolling_origin_backtest,
        usage.thread_saturation,
    ],
)
def test_job_shuffles_once_on_unskewed_series(spark, tiny, job):
    assert physical_plan(job(spark, tiny)).count("Exchange") == 1


def test_label_filters_are_pushed_down_and_columns_pruned(spark, tiny):
    df = common.pooled_app_memory(spark, tiny)
    for predicate in (
        "EqualTo(namespace,core)",
        "StringStartsWith(pod,net-access)",
        "EqualTo(metric,",
    ):
        assert predicate in get_scan_attribute(df, "PushedFilters")
    assert "image" not in get_scan_attribute(df, "ReadSchema")


def test_batch_range_filters_are_pushed_down(spark, tiny):
    samples = common.read_saved_samples(spark, tiny)
    lines = common.decoder_lines(spark, tiny)
    _, middle_range, _ = common.successive_ranges(samples, "loaded_at", 3)
    assert "LessThan(loaded_at," in get_scan_attribute(
        samples.where(middle_range), "PushedFilters"
    )
    outputs = Lookup(make_df(spark, [(7,), (9,)], "output_id long"), ["output_id"])
    assert "LessThanOrEqual(output_id,9)" in get_scan_attribute(
        lines.where(outputs.key_range), "PushedFilters"
    )


def test_filters_do_not_repeat_json_parsing(spark, tiny):
    parsed_df = dumps.parse_lines(common.decoder_lines(spark, tiny))
    filtered_df = dumps.select_valid_records(parsed_df).where(
        "pod = 'a' AND metric = 'b'"
    )
    assert (
        physical_plan(filtered_df).count("from_json")
        == physical_plan(parsed_df).count("from_json")
        > 0
    )


@pytest.mark.parametrize("score", [arima.score_orders, lstm.score_candidates])
def test_parameter_grid_is_expanded_after_shuffle(spark, tiny, score):
    plan = physical_plan(score(common.app_memory_segments(spark, tiny), ADDITIVE))
    assert plan.rindex("Generate inline") < plan.rindex("Exchange")
    assert "Join" not in plan
