"""Test the operators on small inputs with hand-computed expected results."""

import pytest

from gaugecast.models.evaluation import flag_best_model, score
from gaugecast.operators import blocks, features, preparation
from gaugecast.operators.extraction import extract_samples
from gaugecast.operators.ordering import order_series
from gaugecast.operators.preparation import ADDITIVE, ALL_TRAIN, CUMULATIVE, TIME_ORDER
from gaugecast.operators.selection import Application, Selection
from tests.support import assert_same_rows, at, to_dicts, make_df, physical_plan, tuples

NAN, INF = float("nan"), float("inf")
CHUNK_SCHEMA = """chunk_id long, metric string, namespace string, pod string, container string, image string, name string,
           timestamps array<long>, sample_values array<double>"""


@pytest.fixture
def counter(spark):
    """Return a counter series with a duplicate timestamp and a counter reset."""
    points = [(0, 10.0), (30, 13.0), (60, 19.0), (90, 22.0), (90, 24.0), (120, 1.0)]
    return make_df(
        spark,
        [(1, at(t), value) for t, value in points],
        "id int, ts timestamp, value double",
    )


def make_sequential_series(spark, *lengths: int):
    rows = [(n, at(k), float(k)) for n in lengths for k in range(n)]
    return order_series(
        make_df(spark, rows, "id int, ts timestamp, y double"), ["id"], TIME_ORDER
    )


@pytest.mark.parametrize("name", ["utilization", "cpu_utilization"])
def test_utilization_is_second_difference(counter, name):
    df = features.engineer_features(counter, name, ["id"], ["ts", "value"])
    expected = [0.0, 0.0, 10.0, -10.0, -INF, -250 / 3]
    assert_same_rows(df.select("pos", "utilization"), list(enumerate(expected)))


def test_rate_is_first_difference(counter):
    df = features.cpu_rate(counter, ["id"], ["ts", "value"])
    assert_same_rows(
        df.select("pos", "cpu_rate"),
        list(enumerate([None, 10.0, 20.0, 10.0, None, -230 / 3])),
    )


@pytest.mark.parametrize(
    "name, first", [("memory", 10 / 1048576), ("cpu", 10.0), (None, 10.0)]
)
def test_other_feature_types_do_not_shuffle(counter, name, first):
    df = features.engineer_features(counter, name, ["id"], ["ts", "value"])
    assert to_dicts(df)[0]["value"] == first
    assert "Exchange" not in physical_plan(df)


def test_unknown_feature_type_and_container_level_are_rejected(counter):
    with pytest.raises(ValueError, match="feature type"):
        features.with_feature_type(counter, {"up": "Memory"})
    with pytest.raises(ValueError, match="container level"):
        Selection(level="pod")


@pytest.mark.parametrize(
    "with_support, expected", [(True, [105, 115]), (False, [100, 110])]
)
def test_baseline_uses_first_support_value_not_minimum(spark, with_support, expected):
    app_chunk = (1, "m", "shop", "it's-1", "it's", "app", "a", [0, 1], [100.0, 110.0])
    support_chunk = (
        2,
        "m",
        "shop",
        "it's-2",
        None,
        "pause",
        "b",
        [0, 1, 2],
        [5.0, 2.0, 9.0],
    )
    selection = Selection(
        "m", "app+support", application=Application("shop", "it's", "it's")
    )
    samples = extract_samples(
        make_df(
            spark,
            [app_chunk, support_chunk] if with_support else [app_chunk],
            CHUNK_SCHEMA,
        ),
        selection,
    )
    assert sorted(row["value"] for row in to_dicts(samples)) == expected


def test_time_range_selects_whole_blocks_and_requires_coverage(spark):
    entries = [
        (
            str(h),
            True,
            f'{{"minTime": {h * 3600_000}, "maxTime": {(h + 2) * 3600_000}}}',
        )
        for h in (12, 14, 16)
    ]
    blocks_df = blocks.readable_blocks(
        make_df(spark, entries, "entry_name string, is_dir boolean, meta_json string")
    )

    def select_block_ids(start: str, end: str) -> list[tuple]:
        range_filter = blocks.inside_range(
            blocks_df, f"1970-01-01 {start}", f"1970-01-01 {end}"
        )
        return tuples(blocks_df.where(range_filter).select("block_id"))

    assert select_block_ids("13:00:00", "16:00:00") == [("14",)]
    assert select_block_ids("14:30:00", "15:00:00") == []
    with pytest.raises(
        ValueError,
        match="uncovered; blocks span 1970-01-01 12:00:00 to 1970-01-01 18:00:00",
    ):
        select_block_ids("11:00:00", "16:00:00")
    with pytest.raises(ValueError, match="malformed"):
        select_block_ids("13:00", "16:00:00")


def test_split_rules_differ_by_rounding(spark):
    boundaries = (
        expr
        for rule in (CUMULATIVE, ADDITIVE)
        for expr in (rule.train_end, rule.valid_end)
    )
    df = make_df(spark, [(19,), (90,), (100,)], "n long").selectExpr("n", *boundaries)
    assert_same_rows(
        df, [(19, 13, 17, 13, 16), (90, 63, 81, 62, 80), (100, 70, 90, 70, 90)]
    )


def test_windows_respect_look_back_and_horizon(cramped):
    windows = preparation.lookback_windows(
        make_sequential_series(cramped, 4, 20, 200), ADDITIVE, look_back=3, horizon=2
    )
    target_starts = {
        20: range(3, 13),
        200: [*range(3, 139), *range(143, 179), *range(183, 199)],
    }
    expected = [
        (n, k, [k - 3.0, k - 2.0, k - 1.0], [k + 0.0, k + 1.0])
        for n, ks in target_starts.items()
        for k in ks
    ]
    assert_same_rows(windows.select("id", "pos", "x", "y"), expected)


def test_larger_folds_come_first(spark):
    folds = preparation.cv_folds(
        make_sequential_series(spark, 12, 168), ALL_TRAIN
    ).select("id", "fold", "n_windows", "first_pos")
    assert tuples(folds) == [(168, 1, 53, 10), (168, 2, 53, 63), (168, 3, 52, 116)]


def test_best_model_is_first_with_lowest_finite_error(spark):
    rows = [
        (1, 0, NAN),
        (1, 1, 3.0),
        (1, 2, 3.0),
        (1, 3, None),
        (2, 0, INF),
        (2, 1, None),
    ]
    flagged_df = flag_best_model(
        make_df(spark, rows, "id int, place int, mse double"), ["id"], "mse", "place"
    )
    assert tuples(flagged_df.where("is_best")) == [(1, 1, 3.0, True)]


def test_errors_are_averaged_per_split(spark):
    df = make_df(
        spark,
        [("valid", 1, 1), ("valid", 2, 4), ("valid", 3, 2)],
        "split string, y int, yhat int",
    )
    assert tuples(score(df, [])) == [(0, 3, 0, None, 5 / 3, None)]
