"""End-to-end pipeline tests, from raw blocks to saved models."""

import json
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from gaugecast import metrics
from gaugecast.models import additive, arima, lstm
from gaugecast.models.registry import Registry
from gaugecast.operators.preparation import ADDITIVE, CUMULATIVE
from gaugecast.plans import (
    exploration,
    extracts,
    forecasts,
    ingest,
    requests,
    saved_models,
)
from gaugecast.plans.common import app_memory_segments, pooled_app_memory
from gaugecast.plans.definitions import all_definitions
from gaugecast.plans.runs import Request, run
from gaugecast.session import EXACT_REPORTS, ROWS_PER_TASK
from gaugecast.sources.dumps import read_dumps
from gaugecast.sources.extracts import write_summary_report as write_report
from gaugecast.sources.inputs import read_input
from gaugecast.sources.tables import Table, save
from tests.odd_tables import (
    APP_LABELS,
    HOUR,
    block_entries,
    to_epoch_millis,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    at,
    to_dicts,
    make_df,
    naive_utc_at,
    run_sql,
    settings,
    tuples,
)

FULL_REQUEST = Request(
    stages=("download", "process", "generate", "train"),
    start="2024-03-05 02:00:00",
    end="2024-03-08 00:00:00",
    metric=metrics.CPU_USAGE,
    level="app",
    feature_type="utilization",
    model_kind="ARIMA",
)


def read_latest_report(table_path) -> dict:
    return json.loads(max((table_path / "_reports").glob("*.json")).read_text())


@pytest.mark.parametrize(
    "change, problem",
    [
        ({"stages": ()}, "no_stage"),
        ({"stages": ("upload",)}, "unknown stages"),
        ({"stages": ("generate", "train")}, "train_arguments"),
        ({"model_kind": "arima"}, "unknown_model"),
        ({"start": "2020-01-01 00:00:00"}, "uncovered"),
    ],
)
def test_invalid_request_raises_without_writing_output(
    spark, odd, tmp_path, change, problem
):
    with pytest.raises(ValueError, match=problem):
        run(spark, odd, replace(FULL_REQUEST, **change), tmp_path)
    assert not list(tmp_path.iterdir())


def test_run_resumes_from_saved_dumps_and_features(spark, odd, tmp_path):
    first_run = run(spark, odd, FULL_REQUEST, tmp_path)
    tags = {
        "tag_metric": metrics.CPU_USAGE,
        "tag_pod_prefix": "net-access",
        "tag_level": "app",
        "tag_feature_type": "cpu_utilization",
        "tag_range_start": naive_utc_at(26 * 3600),
        "tag_range_end": naive_utc_at(74 * 3600),
    }
    assert to_dicts(first_run.features.select(*tags).distinct()) == [tags]
    report = read_latest_report(tmp_path / "features")
    assert (
        report["summary"]["n_rows"] == first_run.features.count()
        and len(report["first_rows"]) == 5
    )
    rejected_df = (
        Table(spark, tmp_path / "parsed").read().where("line_text IS NOT NULL")
    )
    assert report["n_rejected_lines"] == rejected_df.count() > 0
    columns = ["series_id", "pos", "utilization"]
    scores_df = Table(spark, tmp_path / "scores").read()
    features = first_run.features.select(columns).toArrow()

    resumed_run = run(
        spark, "no tables needed", replace(FULL_REQUEST, stages=["generate"]), tmp_path
    )
    assert_same_rows(resumed_run.features.select(columns), features)
    assert to_dicts(resumed_run.features.select(*tags).distinct()) == [tags]
    train_request = Request(
        ["train"], model_kind="ARIMA", data_path=f"{tmp_path}/features"
    )
    run(spark, "no tables needed", train_request, tmp_path / "again")
    assert_same_rows(Table(spark, tmp_path / "again/scores").read(), scores_df)


def test_reprocessing_overwrites_dumps_without_losing_lines(spark, odd, tmp_path):
    run(
        spark,
        odd,
        Request(["process"], "2024-03-04 00:00:00", "2024-03-04 02:00:00"),
        tmp_path,
    )
    run(spark, odd, replace(FULL_REQUEST, stages=["process"]), tmp_path)
    sql = """SELECT line_text, file_name, block_id FROM decoder_lines JOIN {{catalog}} USING (block_id)
             WHERE line_no > 3 AND epoch_ms(min_ms) >= '2024-03-05 02:00:00' AND epoch_ms(max_ms) <= '2024-03-08'"""
    assert_same_rows(read_dumps(spark, tmp_path / "dumps"), run_sql(odd, sql))
    assert (
        spark.read.text(f"{tmp_path}/dumps", lineSep="\n").count()
        == run_sql(odd, sql).num_rows
    )


def test_extract_quarantines_malformed_chunks(spark, odd, tmp_path):
    saved_df = extracts.extract_pod_total_samples(
        spark, odd, tmp_path, metrics.MEMORY, "all", "net-access-0"
    )
    sql = """SELECT chunk_id FROM series_chunks WHERE metric = 'container_memory_usage_bytes' AND namespace = 'core'
             AND pod = 'net-access-0' AND (len(timestamps) = len(sample_values)) IS NOT TRUE"""
    assert_same_rows(
        Table(spark, tmp_path / "quarantine").read().select("chunk_id"),
        run_sql(odd, sql),
    )
    assert (
        read_latest_report(tmp_path / "samples")["n_damaged_chunks"]
        == run_sql(odd, sql).num_rows
        > 0
    )
    assert all(path.endswith(".gz.parquet") for path in saved_df.inputFiles())


def test_reingestion_overwrites_sample_table(spark, odd, tmp_path):
    first_result = ingest.land_sample_table(spark, odd, tmp_path).toArrow()
    assert_same_rows(ingest.land_sample_table(spark, odd, tmp_path), first_result)
    assert spark.read.parquet(f"{tmp_path}/samples").count() == sum(
        first_result["n_samples"].to_pylist()
    )
    assert list(
        tmp_path.glob(f"samples/*/metric={metrics.MEMORY}/day=2024-03-05/*.parquet")
    )


def test_batched_requests_match_standalone_runs(spark, odd, pool, tmp_path):
    results = {
        row["request_id"]: row
        for row in to_dicts(requests.run_requested_stages(spark, odd, tmp_path))
    }
    range_statuses = dict(
        tuples(
            run_sql(odd, all_definitions()["check_request_ranges"]).select(
                ["request_id", "status"]
            )
        )
    )
    for row in to_dicts(run_sql(odd, all_definitions()["validate_run_requests"])):
        expected = (
            range_statuses.get(row["request_id"], "ok")
            if row["status"] == "ok"
            else row["status"]
        )
        assert results[row["request_id"]]["status"] == expected

    def assert_matches_standalone_run(request: dict) -> None:
        result = results[request["request_id"]]
        fields = (
            "start_text",
            "end_text",
            "metric",
            "container_level",
            "pod_prefix",
            "feature_type",
            "model_kind",
        )
        standalone = run(
            spark, odd, Request(result["stages"], *(request[field] for field in fields))
        )
        batched_df = Table(spark, tmp_path / "features").read(
            [str(extract_ids[request["request_id"]])]
        )
        assert_same_rows(
            *(
                df.select("series_id", "ts_ms", "value")
                for df in (batched_df, standalone.features)
            )
        )
        assert (result["n_blocks"], result["n_samples"]) == (
            standalone.dump_index.count(),
            standalone.features.count(),
        )
        if standalone.backtest:
            scores_df = standalone.backtest.per_series().selectExpr(
                "count(params)", "avg(valid_mse)"
            )
            assert_same_rows(
                scores_df, [(result["n_models"], result["valid_mse"])], tolerance=1e-6
            )

    extract_ids = dict(
        tuples(
            Table(spark, tmp_path / "requests")
            .read()
            .select("request_id", "extract_id")
        )
    )
    assert [results[request_id]["n_models"] for request_id in range(84, 89)] == [
        4,
        3,
        3,
        3,
        0,
    ]
    assert extract_ids[80] == extract_ids[81] == extract_ids[82]
    full_requests = to_dicts(
        run_sql(odd, "FROM run_requests WHERE do_process AND do_generate")
    )
    valid_requests = [
        request
        for request in full_requests
        if results[request["request_id"]]["status"] == "ok"
    ]
    trained_kinds = {
        request["model_kind"]
        for request in valid_requests
        if results[request["request_id"]]["n_models"]
    }
    assert trained_kinds == {"ARIMA", "ADDITIVE", "LSTM"}
    list(pool.map(assert_matches_standalone_run, valid_requests))


def test_registered_models_match_trained_model_predictions(spark, tiny, tmp_path):
    registered_df = saved_models.register_trained_models(spark, tiny, tmp_path)
    registry = Registry(spark, f"{tmp_path}/registry")
    series = app_memory_segments(spark, tiny)
    min_lengths = {"arima": 30, "additive": 30, "lstm": 101}
    eligible_counts = {
        kind: series.lengths.where(f"n >= {n}").count()
        for kind, n in min_lengths.items()
    }
    assert dict(tuples(registered_df.groupBy("kind").count())) == eligible_counts
    assert registry.versions("additive").where(f"NOT {additive.IS_USABLE}").isEmpty()
    columns = ["series_id", "pos", "yhat"]
    for kind, family, split_rule in (
        ("arima", arima, CUMULATIVE),
        ("lstm", lstm, ADDITIVE),
    ):
        holdout_filter = f"pos >= {split_rule.valid_end} + 10"
        expected_df = family.predict(
            series, Table(spark, tmp_path / "models" / kind).read(), split_rule
        ).where(holdout_filter)
        actual_df = family.predict_saved(series, registry.versions(kind)).join(
            expected_df, columns[:2], "left_semi"
        )
        assert_same_rows(actual_df.select(columns), expected_df.select(columns))


def test_lstm_predictions_align_with_actual_values(spark, tiny):
    sql = """SELECT series_id, pos, ts, split, y / 1048576,
                    row_number() OVER (PARTITION BY series_id, split ORDER BY pos) > 10
             FROM {{every_series}} WHERE series_id IN (SELECT series_id FROM {{app_memory}} WHERE n >= 101)"""
    aligned_df = forecasts.lstm_aligned_predictions(spark, tiny)
    assert_same_rows(
        aligned_df.withColumn("yhat", aligned_df.yhat.isNotNull()), run_sql(tiny, sql)
    )


def test_merged_containers_are_backtested_as_one_series_regardless_of_task_size(
    spark, tiny, pool, tmp_path
):
    small_task_session = spark.newSession()
    small_task_session.conf.set(
        ROWS_PER_TASK, pooled_app_memory(spark, tiny).count() // 3
    )
    small_task_future = pool.submit(
        forecasts.backtest_merged_containers, small_task_session, tiny
    )
    scores_df = forecasts.backtest_merged_containers(spark, tiny, tmp_path)
    sql = """SELECT row_number() OVER (ORDER BY ts, series_id, value) - 1, value / 1048576 FROM {{finite_samples}}
             WHERE metric = 'container_memory_usage_bytes' AND namespace = 'core' AND container = 'net-access'"""
    predictions_df = Table(spark, tmp_path / "predictions").read()
    assert_same_rows(predictions_df.select("pos", "y").distinct(), run_sql(tiny, sql))
    squared_errors_df = predictions_df.where("split = 'holdout'").selectExpr(
        "model", "pow(y - yhat, 2) AS square"
    )
    assert_same_rows(
        scores_df.select("model", "holdout_mse"),
        squared_errors_df.groupBy("model").avg(),
    )
    assert scores_df.count() == 3
    assert_same_rows(small_task_future.result(), scores_df, tolerance=1e-4)


def test_devices_in_same_cgroup_are_separate_series(spark, odd, tmp_path):
    def make_counter_line(device: str, increment: int) -> str:
        labels = APP_LABELS | {
            "__name__": metrics.FILE_SYSTEM_READS,
            "id": "/shared",
            "device": device,
        }
        timestamps = [to_epoch_millis(26 * HOUR + 10 * k) for k in range(40)]
        return json.dumps(
            {
                "metric": labels,
                "values": [increment * k for k in range(40)],
                "timestamps": timestamps,
            }
        )

    lines = enumerate(
        ["", "", "", make_counter_line("sda", 1), make_counter_line("sdb", 50)], 1
    )
    (request,) = to_dicts(run_sql(odd, "FROM run_requests WHERE request_id = 80"))
    tables = {
        "decoder_lines": [
            {"output_id": 1, "block_id": "B2", "line_no": i, "line_text": text}
            for i, text in lines
        ],
        "run_requests": [request | {"metric": metrics.FILE_SYSTEM_READS}],
    }
    input_dir = write_tables(
        tables | {"block_entries": block_entries(), "saved_features": []}, tmp_path, odd
    )
    run(
        spark,
        input_dir,
        replace(FULL_REQUEST, metric=metrics.FILE_SYSTEM_READS),
        tmp_path / "alone",
    )
    requests.run_requested_stages(spark, input_dir, tmp_path / "served")
    for output_dir in (tmp_path / "alone", tmp_path / "served"):
        features_df = Table(spark, output_dir / "features").read()
        steady_state_df = features_df.where("pos > 1").select(
            "other_labels", "usage_diff", "utilization"
        )
        assert tuples(steady_state_df.distinct()) == [
            ('{"device":"sda"}', 1, 0),
            ('{"device":"sdb"}', 50, 0),
        ]
        assert Table(spark, output_dir / "models/arima").read().count() == 2


def test_training_requested_features_reports_reason_for_each_missing_model(
    spark, odd, tmp_path
):
    rows = to_dicts(requests.train_requested_features(spark, odd, tmp_path))
    results_by_request = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["series_id"]):
        results_by_request[row["request_id"]].append(row | {"request_id": None})
    assert [
        [row["status"] for row in results_by_request[request_id]]
        for request_id in (84, 85, 86)
    ] == [
        ["ok", "ok", "too_short", "ok", "ok", "no_values"],
        ["ok", "ok", "too_short", "one_time", "ok", "no_values"],
        ["ok", "too_short", "too_short", "ok", "ok", "no_values"],
    ]
    assert (
        results_by_request[86] == results_by_request[87]
        and 88 not in results_by_request
    )
    assert (88,) in tuples(
        Table(spark, tmp_path / "requests_without_table").read().select("request_id")
    )

    sql = """SELECT request_id, series_id, list(value ORDER BY ts, value) FILTER (isfinite(value))
             FROM saved_features JOIN run_requests USING (data_path)
             WHERE do_train AND NOT do_generate AND model_kind IN ('ARIMA', 'ADDITIVE', 'LSTM') GROUP BY ALL"""
    targets = {
        (request_id, series_id): np.array(y or [])
        for request_id, series_id, y in tuples(run_sql(odd, sql))
    }
    assert len(rows) == len(targets)
    for row in rows:
        request_id, series_id, kind, _, _, params, yhat, *split_mses = row.values()
        y = targets[request_id, series_id]
        assert row["n"] == (n := len(y)) and (params is None) == (
            row["status"] != "ok" or kind == "ADDITIVE"
        )
        if row["status"] != "ok":
            assert [yhat, *split_mses] == [None] * 4
            continue
        bounds = (
            [int(n * (1 - 0.2 - 0.1)), int(n * 0.9)]
            if kind == "ARIMA"
            else np.cumsum([int(0.7 * n), int(0.2 * n)])
        )
        offsets = {"ARIMA": (n, 0, 0), "ADDITIVE": (0, 0, 0), "LSTM": (10, 10, 10)}[
            kind
        ]
        actual = [
            split[offset:]
            for split, offset in zip(np.split(y, bounds), offsets, strict=True)
        ]
        residuals = np.split(
            np.concatenate(actual) - yhat,
            np.cumsum([len(split) for split in actual[:2]]),
        )
        assert split_mses == pytest.approx(
            [np.mean(residual**2) if len(residual) else None for residual in residuals]
        )
    models_df = (
        Table(spark, tmp_path / "models/lstm").read().where("saved_at IS NOT NULL")
    )
    expected = [
        ("saved", row["series_id"], "lstm", row["params"])
        for row in results_by_request[86]
        if row["params"]
    ]
    assert_same_rows(
        models_df.select("data_path", "series_id", "kind", "params"), expected
    )


def test_saved_outputs_include_tags(spark, odd, tmp_path):
    counts = dict(
        tuples(
            requests.run_generate_requests(spark, odd, tmp_path).select(
                "request_id", "n_samples"
            )
        )
    )
    requests_df, samples_df = (
        Table(spark, tmp_path / name).read() for name in ("requests", "samples")
    )
    tags = ["extract_id", "metric", "container_level", "pod_prefix"]
    tagged_counts_df = requests_df.join(samples_df, tags).groupBy("request_id").count()
    assert (
        dict(tuples(tagged_counts_df))
        == {request_id: n for request_id, n in counts.items() if n}
        != {}
    )

    extracts.engineer_saved_features(spark, odd, tmp_path, "utilization")
    tags = (
        Table(spark, tmp_path / "features")
        .read()
        .selectExpr("tag_source", "feature_type", "tag_saved_at <= now()")
    )
    assert tuples(tags.distinct()) == [
        (f"{odd}/metric_samples.parquet", "cpu_utilization", True)
    ]
    with pytest.raises(ValueError, match="unknown feature type"):
        extracts.engineer_saved_features(spark, odd, tmp_path, "disk")

    assert_same_rows(
        extracts.report_saved_features(spark, odd, tmp_path),
        Table(spark, tmp_path / "reports").read(),
    )


def test_saved_metric_chunks_exclude_all_null_columns(spark, odd, tmp_path):
    profile_df = exploration.null_profile(spark, odd, tmp_path).where(
        f"metric = '{metrics.MEMORY}' AND all_null"
    )
    null_columns = [name for (name,) in tuples(profile_df.select("column_name"))]
    expected_df = (
        read_input(spark, odd, "series_chunks")
        .where(f"metric = '{metrics.MEMORY}'")
        .drop(*null_columns)
    )
    saved_df = Table(spark, tmp_path / "chunks").read()
    assert "le" in null_columns and saved_df.columns == expected_df.columns
    assert_same_rows(saved_df, expected_df)


@pytest.mark.parametrize(
    "job", [saved_models.arima_predict_saved, saved_models.lstm_predict_saved]
)
def test_logs_unusable_model_count(spark, odd, caplog, job):
    job(spark, odd)
    assert "skipping 21 unusable models" in caplog.messages


@pytest.mark.parametrize(
    "is_exact, quartiles", [(False, [1, 2, 3]), (True, [1.75, 2.5, 3.25])]
)
def test_report_uses_exact_quartiles_when_enabled(spark, tmp_path, is_exact, quartiles):
    values = [4.0, None, 3.0, float("inf"), 2.0, 1.0]
    df = save(
        make_df(
            spark,
            [(at(-k), y) for k, y in enumerate(values)],
            "ts timestamp, value double",
        ),
        tmp_path,
    )
    with settings(spark, {EXACT_REPORTS: is_exact}):
        report = write_report(df, str(tmp_path))
    assert (
        report["summary"]["n_rows"] == 6
        and report["summary"]["value"]["quartiles"] == quartiles
    )
    assert [row.get("value") for row in report["first_rows"]] == [
        1,
        2,
        "Infinity",
        3,
        None,
    ]
