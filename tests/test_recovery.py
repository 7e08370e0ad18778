"""Test that stateful jobs produce the same rows after a crash, a replay, or out-of-order batches."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from gaugecast.models.registry import Registry
from gaugecast.operators.ordering import order_series
from gaugecast.operators.preparation import (
    ADDITIVE,
    TIME_ORDER,
    lookback_windows,
    to_observations,
)
from gaugecast.plans import ingest, streams
from gaugecast.plans.definitions import all_definitions
from gaugecast.sources.files import Folder
from gaugecast.sources.inputs import MODEL_PARAMETER_COLUMNS, read_input
from gaugecast.sources.loading import LatestValueTable, IncrementalOutputLoader
from gaugecast.sources.tables import Table
from gaugecast.streaming.feed import start_stream, read_table_stream
from gaugecast.streaming.trackers import (
    COMPACTION_BATCHES,
    CurrentRates,
    StreamDeduplicator,
    SessionWindows,
)
from tests.support import assert_same_rows, at, make_df, naive_utc_at, run_sql, tuples

DEFINITIONS = all_definitions()
RESUMABLE_STREAMS = [
    streams.stream_dump_ingest,
    streams.stream_memory_windows,
    streams.stream_cpu_rate,
    streams.stream_dedupe_samples,
    streams.stream_reporting_sessions,
    streams.stream_forecast_errors,
    ingest.incremental_block_ingest,
    ingest.upsert_late_samples,
]


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def stop_at():
    """Yield a function that crashes the job writing to a directory once, just before or after its n-th table commit."""
    original_publish = Folder.publish_text
    crash_schedules = {}

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        crash_point = next(
            (
                next(schedule)
                for out_dir, schedule in list(crash_schedules.items())
                if f"{out_dir}/" in folder.uri
            ),
            None,
        )
        if crash_point != "before":
            original_publish(folder, name, text)
        if crash_point:
            raise Stopped

    def schedule_crash(out_dir: Path, commit_number: int, crash_point: str) -> None:
        crash_schedules[out_dir] = map({commit_number: crash_point}.get, count(1))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "publish_text", publish_or_crash)
        yield schedule_crash


@pytest.fixture(scope="module")
def resumed(spark, odd, pool, stop_at, tmp_path_factory):
    def crash_and_resume(job, crash_point: str, out_dir: Path):
        stop_at(out_dir, 3, crash_point)
        with pytest.raises((Stopped, StreamingQueryException)):
            job(spark, odd, out_dir)
        return job(spark, odd, out_dir).toArrow()

    cases = (
        (job, crash_point)
        for job in RESUMABLE_STREAMS
        for crash_point in ("before", "after")
    )
    return {
        case: pool.submit(crash_and_resume, *case, tmp_path_factory.mktemp("out"))
        for case in cases
    }


@pytest.mark.parametrize("moment", ["before", "after"])
@pytest.mark.parametrize("job", RESUMABLE_STREAMS)
def test_crashed_job_resumes_without_data_loss_or_duplicates(resumed, odd, job, moment):
    assert_same_rows(
        resumed[job, moment].result(), run_sql(odd, DEFINITIONS[job.__name__])
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its batches."""

    def passthrough_then_fail(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise RuntimeError("lost")

    return df.mapInArrow(passthrough_then_fail, df.schema)


def test_task_retries_do_not_lose_or_duplicate_rows(cramped, odd, tmp_path):
    samples = fail_first_attempt(
        to_observations(read_input(cramped, odd, "metric_samples"), ["series_id"])
    )
    windows = lookback_windows(
        order_series(samples, ["series_id"], TIME_ORDER), ADDITIVE
    )
    table = Table(cramped, tmp_path)
    expected = run_sql(odd, DEFINITIONS["lookback_windows"])
    assert table.replace(fail_first_attempt(windows)) == expected.num_rows
    assert_same_rows(table.read(), expected)


def test_interrupted_load_completes_before_newer_outputs(spark, odd, stop_at, tmp_path):
    lines = read_input(spark, odd, "decoder_lines")
    loader = IncrementalOutputLoader(spark, str(tmp_path))
    stop_at(tmp_path, 2, "after")
    with pytest.raises(Stopped):
        loader.load(lines.where("output_id IN (3, 9)"))
    assert loader.load(lines) == lines.select("output_id").distinct().count() - 2

    files = set(tmp_path.rglob("*"))
    assert loader.load(lines) == 0 and set(tmp_path.rglob("*")) == files
    rejected_lines = run_sql(
        odd, "FROM {{lines}} WHERE verdict NOT IN ('record', 'preamble')"
    )
    assert loader.quarantine.read().count() == rejected_lines.num_rows
    stored_df = loader.samples.read().select(
        "output_id", "metric", "pod", "cgroup", "ts_ms", "value"
    )
    assert_same_rows(
        stored_df,
        run_sql(
            odd, f"SELECT {', '.join(stored_df.columns)} FROM {{{{line_samples}}}}"
        ),
    )


def test_merge_is_idempotent_and_order_independent(spark, odd, tmp_path):
    samples = read_input(spark, odd, "metric_samples")
    table = LatestValueTable(spark, str(tmp_path))
    for day in (9, 6, 8, 9, 7):
        table.merge(samples.where(samples.loaded_at == at(day * 86400)), f"day {day}")
    assert_same_rows(
        table.samples.read().drop("day"),
        run_sql(odd, DEFINITIONS["upsert_late_samples"]),
    )
    invalid_samples = run_sql(
        odd, "FROM metric_samples WHERE isfinite(value) IS NOT TRUE"
    )
    assert table.quarantine.read().count() == invalid_samples.num_rows


def test_registry_stores_each_version_exactly_once(spark, odd, tmp_path):
    tables = {
        kind: read_input(spark, odd, f"{kind}_models")
        for kind in MODEL_PARAMETER_COLUMNS
    }
    registry = Registry(spark, str(tmp_path))
    for second in (2, 0, 2, 1):
        registry.upsert(
            {
                kind: models.where(models.saved_at == at(second))
                for kind, models in tables.items()
            }
        )
    assert_same_rows(
        registry.current(), run_sql(odd, DEFINITIONS["upsert_model_registry"])
    )
    for kind, models in tables.items():
        assert_same_rows(registry.versions(kind), models, tolerance=0)


def test_registry_recovers_after_crash(spark, odd, stop_at, tmp_path):
    tables = {
        kind: read_input(spark, odd, f"{kind}_models")
        for kind in MODEL_PARAMETER_COLUMNS
    }
    stop_at(tmp_path, 1, "after")
    with pytest.raises(Stopped):
        Registry(spark, str(tmp_path)).upsert({"arima": tables.pop("arima")})
    registry = Registry(spark, str(tmp_path))
    registry.upsert(tables)
    assert_same_rows(
        registry.current(), run_sql(odd, DEFINITIONS["upsert_model_registry"])
    )


def test_file_stream_can_start_on_empty_directory(spark, tmp_path):
    source_dir = tmp_path / "arrivals"
    schema = "ts timestamp, value double"
    source_dir.mkdir()
    stream = read_table_stream(
        spark.read.schema(schema).parquet(str(source_dir)),
        str(source_dir),
        f"{tmp_path}/inbox",
    )
    deduplicator = StreamDeduplicator(spark, f"{tmp_path}/out")
    query = start_stream(
        stream, deduplicator, f"{tmp_path}/checkpoint", every="100 milliseconds"
    )
    try:
        for values in ([1.0, 2.0], [2.0, 3.0]):
            make_df(spark, [(at(0), value) for value in values], schema).write.parquet(
                str(source_dir), mode="append"
            )
            # Wait twice: the first call can return based on a file listing taken just before the write.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert tuples(deduplicator.result().select("value")) == [(1.0,), (2.0,), (3.0,)]


@pytest.mark.parametrize("n_first_files", [1, 3])
def test_file_stream_runs_multiple_batches_and_resumes_with_new_files(
    spark, odd, tmp_path, n_first_files
):
    samples = pq.read_table(f"{odd}/metric_samples.parquet")
    source_dir = tmp_path / "metric_samples.parquet"
    source_dir.mkdir()
    for offset in range(0, 900, 900 // n_first_files):
        pq.write_table(
            samples.slice(offset, 900 // n_first_files),
            source_dir / f"first {offset}.parquet",
        )
    streams.stream_reporting_sessions(spark, str(tmp_path), tmp_path / "out")
    assert Table(spark, tmp_path / "out/slots").last_batch == 2
    pq.write_table(samples[900:], source_dir / "later.parquet")
    result = streams.stream_reporting_sessions(spark, str(tmp_path), tmp_path / "out")
    assert_same_rows(result, run_sql(odd, DEFINITIONS["stream_reporting_sessions"]))
    assert Table(spark, tmp_path / "out/inbox").exists == (n_first_files == 1)


def test_overlapping_files_are_deduplicated(spark, odd, tmp_path):
    samples = pq.read_table(f"{odd}/metric_samples.parquet")
    source_dir = tmp_path / "metric_samples.parquet"
    source_dir.mkdir()
    for name, subset in (("first", samples[:900]), ("overlapping", samples[400:])):
        pq.write_table(subset, source_dir / f"{name}.parquet")
        result = streams.stream_dedupe_samples(spark, str(tmp_path), tmp_path / "out")
    assert_same_rows(result, run_sql(odd, DEFINITIONS["stream_dedupe_samples"]))


def test_late_sample_merges_two_sessions(spark, tmp_path):
    sessions = SessionWindows(spark, str(tmp_path), ["pod"], gap_seconds=7200)
    sessions.update(
        make_df(
            spark,
            [("a", at(0)), ("a", at(7200)), ("a", at(14401))],
            "pod string, ts timestamp",
        ),
        0,
    )
    assert sessions.result().count() == 2
    sessions.update(make_df(spark, [("a", at(7201))], "pod string, ts timestamp"), 1)
    assert tuples(sessions.result()) == [("a", naive_utc_at(0), naive_utc_at(14401), 4)]


def test_only_changed_rates_are_published(spark, tmp_path):
    rates = CurrentRates(spark, str(tmp_path))
    schema = "series_id long, ts timestamp, value double"
    rates.update(
        make_df(
            spark,
            [
                (series_id, at(t), t / 10)
                for series_id in (1, 2, 3)
                for t in (10, 20, 40)
            ],
            schema,
        ),
        0,
    )
    stale_row = (1, at(5), 0.0)
    duplicate_row = (2, at(40), 4.0)
    out_of_order_row = (3, at(30), 2.0)
    rates.update(
        make_df(spark, [stale_row, duplicate_row, out_of_order_row], schema), 1
    )
    published_df = rates.changes.read().select("batch", "series_id", "cpu_rate")
    assert_same_rows(
        published_df, [(0, 1, 10.0), (0, 2, 10.0), (0, 3, 10.0), (1, 3, 20.0)]
    )
    assert_same_rows(
        rates.state.read().select("batch", "series_id"),
        [(0, 1), (0, 2), (0, 3), (1, 3)],
    )

    rates.update(make_df(spark, [(1, at(50), 9.0)], schema), COMPACTION_BATCHES)
    assert_same_rows(
        rates.state.read().select("batch", "series_id"),
        [(COMPACTION_BATCHES, 1), (0, 2), (1, 3)],
    )
    assert_same_rows(
        rates.result().select("series_id", "cpu_rate"),
        [(1, 50.0), (2, 10.0), (3, 20.0)],
    )
