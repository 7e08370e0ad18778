"""Jobs over the table of users' requests. All requests are served together, by joins rather than one run each."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import aggregate, with_columns
from gaugecast.functions.aggregates import value_if
from gaugecast.functions.values import is_finite, finite_or_null
from gaugecast.models.segments import Segments, pack
from gaugecast.models.training import (
    ERRORS,
    FORECASTERS,
    Backtest,
    backtest_all,
    collect_predictions,
    save_evaluation,
)
from gaugecast.operators.blocks import (
    join_contained_blocks,
    check_ranges,
    readable_blocks,
)
from gaugecast.operators.extraction import unpack_samples, with_support_baseline
from gaugecast.operators.features import FEATURE_TYPES, engineer_mixed_features
from gaugecast.operators.joins import Lookup, null_safe_join, lookup_join
from gaugecast.operators.preparation import to_observations
from gaugecast.operators.requests import (
    filter_extract_requests,
    match_chunks,
    filter_training_requests,
    validate,
)
from gaugecast.operators.selection import APP_PLUS_SUPPORT, get_monitored_application
from gaugecast.plans import runs
from gaugecast.plans.common import (
    SERIES,
    block_entries,
    decoder_lines,
    output_folder,
    run_requests,
    saved_features,
    series_chunks,
)
from gaugecast.sources import dumps
from gaugecast.sources.tables import Table, save
from gaugecast.workspace import ScratchScope

log = logging.getLogger(__name__)

_SELECTION = ("metric", "container_level", "pod_prefix")
_ADDS_BASELINE = f"container_level = '{APP_PLUS_SUPPORT}'"

# Requests share their features if they agree on these.
_EXTRACT = (*_SELECTION, "feature_type", "start_ts", "end_ts")
# Features are either generated or saved ones. Requests for one kind of model of the same features share the models.
_SOURCE = ("extract_id", "data_path")
_SAVED_SERIES = ("data_path", *SERIES)


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's first problem, or 'ok' and the stages that it would run."""
    return validate(run_requests(spark, data_dir)).select(
        "request_id", "status", "stages"
    )


def run_generate_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save the raw samples that each extract request asks for, from one scan of the dump folder, and summarize them.

    Requests for the same metric, level and pod prefix share one extract. The saved ``requests`` table says which.
    """
    out = output_folder(spark, out, "requested-extracts")
    application = get_monitored_application(spark)
    requests = with_columns(
        filter_extract_requests(run_requests(spark, data_dir)),
        pod_prefix="nvl(pod_prefix, '')",
    )
    extracts = aggregate(requests, _SELECTION, extract_id="min(request_id)")
    served = save(
        requests.select("request_id", *_SELECTION).join(extracts, list(_SELECTION)),
        f"{out}/requests",
    )

    pairs = match_chunks(series_chunks(spark, data_dir), extracts, application)
    samples = unpack_samples(
        pairs.withColumn("is_app", application.is_container).where(
            f"is_app OR NOT {_ADDS_BASELINE}"
        )
    )
    tagged = samples.select(
        "extract_id", *_SELECTION, "pod", "short_name", "ts", "value"
    )
    summaries = aggregate(
        save(tagged, f"{out}/samples", ["extract_id"], gather=False),
        ["extract_id"],
        n_samples="count(*)",
        n_pods="count(DISTINCT pod)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        mean_raw=f"avg({finite_or_null('value')})",
    )
    answers = served.select("request_id", "extract_id").join(
        summaries, "extract_id", "left"
    )
    return answers.drop("extract_id").fillna(0, ["n_samples", "n_pods"])


def train_requested_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train each request's forecaster on the saved feature table that it names, and tell every series' status.

    Requests for the same table and kind share their models. Those whose table does not exist are saved apart. The
    ``status`` is that of `Backtest.per_series`, or 'no_values' for a series without a finite one.
    """
    out = output_folder(spark, out, "requested-models")
    features = saved_features(spark, data_dir)
    requests = filter_training_requests(run_requests(spark, data_dir)).select(
        "request_id", "data_path", "model_kind"
    )
    homeless = requests.join(
        features.select("data_path").distinct(), "data_path", "left_anti"
    )
    if n_homeless := Table(spark, f"{out}/requests_without_table").replace(homeless):
        log.warning(
            "%d requests name no saved table; see %s/requests_without_table",
            n_homeless,
            out,
        )

    with ScratchScope(spark):
        wanted = requests.drop("request_id").distinct()
        named = lookup_join(
            features, wanted.select("data_path"), ["data_path"], "left_semi"
        )
        tests = _backtest_requested(
            pack(to_observations(named, _SAVED_SERIES), _SAVED_SERIES), wanted, out
        )
        lengths = aggregate(named, _SAVED_SERIES, n=f"count_if({is_finite('value')})")
        valueless = with_columns(lengths.where("n = 0"), status="'no_values'")
        outcomes = reduce(DataFrame.union, map(_summarize_backtest, tests))
        saved = save(
            outcomes.unionByName(valueless.join(wanted, "data_path"), True),
            f"{out}/scores",
        )
    answers = lookup_join(saved, requests, ["data_path", "model_kind"])
    return answers.select(
        "request_id", *SERIES, "model_kind", "n", "status", "params", "yhat", *ERRORS
    )


def run_requested_stages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run every valid request through its stages, and tell for each request what came of it.

    A block is dumped and parsed once however many requests want it, and equal requests share features and models; the
    saved ``requests`` table says which. A request that generates without a range of its own covers all blocks. One that
    only trains takes the saved features at its ``data_path``. The errors are means over its modelled series.
    """
    out = output_folder(spark, out, "requested-runs")
    entries = block_entries(spark, data_dir)
    with ScratchScope(spark):
        blocks = Lookup(readable_blocks(entries), ["block_id"])
        requests = save(
            _resolve_requests(run_requests(spark, data_dir), blocks.table),
            f"{out}/requests",
        )
        accepted = requests.where("status = 'ok'")
        if not accepted.where("do_download").isEmpty():
            runs.download(entries, out)

        pairs = join_contained_blocks(
            accepted.where("do_process OR do_generate"), blocks.table
        )
        chosen = save(
            pairs.select("request_id", "block_id", "file_name"), f"{out}/request_blocks"
        )
        runs.process(
            chosen.select("block_id", "file_name").distinct(),
            decoder_lines(spark, data_dir),
            out,
        )
        features = _generate_all(accepted.where("request_id = extract_id"), blocks, out)

        wanted = accepted.where("do_train").select("model_kind", *_SOURCE).distinct()
        stored = with_columns(saved_features(spark, data_dir), ts_ms="unix_millis(ts)")
        targets = to_observations(
            features.unionByName(stored, allowMissingColumns=True),
            [*_SOURCE, *SERIES, "ts_ms"],
        )
        segments = pack(
            lookup_join(targets, wanted, _SOURCE, "left_semi"),
            [*_SOURCE, *SERIES],
            ["ts_ms", "y"],
        )
        _, scores = save_evaluation(_backtest_requested(segments, wanted, out), out)

    means = {error: f"avg({error})" for error in ERRORS[1:]}
    errors = aggregate(
        scores,
        ["upper(model) AS model_kind", *_SOURCE],
        n_models="count(params)",
        **means,
    )
    outcomes = (
        null_safe_join(requests, errors, wanted.columns, "left")
        .join(
            aggregate(chosen, ["request_id"], n_blocks="count(*)"), "request_id", "left"
        )
        .join(
            aggregate(features, ["extract_id"], n_samples="count(*)"),
            "extract_id",
            "left",
        )
    )
    counts = ["n_blocks", "n_samples", "n_models"]
    return outcomes.fillna(0, counts).select(
        "request_id", "status", "stages", *counts, *means
    )


def _resolve_requests(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Settle each request's ``status`` by its arguments and its range, and with that what it will really do."""
    meanings = ", ".join(f"'{name}', '{kind}'" for name, kind in FEATURE_TYPES.items())
    checked = with_columns(
        check_ranges(validate(requests), blocks),
        status="IF(status = 'ok' AND do_process, range_status, status)",
        start_ts="IF(do_process, start_ts, available_from)",
        end_ts="IF(do_process, end_ts, available_to)",
        feature_type=f"try_element_at(map({meanings}), feature_type)",
        pod_prefix="nvl(pod_prefix, '')",
    )
    generates = "status = 'ok' AND do_generate"
    first_alike = f"min({value_if(generates, 'request_id')}) OVER (PARTITION BY {', '.join(_EXTRACT)})"
    return with_columns(
        checked,
        stages="IF(status = 'ok', stages, array())",
        model_kind=value_if("status = 'ok' AND do_train", "model_kind"),
        extract_id=value_if(generates, first_alike),
        data_path=value_if("NOT do_generate", "data_path"),
    )


def _generate_all(extracts: DataFrame, blocks: Lookup, out: str) -> DataFrame:
    """One feature table for all extracts, partitioned by extract and tagged with each one's arguments."""
    spark = extracts.sparkSession
    tags = ["extract_id", *_EXTRACT]
    application = get_monitored_application(spark)
    parsed = dumps.parse_and_stage_dump(
        dumps.read_dumps(spark, f"{out}/dumps"), f"{out}/parsed", application.in_scope
    )
    dated = blocks.join(parsed.chunks.drop("file_name"))

    matching = match_chunks(dated, extracts.select(*tags), application)
    pairs = matching.where("min_time >= start_ts AND max_time <= end_ts")
    with_baseline = with_support_baseline(
        pairs.where(_ADDS_BASELINE), ["extract_id"], application
    )
    samples = unpack_samples(
        with_baseline.unionByName(
            pairs.where(f"NOT {_ADDS_BASELINE}"), allowMissingColumns=True
        )
    )

    rows = samples.select(
        *tags,
        *SERIES,
        "pod",
        "cgroup",
        "other_labels",
        "short_name",
        "ts",
        *runs.DUMP_ORDER,
    )
    features = engineer_mixed_features(rows, ["extract_id", *SERIES], runs.DUMP_ORDER)
    return save(features, f"{out}/features", ["extract_id"])


def _backtest_requested(
    segments: Segments, wanted: DataFrame, out: str
) -> Sequence[Backtest]:
    """Backtest each ``model_kind`` once, on all series that match the other columns of a row that wants it.

    If none is wanted, one still runs on no series, which leaves empty tables with the usual columns.
    """
    sources = Lookup(
        wanted, wanted.drop("model_kind").columns, kinds="collect_set(model_kind)"
    )
    marked = replace(segments, rows=sources.join(segments.rows))
    kinds = sorted(sources.measures["kinds"]) or ["ARIMA"]
    entries = [
        (marked.where(f"model_kind = '{kind}'"), FORECASTERS[kind]) for kind in kinds
    ]
    return backtest_all(wanted.sparkSession, entries, out)


def _summarize_backtest(test: Backtest) -> DataFrame:
    """Each series' status and, if that is 'ok', its results. An additive model is not tuned, and so has no winner."""
    results = {
        "params": "IF(kind = 'additive', NULL, params)",
        "yhat": "predictions",
    } | dict(zip(ERRORS, ERRORS))
    usable = (
        f"IF(status = 'ok', {value}, NULL) AS {name}" for name, value in results.items()
    )
    kind = f"'{test.forecaster.kind.upper()}' AS model_kind"
    return test.per_series(predictions=collect_predictions()).selectExpr(
        *test.segments.keys, kind, "n", "status", *usable
    )
