"""Entry point for a single pipeline run: download the block listing, write dumps, generate features, train a forecaster.

Each stage saves its output under the run's folder, so a later run can resume from the dumps or the features.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import aggregate
from gaugecast.functions.times import parse_dump_name
from gaugecast.models.segments import pack, pack_merged
from gaugecast.models.training import FORECASTERS, Backtest, backtest, save_evaluation
from gaugecast.operators.blocks import inside_range, readable_blocks
from gaugecast.operators.chunks import folder_range_millis
from gaugecast.operators.extraction import extract_samples
from gaugecast.operators.features import engineer_features, resolve_feature_type
from gaugecast.operators.joins import Lookup
from gaugecast.operators.preparation import to_observations
from gaugecast.operators.requests import PROBLEMS, STAGES, validate
from gaugecast.operators.selection import Selection, get_monitored_application
from gaugecast.plans.common import SERIES, block_entries, decoder_lines, output_folder
from gaugecast.session import run_concurrently
from gaugecast.sources import dumps
from gaugecast.sources.block_store import write_entries, read_entries
from gaugecast.sources.extracts import (
    read_extract,
    write_summary_report,
    save_extract,
    build_selection_tags,
)
from gaugecast.sources.tables import Table, save
from gaugecast.workspace import ScratchScope, unique_name

TimeRange = tuple[int | None, int | None]

# A cgroup can have multiple series per metric, e.g. one per device. Dump samples are ordered with millisecond precision.
CGROUP_SERIES = ("metric", "cgroup")
DUMP_SERIES = (*CGROUP_SERIES, *SERIES)
DUMP_ORDER = ("ts_ms", "value")

# Default time range for the built-in jobs.
DEFAULT_START = "2024-03-05 01:00:00"
DEFAULT_END = "2024-03-30 16:00:00"

# Candidate series keys for a feature table, in order of preference.
_SERIES_COLUMNS = (DUMP_SERIES, SERIES, CGROUP_SERIES, ("short_name",), ())


@dataclass(frozen=True)
class Request:
    """The stages and parameters of a run.

    ``dump_path`` points the generate stage at existing dumps, and ``data_path`` points the train stage at saved features.
    ``target`` is the column to forecast. Each distinct label set is a separate series, unless ``by_cgroup`` merges
    the series of each cgroup into one sequence, or ``pooled`` merges all series.
    """

    stages: Collection[str]
    start: str | None = None
    end: str | None = None
    metric: str | None = None
    level: str | None = None
    pod_prefix: str | None = None
    feature_type: str | None = None
    model_kind: str | None = None
    dump_path: str | None = None
    data_path: str | None = None
    target: str = "value"
    pooled: bool = False
    by_cgroup: bool = False


@dataclass(frozen=True)
class Outcome:
    """A run's output folder and the results of the stages it executed."""

    folder: str
    dump_index: DataFrame | None
    features: DataFrame | None
    backtest: Backtest | None


def run(
    spark: SparkSession, data_dir: str, request: Request, out: str | None = None
) -> Outcome:
    """Run the requested stages. Invalid arguments or an invalid time range raise ValueError before anything is written."""
    check_arguments(spark, request)
    out = output_folder(spark, out, "run")
    dump_index = time_range = features = result = None
    if "process" in request.stages:
        entries = block_entries(spark, data_dir)
        range_filter = inside_range(
            readable_blocks(entries), request.start, request.end
        )
        if "download" in request.stages:
            entries = read_entries(spark, download(entries, out))
        dump_index, time_range = process(
            readable_blocks(entries).where(range_filter),
            decoder_lines(spark, data_dir),
            out,
        )
    elif "download" in request.stages:
        download(block_entries(spark, data_dir), out)
    if "generate" in request.stages:
        if request.dump_path:
            time_range = None
        elif not time_range:
            time_range = folder_range_millis(Table(spark, f"{out}/dump_index").read())
        lines = dumps.read_dumps(spark, request.dump_path or f"{out}/dumps")
        selection = Selection(
            request.metric,
            request.level,
            request.pod_prefix,
            get_monitored_application(spark),
        )
        features = generate(
            lines,
            selection,
            request.feature_type,
            out,
            time_range,
            request.pooled,
            request.by_cgroup,
        )
    if "train" in request.stages:
        training_df = (
            read_extract(spark, request.data_path) if features is None else features
        )
        result = train(
            training_df, request.model_kind, out, request.target, request.pooled
        )
    return Outcome(out, dump_index, features, result)


def check_arguments(spark: SparkSession, request: Request) -> None:
    """Validate a single request using the rules in `gaugecast.operators.requests.validate`.

    The train stage does not need a ``data_path`` if features are generated from a ``dump_path``.
    """
    if unknown_stages := set(request.stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; choose from {', '.join(STAGES)}"
        )
    columns = {f"do_{stage}": stage in request.stages for stage in STAGES} | {
        "start_text": request.start,
        "end_text": request.end,
        "container_level": request.level,
        "feature_type": request.feature_type,
        "metric": request.metric,
        "model_kind": request.model_kind,
        "data_path": request.data_path
        or (request.dump_path if "generate" in request.stages else None),
    }
    request_df = spark.sql(
        f"SELECT {', '.join(f':{name} AS {name}' for name in columns)} FROM VALUES (0)",
        args=columns,
    )
    status = validate(request_df).first()["status"]
    if status != "ok":
        raise ValueError(f"{status}: {PROBLEMS[status][1]}")


def download(entries: DataFrame, out: str) -> str:
    """Copy the block store's metadata into a new directory tree, and return its root path."""
    root = f"{out}/blocks/{unique_name('copy')}"
    write_entries(entries, root)
    return root


def process(
    blocks: DataFrame, lines: DataFrame, out: str
) -> tuple[DataFrame, TimeRange]:
    """Overwrite the run's dumps with those of ``blocks``. Return the saved index of dump sizes and the overall time range."""
    bounds = parse_dump_name("file_name")
    range_exprs = {
        "first_ms": f"unix_millis(min(({bounds}).start))",
        "last_ms": f"unix_millis(max(({bounds}).end))",
    }
    block_lookup = Lookup(
        blocks.select("block_id", "file_name"), ["block_id"], **range_exprs
    )
    block_lines = block_lookup.join(lines.where(block_lookup.key_range))
    dump_sizes = aggregate(
        block_lines.unionByName(block_lookup.table, allowMissingColumns=True),
        ["block_id", "file_name"],
        n_outputs="count(DISTINCT output_id)",
        n_lines=f"count_if(NOT {dumps.IS_PREAMBLE})",
        n_chars=f"sum(IF(NOT {dumps.IS_PREAMBLE}, length(line_text), 0))",
    )
    _, dump_index = run_concurrently(
        lines.sparkSession,
        lambda: dumps.write_dumps(dumps.drop_preamble(block_lines), f"{out}/dumps"),
        lambda: save(dump_sizes, f"{out}/dump_index"),
    )
    return dump_index, (
        block_lookup.measures["first_ms"],
        block_lookup.measures["last_ms"],
    )


def generate(
    lines: DataFrame,
    selection: Selection,
    feature_type: str | None,
    out: str,
    time_range: TimeRange | None = None,
    pooled: bool = False,
    by_cgroup: bool = False,
) -> DataFrame:
    """Build a tagged feature table from dump lines, save it with a summary report, and return the saved table.

    The tags use ``time_range``, which defaults to the range parsed from the dump file names. If the names contain no
    range, it falls back to the range of the selected records.
    """
    parsed = dumps.parse_and_stage_dump(lines, f"{out}/parsed", selection.condition)
    first_ms, last_ms = time_range or folder_range_millis(lines)
    if first_ms is None:
        first_ms = parsed.first_ms
        last_ms = parsed.last_ms
    series_columns = CGROUP_SERIES if by_cgroup else (*DUMP_SERIES, "other_labels")
    samples = extract_samples(parsed.chunks, selection).select(
        *series_columns, "pod", "short_name", "ts", *DUMP_ORDER
    )
    tags = build_selection_tags(selection, first_ms, last_ms)
    return engineer(
        samples, feature_type, out, tags, pooled, n_rejected_lines=parsed.n_rejected
    )


def engineer(
    samples: DataFrame,
    feature_type: str | None,
    out: str,
    tags: dict,
    pooled: bool = False,
    **counts: int,
) -> DataFrame:
    """Compute features for any sample table, save them with ``tags``, report them with ``counts``, and read them back."""
    kind = resolve_feature_type(feature_type)
    keys, order_columns = _keys_and_order(samples, pooled)
    with ScratchScope(samples.sparkSession):
        engineered_df = engineer_features(
            samples, kind, keys, [*order_columns, "value"]
        )
        features = save_extract(
            engineered_df, f"{out}/features", tags | {"feature_type": kind}
        )
    write_summary_report(features, f"{out}/features", **counts)
    return features


def train(
    features: DataFrame,
    model_kind: str,
    out: str,
    target: str = "value",
    pooled: bool = False,
) -> Backtest:
    """Tune and backtest a forecaster for each series of a feature table, and save models, predictions and scores."""
    if target not in features.columns:
        raise ValueError(f"the features have no column {target!r}")
    keys, order_columns = _keys_and_order(features, pooled)
    required_columns = [column for column in (*keys, *order_columns) if column != "ts"]
    observations = to_observations(
        features.withColumn("y", features[target]), required_columns, "y"
    )
    segments = (
        pack(observations, keys, [*order_columns, "y"])
        if keys
        else pack_merged(observations, [*order_columns, "y"])
    )
    (result,), _ = save_evaluation(
        [backtest(segments, FORECASTERS[model_kind], out)], out
    )
    return result


def _keys_and_order(df: DataFrame, pooled: bool) -> tuple[Sequence[str], Sequence[str]]:
    """Return the grouping keys and sort columns for a table. Pooled series are interleaved by timestamp."""
    series_keys = next(
        columns for columns in _SERIES_COLUMNS if set(columns) <= set(df.columns)
    )
    time_column = "ts_ms" if "ts_ms" in df.columns else "ts"
    return (
        ((), (time_column, *series_keys)) if pooled else (series_keys, (time_column,))
    )
