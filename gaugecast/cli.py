"""Command-line interface for importing raw files, running the forecasting pipeline and running predefined jobs."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from inspect import getdoc

from pyspark.sql import SparkSession

from gaugecast.models.training import ERRORS
from gaugecast.operators.features import FEATURE_TYPES
from gaugecast.operators.requests import MODEL_KINDS, STAGES
from gaugecast.operators.selection import LEVELS
from gaugecast.plans.catalog import all_jobs, get_job_options
from gaugecast.plans.runs import Request, engineer, run
from gaugecast.session import APPLICATION, build_session
from gaugecast.sources import importing
from gaugecast.sources.extracts import read_extract
from gaugecast.sources.tables import save


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gaugecast").setLevel(logging.INFO)
    parser = build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"gaugecast: {error}\n")


def build_parser() -> ArgumentParser:
    base_parser = ArgumentParser(add_help=False)
    base_parser.add_argument("--tables", default=".", help="the folder of input tables")
    base_parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine rather than where spark-submit points",
    )
    shared_parser = ArgumentParser(add_help=False, parents=[base_parser])
    shared_parser.add_argument(
        "--out",
        required=True,
        help="the folder to save to; use it again to go on from there",
    )
    shared_parser.add_argument(
        "--application",
        metavar="NAMESPACE,POD_PREFIX,CONTAINER",
        help="the workload to watch",
    )

    parser = ArgumentParser(
        prog="gaugecast", description="Extract, profile and forecast container metrics."
    )
    subparsers = parser.add_subparsers(required=True)
    import_parser = subparsers.add_parser(
        "import", parents=[base_parser], help="build the input tables from raw files"
    )
    import_parser.set_defaults(command=import_files)
    import_parser.add_argument(
        "--block-store", help="a folder tree with one meta.json per block"
    )
    import_parser.add_argument(
        "--decoder-outputs",
        help="a folder of text files, each named after the block that it decodes",
    )
    import_parser.add_argument("--dumps", help="a folder of JSON dumps")

    run_parser = subparsers.add_parser(
        "run",
        parents=[shared_parser],
        help="turn blocks into dumps, features and forecasts",
    )
    run_parser.set_defaults(command=run_stages)
    _add_run_arguments(run_parser)

    features_parser = subparsers.add_parser(
        "features", parents=[shared_parser], help="derive features from a saved extract"
    )
    features_parser.set_defaults(command=derive_features)
    features_parser.add_argument("--data-path", required=True)
    features_parser.add_argument("--feature-type", required=True, choices=FEATURE_TYPES)
    features_parser.add_argument(
        "--pooled", action="store_true", help="merge all series into one sequence"
    )

    job_parser = subparsers.add_parser(
        "job", parents=[shared_parser], help="run a ready-made job and save its result"
    )
    job_parser.set_defaults(command=run_job)
    job_parser.add_argument("name", help="see 'gaugecast jobs'")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="one of the job's options",
    )

    subparsers.add_parser(
        "jobs", help="list the ready-made jobs and their options"
    ).set_defaults(command=list_jobs)
    return parser


def import_files(arguments: Namespace) -> None:
    sources = {
        importing.import_block_store: arguments.block_store,
        importing.import_decoder_outputs: arguments.decoder_outputs,
        importing.import_dumps: arguments.dumps,
    }
    if not any(sources.values()):
        raise ValueError("name a block store, decoder outputs or dumps")
    spark = build_session(arguments.local_cores)
    for importer, source_dir in sources.items():
        if source_dir:
            importer(spark, source_dir, arguments.tables)


def run_stages(arguments: Namespace) -> None:
    request = Request(
        **{field.name: getattr(arguments, field.name) for field in fields(Request)}
    )
    backtest = run(
        _create_session(arguments), arguments.tables, request, arguments.out
    ).backtest
    if backtest:
        series_metrics_df = backtest.per_series().orderBy("n", ascending=False)
        series_metrics_df.select(
            *backtest.segments.keys, "n", "status", "params", *ERRORS[1:]
        ).show(truncate=40)


def derive_features(arguments: Namespace) -> None:
    samples_df = read_extract(_create_session(arguments), arguments.data_path)
    engineer(
        samples_df,
        arguments.feature_type,
        arguments.out,
        {"source": arguments.data_path},
        arguments.pooled,
    )


def run_job(arguments: Namespace) -> None:
    job = all_jobs().get(arguments.name)
    if job is None:
        raise ValueError(f"unknown job {arguments.name!r}; see 'gaugecast jobs'")
    defaults = get_job_options(job)
    options = {"out": arguments.out} if "out" in defaults else {}
    for name, _, raw_value in (setting.partition("=") for setting in arguments.set):
        if name not in defaults:
            raise ValueError(f"{arguments.name} has no option {name!r}")
        options[name] = _parse_option_value(defaults[name], raw_value)
    save(
        job(_create_session(arguments), arguments.tables, **options),
        f"{arguments.out}/result",
    ).show(truncate=40)


def list_jobs(_: Namespace) -> None:
    for name, job in all_jobs().items():
        options = (
            f"[{option}={default}]"
            for option, default in get_job_options(job).items()
            if option != "out"
        )
        print(name, *options)
        print(f"    {getdoc(job).splitlines()[0]}")


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("stages", nargs="+", choices=STAGES)
    parser.add_argument(
        "--pooled", action="store_true", help="merge all series into one sequence"
    )

    process = parser.add_argument_group("process")
    process.add_argument("--start", help="'yyyy-MM-dd HH:mm:ss', in UTC")
    process.add_argument(
        "--end", help="only blocks wholly between start and end are taken"
    )

    generate = parser.add_argument_group("generate")
    generate.add_argument("--metric")
    generate.add_argument("--level", choices=LEVELS)
    generate.add_argument("--feature-type", choices=FEATURE_TYPES)
    generate.add_argument(
        "--pod-prefix", help="keep only some of the application's pods"
    )
    generate.add_argument(
        "--by-cgroup",
        action="store_true",
        help="merge the series of a cgroup, such as its devices",
    )
    generate.add_argument(
        "--dump-path", help="read this folder of JSON dumps rather than the run's own"
    )

    train = parser.add_argument_group("train")
    train.add_argument("--model-kind", choices=MODEL_KINDS)
    train.add_argument(
        "--data-path",
        help="saved features to train on, if the run does not generate any",
    )
    train.add_argument("--target", default="value", help="the column to forecast")


def _create_session(arguments: Namespace) -> SparkSession:
    spark = build_session(arguments.local_cores)
    if arguments.application:
        spark.conf.set(APPLICATION, arguments.application)
    return spark


def _parse_option_value(default: object, text: str) -> object:
    """Parse an option string into the type of its default value."""
    if isinstance(default, tuple):
        return tuple(map(int, text.split(",")))
    return text if default is None else type(default)(text)
