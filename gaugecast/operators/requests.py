"""Validate tables of run requests and join them to the series they select."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugecast.frames import with_columns
from gaugecast.operators.features import FEATURE_TYPES
from gaugecast.operators.joins import lookup_join
from gaugecast.operators.selection import LEVELS, Application

STAGES = ("download", "process", "generate", "train")
MODEL_KINDS = ("ARIMA", "ADDITIVE", "LSTM")


def _all_provided(*columns: str) -> str:
    return (
        "(" + " AND ".join(f"coalesce({column}, '') != ''" for column in columns) + ")"
    )


def _one_of(column: str, choices: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(repr, choices))})"


# Validation rules, as error code -> (failure predicate, message). Only the first failure is reported.
PROBLEMS = {
    "no_stage": (
        "NOT (do_download OR do_process OR do_generate OR do_train)",
        f"ask for at least one of the stages {', '.join(STAGES)}",
    ),
    "process_arguments": (
        f"do_process AND NOT {_all_provided('start_text', 'end_text')}",
        "process needs a start and an end",
    ),
    "generate_arguments": (
        f"do_generate AND NOT {_all_provided('container_level', 'feature_type', 'metric')}",
        "generate needs a container level, a feature type and a metric",
    ),
    "train_arguments": (
        f"do_train AND NOT ({_all_provided('model_kind')} AND ({_all_provided('data_path')} OR do_process AND do_generate))",
        "train needs a model kind, and either a data path or both process and generate",
    ),
    "unknown_level": (
        f"do_generate AND NOT {_one_of('container_level', LEVELS)}",
        f"the container levels are {', '.join(LEVELS)}",
    ),
    "unknown_type": (
        f"do_generate AND NOT {_one_of('feature_type', FEATURE_TYPES)}",
        f"the feature types are {', '.join(FEATURE_TYPES)}",
    ),
    "unknown_model": (
        f"do_train AND NOT {_one_of('model_kind', MODEL_KINDS)}",
        f"the model kinds are {', '.join(MODEL_KINDS)}",
    ),
}


def validate(requests: DataFrame) -> DataFrame:
    """Add ``status``, which is 'ok' or a key of `PROBLEMS`, and the ``stages`` that a valid request runs."""
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{error_code}'"
        for error_code, (predicate, _) in PROBLEMS.items()
    )
    requested_stages = ", ".join(
        f"IF(status = 'ok' AND do_{stage}, '{stage}', NULL)" for stage in STAGES
    )
    validated = with_columns(requests, status=f"CASE {when_clauses} ELSE 'ok' END")
    return with_columns(validated, stages=f"array_compact(array({requested_stages}))")


def filter_extract_requests(requests: DataFrame) -> DataFrame:
    """Return the generate requests with a metric and a valid container level, regardless of their other arguments."""
    return requests.where(
        f"do_generate AND {_all_provided('metric')} AND {_one_of('container_level', LEVELS)}"
    )


def filter_training_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that train a known model kind without generating features, regardless of other arguments."""
    return requests.where(
        f"do_train AND NOT do_generate AND {_one_of('model_kind', MODEL_KINDS)}"
    )


def match_chunks(
    chunks: DataFrame, requests: DataFrame, application: Application
) -> DataFrame:
    """Join the application's chunks to every request with a matching ``metric``, ``container_level`` and ``pod_prefix``.

    A single scan serves all requests, and chunks stay packed while the join replicates them.
    """
    joined = lookup_join(chunks.where(application.in_scope), requests, ["metric"])
    pod_matches = joined.where("startswith(pod, coalesce(pod_prefix, ''))")
    return pod_matches.where(application.meets_level(col("container_level")))
