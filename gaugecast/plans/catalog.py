"""Lookup of built-in jobs by name."""

from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame

from gaugecast.plans import (
    baselines,
    blocks,
    exploration,
    extracts,
    forecasts,
    ingest,
    preparation,
    requests,
    saved_models,
    streams,
    usage,
)

TOPICS = (
    blocks,
    ingest,
    extracts,
    exploration,
    usage,
    preparation,
    baselines,
    forecasts,
    saved_models,
    requests,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``TOPICS`` modules, keyed by name, in definition order."""
    return {
        name: job
        for module in TOPICS
        for name, job in vars(module).items()
        if isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a job's optional parameters and their defaults."""
    parameters = signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
