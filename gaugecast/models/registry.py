"""Model registry that stores every saved version and tracks the current model per series and kind."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gaugecast.frames import aggregate, first_rows, with_columns
from gaugecast.models import additive, arima
from gaugecast.models.segments import Segments, count_owned_until
from gaugecast.operators.preparation import ALL_TRAIN
from gaugecast.sources.inputs import (
    MODEL_METADATA_COLUMNS,
    MODEL_PARAMETER_COLUMNS,
    to_ddl,
)
from gaugecast.sources.tables import Table
from gaugecast.workspace import stage

log = logging.getLogger(__name__)

_DESCRIPTIONS = {
    "arima": arima.DESCRIPTION,
    "additive": additive.DESCRIPTION,
    "lstm": "concat(array_size(dense), ',', optimizer)",
}
_SUMMARY = ("kind", "series_id", "model_id", "saved_at", "trained_until", "params")


def get_latest_models(models: DataFrame) -> DataFrame:
    """Return the most recently saved model for each series, breaking ties by highest ``model_id``."""
    return first_rows(models, ["series_id"], "saved_at DESC, model_id DESC", 1).drop(
        "place"
    )


def count_unusable(models: DataFrame, is_usable: str) -> int:
    """Log and return the number of models that prediction will skip, such as those from failed fits."""
    n_skipped = models.where(f"NOT {is_usable}").count()
    log.log(
        logging.WARNING if n_skipped else logging.INFO,
        "skipping %d unusable models",
        n_skipped,
    )
    return n_skipped


class Registry:
    """Manages the ``versions`` (full history) and ``current`` tables under one path, both partitioned by ``kind``."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = Table(spark, f"{path}/versions", ["kind"], gather=False)
        self._current = Table(spark, f"{path}/current", ["kind"], gather=False)

    def upsert(self, models: Mapping[str, DataFrame]) -> None:
        """Upsert models by kind. Existing IDs are skipped, so duplicate, late and retried batches are safe.

        New versions are appended with a batch ID. All pending batches are then merged into the current table.
        """
        new_versions = reduce(
            DataFrame.unionByName,
            (_to_version_rows(kind, df) for kind, df in models.items()),
        )
        if self._versions.exists:
            new_versions = new_versions.join(
                self._versions.read(list(models)), ["kind", "model_id"], "left_anti"
            )
        batch_id = self._versions.last_batch + 1
        self._versions.append(
            with_columns(new_versions, batch=f"{batch_id}L"), batch_id
        )

        pending = self._versions.read().where(f"batch > {self._current.last_batch}")
        self._current.merge(
            pending.selectExpr(*_SUMMARY, "1L AS n_versions"),
            _get_latest_summaries,
            batch_id,
        )

    def with_new_ids(self, kind: str, df: DataFrame) -> DataFrame:
        """Assign each row an unused ``model_id``. The result is staged so a retry cannot generate different IDs."""
        last_id = (
            self.versions(kind).selectExpr("max(model_id)").first()[0]
            if self._versions.exists
            else None
        )
        with_ids = with_columns(
            df, model_id=f"{(last_id or 0) + 1}L + monotonically_increasing_id()"
        )
        return stage(with_ids, "numbered")

    def versions(self, kind: str) -> DataFrame:
        """Return all model versions of the given kind in their input schema."""
        return self._versions.read([kind]).select(*MODEL_METADATA_COLUMNS, f"{kind}.*")

    def current(self) -> DataFrame:
        return self._current.read().select(*_SUMMARY, "n_versions")


def refresh_stale(
    registry: Registry, segments: Segments, min_new_samples: int, order: arima.Order
) -> DataFrame:
    """Refit and register ARIMA models for series with at least ``min_new_samples`` samples since their last training.

    Returns each series' current model and its ``action``: 'trained', 'kept', or 'waiting' if it has no model yet.
    """
    previous_models = get_latest_models(registry.versions("arima")).selectExpr(
        "series_id", "struct(*) AS old"
    )
    new_count_sql = f"own_to - own_from - {count_owned_until('old.trained_until')}"
    with_counts = segments.join(previous_models, "left").with_totals(
        n_new=("sum({})", new_count_sql)
    )

    new_models = arima.fit(
        with_counts.where(f"n_new >= {min_new_samples}"), ALL_TRAIN, [order]
    ).where("ar IS NOT NULL")
    series = with_counts.rows.where("segment = 0").select(
        "series_id", "n", "n_new", "old"
    )
    result = series.join(
        new_models.selectExpr("series_id", "struct(*) AS new"), "series_id", "left"
    )
    saved_at_sql = (
        "greatest(current_timestamp(), timestamp_micros(unix_micros(old.saved_at) + 1))"
    )
    result = registry.with_new_ids("arima", with_columns(result, saved_at=saved_at_sql))
    registry.upsert(
        {
            "arima": result.where("new IS NOT NULL").select(
                "model_id", "saved_at", "new.*"
            )
        }
    )

    return result.selectExpr(
        "series_id",
        "n",
        "old.model_id AS old_model_id",
        "n_new",
        "CASE WHEN new IS NOT NULL THEN 'trained' WHEN old IS NOT NULL THEN 'kept' ELSE 'waiting' END AS action",
        *(
            f"IF(new IS NULL, old.{name}, new.{name}) AS {name}"
            for name in ("trained_until", "ar", "ma")
        ),
    )


def _to_version_rows(kind: str, models: DataFrame) -> DataFrame:
    """Convert models to the registry schema, which has one parameter struct per kind."""
    structs = []
    for column, parameters in MODEL_PARAMETER_COLUMNS.items():
        value = f"struct({', '.join(parameters)})" if column == kind else "NULL"
        structs.append(f"CAST({value} AS struct<{to_ddl(parameters)}>) AS {column}")
    return models.selectExpr(
        f"'{kind}' AS kind",
        *MODEL_METADATA_COLUMNS,
        f"{_DESCRIPTIONS[kind]} AS params",
        *structs,
    )


def _get_latest_summaries(summaries: DataFrame) -> DataFrame:
    latest_sql = "max(struct(saved_at, model_id, trained_until, params))"
    series = aggregate(
        summaries,
        ["kind", "series_id"],
        newest=latest_sql,
        n_versions="sum(n_versions)",
    )
    return series.select("kind", "series_id", "newest.*", "n_versions")
