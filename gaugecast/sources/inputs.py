"""Input tables and their schemas. Each is stored at ``<data_dir>/<name>.parquet`` as a single file or a folder."""

from pyspark.sql import DataFrame, SparkSession


def _string_columns(names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), "string")


# Metadata common to all saved models. Predictions apply to samples after ``trained_until``.
MODEL_METADATA_COLUMNS = {
    "model_id": "long",
    "series_id": "long",
    "saved_at": "timestamp",
    "trained_until": "timestamp",
}

# Parameter columns for each model type.
MODEL_PARAMETER_COLUMNS = {
    "arima": {
        "d": "int",
        "center": "double",
        "ar": "array<double>",
        "ma": "array<double>",
        "recent_values": "array<double>",
        "recent_errors": "array<double>",
    },
    "additive": {
        "origin": "timestamp",
        "intercept": "double",
        "slope": "double",
        "changepoints": "array<struct<at_day: double, delta: double>>",
        "waves": "array<struct<period_days: double, a: double, b: double>>",
        "sigma": "double",
    },
    "lstm": {
        "optimizer": "string",
        "lo": "double",
        "hi": "double",
        "input_gate": "array<array<double>>",
        "cell_gate": "array<array<double>>",
        "output_gate": "array<array<double>>",
        "dense": "array<double>",
        "bias": "double",
    },
}

SCHEMAS = {
    "block_entries": {
        "entry_name": "string",
        "is_dir": "boolean",
        "meta_json": "string",
    },
    "decoder_lines": {
        "output_id": "long",
        "block_id": "string",
        "line_no": "long",
        "line_text": "string",
    },
    "series_chunks": {
        "chunk_id": "long",
        **_string_columns("file_name metric namespace pod container image name cgroup"),
        **_string_columns(
            "endpoint instance job node service cpu device interface note le"
        ),
        "timestamps": "array<long>",
        "sample_values": "array<double>",
    },
    "metric_samples": {
        "series_id": "long",
        **_string_columns("metric namespace pod container image name"),
        "ts": "timestamp",
        "value": "double",
        "loaded_at": "timestamp",
    },
    "saved_features": {
        "series_id": "long",
        **_string_columns(
            "data_path metric container_level feature_type pod short_name"
        ),
        "ts": "timestamp",
        **dict.fromkeys(["value", "time_diff", "usage_diff", "utilization"], "double"),
    },
    "run_requests": {
        "request_id": "long",
        **dict.fromkeys(
            ["do_download", "do_process", "do_generate", "do_train"], "boolean"
        ),
        **_string_columns(
            "start_text end_text container_level feature_type metric pod_prefix model_kind data_path"
        ),
    },
    **{
        f"{kind}_models": MODEL_METADATA_COLUMNS | parameters
        for kind, parameters in MODEL_PARAMETER_COLUMNS.items()
    },
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(to_ddl(SCHEMAS[table_name])).parquet(
        input_path(data_dir, table_name)
    )


def input_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
