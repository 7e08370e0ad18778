"""Label profiling: key discovery, null counts and the label combinations that identify series."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_element_at

from gaugecast.frames import aggregate, with_scalars
from gaugecast.metrics import ROUTINE_LABELS

LABEL_PREFIX = "metric_"


def label_keys(records: DataFrame) -> list[str]:
    """Collect the sorted, distinct keys of the ``labels`` map to the driver, for use as column names."""
    return sorted(
        records.selectExpr("explode(map_keys(labels)) AS key")
        .distinct()
        .toArrow()["key"]
        .to_pylist()
    )


def flatten(records: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Flatten the ``labels`` map into one ``metric_<key>`` column per label.

    Column names are case-insensitive, so a key that differs from an earlier one only by case gets a suffix like '~2'.
    """
    keys = label_keys(records) if keys is None else keys
    key_counts = Counter()
    columns = []
    for key in keys:
        key_counts[key.lower()] += 1
        suffix = f"~{key_counts[key.lower()]}" if key_counts[key.lower()] > 1 else ""
        columns.append(
            try_element_at("labels", lit(key)).alias(f"{LABEL_PREFIX}{key}{suffix}")
        )
    return records.select("*", *columns).drop("labels")


def label_statistics(records: DataFrame) -> DataFrame:
    """Compute completeness and cardinality statistics for each label column of `flatten`.

    Aggregates the map directly, so it scales to any number of labels.
    """
    value_counts = aggregate(
        records.selectExpr("explode(labels) AS (key, text)"),
        ["key", "text"],
        n="count(text)",
    )
    column_stats = aggregate(
        value_counts,
        [f"concat('{LABEL_PREFIX}', key) AS column_name"],
        n_filled="sum(n)",
        n_distinct="count(text)",
        min_text="min(text)",
        max_length="max(length(text))",
    )
    stats_with_total = with_scalars(
        column_stats, aggregate(records, [], n_records="count(*)")
    )
    return stats_with_total.selectExpr(
        "column_name",
        "n_filled",
        "n_records - n_filled AS n_null",
        "n_distinct",
        "min_text",
        "max_length",
    )


def null_profile(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count rows and nulls per group and column in a single aggregation."""
    null_counts = ", ".join(
        f"count(*) - count({_quote_identifier(name)})" for name in columns
    )
    groups = aggregate(
        df, keys, n_rows="count(*)", nulls=f"array({null_counts})"
    ).withColumn("names", lit([*columns]))
    per_column = groups.selectExpr(
        "*", "inline(arrays_zip(names, nulls)) AS (column_name, n_null)"
    )
    return per_column.selectExpr(
        *keys, "column_name", "n_rows", "n_null", "n_null = n_rows AS all_null"
    )


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that are null in every row. An empty DataFrame keeps all its columns."""
    null_columns = (
        null_profile(df, [], df.columns)
        .where("all_null AND n_rows > 0")
        .select("column_name")
    )
    return df.drop(*(name for (name,) in null_columns.collect()))


def drop_routine_labels(df: DataFrame) -> DataFrame:
    return df.drop(*ROUTINE_LABELS)


def label_combinations(chunks: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return each combination of metric and ``labels`` with its non-null label names and chunk and cgroup counts."""
    combinations = aggregate(
        chunks,
        ["metric", *labels],
        n_chunks="count(*)",
        n_cgroups="count(DISTINCT cgroup)",
    )
    non_null_labels = ", ".join(
        f"IF({label} IS NULL, NULL, '{label}')" for label in labels
    )
    return combinations.selectExpr(
        "metric",
        *labels,
        f"array_compact(array({non_null_labels})) AS filled_labels",
        "n_chunks",
        "n_cgroups",
    )


def label_columns(chunks: DataFrame) -> list[str]:
    """Return the label column names of a chunk table, excluding the metric."""
    return [
        name
        for name, dtype in chunks.dtypes
        if dtype == "string" and name not in ("file_name", "metric")
    ]


def informative_label_columns(chunks: DataFrame) -> list[str]:
    """Return the label column names that are not in `ROUTINE_LABELS`."""
    return label_columns(drop_routine_labels(chunks))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
