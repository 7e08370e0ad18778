"""Shared test helpers."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugecast.plans.definitions import expand

Rows = DataFrame | pa.Table


@contextmanager
def settings(spark: SparkSession, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame through Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(expand(sql)).to_arrow_table()


def to_dicts(table: Rows) -> list[dict]:
    """Return the rows as dictionaries, with timestamps normalized to naive UTC."""
    return [_normalize_value(row) for row in _to_arrow(table).to_pylist()]


def tuples(table: Rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in to_dicts(table)), key=_sort_key)


def assert_same_rows(
    actual: Rows, expected: Rows | list[tuple], tolerance: float = 1e-9
):
    """Assert that the rows match in any order, comparing floats within an absolute or relative tolerance."""
    if isinstance(expected, list):
        left, right = tuples(actual), sorted(expected, key=_sort_key)
    else:
        left, right = map(
            tuples, _drop_exact_matches(_to_arrow(actual), _to_arrow(expected))
        )
    mismatches = [
        (a, b)
        for a, b in zip(left, right, strict=False)
        if a != b and not _is_close(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} rows differ, such as {mismatches[0]}"
    assert len(left) == len(right)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after midnight UTC on Monday, 4 March 2024."""
    return datetime.fromtimestamp(1709510400 + seconds, UTC)


def naive_utc_at(seconds: float) -> datetime:
    """Return `at(seconds)` as a naive UTC datetime, matching the output of `to_dicts`."""
    return at(seconds).replace(tzinfo=None)


def _to_arrow(table: Rows) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _drop_exact_matches(left: pa.Table, right: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Remove exact matches in DuckDB so that only the remaining rows need the slower row-by-row comparison."""
    names = [f"c{i}" for i in range(left.num_columns)]
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        connection.register("a", left.rename_columns(names))
        connection.register("b", right.rename_columns(names))
        return tuple(
            connection.sql(f"FROM {x} EXCEPT ALL FROM {y}").to_arrow_table()
            for x, y in ("ab", "ba")
        )


def _normalize_value(value):
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with exact-valued columns first, so that floating-point error cannot change the order."""

    def is_inexact(value) -> bool:
        return (
            isinstance(value, float | dict)
            or isinstance(value, list)
            and any(map(is_inexact, value))
        )

    exact = [
        repr(value) for value in row if value is not None and not is_inexact(value)
    ]
    return (
        exact,
        [
            f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
            for value in row
        ],
        repr(row),
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return _is_close(list(a.items()), list(b.items()), tolerance)
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b, strict=True)
        )
    if isinstance(a, float) and isinstance(b, float | int):
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
