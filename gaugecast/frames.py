"""DataFrame helpers that alias SQL expressions using keyword arguments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr


def with_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_expensive_column(rows: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column that is evaluated once per row. Spark would inline a plain expression into every filter using it."""
    return rows.selectExpr("*", f"explode(array({sql})) AS {name}")


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and aggregate. Each key is a column name or an expression aliased with ``AS``."""
    return rows.groupBy(*map(expr, keys)).agg(*_aliased_columns(aggregates))


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return the rows unchanged, with an Observation that collects global aggregates during the next action."""
    observation = Observation()
    return rows.observe(observation, *_aliased_columns(aggregates)), observation


def first_rows(
    rows: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1 in ``place``. Spark limits each group before the shuffle."""
    return with_columns(
        rows, place=f"row_number() OVER ({window(keys)} ORDER BY {order_by})"
    ).where(f"place <= {n}")


def with_scalars(rows: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame, such as a global aggregate, to every row. Add nulls if it is empty."""
    scalars = single_row_df.selectExpr("struct(*)").scalar()
    return (
        rows.withColumn("_scalars", scalars).select("*", "_scalars.*").drop("_scalars")
    )


def window(keys: Sequence[str]) -> str:
    """Build the PARTITION BY clause for the keys."""
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def _aliased_columns(expressions: dict[str, str]) -> list[Column]:
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]
