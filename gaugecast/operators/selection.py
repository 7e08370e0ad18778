"""Choosing series by namespace, pod, metric and container level. Works on packed chunks and on samples alike."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)

from gaugecast.functions.values import is_finite
from gaugecast.session import APPLICATION

APP_PLUS_SUPPORT = "app+support"
LEVELS = ("all", "app", "support", "upperlimit", APP_PLUS_SUPPORT)

# Besides its named containers, every pod reports a sandbox series and a pod total, identified by which labels are null.
IS_SUPPORT = "container IS NULL AND image IS NOT NULL"
IS_POD_TOTAL = "container IS NULL AND image IS NULL"


@dataclass(frozen=True)
class Application:
    """The monitored workload. ``network_prefix`` is the name prefix shared by all pods in its network."""

    namespace: str = "core"
    pod_prefix: str = "net-access"
    container: str = "net-access"
    network_prefix: str = "net"

    @property
    def in_pods(self) -> Column:
        """Predicate matching the application's pods in any namespace."""
        return col("pod").startswith(self.pod_prefix)

    @property
    def in_scope(self) -> Column:
        """Predicate matching the application's pods in its own namespace."""
        return (col("namespace") == self.namespace) & self.in_pods

    @property
    def in_network(self) -> Column:
        return col("pod").startswith(self.network_prefix)

    @property
    def is_container(self) -> Column:
        return col("container") == self.container

    def level_conditions(self) -> dict[str, Column]:
        """Return the filter for each level. 'app+support' matches every named series, as it also needs the sandbox."""
        return {
            "all": lit(True),
            "app": self.is_container,
            "support": expr(IS_SUPPORT),
            "upperlimit": expr(IS_POD_TOTAL),
            APP_PLUS_SUPPORT: expr("name IS NOT NULL"),
        }

    def meets_level(self, level: Column) -> Column:
        """Return a predicate for whether a series belongs to the container level given in the ``level`` column."""
        return coalesce(
            *(
                when(level == name, condition)
                for name, condition in self.level_conditions().items()
            )
        )


def get_monitored_application(spark: SparkSession) -> Application:
    """Parse the application from its comma-separated session config, or return the default if unset."""
    conf_value = spark.conf.get(APPLICATION, "")
    return Application(*conf_value.split(",")) if conf_value else Application()


@dataclass(frozen=True)
class Selection:
    """Filter criteria for one extract. An empty metric or pod prefix disables that filter."""

    metric: str | None = None
    level: str = "all"
    pod_prefix: str | None = None
    application: Application = Application()

    def __post_init__(self):
        if self.level not in LEVELS:
            raise ValueError(
                f"unknown container level {self.level!r}; choose from {', '.join(LEVELS)}"
            )

    @property
    def condition(self) -> Column:
        condition = (
            self.application.in_scope & self.application.level_conditions()[self.level]
        )
        if self.metric:
            condition &= col("metric") == self.metric
        if self.pod_prefix:
            condition &= col("pod").startswith(self.pod_prefix)
        return condition


def filter_by_metric(df: DataFrame, *metrics: str) -> DataFrame:
    return df.where(col("metric").isin(*metrics))


def finite_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return the samples with a finite value, optionally restricted to the given metrics."""
    return (filter_by_metric(samples, *metrics) if metrics else samples).where(
        is_finite("value")
    )


def explode_container_levels(df: DataFrame, application: Application) -> DataFrame:
    """Filter to the application's series and emit each row once per matching ``container_level``."""
    matched_levels = array(
        *(
            when(condition, name)
            for name, condition in application.level_conditions().items()
        )
    )
    return df.where(application.in_scope).withColumn(
        "container_level", explode(array_compact(matched_levels))
    )
