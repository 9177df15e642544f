"""Relational databases over JDBC, with connection settings from the session
configuration rather than from code."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONF_PREFIX = "spark.trafficlens.jdbc"


@dataclass(frozen=True)
class JdbcSettings:
    """Where and how to connect: JDBC URL, driver class and credentials."""
    url: str
    driver: str | None = None
    user: str | None = None
    password: str | None = None

    def properties(self) -> dict[str, str]:
        """Connection properties for Spark's JDBC reader and writer."""
        props = {}
        if self.driver:
            props["driver"] = self.driver
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        return props


def settings_from_conf(spark: SparkSession, prefix: str = CONF_PREFIX) -> JdbcSettings:
    """Read ``<prefix>.url`` (required), ``.driver``, ``.user`` and
    ``.password`` from the session configuration."""
    url = spark.conf.get(f"{prefix}.url", None)
    if not url:
        raise RuntimeError(f"set {prefix}.url in the session configuration")
    return JdbcSettings(url=url, driver=spark.conf.get(f"{prefix}.driver", None),
                        user=spark.conf.get(f"{prefix}.user", None),
                        password=spark.conf.get(f"{prefix}.password", None))


def read_table(spark: SparkSession, settings: JdbcSettings, table: str) -> DataFrame:
    """A whole table over one connection."""
    return spark.read.jdbc(settings.url, table, properties=settings.properties())


def read_table_parallel(spark: SparkSession, settings: JdbcSettings, table: str,
                        column: str, num_partitions: int = 8) -> DataFrame:
    """A table read by ``num_partitions`` concurrent queries, each taking a
    stride of ``column`` between its current minimum and maximum.

    The bounds come from one MIN/MAX query pushed down to the database
    (quoted in its own dialect); they only shape the strides, every row is
    read whatever its value.
    """
    whole = (spark.read.format("jdbc").option("url", settings.url).option("dbtable", table)
             .option("pushDownAggregate", "true").options(**settings.properties()).load())
    bounds = whole.agg(F.min(column), F.max(column)).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return read_table(spark, settings, table)
    return spark.read.jdbc(settings.url, table, column=column, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=max(1, num_partitions),
                           properties=settings.properties())


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Databases that fold unquoted names to upper case return DEPTNO;
    give such columns their lower-case names."""
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
