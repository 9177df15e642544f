"""Where daily reports are published: Parquet folders or a database.

Both targets replace whole days: after publishing days D1..Dk a table holds
exactly the new rows for those days and its earlier rows for all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.schemas import REPORT_SCHEMAS
from trafficlens.sinks import jdbc as jdbc_sink
from trafficlens.sinks.versioned import VersionedTable
from trafficlens.sources.jdbc import JdbcSettings, lowercase_columns
from trafficlens.sources.jdbc import read_table as jdbc_read


class ParquetReportTarget:
    """Each report is a versioned Parquet table below ``<root>/<table>``, whose
    days are swapped in one step."""

    writers = 3  # reports that may be written at the same time

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(f"{self.root}/{name}", REPORT_SCHEMAS[name])

    def replace(self, table: str, df: DataFrame, days: list[str]) -> int:
        """Make ``table`` hold exactly ``df``'s rows for ``days``; returns
        the rows now published for those days."""
        self._table(table).replace(df, days)
        return self.read(df.sparkSession, table).where(F.col("day").isin(days)).count()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The whole report table (empty when nothing was published yet)."""
        return self._table(table).read(spark)


class JdbcReportTarget:
    """Each report is a database table; a batch of days is swapped in one
    transaction."""

    writers = 1

    def __init__(self, settings: JdbcSettings):
        self.settings = settings

    def replace(self, table: str, df: DataFrame, days: list[str]) -> int:
        return jdbc_sink.replace_days(df, self.settings, table, days)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        schema = REPORT_SCHEMAS[table]
        df = lowercase_columns(jdbc_read(spark, self.settings, table))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
