"""Publishing report rows to a relational database.

Rows are written by Spark's JDBC writer from the executors, in batches and
over a bounded number of connections, into a staging table. The day swap is
then one transaction on one connection: delete the day's rows, copy the
staged rows, commit. Readers never see a half-written or doubled day, and
errors propagate instead of being printed and swallowed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trafficlens.sources.jdbc import JdbcSettings

def _key_types(key_cols: list[str]) -> str:
    """Column types for key columns compared in SQL: short VARCHARs (some
    databases create long text as CLOB, which cannot be compared). Other
    columns keep the database dialect's own types."""
    return ", ".join(f"{c} VARCHAR(64)" for c in key_cols)


def append(df: DataFrame, settings: JdbcSettings, table: str, batch_size: int = 1000,
           max_connections: int = 8) -> None:
    """Append rows in batches over at most ``max_connections`` connections."""
    (df.write.mode("append").option("batchsize", batch_size)
     .option("numPartitions", max_connections)
     .jdbc(settings.url, table, properties=settings.properties()))


def _connection(spark: SparkSession, settings: JdbcSettings):
    """One driver-side connection for the short swap transaction."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in settings.properties().items():
        props.setProperty(key, value)
    if settings.driver:
        jvm.java.lang.Class.forName(settings.driver)
    return jvm.java.sql.DriverManager.getConnection(settings.url, props)


def _dialect(spark: SparkSession, url: str):
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)


def replace_statements(spark: SparkSession, url: str, table: str, staging: str, columns: list[str],
                       day_col: str, days: int) -> tuple[str, str]:
    """The DELETE (with a mark for each day) and INSERT that replace days,
    with column names quoted as the URL's database wants them."""
    quote = _dialect(spark, url).quoteIdentifier
    cols = ", ".join(quote(c) for c in columns)
    return (f"DELETE FROM {table} WHERE {quote(day_col)} IN ({', '.join('?' * days)})",
            f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")


def _table_exists(conn, table: str) -> bool:
    """Whether the connection's own schema has the table."""
    meta = conn.getMetaData()
    for candidate in (table, table.upper(), table.lower()):
        if meta.getTables(conn.getCatalog(), conn.getSchema(), candidate, None).next():
            return True
    return False


def replace_days(df: DataFrame, settings: JdbcSettings, table: str, days: list[str],
                 day_col: str = "day", batch_size: int = 1000, max_connections: int = 8) -> int:
    """Make ``table`` hold exactly ``df``'s rows for each of ``days`` and its
    earlier rows for every other day. Returns the number of rows inserted."""
    spark = df.sparkSession
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    key_types = _key_types([day_col])
    (df.write.mode("overwrite").option("batchsize", batch_size)
     .option("numPartitions", max_connections)
     .option("createTableColumnTypes", key_types)
     .jdbc(settings.url, staging, properties=settings.properties()))
    conn = _connection(spark, settings)
    try:
        if not _table_exists(conn, table):
            (df.limit(0).write.mode("append").option("createTableColumnTypes", key_types)
             .jdbc(settings.url, table, properties=settings.properties()))
        conn.setAutoCommit(False)
        try:
            delete_days, insert = replace_statements(spark, settings.url, table, staging, df.columns, day_col, len(days))
            delete = conn.prepareStatement(delete_days)
            for i, d in enumerate(days, start=1):
                delete.setString(i, d)
            delete.executeUpdate()
            delete.close()
            stmt = conn.createStatement()
            inserted = stmt.executeUpdate(insert)
            stmt.close()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
    finally:
        try:
            conn.setAutoCommit(True)
            drop = conn.createStatement()
            drop.executeUpdate(f"DROP TABLE {staging}")
            drop.close()
        finally:
            conn.close()
    return int(inserted)
