"""File sinks for the access table and its exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.broadcast import broadcast_if_small


def write_tsv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Tab-joined lines without header or quoting; fails if ``path`` exists.
    NULL fields are written as empty text so columns never shift."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_json_lines(df: DataFrame, path: str, replace: bool = False) -> None:
    """JSON objects one per line, keys in column order; NULL fields are left
    out. Replaces ``path`` only when asked, else fails if it exists."""
    df.write.mode("overwrite" if replace else "errorifexists").json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet at ``path``; by default fails if it exists. A folder named
    ``key=value`` becomes a column when its parent is read."""
    df.write.mode(mode).parquet(path)


def _row_hash(df: DataFrame) -> F.Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def write_by_day(df: DataFrame, path: str, replace_days_only: bool = False,
                 files_per_day: int | None = None, max_records_per_file: int | None = None,
                 day_col: str = "day") -> None:
    """Write ``df`` as Parquet partitioned by ``day_col``.

    By default the whole table at ``path`` is replaced; with
    ``replace_days_only`` only the days present in ``df`` are. With
    ``files_per_day`` rows are spread by a hash of their content over that
    many writers per day, bounding the files per day while large days are
    still written in parallel. Without it, a rebalance lets adaptive
    execution size the writers from the data.
    """
    if files_per_day:
        slot = F.pmod(_row_hash(df), F.lit(files_per_day))
        out = df.repartition(F.col(day_col), slot)
    else:
        out = df.hint("rebalance", day_col)
    writer = out.write.mode("overwrite").partitionBy(day_col)
    if replace_days_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def write_one_file_per_day(df: DataFrame, path: str, rows_per_file: int | None = None,
                           day_col: str = "day") -> None:
    """Rewrite ``df`` partitioned by day with one file per day, or, with
    ``rows_per_file``, about ceil(rows/rows_per_file) files for each day."""
    if rows_per_file is None:
        df.repartition(F.col(day_col)).write.mode("overwrite").partitionBy(day_col).parquet(path)
        return
    sizes = df.groupBy(day_col).agg(F.count(F.lit(1)).alias("_rows"))
    files = F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file)))
    sized = df.join(broadcast_if_small(sizes.select(day_col, files.alias("_files"))), day_col)
    slot = F.pmod(_row_hash(df), F.col("_files"))
    (sized.repartition(F.col(day_col), slot).drop("_files")
     .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
     .partitionBy(day_col).parquet(path))


def replace_day_folder(df: DataFrame, table_root: str, day: str, day_col: str = "day") -> str | None:
    """Replace the ``day_col=day`` folder of a day-partitioned Parquet table
    with ``df``'s rows for that day, leaving every other day's files alone.

    The new rows are written to a staging folder inside the table (names
    starting with ``_`` are ignored by readers), then swapped in with two
    renames. The previous folder is kept beside the table as ``_retired-…``
    for rollback; its path is returned. If the second rename fails, the old
    day is put back. Between the two, a reader finds no rows for the day; where
    that matters, publish through a table with manifests, as
    ``plans.publish.ParquetReportTarget`` does. An empty ``df`` leaves the day
    with no rows.
    """
    from trafficlens.plans.reports import check_day
    check_day(day)
    spark = df.sparkSession
    token = uuid.uuid4().hex
    root = table_root.rstrip("/")
    staging = f"{root}/_staging-{token}"
    rows = df.where(F.col(day_col) == F.lit(day)).drop(day_col) if day_col in df.columns else df
    rows.write.mode("errorifexists").parquet(staging)
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    path_cls = jvm.org.apache.hadoop.fs.Path
    target = path_cls(f"{root}/{day_col}={day}")
    fs = target.getFileSystem(hconf)
    retired = None
    if fs.exists(target):
        retired = f"{root}/_retired-{token}-{day_col}-{day}"
        if not fs.rename(target, path_cls(retired)):
            raise RuntimeError(f"could not move aside {target}")
    if not fs.rename(path_cls(staging), target):
        if retired:
            fs.rename(path_cls(retired), target)
        raise RuntimeError(f"could not move {staging} into place")
    return retired
