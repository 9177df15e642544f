"""Runnable jobs: format, clean, ingest, daily reports, backfill, compaction
and export. Each takes its paths and settings as arguments; ``main`` offers
them on the command line:

    spark-submit --py-files trafficlens.zip trafficlens/plans/jobs.py format <input> <output> [--zone Z]
    spark-submit --py-files trafficlens.zip trafficlens/plans/jobs.py clean <input> <output> --ranges <path>
    spark-submit --py-files trafficlens.zip trafficlens/plans/jobs.py ingest <input> <output> --ranges <path>
    spark-submit --py-files trafficlens.zip trafficlens/plans/jobs.py intake <input> <folder> --ranges <path>
    spark-submit --py-files trafficlens.zip trafficlens/plans/jobs.py report <input> <day> --target <folder>
    spark-submit --py-files trafficlens.zip trafficlens/plans/jobs.py backfill <input> --progress <folder>
"""

from __future__ import annotations

import argparse
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import logtime, weblog
from trafficlens.operators.iprange import flatten_ranges
from trafficlens.plans.publish import JdbcReportTarget, ParquetReportTarget
from trafficlens.plans.reports import CITY_TOP_N, DEFAULT_DAY, check_day, city_top, video_rows
from trafficlens.schemas import ACCESS, ACCESS_COLUMNS, CITY_TABLE, TRAFFIC_TABLE, VIEWS_TABLE
from trafficlens.session import CLUSTER_CONF, build_session, scratch_path
from trafficlens.sinks.files import write_by_day, write_json_lines, write_one_file_per_day
from trafficlens.sources.files import access_table
from trafficlens.sources.jdbc import settings_from_conf
from trafficlens.tables import read_table, table_path
from trafficlens.plans import intake
from trafficlens.plans import weblog as weblog_plan


def _lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Lines from text files, or from the ``column`` of a Parquet dataset."""
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select(F.col(column).alias("line"))
    return spark.read.text(path).select(F.col("value").alias("line"))


# Format, clean and ingest ---------------------------------------------------

def _require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail before writing anything when an output folder already exists."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(conf).exists(p):
            raise FileExistsError(f"output already exists: {path}")


def _run_name() -> str:
    """Names that sort by time and never repeat."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@contextmanager
def parsed_once(parsed: DataFrame):
    """``parsed`` kept on the executors' disks while its outputs are written, so that the
    input is read and parsed once for all of them. What a lost executor held is parsed again."""
    parsed.persist(StorageLevel.DISK_ONLY)
    try:
        yield parsed
    finally:
        parsed.unpersist()


def run_format(spark: SparkSession, input_path: str, output_path: str, rejects_path: str,
               zone: str = logtime.DEFAULT_ZONE) -> None:
    """Raw server lines → headerless TSV at ``output_path`` and rejected
    lines with reasons at ``rejects_path``; neither may exist yet."""
    _require_absent(spark, output_path, rejects_path)
    with parsed_once(weblog_plan.parse_for_format(_lines(spark, input_path), zone=zone)) as parsed:
        weblog_plan.set_aside(parsed).write.mode("errorifexists").parquet(rejects_path)
        weblog_plan.formatted_lines(parsed).write.mode("errorifexists").text(output_path)


def _write_access(parsed: DataFrame, ranges_path: str, output_path: str, rejects_path: str,
                  replace_days_only: bool, files_per_day: int | None) -> None:
    """Write parsed lines to the access table, and those set aside to a new folder below ``rejects_path``."""
    blocks = flatten_ranges(parsed.sparkSession.read.parquet(ranges_path))
    with parsed_once(parsed):
        access, rejects = weblog_plan.split_parsed(parsed, blocks)
        rejects.write.mode("errorifexists").parquet(f"{rejects_path}/run={_run_name()}")
        write_by_day(access, output_path, replace_days_only, files_per_day)


def run_clean(spark: SparkSession, input_path: str, output_path: str, ranges_path: str,
              rejects_path: str, prefix: str = weblog.DEFAULT_SITE_PREFIX,
              replace_days_only: bool = False, files_per_day: int | None = None) -> None:
    """TSV lines → the day-partitioned access table. The whole table is
    replaced unless ``replace_days_only``; each run adds its rejects to
    ``rejects_path`` as a folder of its own, read back as column ``run``."""
    _write_access(weblog_plan.parse_formatted_lines(_lines(spark, input_path), prefix=prefix),
                  ranges_path, output_path, rejects_path, replace_days_only, files_per_day)


def run_ingest(spark: SparkSession, input_path: str, output_path: str, ranges_path: str,
               rejects_path: str, zone: str = logtime.DEFAULT_ZONE,
               prefix: str = weblog.DEFAULT_SITE_PREFIX, replace_days_only: bool = False,
               files_per_day: int | None = None) -> None:
    """Raw server lines → the day-partitioned access table in one job;
    each run adds its rejects (with stage and reason) to ``rejects_path`` as a
    folder of its own, read back as column ``run``."""
    _write_access(weblog_plan.parse_raw_lines(_lines(spark, input_path), zone=zone, prefix=prefix).drop("formatted"),
                  ranges_path, output_path, rejects_path, replace_days_only, files_per_day)


def format_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the format job over ``access_log``; the lines in the text files it wrote."""
    out = scratch_path(spark, "formatted")
    run_format(spark, table_path(base_dir, "access_log"), f"{out}/lines", f"{out}/rejects")
    return spark.read.option("lineSep", "\n").text(f"{out}/lines").select(F.col("value").alias("line"))


def clean_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the clean job over ``formatted_log``; the access table it wrote."""
    out = scratch_path(spark, "cleaned")
    run_clean(spark, table_path(base_dir, "formatted_log"), f"{out}/access", table_path(base_dir, "ip_ranges"), f"{out}/rejects")
    return access_table(spark, f"{out}/access").select(*ACCESS_COLUMNS)


def raw_log_to_access_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the ingest job over ``access_log``; the access table it wrote."""
    out = scratch_path(spark, "ingested")
    run_ingest(spark, table_path(base_dir, "access_log"), f"{out}/access", table_path(base_dir, "ip_ranges"), f"{out}/rejects")
    return access_table(spark, f"{out}/access").select(*ACCESS_COLUMNS)


# Daily reports --------------------------------------------------------------

def publish_days(access: DataFrame, days: list[str], target, city_top_n: int = CITY_TOP_N) -> dict[str, int]:
    """Compute the three reports for ``days`` and replace those days in ``target``;
    returns the rows written per table. The days' rows are read once, to hits and
    bytes per city and video, from which all three follow."""
    counts = (video_rows(access.where(F.col("day").isin(days))).groupBy("day", "city", "cms_id")
              .agg(F.count(F.lit(1)).alias("times"), F.sum("traffic").cast("bigint").alias("traffics"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return publish_counts(counts, days, target, city_top_n)
    finally:
        counts.unpersist()


def publish_counts(counts: DataFrame, days: list[str], target, city_top_n: int = CITY_TOP_N) -> dict[str, int]:
    """Replace ``days`` in the three reports of ``target`` from ``counts(day, city, cms_id,
    times, traffics)``, one row per day, city and video; returns the rows written per table."""
    per_video = counts.groupBy("day", "cms_id")
    reports = {VIEWS_TABLE: per_video.agg(F.sum("times").alias("times")),
               CITY_TABLE: city_top(counts.drop("traffics"), city_top_n).select("day", "cms_id", "city", "times", "times_rank"),
               TRAFFIC_TABLE: per_video.agg(F.sum("traffics").alias("traffics"))}
    with ThreadPoolExecutor(target.writers) as writers:
        written = writers.map(lambda name: target.replace(name, reports[name], days), reports)
        return dict(zip(reports, written, strict=True))


def run_daily_reports(spark: SparkSession, input_path: str, day: str, target) -> DataFrame:
    """Publish the three reports of ``day``; returns rows written per table."""
    check_day(day)
    written = publish_days(access_table(spark, input_path), [day], target)
    return spark.createDataFrame([(t, day, n) for t, n in written.items()],
                                 "table_name string, day string, rows_written bigint")


def _finished_days(spark: SparkSession, progress_dir: str) -> set[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(progress_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return set()
    return {r[0] for r in spark.read.schema("day string").parquet(progress_dir).collect()}


def run_backfill(spark: SparkSession, input_path: str, target, progress_dir: str,
                 days_per_batch: int = 14, stop_after_batches: int | None = None) -> list[str]:
    """Publish the reports for every day present, a batch of days at a time.

    Finished days are recorded in ``progress_dir`` after their batch is
    published; a restart skips them and redoes the rest, and since each
    publication replaces whole days, a batch interrupted half-way is simply
    replaced again. Days that are not eight digits cannot be published and
    are returned.
    """
    access = access_table(spark, input_path)
    days = sorted((r[0] for r in access.select("day").distinct().collect()), key=str)
    valid = [d for d in days if d is not None and re.fullmatch(r"[0-9]{8}", d)]
    skipped = [d for d in days if d not in valid]
    done = _finished_days(spark, progress_dir)
    pending = [d for d in valid if d not in done]
    for n, start in enumerate(range(0, len(pending), days_per_batch)):
        if stop_after_batches is not None and n >= stop_after_batches:
            raise RuntimeError(f"stopped after {n} batches")
        batch = pending[start:start + days_per_batch]
        publish_days(access, batch, target)
        (spark.createDataFrame([(d,) for d in batch], "day string").coalesce(1)
         .write.mode("errorifexists").parquet(f"{progress_dir}/batch-{uuid.uuid4().hex}"))
    return skipped


def _all_published(skipped: list[str | None]) -> None:
    if skipped:
        raise ValueError(f"all other days are published, but these are no yyyyMMdd dates: {skipped}")


def report_target(spark: SparkSession, folder: str | None):
    """Parquet folders under ``folder``, else the database named in the
    session configuration."""
    return ParquetReportTarget(folder) if folder else JdbcReportTarget(settings_from_conf(spark))


# Queries that run a job on the stored tables -------------------------------

def daily_report_run(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Publish the reports of ``day`` to fresh Parquet targets in the
    checkpoint folder; rows written per target table."""
    target = ParquetReportTarget(scratch_path(spark, "reports"))
    return run_daily_reports(spark, table_path(base_dir, "access_facts"), day, target)


def backfill_daily_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill every day into fresh Parquet targets and read the views and
    traffic reports back as one table."""
    root = scratch_path(spark, "backfill")
    target = ParquetReportTarget(f"{root}/reports")
    _all_published(run_backfill(spark, table_path(base_dir, "access_facts"), target, f"{root}/progress"))
    views = target.read(spark, VIEWS_TABLE)
    traffic = target.read(spark, TRAFFIC_TABLE)
    return views.join(traffic, ["day", "cms_id"], "full").select(
        "day", "cms_id", F.coalesce("times", F.lit(0)).alias("times"),
        F.coalesce("traffics", F.lit(0)).alias("traffics"))


def users_to_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export user names and colours as JSON lines; returns the lines."""
    out = scratch_path(spark, "users_json")
    write_json_lines(read_table(spark, base_dir, "users").select("name", "favorite_color"), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def day_file_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows and data files per day of a day-partitioned table."""
    files = (spark.read.schema(ACCESS).parquet(path)
             .select("day", F.input_file_name().alias("_file")))
    per_file = files.groupBy("day", "_file").agg(F.count(F.lit(1)).alias("_rows"))
    return per_file.groupBy("day").agg(F.sum("_rows").cast("bigint").alias("rows"),
                                       F.count(F.lit(1)).cast("int").alias("files"))


def compact_day_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the access table with one file per day; rows and files per day."""
    out = scratch_path(spark, "compacted")
    write_one_file_per_day(read_table(spark, base_dir, "access_facts"), out)
    return day_file_counts(spark, out)


def main(argv: list[str] | None = None) -> None:
    """Command-line entry: ``format``, ``clean``, ``ingest``, ``report`` or
    ``backfill`` with their paths and options (see the module docstring)."""
    parser = argparse.ArgumentParser(prog="trafficlens.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    f = sub.add_parser("format")
    f.add_argument("input"); f.add_argument("output")
    f.add_argument("--rejects"); f.add_argument("--zone", default=logtime.DEFAULT_ZONE)
    for name in ("clean", "ingest"):
        c = sub.add_parser(name)
        c.add_argument("input"); c.add_argument("output")
        c.add_argument("--ranges", required=True); c.add_argument("--rejects")
        c.add_argument("--prefix", default=weblog.DEFAULT_SITE_PREFIX)
        c.add_argument("--zone", default=logtime.DEFAULT_ZONE)
        c.add_argument("--replace-days-only", action="store_true")
        c.add_argument("--files-per-day", type=int)
    i = sub.add_parser("intake")
    i.add_argument("input"); i.add_argument("folder"); i.add_argument("--ranges", required=True)
    r = sub.add_parser("report")
    r.add_argument("input"); r.add_argument("day"); r.add_argument("--target")
    b = sub.add_parser("backfill")
    b.add_argument("input"); b.add_argument("--target"); b.add_argument("--progress", required=True)
    args = parser.parse_args(argv)
    spark = build_session(f"trafficlens-{args.job}")
    submitted = spark.sparkContext.getConf()
    for key, value in CLUSTER_CONF.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
    rejects = getattr(args, "rejects", None) or f"{getattr(args, 'output', '')}_rejects"
    if args.job == "format":
        run_format(spark, args.input, args.output, rejects, args.zone)
    elif args.job == "clean":
        run_clean(spark, args.input, args.output, args.ranges, rejects, args.prefix,
                  args.replace_days_only, args.files_per_day)
    elif args.job == "ingest":
        run_ingest(spark, args.input, args.output, args.ranges, rejects, args.zone, args.prefix,
                   args.replace_days_only, args.files_per_day)
    elif args.job == "intake":
        taken = intake.taken_lines(args.folder)
        intake.take_in(spark, spark.read.parquet(args.input), spark.read.parquet(args.ranges), taken)
        intake.receipts(taken.read(spark)).orderBy("source_file").show(1000, truncate=False)
    elif args.job == "report":
        run_daily_reports(spark, args.input, args.day, report_target(spark, args.target)).show()
    elif args.job == "backfill":
        _all_published(run_backfill(spark, args.input, report_target(spark, args.target), args.progress))


if __name__ == "__main__":
    main()
