"""The nightly run over newly collected log lines, and weekly reports that grow with it.

Everything is kept in versioned tables, each part of which is replaced in one step.
A run that is repeated, or resumed after a stop, replaces its own parts and so
neither loses nor doubles rows. Each run also stores the counts that its own rows
contribute. Reports are merged from these, so a run never reads earlier rows again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import logtime, weblog
from trafficlens.operators.iprange import flatten_ranges
from trafficlens.plans.jobs import publish_counts
from trafficlens.plans.publish import ParquetReportTarget
from trafficlens.plans.rawlog import arrival_day, distinct_lines
from trafficlens.plans.reports import VIDEO, video_rows
from trafficlens.plans.weblog import parse_raw_lines, split_parsed
from trafficlens.schemas import ACCESS, REJECTS
from trafficlens.session import discard, scratch_path, store, track
from trafficlens.sinks.versioned import VersionedTable
from trafficlens.tables import read_table

_RUN_DAY = T.StructField("run_day", T.StringType())
#: What a run did to each day that gained rows.
RUNS = T.StructType([_RUN_DAY, T.StructField("day", T.StringType())] + [
    T.StructField(name, T.LongType()) for name in ("new_rows", "day_rows", "videos", "times", "traffics")])
#: What the rows of one run add to each day: rows per city and video (NULL for other content).
COUNTS = T.StructType([
    T.StructField("day", T.StringType()), T.StructField("city", T.StringType()),
    *[T.StructField(name, T.LongType()) for name in ("cms_id", "times", "traffics")], _RUN_DAY])
#: What the rows of one run add to each week: hits and bytes per video and visitor.
WEEKLY = T.StructType([
    T.StructField("week", T.StringType()), T.StructField("cms_id", T.LongType()), T.StructField("ip", T.StringType()),
    T.StructField("times", T.LongType()), T.StructField("traffics", T.LongType()), _RUN_DAY])


class LogStore:
    """The tables that nightly runs keep below ``root``: formatted lines as text,
    access rows, rejected lines, counts, the three reports, and one record per run."""

    def __init__(self, root: str):
        self.formatted = VersionedTable(f"{root}/formatted", T.StructType([
            T.StructField("value", T.StringType()), _RUN_DAY]), "run_day", file_format="text")
        self.access = VersionedTable(f"{root}/access", T.StructType([*ACCESS.fields, _RUN_DAY]), "run_day", ("day",))
        self.rejects = VersionedTable(f"{root}/rejects", T.StructType([*REJECTS.fields, _RUN_DAY]), "run_day")
        self.counts = VersionedTable(f"{root}/counts", COUNTS, "run_day")
        self.runs = VersionedTable(f"{root}/runs", RUNS, "run_day")
        self.reports = ParquetReportTarget(f"{root}/reports")


def run_night(spark: SparkSession, lines: DataFrame, blocks: DataFrame, run_day: str, kept: LogStore,
              zone: str = logtime.DEFAULT_ZONE, prefix: str = weblog.DEFAULT_SITE_PREFIX) -> None:
    """Add the ``lines`` collected on ``run_day`` to the access table and publish the
    reports of every day that gained rows, from the counts of all runs so far. Cities
    come from the flattened ranges ``blocks``.

    Lines are parsed once. The record of the run is written last, so a run
    without one has to be repeated.
    """
    parsed, path = store(parse_raw_lines(distinct_lines(lines), zone=zone, prefix=prefix))
    access, rejects = split_parsed(parsed, blocks)
    this_run = F.lit(run_day).alias("run_day")
    outputs = [(kept.formatted, parsed.where("formatted IS NOT NULL").select(F.col("formatted").alias("value"), this_run)),
               (kept.rejects, rejects.select("*", this_run)),
               (kept.access, access.select("*", this_run).hint("rebalance", "day"))]
    with ThreadPoolExecutor(len(outputs)) as writers:
        list(writers.map(lambda output: output[0].replace(output[1], [run_day]), outputs))
    discard(spark, path)

    video = F.col("cms_type") == VIDEO
    gained = kept.access.read(spark).where(F.col("run_day") == run_day).groupBy(
        "day", "city", F.when(video, F.col("cms_id")).alias("cms_id")).agg(
        F.count(F.lit(1)).alias("times"), F.sum("traffic").cast("bigint").alias("traffics"))
    kept.counts.replace(gained.select("*", this_run), [run_day])

    counts = kept.counts.read(spark).where(F.col("run_day") <= run_day)
    days = [row.day for row in counts.where(F.col("run_day") == run_day).select("day").distinct().collect()]
    touched, path = store(counts.where(F.col("day").isin(days)).groupBy("day", "city", "cms_id").agg(
        F.sum("times").alias("times"), F.sum("traffics").alias("traffics"),
        F.sum(F.when(F.col("run_day") == run_day, F.col("times")).otherwise(0)).alias("new_rows")))
    videos = F.col("cms_id").isNotNull()
    publish_counts(touched.where(videos).drop("new_rows"), days, kept.reports)
    per_video = touched.groupBy("day", "cms_id").agg(*[F.sum(c).alias(c) for c in ("times", "traffics", "new_rows")])
    record = per_video.groupBy("day").agg(
        F.sum("new_rows").alias("new_rows"), F.sum("times").alias("day_rows"), F.count("cms_id").alias("videos"),
        F.sum(F.when(videos, F.col("times")).otherwise(0)).alias("times"),
        F.sum(F.when(videos, F.col("traffics")).otherwise(0)).alias("traffics"))
    kept.runs.replace(record.select("*", this_run), [run_day])
    discard(spark, path)


@contextmanager
def collected_by_day(spark: SparkSession, raw: DataFrame):
    """``(collection day, its lines)`` for each day in ``raw``, oldest first. The lines are
    dealt out by day once, so that a run reads only its own."""
    by_day = track(scratch_path(spark, "collected"))
    (raw.withColumn("run_day", arrival_day(F.col("source_file"))).where("run_day <> ''")
     .hint("rebalance", "run_day").write.partitionBy("run_day").parquet(by_day))
    collected = spark.read.schema(T.StructType([*raw.schema.fields, _RUN_DAY])).parquet(by_day)
    days = sorted(row.run_day for row in collected.select("run_day").distinct().collect())
    yield [(day, collected.where(F.col("run_day") == day).drop("run_day")) for day in days]
    discard(spark, by_day)


def run_nights(spark: SparkSession, raw: DataFrame, ranges: DataFrame, kept: LogStore) -> None:
    """One nightly run for each collection day in ``raw``, oldest first, leaving out
    those that finished earlier."""
    finished, blocks = kept.runs.parts(spark), flatten_ranges(ranges)
    with collected_by_day(spark, raw) as nights:
        for run_day, lines in nights:
            if run_day not in finished:
                run_night(spark, lines, blocks, run_day, kept)


def add_to_weeks(lines: DataFrame, run_day: str, figures: VersionedTable,
                 zone: str = logtime.DEFAULT_ZONE, prefix: str = weblog.DEFAULT_SITE_PREFIX) -> None:
    """Store what the ``lines`` collected on ``run_day`` add to each week, in place of
    what an earlier run of that day stored. Weeks begin on Monday and follow the line's own time."""
    rows = video_rows(parse_raw_lines(distinct_lines(lines), zone=zone, prefix=prefix).where("reject_reason IS NULL"))
    monday = F.date_sub(F.next_day(F.to_date("day", "yyyyMMdd"), "Mon"), 7)
    added = (rows.where(F.col("day") != logtime.UNKNOWN_DAY)
             .groupBy(F.date_format(monday, "yyyyMMdd").alias("week"), "cms_id", "ip")
             .agg(F.count(F.lit(1)).alias("times"), F.sum("traffic").cast("bigint").alias("traffics")))
    figures.replace(added.select("*", F.lit(run_day).alias("run_day")), [run_day])


def weekly_report(figures: DataFrame) -> DataFrame:
    """``(week, cms_id, times, traffics, visitors)`` from the figures of all runs. A visitor
    counts once a week, however many runs saw it."""
    sums = F.sum("times").alias("times"), F.sum("traffics").alias("traffics")
    return (figures.groupBy("week", "cms_id", "ip").agg(*sums)
            .groupBy("week", "cms_id").agg(*sums, F.count(F.lit(1)).alias("visitors")))


# Queries over stored tables -------------------------------------------------

def nightly_log_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run every collection day of the log into fresh tables in the checkpoint
    folder; what each run did to each day."""
    kept = LogStore(scratch_path(spark, "nightly"))
    run_nights(spark, read_table(spark, base_dir, "access_log"), read_table(spark, base_dir, "ip_ranges"), kept)
    return kept.runs.read(spark)


def weekly_video_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits, bytes and visitors of each video per week, added up from one run per collection day."""
    figures = VersionedTable(scratch_path(spark, "weekly"), WEEKLY, "run_day")
    with collected_by_day(spark, read_table(spark, base_dir, "access_log")) as nights:
        for run_day, lines in nights:
            add_to_weeks(lines, run_day, figures)
    return weekly_report(figures.read(spark))
