"""Running per-day video counts and each city's top videos from a stream of
access rows.

The counts live in Spark's streaming state (in the checkpoint). Every
micro-batch writes out the counts it changed (see :mod:`trafficlens.streaming.totals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.plans.reports import city_top
from trafficlens.schemas import ACCESS
from trafficlens.streaming.totals import RunningTotals


def access_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Access rows from Parquet files arriving in ``source_dir``, oldest
    first; ``files_per_batch`` caps the files of one micro-batch."""
    reader = spark.readStream.schema(ACCESS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


VIEWS = (["day", "cms_id"], "day string, cms_id bigint, times bigint")
CITY_VIEWS = (["day", "city", "cms_id"], "day string, city string, cms_id bigint, times bigint")


def _start(counts: DataFrame, totals: RunningTotals, checkpoint_dir: str, until_caught_up: bool):
    w = (counts.writeStream.outputMode("update").foreachBatch(totals.write)
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if until_caught_up else w.trigger(processingTime="1 minute")
    return w.start()


def run_daily_video_views(spark: SparkSession, source_dir: str, sink_dir: str,
                          checkpoint_dir: str, files_per_batch: int | None = None,
                          until_caught_up: bool = True):
    """Keep hits per (day, cms_id) of video rows; returns the query."""
    rows = access_stream(spark, source_dir, files_per_batch)
    counts = (rows.where(F.col("cms_type") == F.lit("video"))
              .groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times")))
    return _start(counts, RunningTotals(spark, sink_dir, *VIEWS), checkpoint_dir, until_caught_up)


def run_city_video_views(spark: SparkSession, source_dir: str, sink_dir: str,
                         checkpoint_dir: str, files_per_batch: int | None = None,
                         until_caught_up: bool = True):
    """Keep hits per (day, city, cms_id) of video rows; returns the query."""
    rows = access_stream(spark, source_dir, files_per_batch)
    counts = (rows.where(F.col("cms_type") == F.lit("video"))
              .groupBy("day", "city", "cms_id").agg(F.count(F.lit(1)).alias("times")))
    return _start(counts, RunningTotals(spark, sink_dir, *CITY_VIEWS), checkpoint_dir, until_caught_up)


def read_daily_video_views(spark: SparkSession, sink_dir: str) -> DataFrame:
    return RunningTotals(spark, sink_dir, *VIEWS).read()


def read_city_top_videos(spark: SparkSession, sink_dir: str, n: int = 3) -> DataFrame:
    counts = RunningTotals(spark, sink_dir, *CITY_VIEWS).read()
    return city_top(counts, n).select("day", "city", "cms_id", "times", "times_rank")
