"""The daily video reports and related views over the access table.

Report 1 counts hits per video for one day, report 2 keeps the three
most-viewed videos of each city for that day, report 3 sums bytes per video.
All three read only the video rows of one day: with the access table stored
partitioned by day, the day filter prunes folders and the type filter is
pushed into the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.ranking import top_n_per_group
from trafficlens.tables import read_table

VIDEO = "video"
DEFAULT_DAY = "20170511"
CITY_TOP_N = 3


def check_day(day: str) -> str:
    """A report day must be eight digits (yyyyMMdd) before it names a folder
    or a row set."""
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{8}", day):
        raise ValueError(f"day must be eight digits yyyyMMdd, got {day!r}")
    return day


def video_rows(access: DataFrame, day: str | None = None, cms_type: str = VIDEO) -> DataFrame:
    """Rows of one content type (case-sensitive), optionally of one day."""
    cond = F.col("cms_type") == F.lit(cms_type)
    if day is not None:
        cond = (F.col("day") == F.lit(check_day(day))) & cond
    return access.where(cond)


def daily_views(rows: DataFrame) -> DataFrame:
    """Hits per (day, cms_id): ``[day, cms_id, times]``."""
    return rows.groupBy("day", "cms_id").agg(F.count(F.lit(1)).alias("times"))


def daily_traffic(rows: DataFrame) -> DataFrame:
    """Bytes per (day, cms_id): ``[day, cms_id, traffics]``."""
    return rows.groupBy("day", "cms_id").agg(F.sum("traffic").cast("bigint").alias("traffics"))


def city_views(rows: DataFrame) -> DataFrame:
    """Hits per (day, city, cms_id): ``[day, city, cms_id, times]``; NULL
    city is a group of its own."""
    return rows.groupBy("day", "city", "cms_id").agg(F.count(F.lit(1)).alias("times"))


def city_top(counts: DataFrame, n: int = CITY_TOP_N) -> DataFrame:
    """The ``n`` most-viewed videos per (day, city), ties to the smaller id."""
    return top_n_per_group(counts, ["day", "city"],
                           [F.col("times").desc(), F.col("cms_id").asc()], n, "times_rank")


def views_report(access: DataFrame, day: str) -> DataFrame:
    """Report 1 for ``day``: every video's hits, most viewed first."""
    return (daily_views(video_rows(access, day))
            .orderBy(F.col("times").desc(), F.col("cms_id").asc()))


def traffic_report(access: DataFrame, day: str) -> DataFrame:
    """Report 3 for ``day``: every video's bytes, largest first."""
    return (daily_traffic(video_rows(access, day))
            .orderBy(F.col("traffics").desc(), F.col("cms_id").asc()))


def city_report(access: DataFrame, day: str, n: int = CITY_TOP_N) -> DataFrame:
    """Report 2 for ``day``: ``[day, cms_id, city, times, times_rank]``."""
    return city_top(city_views(video_rows(access, day)), n).select(
        "day", "cms_id", "city", "times", "times_rank")


# Report 1 as SQL text over a temporary view; day and type are parameters,
# never pasted into the text.
VIEWS_REPORT_SQL = """
SELECT day, cms_id, count(1) AS times
FROM access_rows
WHERE day = :day AND cms_type = :cms_type
GROUP BY day, cms_id
ORDER BY times DESC, cms_id
"""


def views_report_sql(access: DataFrame, day: str, cms_type: str = VIDEO) -> DataFrame:
    """Report 1 through SQL; equal to :func:`views_report` because cms_id
    is never NULL in the access table."""
    access.createOrReplaceTempView("access_rows")
    return access.sparkSession.sql(VIEWS_REPORT_SQL, args={"day": check_day(day), "cms_type": cms_type})


# Queries over stored tables -------------------------------------------------

def _access(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_facts")


def daily_video_views(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return views_report(_access(spark, base_dir), day)


def daily_video_traffic(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return traffic_report(_access(spark, base_dir), day)


def city_top_videos(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return city_report(_access(spark, base_dir), day)


def city_video_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per day, city and video over the whole table."""
    return city_views(video_rows(_access(spark, base_dir)))


def top_videos_of_day(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY,
                      n: int = 20) -> DataFrame:
    """The ``n`` most-viewed videos of ``day``, in order."""
    return (daily_views(video_rows(_access(spark, base_dir), day))
            .orderBy(F.col("times").desc(), F.col("cms_id").asc()).limit(n)
            .select("day", "cms_id", "times"))


def daily_video_views_sql(spark: SparkSession, base_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return views_report_sql(_access(spark, base_dir), day)
