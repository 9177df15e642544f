"""Schemas of the tables the pipeline reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The cleaned access table, one row per accepted request. `day` is yyyyMMdd
# text and is also the partition folder of the stored table; reading with
# this schema keeps it text instead of letting partition discovery make it
# an integer.
ACCESS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("cms_type", T.StringType()),
    T.StructField("cms_id", T.LongType()),
    T.StructField("traffic", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("day", T.StringType()),
])

ACCESS_COLUMNS = [f.name for f in ACCESS.fields]

# Report 1: hits per video per day.
DAY_VIDEO_VIEWS = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("cms_id", T.LongType()),
    T.StructField("times", T.LongType()),
])

# Report 2: the most-viewed videos of each city per day, with rank.
DAY_CITY_TOP_VIDEOS = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("cms_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("times", T.LongType()),
    T.StructField("times_rank", T.IntegerType()),
])

# Report 3: bytes served per video per day.
DAY_VIDEO_TRAFFIC = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("cms_id", T.LongType()),
    T.StructField("traffics", T.LongType()),
])

# Names of the three report tables as a reporting database holds them.
VIEWS_TABLE = "day_video_access_topn_stat"
CITY_TABLE = "day_video_city_access_topn_stat"
TRAFFIC_TABLE = "day_video_traffics_access_topn_stat"

REPORT_SCHEMAS = {
    VIEWS_TABLE: DAY_VIDEO_VIEWS,
    CITY_TABLE: DAY_CITY_TOP_VIDEOS,
    TRAFFIC_TABLE: DAY_VIDEO_TRAFFIC,
}

# Rejected input lines with the stage that set them aside and why.
REJECTS = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("line", T.StringType()),
])
