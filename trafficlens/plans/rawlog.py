"""Views over the raw server lines as collected.

Collection re-delivers some lines (the whole row repeats with the same log
id) and delivers some a day or two late. Views that count collected lines
parse each line where it lies and shuffle only the few columns they count by
plus the log id, so copies collapse in a first aggregation (map-side where
they share a task) and a second one counts distinct ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import logtime, weblog
from trafficlens.functions.text import computed_once, field
from trafficlens.plans.reports import city_top, city_views, video_rows
from trafficlens.plans.weblog import clean_rules, format_rules, raw_lines_to_access
from trafficlens.tables import read_table


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per log id; rows sharing an id are copies of one line."""
    return raw.dropDuplicates(["log_id"])


def arrival_day(source_file) -> F.Column:
    """The collection day in a source file name ``…/access_yyyyMMdd.log``."""
    return F.regexp_extract(source_file, r"access_([0-9]{8})", 1)


def late_arrivals(raw: DataFrame, zone: str = logtime.DEFAULT_ZONE) -> DataFrame:
    """``[arrival_day, event_day, lines, late]``: distinct lines per pair of
    collection day and event day; lines too short or with an unparsable
    time are left out.

    Copies of a log id are identical, so each line is parsed where it lies
    and only (arrival day, event day, log id) travels: the first aggregation
    removes copies (combining them map-side), the second counts ids.
    """
    toks = weblog.raw_tokens(F.col("line"))
    parsed = raw.select("log_id", arrival_day(F.col("source_file")).alias("arrival_day"),
                        toks.alias("_toks"))
    seconds = logtime.server_time_seconds(weblog.raw_time_text(F.col("_toks")))
    parsed = parsed.select("log_id", "arrival_day", F.size("_toks").alias("_n"), seconds.alias("_s"))
    parsed = computed_once(parsed, ["log_id", "arrival_day", "_n", "_s"])
    rows = parsed.where((F.col("_n") >= weblog.RAW_MIN_TOKENS) & F.col("_s").isNotNull()).select(
        "log_id", "arrival_day",
        logtime.day_of_local_time(logtime.epoch_seconds_to_local_text(F.col("_s"), zone)).alias("event_day"))
    ids = rows.select("arrival_day", "event_day", "log_id").distinct()
    return (ids.groupBy("arrival_day", "event_day").agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("late", F.col("event_day") < F.col("arrival_day")))


def status_per_day(raw: DataFrame, zone: str = logtime.DEFAULT_ZONE) -> DataFrame:
    """``[day, status, lines]``: distinct lines per event day and HTTP status
    (unparsable times fall back to the epoch day); only (day, status, log
    id) is shuffled."""
    parsed = raw.select("log_id", weblog.raw_tokens(F.col("line")).alias("_toks"))
    t = F.col("_toks")
    seconds = F.coalesce(logtime.server_time_seconds(weblog.raw_time_text(t)), F.lit(0))
    parsed = parsed.select(
        "log_id", F.size(t).alias("_n"), field(t, weblog.RAW_STATUS).alias("status"),
        logtime.day_of_local_time(logtime.epoch_seconds_to_local_text(seconds, zone)).alias("day"))
    parsed = computed_once(parsed, ["log_id", "_n", "status", "day"])
    ids = parsed.where(F.col("_n") >= weblog.RAW_MIN_TOKENS).select("day", "status", "log_id").distinct()
    return ids.groupBy("day", "status").agg(F.count(F.lit(1)).alias("lines"))


# Parts of an agent's name that tell a crawler or script from a person.
AUTOMATED_AGENTS = ("bot", "crawler", "spider", "curl")


def automated_views(raw: DataFrame, markers: tuple[str, ...] = AUTOMATED_AGENTS,
                    zone: str = logtime.DEFAULT_ZONE, prefix: str = weblog.DEFAULT_SITE_PREFIX) -> DataFrame:
    """``[day, cms_id, times, automated_times]``: hits per video and day, and those
    whose agent contains one of ``markers`` in any case of letters.

    Lines pass the same rules as for the access table. Only the log id, day,
    video and the verdict on the agent are shuffled.
    """
    agent = F.lower(F.coalesce(field(weblog.raw_tokens(F.col("line")), weblog.RAW_MIN_TOKENS), F.lit("")))
    automated = F.lit(False)
    for marker in markers:
        automated = automated | agent.contains(marker.lower())
    parsed = clean_rules(format_rules(raw.select("log_id", "line", automated.alias("automated")), "line", zone),
                         "formatted", prefix)
    parsed = computed_once(parsed, ["log_id", "day", "cms_type", "cms_id", "automated",
                                    "format_reason", "clean_reason"])
    hits = video_rows(parsed.where(F.col("format_reason").isNull() & F.col("clean_reason").isNull()))
    return hits.select("log_id", "day", "cms_id", "automated").distinct().groupBy("day", "cms_id").agg(
        F.count(F.lit(1)).alias("times"), F.count_if("automated").alias("automated_times"))


# A day is cut into 288 intervals of five minutes; its 95th percentile is the
# 274th value in ascending order, which 14 exceed.
INTERVAL_MINUTES = 5
INTERVALS_ABOVE_P95 = 14


def server_bandwidth(raw: DataFrame, zone: str = logtime.DEFAULT_ZONE) -> DataFrame:
    """``[server, day, bytes, peak_bytes, peak_start, p95_bytes]``: bytes each server
    sent per day, its busiest five minutes and the 95th percentile of all
    five-minute intervals, quiet ones included.

    Lines without a readable time are left out; a size that is no number counts
    as 0. After two aggregations that combine map-side, a group holds at most the
    288 intervals of one day.
    """
    toks = weblog.raw_tokens(F.col("line"))
    parsed = raw.select("log_id", F.substring_index("source_file", "/", 1).alias("server"), toks.alias("_toks"))
    t = F.col("_toks")
    size = F.when(field(t, weblog.RAW_BYTES).rlike(r"\A[0-9]+\z"), field(t, weblog.RAW_BYTES).try_cast("bigint"))
    parsed = parsed.select("log_id", "server", F.size(t).alias("_n"), F.coalesce(size, F.lit(0)).alias("_bytes"),
                           logtime.server_time_seconds(weblog.raw_time_text(t)).alias("_s"))
    parsed = computed_once(parsed, ["log_id", "server", "_n", "_bytes", "_s"])
    local = logtime.epoch_seconds_to_local_text(F.col("_s"), zone)
    lines = (parsed.where((F.col("_n") >= weblog.RAW_MIN_TOKENS) & F.col("_s").isNotNull())
             .select("log_id", "server", "_bytes", local.alias("_local")))
    minute = F.substring("_local", 12, 2).cast("int") * 60 + F.substring("_local", 15, 2).cast("int")
    lines = lines.select("log_id", "server", "_bytes", logtime.day_of_local_time(F.col("_local")).alias("day"),
                         F.floor(minute / INTERVAL_MINUTES).cast("int").alias("_interval")).distinct()
    per_interval = lines.groupBy("server", "day", "_interval").agg(F.sum("_bytes").alias("_bytes"))
    per_day = per_interval.groupBy("server", "day").agg(
        F.sum("_bytes").alias("bytes"),
        F.max(F.struct("_bytes", (-F.col("_interval")).alias("_earliest"))).alias("_peak"),
        F.sort_array(F.collect_list("_bytes"), asc=False).alias("_all"))
    # On a day without any bytes all intervals tie, and the first one begins at midnight.
    start = F.when(F.col("_peak._bytes") > 0, -F.col("_peak._earliest") * INTERVAL_MINUTES).otherwise(0)
    return per_day.select(
        "server", "day", "bytes", F.col("_peak._bytes").alias("peak_bytes"),
        F.format_string("%02d:%02d", F.floor(start / 60), start % 60).alias("peak_start"),
        F.coalesce(F.get("_all", F.lit(INTERVALS_ABOVE_P95)), F.lit(0)).alias("p95_bytes"))


# Queries over stored tables -------------------------------------------------

def dedupe_redelivered_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_lines(read_table(spark, base_dir, "access_log")).select(
        "log_id", "source_file", "line")


def late_arrival_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrivals(read_table(spark, base_dir, "access_log"))


def raw_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_per_day(read_table(spark, base_dir, "access_log"))


def raw_log_city_top_videos(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """From raw lines, the ``n`` most-viewed videos of each city per day.
    Every collected row counts, re-deliveries included."""
    access, _ = raw_lines_to_access(read_table(spark, base_dir, "access_log"),
                                    read_table(spark, base_dir, "ip_ranges"))
    return city_top(city_views(video_rows(access)), n).select(
        "day", "city", "cms_id", "times", "times_rank")


def automated_video_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return automated_views(read_table(spark, base_dir, "access_log"))


def server_bandwidth_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return server_bandwidth(read_table(spark, base_dir, "access_log"))
