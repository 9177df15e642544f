"""What visitors do on the site: how many are there at once, which video they open
next, and which search words bring them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions import logtime, weblog
from trafficlens.functions.text import computed_once, field, strict_long
from trafficlens.plans.reports import video_rows
from trafficlens.plans.weblog import clean_rules, format_rules
from trafficlens.tables import read_table

#: A visitor counts as present for this long after a request.
ACTIVE_SECONDS = 1800
DAY_SECONDS = 24 * 3600


def traffic_cube(access: DataFrame) -> DataFrame:
    """``(all_days, all_types, all_cities, day, cms_type, city, hits, traffic, visitors)`` for
    every combination of day, content type and city and all their subtotals.

    A dimension that is summed over is NULL and flagged; a NULL city is a group
    of its own. An address counts once in each group of a grouping: in the first
    of its cells there. So only one number per grouping is added up for every
    cell, and only the cells, not the addresses, are copied into the eight groupings.
    """
    dims = ["day", "cms_type", "city"]
    rows = access.groupBy(*dims, "ip").agg(F.count(F.lit(1)).alias("hits"), F.sum("traffic").cast("bigint").alias("traffic"))
    # Each order shows the first cells for its leading dimensions; these three have every set of dimensions.
    firsts = {frozenset(dims): F.lit(True)}
    for order in (["day", "cms_type", "city"], ["cms_type", "city", "day"], ["city", "day", "cms_type"]):
        cells = Window.partitionBy("ip").orderBy(*order)
        for n in range(len(order)):
            same = F.lag(F.lit(True)).over(cells).isNotNull()
            for c in order[:n]:
                same &= F.col(c).eqNullSafe(F.lag(c).over(cells))
            firsts.setdefault(frozenset(order[:n]), ~same)
    names = {kept: "_".join(["first", *sorted(kept)]) for kept in firsts}
    per_cell = rows.select(*dims, "hits", "traffic", *[first.alias(names[kept]) for kept, first in firsts.items()]).groupBy(*dims).agg(
        F.sum("hits").alias("hits"), F.sum("traffic").alias("traffic"), *[F.count_if(name).alias(name) for name in names.values()])
    summed = {"day": "all_days", "cms_type": "all_types", "city": "all_cities"}
    cube = per_cell.cube(*dims).agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in summed.items()],
        F.sum("hits").alias("hits"), F.sum("traffic").alias("traffic"), *[F.sum(name).alias(name) for name in names.values()])
    visitors = F.coalesce(*[F.when(F.array(*[~F.col(summed[c]) for c in dims]) == F.array(*[F.lit(c in kept) for c in dims]), F.col(name))
                            for kept, name in names.items()])
    return cube.select(*summed.values(), *dims, "hits", "traffic", visitors.alias("visitors"))


def peak_visitors(access: DataFrame, active_seconds: int = ACTIVE_SECONDS) -> DataFrame:
    """``(day, peak_visitors, peak_time)``: the most addresses present in any one second of
    each day with requests, and the first such second.

    Requests become arrivals and departures, added up per second. Running totals
    are taken within each day and over the days before it, so no group holds
    more than the seconds of a day, or of one address's history.
    """
    at = logtime.wall_seconds(logtime.local_time_to_timestamp(F.col("time")))
    seen = access.select("ip", at.alias("at")).where(F.col("at") >= DAY_SECONDS).distinct()
    visits = Window.partitionBy("ip").orderBy("at")
    since, until = F.col("at") - F.lag("at").over(visits), F.lead("at").over(visits) - F.col("at")
    far = F.lit(active_seconds)
    steps = seen.select("at", F.array(
        F.struct(F.col("at").alias("second"), F.when(F.coalesce(since, far) >= far, 1).otherwise(0).alias("change")),
        F.struct((F.col("at") + far).alias("second"), F.when(F.coalesce(until, far) >= far, -1).otherwise(0).alias("change")),
        F.struct((F.col("at") - F.col("at") % DAY_SECONDS).alias("second"), F.lit(0).alias("change"))).alias("steps"))
    seconds = (steps.select(F.inline("steps")).groupBy("second").agg(F.sum("change").alias("change"))
               .withColumn("date", F.floor(F.col("second") / DAY_SECONDS)))
    running = Window.partitionBy("date").orderBy("second")
    peaks = seconds.withColumn("present", F.sum("change").over(running)).groupBy("date").agg(
        F.max(F.struct("present", (-F.col("second")).alias("earliest"))).alias("peak"), F.sum("change").alias("change"))
    # One row per calendar day is left.
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    peaks = peaks.withColumn("before", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    requested = seen.select(F.floor(F.col("at") / DAY_SECONDS).alias("date")).distinct()
    time = F.timestamp_add("SECOND", -F.col("peak.earliest"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return peaks.join(requested, "date", "left_semi").select(
        F.date_format(F.date_from_unix_date(F.col("date").cast("int")), "yyyyMMdd").alias("day"),
        (F.col("before") + F.col("peak.present")).alias("peak_visitors"), time.alias("peak_time"))


def video_moves(raw: DataFrame, zone: str = logtime.DEFAULT_ZONE, prefix: str = weblog.DEFAULT_SITE_PREFIX,
                longest_seconds: int = ACTIVE_SECONDS) -> DataFrame:
    """``(cms_id, next_cms_id, moves, share)``: how often visitors opened one video right after
    another, and the share of all moves that leave the first.

    A visitor is an address with an agent. Hits are cut into (visitor, hour) blocks, each followed by
    the first hit of the next hour, so a busy proxy is spread over many groups.
    """
    agent = F.coalesce(field(weblog.raw_tokens(F.col("line")), weblog.RAW_MIN_TOKENS), F.lit(""))
    # The shared split drops blanks at the end of a line, which belong to the agent.
    blanks = F.length("line") - F.length(F.rtrim("line"))
    agent = F.when(agent != "", F.concat(agent, F.repeat(F.lit(" "), blanks))).otherwise(F.repeat(F.lit(" "), F.greatest(blanks - 1, F.lit(0))))
    parsed = clean_rules(format_rules(raw.select("log_id", "line", agent.alias("agent")), "line", zone), "formatted", prefix)
    parsed = computed_once(parsed, ["log_id", "agent", "ip", "time", "day", "cms_type", "cms_id", "format_reason", "clean_reason"])
    good = F.col("format_reason").isNull() & F.col("clean_reason").isNull() & (F.col("day") != logtime.UNKNOWN_DAY)
    at = logtime.wall_seconds(logtime.local_time_to_timestamp(F.col("time")))
    hits = video_rows(parsed.where(good)).select("ip", "agent", at.alias("at"), "log_id", "cms_id").distinct()
    hits = hits.withColumn("hour", F.floor(F.col("at") / 3600))
    firsts = hits.groupBy("ip", "agent", "hour").agg(F.min(F.struct("at", "log_id", "cms_id")).alias("hit")).select(
        "ip", "agent", "hit.*", (F.col("hour") - 1).alias("hour"), F.lit(True).alias("follows"))
    block = Window.partitionBy("ip", "agent", "hour").orderBy("at", "log_id")
    both = hits.withColumn("follows", F.lit(False)).unionByName(firsts)
    moves = both.select("follows", "cms_id", F.lead("cms_id").over(block).alias("next_cms_id"),
                        (F.lead("at").over(block) - F.col("at")).alias("after"))
    moves = (moves.where(~F.col("follows") & (F.col("after") <= longest_seconds) & (F.col("next_cms_id") != F.col("cms_id")))
             .groupBy("cms_id", "next_cms_id").agg(F.count(F.lit(1)).alias("moves")))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("cms_id")))


def search_words(raw: DataFrame, prefix: str = weblog.DEFAULT_SITE_PREFIX, parameter: str = "kw") -> DataFrame:
    """``(word, cms_id, hits)``: lines per search word and video, read from the URL's parameters.

    URLs that the cleaning rules reject for their parameters count too. Words are decoded
    strictly: broken escapes and bytes that are no UTF-8 leave the line out.
    """
    toks = raw.select("log_id", weblog.raw_tokens(F.col("line")).alias("_toks"))
    url = F.when(F.size("_toks") >= weblog.RAW_MIN_TOKENS, weblog.raw_url(F.col("_toks")))
    rest = toks.select("log_id", F.substring_index(weblog.url_tail(url, prefix), "#", 1).alias("rest"))
    path = F.split(F.substring_index("rest", "?", 1), "/")
    named = F.filter(F.split(F.substring(F.col("rest"), F.instr("rest", "?") + 1, F.lit(1 << 30)), "&"),
                     lambda p: p.startswith(parameter + "="))
    value = F.substring(F.get(named, 0), F.lit(len(parameter) + 2), F.lit(1 << 30))
    found = rest.where(F.instr("rest", "?") > 0).select(
        "log_id", F.get(path, 0).alias("kind"), strict_long(F.get(path, 1)).alias("cms_id"), value.alias("coded"))
    found = computed_once(found, ["log_id", "kind", "cms_id", "coded"])
    sound = found.where((F.col("kind") == "video") & F.col("cms_id").isNotNull() & (F.col("coded") != "")
                        & ~F.col("coded").rlike("%(?![0-9A-Fa-f]{2})"))
    # The decoder writes U+FFFD for bytes that are no UTF-8; the word may also hold that character itself.
    mark = "\ufffd"
    marks = lambda text: F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))
    plain = F.regexp_replace("coded", "(?i)%EF%BF%BD", mark)
    words = sound.withColumn("word", F.try_url_decode("coded")).where(marks(F.col("word")) == marks(plain))
    return words.select("log_id", "word", "cms_id").distinct().groupBy("word", "cms_id").agg(F.count(F.lit(1)).alias("hits"))


# Queries over stored tables -------------------------------------------------

def traffic_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return traffic_cube(read_table(spark, base_dir, "access_facts"))


def peak_active_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return peak_visitors(read_table(spark, base_dir, "access_facts"))


def next_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return video_moves(read_table(spark, base_dir, "access_log"))


def search_word_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return search_words(read_table(spark, base_dir, "access_log"))
