"""Who watches what: videos a city favours, visitors who come back, and how
well simple rules forecast a video's next day.

Each starts from one scan of the access table, reduced to counts whose number is
set by videos, cities and days rather than by traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.logtime import UNKNOWN_DAY
from trafficlens.operators.iprange import UNKNOWN_CITY
from trafficlens.plans.reports import daily_views, video_rows
from trafficlens.session import materialize
from trafficlens.tables import read_table


def distinctive_videos(rows: DataFrame, min_times: int = 5, min_score: float = 3.0) -> DataFrame:
    """``[city, cms_id, times, expected, score]``: videos that a city watches far
    more often than the whole site does.

    ``expected`` is what the city would watch if it followed the site, and
    ``score`` the distance from it in units of its square root. Rows without a
    known city are left out.
    """
    known = rows.where(F.col("city").isNotNull() & (F.col("city") != F.lit(UNKNOWN_CITY)))
    pairs = materialize(known.groupBy("city", "cms_id").agg(F.count(F.lit(1)).alias("times")))
    per_city = pairs.groupBy("city").agg(F.sum("times").cast("double").alias("_city"))
    per_video = pairs.groupBy("cms_id").agg(F.sum("times").cast("double").alias("_video"))
    total = pairs.select(F.sum("times").cast("double")).scalar()
    expected = F.col("_city") * F.col("_video") / total
    scored = (pairs.where(F.col("times") >= min_times).join(per_city, "city").join(per_video, "cms_id")
              .withColumn("expected", expected)
              .withColumn("score", (F.col("times") - F.col("expected")) / F.sqrt("expected")))
    return scored.where(F.col("score") > min_score).select("city", "cms_id", "times", "expected", "score")


def retention(access: DataFrame) -> DataFrame:
    """``[first_day, day, visitors, returned, rate]``: of the addresses first seen
    on one day, those seen again on each later day (0 included).

    An address is reduced to its set of days before it travels, so a busy one
    sends no more than one entry per day and task.
    """
    days = (access.where(F.col("day") != F.lit(UNKNOWN_DAY))
            .groupBy("ip").agg(F.collect_set("day").alias("days")))
    pairs = materialize(days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
                        .groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("returned")))
    calendar = pairs.select(F.array_sort(F.collect_set("day"))).scalar()
    cohorts = pairs.where(F.col("day") == F.col("first_day")).select(
        "first_day", F.col("returned").alias("visitors"),
        F.explode(calendar).alias("day")).where(F.col("day") > F.col("first_day"))
    returned = F.coalesce("returned", F.lit(0).cast("bigint"))
    return cohorts.join(pairs, ["first_day", "day"], "left").select(
        "first_day", "day", "visitors", returned.alias("returned"),
        (returned / F.col("visitors")).alias("rate"))


def compare_forecast_rules(views: DataFrame) -> DataFrame:
    """``[rule, forecasts, mean_abs_error, rank]``: three rules for a video's hits on
    the next day, each tried on every day but the first from the days before it.

    ``last_value`` repeats the day before, ``mean_7`` takes the mean of the last seven
    days, ``line`` extends a least-squares line through all earlier days, not
    below 0. Days are those present in ``views``; a video without hits on one has 0.
    The rules read running sums, so a video costs one pass over its days.
    """
    views = materialize(views.where(F.col("day") != F.lit(UNKNOWN_DAY)))
    calendar = views.select(F.array_sort(F.collect_set("day"))).scalar()
    hits = views.groupBy("cms_id").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "times"))).alias("_hits"))
    daily = (hits.select("cms_id", "_hits", F.posexplode(calendar).alias("x", "day"))
             .select("cms_id", "x", F.coalesce(F.try_element_at("_hits", F.col("day")), F.lit(0))
                     .cast("double").alias("y")))
    by_day = Window.partitionBy("cms_id").orderBy("x")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    known = daily.select(
        "x", "y", F.lag("y").over(by_day).alias("last_value"),
        F.avg("y").over(by_day.rowsBetween(-7, -1)).alias("mean_7"),
        F.sum("y").over(earlier).alias("_sy"), F.sum(F.col("x") * F.col("y")).over(earlier).alias("_sxy"),
    ).where(F.col("x") > 0)
    # The earlier days are 0..n-1, with mean (n-1)/2 and squared deviations n(n^2-1)/12.
    n = F.col("x").cast("double")
    slope = F.when(n > 1, (F.col("_sxy") - (n - 1) / 2 * F.col("_sy")) * 12 / (n * (n * n - 1))).otherwise(0.0)
    line = F.greatest(F.lit(0.0), F.col("_sy") / n + slope * (n + 1) / 2)
    rules = {"last_value": F.col("last_value"), "line": line, "mean_7": F.col("mean_7")}
    errors = known.agg(F.count(F.lit(1)).alias("forecasts"),
                       *[F.avg(F.abs(forecast - F.col("y"))).alias(rule) for rule, forecast in rules.items()])
    ranked = F.array_sort(F.array(*[F.struct(F.col(rule).alias("error"), F.lit(rule).alias("rule"))
                                    for rule in rules]))
    return errors.select("forecasts", F.posexplode(ranked).alias("place", "found")).select(
        "found.rule", "forecasts", F.col("found.error").alias("mean_abs_error"),
        (F.col("place") + 1).alias("rank"))


# Queries over stored tables -------------------------------------------------

def city_distinctive_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinctive_videos(video_rows(read_table(spark, base_dir, "access_facts")))


def visitor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return retention(read_table(spark, base_dir, "access_facts"))


def forecast_rule_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare_forecast_rules(daily_views(video_rows(read_table(spark, base_dir, "access_facts"))))
