"""Traffic views over the access table beyond the three daily reports.

All of them aggregate before anything is ranked, windowed or joined, so the
only rows that travel after the first shuffle are per-key partial results.
Hot keys (one video or one proxy address can hold a large share of the rows)
are combined map-side by the partial aggregation; distinct counts are done
as two plain aggregations instead of one distinct aggregate, so no single
task receives all addresses of a hot video.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.operators.ranking import top_k, top_n_per_group
from trafficlens.plans.reports import daily_views, video_rows
from trafficlens.session import materialize
from trafficlens.tables import read_table


def _access(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_facts")


def _day_number(day_col: str = "day"):
    """yyyyMMdd text as days since the epoch; NULL when it is not a date."""
    return F.unix_date(F.to_date(F.try_to_timestamp(F.col(day_col), F.lit("yyyyMMdd"))))


def unique_visitors(rows: DataFrame) -> DataFrame:
    """``[day, cms_id, views, visitors]``: hits and distinct addresses.

    First one row per (day, cms_id, ip) (shuffled on all three keys, so a hot
    video spreads over many tasks), then a plain count per (day, cms_id) that
    combines map-side.
    """
    per_ip = rows.groupBy("day", "cms_id", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy("day", "cms_id").agg(
        F.sum("n").cast("bigint").alias("views"), F.count(F.lit(1)).alias("visitors"))


def daily_unique_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_visitors(video_rows(_access(spark, base_dir)))


def hourly_video_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Video hits and bytes per (day, hour of the local time)."""
    rows = video_rows(_access(spark, base_dir))
    hour = F.substring("time", 12, 2).try_cast("int")
    return rows.groupBy("day", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("views"), F.sum("traffic").cast("bigint").alias("traffic"))


def city_traffic_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes per (day, city) and the city's share of the day's bytes.

    The day total is a window over the already aggregated (day, city) rows,
    whose count per day is bounded by the number of cities.
    """
    per_city = _access(spark, base_dir).groupBy("day", "city").agg(
        F.sum("traffic").cast("bigint").alias("traffic"))
    with_total = per_city.withColumn("_total", F.sum("traffic").over(Window.partitionBy("day")))
    return with_total.withColumn(
        "share", F.when(F.col("_total") != 0, F.col("traffic").cast("double") / F.col("_total"))
    ).drop("_total")


def top_videos_overall(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-viewed videos over all days, with rank."""
    views = video_rows(_access(spark, base_dir)).groupBy("cms_id").agg(
        F.count(F.lit(1)).alias("views"))
    return top_k(views, [F.col("views").desc(), F.col("cms_id").asc()], k).select(
        F.col("rank").cast("int"), "cms_id", "views")


def day_over_day(views: DataFrame) -> DataFrame:
    """Add ``prev_views`` (hits on the previous calendar day, 0 if none) and
    ``change`` to per-(day, cms_id) ``times``. The window runs per video over its
    daily rows; a day that is no date has no day before it."""
    day = _day_number()
    yesterday = F.sum("times").over(Window.partitionBy("cms_id").orderBy(day).rangeBetween(-1, -1))
    prev = F.when(day.isNotNull(), F.coalesce(yesterday, F.lit(0))).otherwise(0).cast("bigint")
    return views.select("day", "cms_id", F.col("times").alias("views"), prev.alias("prev_views")).withColumn(
        "change", F.col("views") - F.col("prev_views"))


def day_over_day_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return day_over_day(daily_views(video_rows(_access(spark, base_dir))))


def rolling_views(views: DataFrame, days: int = 7) -> DataFrame:
    """Add ``views_7d``: hits over the ``days`` calendar days ending on each
    day. The window runs per video over its daily rows (one per day), so a
    group is bounded by the length of the history, not by traffic."""
    w = (Window.partitionBy("cms_id").orderBy(_day_number())
         .rangeBetween(-(days - 1), Window.currentRow))
    return views.select("day", "cms_id", F.col("times").alias("views"),
                        F.sum("times").over(w).cast("bigint").alias("views_7d"))


def rolling_7day_views(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_views(daily_views(video_rows(_access(spark, base_dir))))


def busiest_ips_daily(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` addresses with most requests per day, ties by address."""
    per_ip = _access(spark, base_dir).groupBy("day", "ip").agg(F.count(F.lit(1)).alias("requests"))
    return top_n_per_group(per_ip, ["day"], [F.col("requests").desc(), F.col("ip").asc()], k,
                           "rank").select("day", "ip", "requests", "rank")


def unknown_city_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per day whose city is NULL or 'unknown', and their share."""
    unknown = F.col("city").isNull() | (F.col("city") == F.lit("unknown"))
    per_day = _access(spark, base_dir).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(unknown, F.lit(1))).alias("unknown_rows"))
    return per_day.withColumn("rate", F.col("unknown_rows").cast("double") / F.col("rows"))


def view_anomalies(views: DataFrame, threshold: float = 3.0) -> DataFrame:
    """(cms_id, day) whose hits lie more than ``threshold`` population
    standard deviations from the video's mean over all days present.

    Days without hits count as 0. Comparisons are exact: with n days,
    s = sum and q = sum of squares, |v - s/n| > t*std becomes
    (n*v - s)^2 > t^2 * (n*q - s^2) in decimal arithmetic.
    """
    days = views.select("day").distinct()
    n_days = days.select(F.count(F.lit(1))).scalar()
    dec = "decimal(38,0)"
    stats = views.groupBy("cms_id").agg(
        F.sum("times").cast(dec).alias("s"),
        F.sum(F.col("times").cast(dec) * F.col("times").cast(dec)).alias("q"),
        F.count(F.lit(1)).alias("active_days"))
    spread = n_days.cast(dec) * F.col("q") - F.col("s") * F.col("s")
    stats = stats.withColumn("spread", spread).where(F.col("spread") > 0)
    t2 = F.lit(threshold * threshold).cast("decimal(20,6)")

    def far(v):
        dev = n_days.cast(dec) * v.cast(dec) - F.col("s")
        return dev * dev > t2 * F.col("spread")

    mean = F.col("s").cast("double") / n_days
    std = F.sqrt(F.col("spread").cast("double")) / n_days
    seen = views.join(stats, "cms_id").where(far(F.col("times"))).select(
        "cms_id", "day", F.col("times").alias("views"), mean.alias("mean_views"),
        std.alias("std_views"))
    # Days without hits are anomalous for a video only when its mean itself
    # is far from zero; then every such day is listed. The day list holds one
    # entry per distinct day, so it travels as a single scalar value.
    quiet = stats.where(far(F.lit(0)) & (F.col("active_days") < n_days))
    day_list = days.select(F.sort_array(F.collect_list("day"))).scalar()
    missing = (quiet.withColumn("d", F.explode(day_list))
               .join(views.select("cms_id", F.col("day").alias("d")), ["cms_id", "d"], "left_anti")
               .select("cms_id", F.col("d").alias("day"), F.lit(0).cast("bigint").alias("views"),
                       mean.alias("mean_views"), std.alias("std_views")))
    return seen.unionByName(missing)


def video_views_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return view_anomalies(materialize(daily_views(video_rows(_access(spark, base_dir)))))


def _dated(views: DataFrame) -> DataFrame:
    """``views`` with the day's number; rows whose day is no date are left out,
    and so is 19700101, which stands for a time that could not be read."""
    return views.withColumn("_dn", _day_number()).where(F.col("_dn").isNotNull() & (F.col("_dn") != 0))


def forecast_next_day(views: DataFrame, history_days: int | None = None) -> DataFrame:
    """Next-day hits per video from a least-squares line over the last
    ``history_days`` calendar days, by default all since the first date
    (days without hits count as 0).

    Every video with a dated row gets a forecast; one without hits in those
    days is forecast at 0. Only per-video sums travel: with x = 0..W-1 the day
    offsets, the line needs sum(y) and sum(x*y) per video, while sum(x) and
    sum(x^2) are constants. The forecast is clipped at 0.
    """
    dated = _dated(views)
    first, last = dated.agg(F.min("_dn"), F.max("_dn")).first()
    w = history_days or (last - first + 1 if last is not None else 1)
    last = last or 0
    x = F.col("_dn") - (last - w + 1)
    hits = F.when(x >= 0, F.col("times")).otherwise(0)
    sums = dated.groupBy("cms_id").agg(F.sum(hits).cast("double").alias("_sy"),
                                       F.sum(x * hits).cast("double").alias("_sxy"))
    sx, sxx = w * (w - 1) / 2.0, (w - 1) * w * (2 * w - 1) / 6.0
    slope = (F.lit(w) * F.col("_sxy") - F.lit(sx) * F.col("_sy")) / F.lit((w * sxx - sx * sx) or 1.0)
    intercept = (F.col("_sy") - slope * F.lit(sx)) / F.lit(w)
    return sums.select(
        "cms_id",
        F.date_format(F.date_from_unix_date(F.lit(last + 1)), "yyyyMMdd").alias("forecast_day"),
        F.greatest(F.lit(0.0), intercept + slope * F.lit(w)).alias("forecast_views"),
        (F.col("_sy") / F.lit(w)).alias("recent_mean"),
        slope.alias("trend"),
        F.lit(w).alias("history_days"))


def views_forecast_next_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_next_day(materialize(daily_views(video_rows(_access(spark, base_dir)))))


def content_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per day and content type exactly as stored ('' and 'Video'
    included), with each type's share of the day: shows how much the
    case-sensitive video filter leaves out."""
    per_type = _access(spark, base_dir).groupBy("day", "cms_type").agg(
        F.count(F.lit(1)).alias("rows"))
    with_total = per_type.withColumn("_total", F.sum("rows").over(Window.partitionBy("day")))
    return with_total.select("day", "cms_type", "rows",
                             (F.col("rows") / F.col("_total")).alias("share"))


def robust_view_anomalies(views: DataFrame, threshold: float = 3.0) -> DataFrame:
    """(cms_id, day) whose hits differ from the video's median day by more
    than ``threshold`` times the median absolute deviation (both lower
    medians over all days present, days without hits counting as 0; videos
    whose deviation is 0 are skipped).

    A video's days without hits enter the medians as one weighted row, so
    no video-by-day grid is built; such days are listed only for videos
    where 0 itself is anomalous.
    """
    from trafficlens.operators.sketches import lower_median_per_key
    days = views.select("day").distinct()
    n_days = days.select(F.count(F.lit(1))).scalar()
    active = views.groupBy("cms_id").agg(F.count(F.lit(1)).alias("_active"))
    zeros = active.select("cms_id", F.lit(0).cast("bigint").alias("v"),
                          (n_days - F.col("_active")).alias("w"))
    values = views.select("cms_id", F.col("times").alias("v"), F.lit(1).cast("bigint").alias("w"))
    med = lower_median_per_key(values.unionByName(zeros), "cms_id", "v", "w").select(
        "cms_id", F.col("median").alias("median_views"))
    deviations = values.unionByName(zeros).join(med, "cms_id").select(
        "cms_id", F.abs(F.col("v") - F.col("median_views")).alias("d"), "w")
    mad = lower_median_per_key(deviations, "cms_id", "d", "w").select(
        "cms_id", F.col("median").alias("mad_views"))
    stats = med.join(mad, "cms_id").where(F.col("mad_views") > 0).join(active, "cms_id")

    def far(v):
        return F.abs(v - F.col("median_views")) > F.lit(threshold) * F.col("mad_views")

    seen = views.join(stats, "cms_id").where(far(F.col("times"))).select(
        "cms_id", "day", F.col("times").alias("views"), "median_views", "mad_views")
    quiet = stats.where(far(F.lit(0)) & (F.col("_active") < n_days))
    day_list = days.select(F.sort_array(F.collect_list("day"))).scalar()
    missing = (quiet.withColumn("d", F.explode(day_list))
               .join(views.select("cms_id", F.col("day").alias("d")), ["cms_id", "d"], "left_anti")
               .select("cms_id", F.col("d").alias("day"), F.lit(0).cast("bigint").alias("views"),
                       "median_views", "mad_views"))
    return seen.unionByName(missing)


def video_views_anomalies_robust(spark: SparkSession, base_dir: str) -> DataFrame:
    return robust_view_anomalies(materialize(daily_views(video_rows(_access(spark, base_dir)))))


def forecast_backtest(views: DataFrame, history_days: int | None = None) -> DataFrame:
    """The next-day forecast scored on the last calendar day present: fit on
    the days before it, compare with its actual hits (0 for videos without
    hits that day). One row per video: cms_id, day, actual, forecast and
    absolute error; a video first seen on that day was forecast at 0."""
    dated = _dated(views)
    last = dated.agg(F.max("_dn")).first()[0] or 0
    history = dated.where(F.col("_dn") < last).drop("_dn")
    actual = dated.where(F.col("_dn") == last).select("cms_id", F.col("times").alias("actual"))
    found = forecast_next_day(history, history_days).select("cms_id", "forecast_views")
    none, zero = F.lit(0).cast("bigint"), F.lit(0.0)
    return (found.join(actual, "cms_id", "full")
            .select("cms_id", F.date_format(F.date_from_unix_date(F.lit(last)), "yyyyMMdd").alias("day"),
                    F.coalesce("actual", none).alias("actual"), F.coalesce("forecast_views", zero).alias("forecast_views"),
                    F.abs(F.coalesce("actual", none) - F.coalesce("forecast_views", zero)).alias("abs_error")))


def views_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_backtest(materialize(daily_views(video_rows(_access(spark, base_dir)))))
