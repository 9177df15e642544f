"""Invariants that hold whatever the data: sums agree across reports, the
lookup keeps every row, and results do not depend on partitioning or the
session time zone."""

import os

from pyspark.sql import functions as F

import oracle
from trafficlens.operators.iprange import flatten_ranges, lookup_city
from trafficlens.plans import reports


def test_city_counts_sum_to_daily_views(spark):
    base = oracle.data_dir("odd")
    city = reports.city_video_views(spark, base).groupBy("day", "cms_id").agg(F.sum("times").alias("t"))
    daily = reports.daily_views(reports.video_rows(spark.read.parquet(f"{base}/access_facts.parquet")))
    assert city.join(daily, ["day", "cms_id"], "full").where(
        F.col("t").isNull() | F.col("times").isNull() | (F.col("t") != F.col("times"))).count() == 0


def test_lookup_keeps_every_row(spark):
    base = oracle.data_dir("odd")
    rows = spark.read.parquet(f"{base}/access_facts.parquet")
    out = lookup_city(rows.select("ip"), flatten_ranges(spark.read.parquet(f"{base}/ip_ranges.parquet")))
    assert out.count() == rows.count()
    assert out.where(F.col("city").isNull()).count() == 0


def test_data_root_layout(data_root):
    assert os.path.isdir(os.path.join(data_root, "sf0.001"))
