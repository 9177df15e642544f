"""Physical plans: pruning, pushdown, partial aggregation and no Python in
the hot path."""

import os

from trafficlens.operators import iprange
from trafficlens.operators.iprange import flatten_ranges, lookup_city
from trafficlens.plans import rawlog, reports, traffic, weblog


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_city_top_limits_groups_before_the_shuffle(spark, data_root):
    p = plan(reports.city_top_videos(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in p


def test_parsing_stays_in_the_jvm(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    access, _ = weblog.raw_lines_to_access(spark.read.parquet(f"{base}/access_log.parquet"),
                                           spark.read.parquet(f"{base}/ip_ranges.parquet"))
    for df in (access, rawlog.raw_log_city_top_videos(spark, base),
               traffic.daily_unique_visitors(spark, base)):
        p = plan(df)
        assert "EvalPython" not in p and "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p


def test_lookup_is_a_broadcast_hash_join_when_small(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    ips = spark.read.parquet(os.path.join(base, "access_facts.parquet")).select("ip")
    blocks = flatten_ranges(spark.read.parquet(os.path.join(base, "ip_ranges.parquet")))
    p = plan(lookup_city(ips, blocks))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    monkeypatch.setattr(iprange, "BROADCAST_BYTES", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(lookup_city(ips, blocks))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Only the list of busy blocks, one for millions of rows, still goes to every task.
    assert "SortMergeJoin" in p and p.count("BroadcastHashJoin") == 2


def test_distinct_visitors_is_two_plain_aggregations(spark, data_root):
    p = plan(traffic.daily_unique_visitors(spark, os.path.join(data_root, "sf0.001")))
    assert "count(distinct" not in p.lower()
    assert p.count("HashAggregate") >= 4


def test_daily_counts_are_taken_from_one_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    assert plan(traffic.day_over_day_views(spark, base)).count("FileScan") == 1
    for query in (traffic.video_views_anomalies, traffic.video_views_anomalies_robust):
        assert "access_facts" not in plan(query(spark, base))  # only the stored counts are read
