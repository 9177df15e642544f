"""Rows that must not get lost without notice; all rows here are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.ipv4 import ipv4_to_long
from trafficlens.operators.sessions import sessionize
from trafficlens.plans import jobs
from trafficlens.plans.publish import ParquetReportTarget
from trafficlens.sinks.versioned import VersionedTable
from trafficlens.plans.relational import bind_to_record
from trafficlens.plans.traffic import forecast_backtest, forecast_next_day
from trafficlens.sinks.jdbc import replace_statements
from trafficlens.streaming.hourly import HourlyWatermarkCounter


def test_long_quiet_and_new_videos_are_forecast(spark):
    rows = [(1, "20170301", 4), (2, "20170513", 3), (2, "20170514", 3), (3, "20170514", 8), (4, "19700101", 5), (5, "2017", 1)]
    views = spark.createDataFrame(rows, "cms_id long, day string, times long")
    got = {r["cms_id"]: r for r in forecast_next_day(views, 14).collect()}
    assert set(got) == {1, 2, 3} and got[1]["forecast_views"] == 0
    assert {r["history_days"] for r in forecast_next_day(views).collect()} == {75}
    scored = {r["cms_id"]: r for r in forecast_backtest(views).collect()}
    assert set(scored) == {1, 2, 3} and scored[3]["abs_error"] == 8
    assert forecast_next_day(views.limit(0)).count() == 0


@pytest.mark.parametrize("gap", [0, 1, 7, 59, 61])
def test_sessions_with_short_gaps(spark, gap):
    start = dt.datetime(2017, 5, 1)
    seconds = [0, 0, 1, 3, 10, 69, 130, 131, 192, 400]
    rows = spark.createDataFrame([("a", start + dt.timedelta(seconds=s)) for s in seconds], "k string, t timestamp_ntz")
    expected, last = [], None
    for s in seconds:
        if last is None or s - last > gap:
            expected.append(0)
        expected[-1] += 1
        last = s
    assert [r["requests"] for r in sessionize(rows, "k", "t", gap).orderBy("session_seq").collect()] == expected


def test_backfill_reports_days_it_cannot_publish(spark, scratch):
    rows = [("u", "video", 1, 5, "1.1.1.1", "x", "t", day) for day in ("20170501", "unknown", None)]
    names = ["url", "cms_type", "cms_id", "traffic", "ip", "city", "time", "day"]
    spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n in ('cms_id', 'traffic') else 'string'}" for n in names)
                          ).write.parquet(f"{scratch}/access_facts.parquet")
    skipped = jobs.run_backfill(spark, f"{scratch}/access_facts.parquet", ParquetReportTarget(f"{scratch}/out"), f"{scratch}/done")
    assert set(skipped) == {None, "unknown"}
    with pytest.raises(ValueError, match="unknown"):
        jobs.backfill_daily_reports(spark, scratch)


def test_missing_hourly_state_is_an_error(spark, scratch):
    counter = HourlyWatermarkCounter(f"{scratch}/state", f"{scratch}/out")
    batch = spark.createDataFrame([(1, dt.datetime(2017, 5, 1))], "log_id long, t timestamp_ntz")
    with pytest.raises(FileNotFoundError):
        counter(batch, 3)


def test_addresses_end_with_their_last_octet(spark):
    rows = spark.createDataFrame([("1.2.3.4",), ("1.2.3.4\r",), ("1.2.3.4\n",)], "ip string")
    assert [r[0] for r in rows.select(ipv4_to_long(F.col("ip"))).collect()] == [16909060, None, None]


def test_records_are_bound_without_loss(spark):
    wanted = T.StructType([T.StructField("item_id", T.LongType())])
    assert bind_to_record(spark.createDataFrame([(7,)], "item_id int"), wanted).first()[0] == 7
    for kind in ("double", "string"):
        with pytest.raises(ValueError, match="item_id"):
            bind_to_record(spark.createDataFrame([], f"item_id {kind}"), wanted)


def test_names_are_quoted_for_the_database(spark):
    delete, insert = replace_statements(spark, "jdbc:mysql://db/stats", "views", "views_new", ["day", "times"], "day", 2)
    assert delete == "DELETE FROM views WHERE `day` IN (?, ?)"
    assert insert == "INSERT INTO views (`day`, `times`) SELECT `day`, `times` FROM views_new"
    assert '"day"' in replace_statements(spark, "jdbc:derby:memory:x", "v", "s", ["day"], "day", 1)[0]


def test_clean_job_can_run_again(spark, scratch, data_root):
    base = f"{data_root}/sf0.001"
    run = lambda: jobs.run_clean(spark, f"{base}/formatted_log.parquet", f"{scratch}/access",
                                 f"{base}/ip_ranges.parquet", f"{scratch}/access_rejects")
    run()
    first = spark.read.parquet(f"{scratch}/access").count()
    run()
    assert spark.read.parquet(f"{scratch}/access").count() == first
    sizes = {r["count"] for r in spark.read.parquet(f"{scratch}/access_rejects").groupBy("run").count().collect()}
    assert len(sizes) == 1 and spark.read.parquet(f"{scratch}/access_rejects").select("run").distinct().count() == 2


@pytest.mark.parametrize("step", ["_fs", "_publish"])
def test_interrupted_publication_leaves_the_old_day(spark, scratch, monkeypatch, step):
    table, columns = "day_video_access_topn_stat", "day string, cms_id bigint, times bigint"
    target = ParquetReportTarget(f"{scratch}/reports")
    report = lambda rows: spark.createDataFrame(rows, columns)
    content = lambda: sorted(tuple(r) for r in ParquetReportTarget(f"{scratch}/reports").read(spark, table).collect())
    assert target.replace(table, report([("20170510", 1, 5), ("20170511", 1, 6)]), ["20170510", "20170511"]) == 2
    before = content()

    real = getattr(VersionedTable, step)

    def breaks(self, spark, path, *rest):
        if step == "_publish" or "/data/" in path:
            raise OSError("made-up failure")
        return real(self, spark, path, *rest)

    monkeypatch.setattr(VersionedTable, step, breaks)
    with pytest.raises(OSError):
        target.replace(table, report([("20170511", 2, 7)]), ["20170511"])
    assert content() == before
    monkeypatch.undo()
    target.replace(table, report([("20170511", 2, 7)]), ["20170511"])
    assert content() == [("20170510", 1, 5), ("20170511", 2, 7)]
    target.replace(table, report([]), ["20170511"])
    assert content() == [("20170510", 1, 5)]
