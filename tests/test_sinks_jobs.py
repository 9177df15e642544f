"""Sinks and jobs: layouts on disk, reruns, replacement of days, restarts."""

# Every log line, address, URL, name and number built in this file is made up
# for the test; none comes from real traffic.

import os
import uuid

import pytest

from trafficlens.plans import jobs
from trafficlens.plans.publish import JdbcReportTarget, ParquetReportTarget
from trafficlens.schemas import ACCESS, CITY_TABLE, TRAFFIC_TABLE, VIEWS_TABLE
from trafficlens.sinks import files, jdbc as jdbc_sink
from trafficlens.sources.jdbc import JdbcSettings

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def access_rows(spark, rows):
    return spark.createDataFrame(rows, ACCESS)


def row(day, cms_id, city="X", traffic=10, cms_type="video"):
    return (f"http://www.learnsite.test/{cms_type}/{cms_id}", cms_type, cms_id, traffic, "1.2.3.4", city,
            f"{day[:4]}-{day[4:6]}-{day[6:]} 10:00:00", day)


def test_one_file_per_day_and_row_cap(spark, scratch):
    rows = [row("20170510", i) for i in range(40)] + [row("20170511", 1)]
    out = os.path.join(scratch, "c")
    files.write_one_file_per_day(access_rows(spark, rows), out)
    counts = {r["day"]: (r["rows"], r["files"]) for r in jobs.day_file_counts(spark, out).collect()}
    assert counts == {"20170510": (40, 1), "20170511": (1, 1)}
    out2 = os.path.join(scratch, "c2")
    files.write_one_file_per_day(access_rows(spark, rows), out2, rows_per_file=10)
    counts = {r["day"]: (r["rows"], r["files"]) for r in jobs.day_file_counts(spark, out2).collect()}
    assert counts["20170510"][0] == 40 and counts["20170510"][1] >= 4 and counts["20170511"] == (1, 1)


def test_tsv_and_json_sinks(spark, scratch):
    df = spark.createDataFrame([("a", None, 1), ("bö", "", 2)], "x string, y string, z long")
    out = os.path.join(scratch, "tsv")
    files.write_tsv(df, out, ["x", "y", "z"])
    assert sorted(r[0] for r in spark.read.text(out).collect()) == ["a\t\t1", "bö\t\t2"]
    with pytest.raises(Exception):
        files.write_tsv(df, out, ["x"])
    js = os.path.join(scratch, "json")
    files.write_json_lines(df.select("x", "y"), js)
    assert sorted(r[0] for r in spark.read.text(js).collect()) == ['{"x":"a"}', '{"x":"bö","y":""}']
    with pytest.raises(Exception):
        files.write_json_lines(df.select("x"), js)
    files.write_json_lines(df.select("x"), js, replace=True)
    assert spark.read.text(js).count() == 2


@pytest.fixture
def derby(spark):
    return JdbcSettings(url=f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true", driver=DERBY)


def test_jdbc_replace_days_is_idempotent(spark, derby):
    def report(rows):
        return spark.createDataFrame(rows, "day string, cms_id bigint, times bigint")
    jdbc_sink.replace_days(report([("20170510", 1, 5), ("20170511", 2, 3)]), derby, "stat", ["20170510", "20170511"])
    jdbc_sink.replace_days(report([("20170511", 9, 1)]), derby, "stat", ["20170511"])
    jdbc_sink.replace_days(report([("20170511", 9, 1)]), derby, "stat", ["20170511"])
    got = sorted(tuple(r) for r in spark.read.jdbc(derby.url, "stat", properties=derby.properties()).collect())
    assert got == [("20170510", 1, 5), ("20170511", 9, 1)]
    jdbc_sink.replace_days(report([]), derby, "stat", ["20170511"])
    got = sorted(tuple(r) for r in spark.read.jdbc(derby.url, "stat", properties=derby.properties()).collect())
    assert got == [("20170510", 1, 5)]


@pytest.mark.parametrize("kind", ["parquet", "jdbc"])
def test_daily_report_run_replaces_only_its_day(spark, scratch, derby, kind):
    src = os.path.join(scratch, "access")
    rows = [row("20170510", 1), row("20170511", 2, "A"), row("20170511", 2, None), row("20170511", 3, "A", 5),
            row("20170511", 4, "A", cms_type="Video")]
    access_rows(spark, rows).write.partitionBy("day").parquet(src)
    target = ParquetReportTarget(os.path.join(scratch, "reports")) if kind == "parquet" else JdbcReportTarget(derby)
    jobs.run_daily_reports(spark, src, "20170510", target)
    first = jobs.run_daily_reports(spark, src, "20170511", target)
    again = jobs.run_daily_reports(spark, src, "20170511", target)
    assert sorted(tuple(r) for r in first.collect()) == sorted(tuple(r) for r in again.collect()) == sorted([
        (CITY_TABLE, "20170511", 3), (VIEWS_TABLE, "20170511", 2), (TRAFFIC_TABLE, "20170511", 2)])
    views = sorted(tuple(r) for r in target.read(spark, VIEWS_TABLE).collect())
    assert views == [("20170510", 1, 1), ("20170511", 2, 2), ("20170511", 3, 1)]
    city = {tuple(r) for r in target.read(spark, CITY_TABLE).where("day = '20170511'").collect()}
    assert city == {("20170511", 2, "A", 1, 1), ("20170511", 3, "A", 1, 2), ("20170511", 2, None, 1, 1)}
    with pytest.raises(ValueError):
        jobs.run_daily_reports(spark, src, "2017051", target)


def test_backfill_restarts_without_doubling(spark, scratch, data_root):
    src = os.path.join(data_root, "sf0.001", "access_facts.parquet")
    whole = ParquetReportTarget(os.path.join(scratch, "whole"))
    jobs.run_backfill(spark, src, whole, os.path.join(scratch, "whole_progress"), days_per_batch=4)
    parts = ParquetReportTarget(os.path.join(scratch, "parts"))
    progress = os.path.join(scratch, "parts_progress")
    with pytest.raises(RuntimeError):
        jobs.run_backfill(spark, src, parts, progress, days_per_batch=4, stop_after_batches=2)
    jobs.run_backfill(spark, src, parts, progress, days_per_batch=4)
    for table in (VIEWS_TABLE, CITY_TABLE, TRAFFIC_TABLE):
        a = sorted(tuple(r) for r in whole.read(spark, table).fillna("<null>").collect())
        b = sorted(tuple(r) for r in parts.read(spark, table).fillna("<null>").collect())
        assert a == b and len(a) > 0


def test_report_sql_equals_dataframe_version(spark, data_root):
    from trafficlens.plans import reports
    base = os.path.join(data_root, "odd")
    a = [tuple(r) for r in reports.daily_video_views_sql(spark, base).collect()]
    b = [tuple(r) for r in reports.daily_video_views(spark, base).collect()]
    assert a == b and a


def test_jdbc_append_and_parallel_read(spark, derby):
    from trafficlens.sources.jdbc import lowercase_columns, read_table_parallel
    rows = [(i, f"d{i}", None if i % 3 else "x") for i in range(1, 41)]
    df = spark.createDataFrame(rows, "deptno bigint, dname string, loc string").repartition(5)
    jdbc_sink.append(df, derby, "DEPT_COPY", batch_size=7, max_connections=2)
    jdbc_sink.append(df.limit(0), derby, "DEPT_COPY")
    back = lowercase_columns(read_table_parallel(spark, derby, "DEPT_COPY", "deptno", 4))
    assert back.rdd.getNumPartitions() == 4
    assert sorted(map(tuple, back.select("deptno", "dname", "loc").collect())) == sorted(rows)


def test_format_job_writes_lines_and_refuses_existing_output(spark, scratch, data_root):
    src = os.path.join(data_root, "sf0.001", "access_log.parquet")
    out, rej = os.path.join(scratch, "tsv"), os.path.join(scratch, "rejects")
    jobs.run_format(spark, src, out, rej)
    lines = spark.read.text(out).count() + spark.read.parquet(rej).count()
    assert lines == spark.read.parquet(src).count()
    with pytest.raises(FileExistsError):
        jobs.run_format(spark, src, out, os.path.join(scratch, "other_rejects"))
    assert not os.path.exists(os.path.join(scratch, "other_rejects"))


def bytes_read(spark):
    """What this process has read through the local file system so far."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(s.getBytesRead() for s in found if s.getScheme() == "file")


def test_ingest_job_writes_days(spark, scratch, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "access")
    jobs.run_ingest(spark, f"{base}/access_log.parquet", out, f"{base}/ip_ranges.parquet",
                    os.path.join(scratch, "rejects"), files_per_day=2)
    days = [d for d in os.listdir(out) if d.startswith("day=")]
    assert days and all(len([f for f in os.listdir(os.path.join(out, d)) if f.endswith(".parquet")]) <= 2
                        for d in days)
