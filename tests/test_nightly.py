"""Nightly runs that stop half-way, and the upkeep of stored cities."""

import pytest

from trafficlens.plans import nightly, upkeep
from trafficlens.schemas import ACCESS
from trafficlens.sinks.versioned import VersionedTable

# Server lines made up for these tests.
LINE = ('{ip} - - [{time} +0800] "GET / HTTP/1.1" 200 {size} host '
        '"http://www.learnsite.test/video/{video}" "agent"')


def _raw(spark):
    rows = [(1, "edge-01/access_20170501.log", LINE.format(ip="10.0.0.1", time="01/May/2017:10:00:00", size=5, video=7)),
            (1, "edge-01/access_20170501.log", LINE.format(ip="10.0.0.1", time="01/May/2017:10:00:00", size=5, video=7)),
            (2, "edge-01/access_20170502.log", LINE.format(ip="10.0.0.9", time="01/May/2017:11:00:00", size=6, video=8)),
            (3, "edge-01/access_20170502.log", LINE.format(ip="x", time="02/May/2017:11:00:00", size=7, video=7)),
            (4, "edge-01/access_20170502.log", "cut short")]
    return spark.createDataFrame(rows, "log_id long, source_file string, line string")


def _ranges(spark, city="Lund"):
    return spark.createDataFrame([(167772161, 167772165, city)], "ip_start long, ip_end long, city string")


EXPECTED = [("20170501", "20170501", 1, 1, 1, 1, 5), ("20170502", "20170501", 1, 2, 2, 2, 11),
            ("20170502", "20170502", 1, 1, 1, 1, 7)]


@pytest.mark.parametrize("stop_at", ["access", "reports"])
def test_a_stopped_run_is_resumed_without_losing_or_doubling_rows(spark, scratch, monkeypatch, stop_at):
    kept = nightly.LogStore(scratch)
    table, replace = getattr(kept, stop_at), getattr(kept, stop_at).replace
    calls = []

    def fail_on_second_run(*args):
        calls.append(args)
        if len(calls) == (4 if stop_at == "reports" else 2):
            raise OSError("stopped")
        return replace(*args)

    monkeypatch.setattr(table, "replace", fail_on_second_run)
    with pytest.raises(OSError):
        nightly.run_nights(spark, _raw(spark), _ranges(spark), kept)
    again = nightly.LogStore(scratch)
    for _ in range(2):
        nightly.run_nights(spark, _raw(spark), _ranges(spark), again)
        columns = ["run_day", "day", "new_rows", "day_rows", "videos", "times", "traffics"]
        assert sorted(map(tuple, again.runs.read(spark).select(columns).collect())) == EXPECTED
    assert again.access.read(spark).count() == again.formatted.read(spark).count() == 3
    assert {r.run_day: r.times for r in again.counts.read(spark).groupBy("run_day").agg({"times": "sum"})
            .withColumnRenamed("sum(times)", "times").collect()} == {"20170501": 1, "20170502": 2}
    assert [(r.stage, r.line) for r in again.rejects.read(spark).collect()] == [("format", "cut short")]
    views = again.reports.read(spark, "day_video_access_topn_stat").collect()
    assert sorted(map(tuple, views)) == [("20170501", 7, 1), ("20170501", 8, 1), ("20170502", 7, 1)]


def test_refreshing_cities_rewrites_only_days_that_change(spark, scratch):
    table = VersionedTable(f"{scratch}/access", ACCESS)
    rows = [("u", "video", 1, 1, "10.0.0.1", None, "2017-05-01 00:00:00", "20170501"),
            ("u", "video", 1, 1, "10.0.0.1", "Lund", "2017-05-02 00:00:00", "20170502"),
            ("u", "video", 1, 1, "nowhere", "Lund", "2017-05-03 00:00:00", "20170503")]
    table.replace(spark.createDataFrame(rows, ACCESS), ["20170501", "20170502", "20170503"])
    assert upkeep.refresh_cities(spark, table, _ranges(spark)) == ["20170501", "20170503"]
    assert sorted((r.day, r.city) for r in table.read(spark).collect()) == [
        ("20170501", "Lund"), ("20170502", "Lund"), ("20170503", "unknown")]
    assert upkeep.refresh_cities(spark, table, _ranges(spark)) == []


def test_weeks_grow_with_each_run_and_a_repeated_run_replaces_its_own(spark, scratch):
    figures = VersionedTable(scratch, nightly.WEEKLY, "run_day")
    raw = _raw(spark)
    first, second = (raw.where(raw.source_file.contains(day)) for day in ("20170501", "20170502"))
    for lines, run_day in ((first, "20170501"), (second, "20170502"), (second, "20170502")):
        nightly.add_to_weeks(lines, run_day, figures)
    expected = [("20170501", 7, 2, 12, 2), ("20170501", 8, 1, 6, 1)]
    assert sorted(map(tuple, nightly.weekly_report(figures.read(spark)).collect())) == expected
