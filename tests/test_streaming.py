"""Streaming jobs: resuming from the checkpoint, exactly-once output, and the
watermark rule against a step-by-step simulation."""

# Every log line, address, URL, name and number built in this file is made up
# for the test; none comes from real traffic.

import datetime as dt
import os

import pytest

from trafficlens.schemas import ACCESS
from trafficlens.streaming import alerts, counts, hourly, ingest
from trafficlens.streaming.runs import await_all
from trafficlens.streaming.totals import RunningTotals

P = "http://www.learnsite.test/"


def _drop_file(spark, df, folder, index):
    """Write ``df`` as one Parquet file into ``folder`` with a modification
    time that orders it after earlier drops."""
    tmp = f"{folder}_tmp{index}"
    df.coalesce(1).write.parquet(tmp)
    name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{index:04d}.parquet")
    os.link(os.path.join(tmp, name), target)
    os.utime(target, (1_000_000 + 10 * index, 1_000_000 + 10 * index))


def access(spark, rows):
    return spark.createDataFrame(
        [(f"{P}{t}/{c}", t, c, 1, "1.1.1.1", city, f"{d[:4]}-{d[4:6]}-{d[6:]} 10:00:00", d)
         for d, city, c, t in rows], ACCESS)


def test_running_counts_resume_without_double_counting(spark, scratch):
    src, sink, ckpt = (os.path.join(scratch, x) for x in ("src", "sink", "ckpt"))
    batches = [[("20170510", "A", 1, "video"), ("20170510", "A", 1, "video"), ("20170510", None, 2, "video")],
               [("20170510", "A", 2, "video"), ("20170511", "B", 1, "Video")],
               [("20170510", "A", 2, "video"), ("20170510", "A", 2, "video"), ("20170510", "A", 3, "video"),
                ("20170510", "A", 4, "video")]]
    _drop_file(spark, access(spark, batches[0]), src, 0)
    await_all(counts.run_city_video_views(spark, src, sink, ckpt))
    for i, b in enumerate(batches[1:], start=1):
        _drop_file(spark, access(spark, b), src, i)
    await_all(counts.run_city_video_views(spark, src, sink, ckpt))
    got = {tuple(r) for r in counts.read_city_top_videos(spark, sink).collect()}
    assert got == {("20170510", "A", 2, 3, 1), ("20170510", "A", 1, 2, 2), ("20170510", "A", 3, 1, 3),
                   ("20170510", None, 2, 1, 1)}


def _raw_line(t: dt.datetime, vid: int = 1, kind: str = "video") -> str:
    stamp = t.strftime("%d/%b/%Y:%H:%M:%S") + " +0800"
    return f'1.2.3.4 - - [{stamp}] "GET / HTTP/1.1" 200 100 www.learnsite.test "{P}{kind}/{vid}" "agent"'


def simulate(batches, delay):
    """The watermark rule, one batch at a time, in plain Python."""
    max_t, seen, counted = None, set(), {}
    for batch in batches:
        wm = max_t - delay if max_t is not None else None
        batch_max = max((t for _, t in batch), default=None)
        for log_id, t in batch:
            if log_id in seen or (wm is not None and t < wm):
                continue
            seen.add(log_id)
            h = t.replace(minute=0, second=0)
            counted[h] = counted.get(h, 0) + 1
        if batch_max is not None:
            max_t = batch_max if max_t is None else max(max_t, batch_max)
    return counted


def test_hourly_watermark_matches_simulation(spark, scratch):
    base = dt.datetime(2017, 5, 10, 0, 0, 0)
    h = dt.timedelta(hours=1)
    batches = [
        [(1, base + 30 * h), (2, base + 31 * h), (3, base + 2 * h)],
        [(4, base + 5 * h), (5, base + 6 * h + dt.timedelta(minutes=59)), (6, base + 7 * h), (2, base + 31 * h)],
        [(7, base + 60 * h), (8, base + 7 * h), (9, base + 36 * h)],
        [(10, base + 36 * h - dt.timedelta(seconds=1)), (11, base + 36 * h), (12, base + 61 * h), (9, base + 36 * h)],
    ]
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    ranges = spark.createDataFrame([(0, 10, "Z")], "ip_start bigint, ip_end bigint, city string")
    for i, b in enumerate(batches[:2]):
        rows = [(lid, f"edge-01/access_2017051{i}.log", _raw_line(t)) for lid, t in b]
        rows.append((100 + i, "edge-01/x.log", _raw_line(base, kind="article")))
        _drop_file(spark, spark.createDataFrame(rows, ingest.RAW_LOG), src, i)
    await_all(hourly.run_hourly_video_views(spark, src, ranges, out, ckpt))
    for i, b in enumerate(batches[2:], start=2):
        rows = [(lid, f"edge-01/access_2017051{i}.log", _raw_line(t)) for lid, t in b]
        _drop_file(spark, spark.createDataFrame(rows, ingest.RAW_LOG), src, i)
    await_all(hourly.run_hourly_video_views(spark, src, ranges, out, ckpt))
    got = {r["window_start"]: r["views"] for r in hourly.read_hourly_video_views(spark, out, ckpt).collect()}
    assert got == simulate(batches, dt.timedelta(hours=24))


@pytest.mark.parametrize("horizon", [None, "3 days"])
def test_ingest_is_exactly_once_across_restarts(spark, scratch, horizon):
    src, table, rejects, ckpt = (os.path.join(scratch, x) for x in ("src", "table", "rejects", "ckpt"))
    ranges = spark.createDataFrame([(16909060, 16909060, "Here")], "ip_start bigint, ip_end bigint, city string")
    t0 = dt.datetime(2017, 5, 10, 23, 59, 0)
    first = [(1, "edge-01/access_20170511.log", _raw_line(t0)), (2, "edge-01/access_20170511.log", "short line")]
    second = [(1, "edge-01/access_20170512.log", _raw_line(t0)),
              (3, "edge-01/access_20170512.log", _raw_line(t0 + dt.timedelta(days=1), 5))]
    _drop_file(spark, spark.createDataFrame(first, ingest.RAW_LOG), src, 0)
    run = lambda: await_all(*ingest.run_access_ingest(spark, src, ranges, table, rejects, ckpt,
                                                      redelivery_horizon=horizon))
    run()
    run()
    _drop_file(spark, spark.createDataFrame(second, ingest.RAW_LOG), src, 1)
    run()
    got = sorted((r["log_id"], r["day"], r["city"], r["cms_id"]) for r in ingest.read_ingested(spark, table).collect())
    assert got == [(1, "20170510", "Here", 1), (3, "20170511", "Here", 5)]
    assert [r["reason"] for r in spark.read.parquet(rejects).collect()] == ["tokens"]


def test_running_totals_keep_few_folders(spark, scratch):
    changes = lambda n: spark.createDataFrame([(n % 3, n), (None, n)], "key int, total bigint")
    totals = RunningTotals(spark, scratch, ["key"], "key int, total bigint", merge_after=3)
    for n in range(20):
        totals.write(changes(n), n)
        totals.write(changes(n), n)  # a batch that is run again
        expected = {key: max(i for i in range(n + 1) if i % 3 == key) for key in range(min(n + 1, 3))} | {None: n}
        assert dict(map(tuple, totals.read().collect())) == expected
        assert len(os.listdir(scratch)) <= 8
    before = {key: max(i for i in range(19) if i % 3 == key) for key in range(3)} | {None: 18}
    assert dict(map(tuple, totals.read(before=19).collect())) == before


def test_running_totals_leave_folders_of_earlier_runs(spark, scratch):
    schema = "key int, total bigint"
    spark.createDataFrame([(1, 5)], schema).write.parquet(f"{scratch}/batch_id=0")
    totals = RunningTotals(spark, scratch, ["key"], schema, merge_after=2)
    for n in range(1, 8):
        totals.write(spark.createDataFrame([(2, n)], schema), n)
    assert dict(map(tuple, totals.read().collect())) == {1: 5, 2: 7}
    assert f"{scratch}/batch_id=0" in totals.outdated()


def test_error_alerts_are_raised_once(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    start = dt.datetime(2017, 5, 10, 23, 55)

    def lines(first_id, ok, errors, server="edge-01", at=start):
        """Lines of one server, some of them errors."""
        made = [_raw_line(at + dt.timedelta(minutes=4, seconds=59)).replace('" 200 ', f'" {status} ')
                for status in ["200"] * ok + ["503"] * errors]
        return [(first_id + i, f"{server}/access_20170510.log", line) for i, line in enumerate(made)]

    calm = lines(100, 9, 3, "edge-02")
    later = start + dt.timedelta(minutes=5)
    arriving = [
        lines(0, 6, 3) + calm + lines(200, 0, 9, at=later),  # nine lines are too few, a quarter is no alert
        lines(0, 6, 3) + lines(9, 0, 1) + [(900, "edge-01/x.log", "cut short"), (901, None, _raw_line(start))],
        lines(10, 20, 0) + lines(300, 1, 0, at=later),  # the first alert no longer holds
        lines(30, 0, 20) + calm,  # it holds again, but was raised before
    ]
    run = lambda: await_all(alerts.run_error_alerts(spark, src, out, ckpt, files_per_batch=1))
    for i, rows in enumerate(arriving):
        _drop_file(spark, spark.createDataFrame(rows, ingest.RAW_LOG), src, i)
        if i != 1:
            run()
    run()
    got = {(r["server"], r["interval_start"]): (r["lines"], r["errors"], r["alert"])
           for r in alerts.read_error_rates(spark, out).collect()}
    assert got == {("edge-01", start): (50, 24, True), ("edge-01", later): (10, 9, True),
                   ("edge-02", start): (12, 3, False), (None, start): (1, 0, False)}
    raised = sorted(map(tuple, alerts.read_alerts(spark, out).drop("batch_id").collect()))
    assert raised == [("edge-01", start, 10, 4), ("edge-01", later, 10, 9)]
