"""Operators against brute-force versions on small generated rows."""

# Every log line, address, URL, name and number built in this file is made up
# for the test; none comes from real traffic.

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.operators import hierarchy, sketches
from trafficlens.operators.iprange import flatten_ranges, validate_ranges
from trafficlens.operators.ranking import top_k, top_n_per_group
from trafficlens.operators.sessions import sessionize


def brute_city(ranges, n):
    best = None
    for s, e, c in set(ranges):
        if s <= e and s <= n <= e and (best is None or (e - s, c) < best):
            best = (e - s, c)
    return best[1] if best else None


def test_flatten_matches_point_by_point_rule(spark):
    rng = random.Random(5)
    ranges = []
    for _ in range(60):
        s = rng.randrange(0, 400_000)
        e = s + rng.choice([0, 5, 70, 3000, 90_000, 200_000])
        ranges.append((s, e, rng.choice("ABC")))
    ranges += [ranges[0], (50, 10, "Z")]
    df = spark.createDataFrame(ranges, "ip_start bigint, ip_end bigint, city string")
    blocks = sorted(tuple(r) for r in flatten_ranges(df).collect())
    for (s1, e1, c1), (s2, e2, c2) in zip(blocks, blocks[1:]):
        assert e1 < s2 and not (e1 + 1 == s2 and c1 == c2)
    probe = sorted({p for s, e, _ in ranges for p in (s - 1, s, e, e + 1) if p >= 0}
                   | {rng.randrange(0, 700_000) for _ in range(500)})
    for n in probe:
        hit = [c for s, e, c in blocks if s <= n <= e]
        assert hit == ([brute_city(ranges, n)] if brute_city(ranges, n) else [])


def test_validation_finds_each_problem_once(spark):
    rows = [(10, 20, "A"), (15, 30, "B"), (15, 30, "B"), (40, 35, "C"), (100, 200, "D"),
            (150, 150, "E"), (300, 70_000_000, "F"), (69_999_999, 70_000_001, "G")]
    df = spark.createDataFrame(rows, "ip_start bigint, ip_end bigint, city string")
    got = sorted(tuple(r) for r in validate_ranges(df).collect())
    valid = sorted({r for r in rows if r[0] <= r[1]})
    expected = [("inverted", 40, 35, "C", None, None, None), ("repeated", 15, 30, "B", None, None, None)]
    for i, a in enumerate(valid):
        for b in valid[i + 1:]:
            if a[0] <= b[1] and b[0] <= a[1]:
                expected.append(("overlap", *a, *b))
    assert got == sorted(expected)


def test_top_n_per_group_breaks_ties_by_id(spark):
    rows = [(d, c, v, t) for d in ("1", "2") for c in ("X",) for v, t in ((4, 5), (3, 5), (2, 5), (1, 5), (9, 1))]
    df = spark.createDataFrame(rows, "day string, city string, cms_id long, times long")
    got = sorted(tuple(r) for r in top_n_per_group(df, ["day", "city"], [F.col("times").desc(), F.col("cms_id")], 3, "r")
                 .select("day", "cms_id", "r").collect())
    assert got == [("1", 1, 1), ("1", 2, 2), ("1", 3, 3), ("2", 1, 1), ("2", 2, 2), ("2", 3, 3)]
    top = top_k(df.groupBy("cms_id").agg(F.sum("times").alias("t")), [F.col("t").desc(), F.col("cms_id")], 2)
    assert [tuple(r) for r in top.orderBy("rank").collect()] == [(1, 10, 1), (2, 10, 2)]


def test_heavy_hitters_guarantee(spark):
    rng = random.Random(3)
    values = [1] * 3000 + [2] * 800 + [3] * 95 + [4] * 89 + [rng.randrange(10, 5000) for _ in range(6000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
    phi, eps = 0.01, 0.001
    got = {r["v"]: r["est"] for r in sketches.heavy_hitters(df, "v", phi, eps).collect()}
    n = len(values)
    exact = {v: values.count(v) for v in set(values)}
    for v, c in exact.items():
        if c >= phi * n:
            assert v in got
        if c < (phi - eps) * n:
            assert v not in got
    for v, est in got.items():
        assert exact[v] - eps * n <= est <= exact[v]


def test_lower_median_matches_sorting(spark):
    rng = random.Random(11)
    rows = [("hot", rng.choice([-5, 0, 1, 2**40, rng.randrange(0, 10**6)])) for _ in range(3000)]
    rows += [(f"k{i}", rng.randrange(-10**12, 10**12)) for i in range(200) for _ in range(rng.randrange(1, 6))]
    rows += [("nulls", None), ("nulls", 7)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: (r["rows"], r["median"]) for r in sketches.lower_median_per_key(df, "k", "v").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    for k, vs in groups.items():
        vs.sort()
        assert got[k] == (len(vs), vs[(len(vs) + 1) // 2 - 1])


def test_quantiles_and_distinct_within_bounds(spark):
    rng = random.Random(2)
    rows = [(k, rng.randrange(0, 100_000), f"10.0.{rng.randrange(0, 40)}.{rng.randrange(0, 256)}")
            for k in range(4) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k long, v long, ip string")
    q = {r["k"]: r for r in sketches.approx_quantiles_per_key(df, "k", "v", [0.5, 0.9, 0.99],
                                                               ["p50", "p90", "p99"]).collect()}
    d = {r["k"]: r for r in sketches.approx_distinct_per_key(df, ["k"], "ip").collect()}
    for k in range(4):
        vs = sorted(v for kk, v, _ in rows if kk == k)
        n = len(vs)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == q[k][name]]
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)
        exact = len({ip for kk, _, ip in rows if kk == k})
        assert abs(d[k]["distinct_est"] - exact) <= 0.2 * exact


def brute_sessions(rows, gap):
    out = []
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        seq, start, prev, count = 0, None, None, 0
        for t in ts:
            if prev is None or (t - prev).total_seconds() > gap:
                if prev is not None:
                    out.append((k, seq, start, prev, count))
                seq, start, count = seq + 1, t, 0
            count += 1
            prev = t
        out.append((k, seq, start, prev, count))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    import datetime as dt
    rng = random.Random(9)
    base = dt.datetime(2017, 5, 1, 23, 0, 0)
    rows = []
    for k in ["hot"] * 600 + [f"c{i}" for i in range(80)]:
        rows.append((k, base + dt.timedelta(seconds=rng.choice([0, 1800, 1801, rng.randrange(0, 86400 * 2)]))))
    rows += [("dup", base), ("dup", base), ("edge", base), ("edge", base + dt.timedelta(seconds=1800)),
             ("edge", base + dt.timedelta(seconds=3601))]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    for block in ("minute", "hour"):
        got = sorted(tuple(r) for r in sessionize(df, "k", "t", 1800).collect())
        assert got == brute_sessions(rows, 1800)


def test_hierarchy_with_loops_and_missing_managers(spark):
    people = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 8), (8, 6), (9, 9), (10, 6)]
    df = spark.createDataFrame(people, "empno long, mgr long")
    links = hierarchy.manager_links(df)
    got = sorted(tuple(r) for r in hierarchy.reachable_managers(links).collect())
    ids = {e for e, _ in people}
    mgr = {e: m for e, m in people if m in ids}
    expected = []
    for e in ids:
        seen, frontier, depth = {}, [e], 0
        while frontier:
            depth += 1
            nxt = []
            for x in frontier:
                m = mgr.get(x)
                if m is not None and m != e and m not in seen:
                    seen[m] = depth
                    nxt.append(m)
            frontier = nxt
        expected += [(e, m, d) for m, d in seen.items()]
    assert got == sorted(expected)
    span = {r["empno"]: (r["direct_reports"], r["total_reports"])
            for r in hierarchy.management_span(links, hierarchy.reachable_managers(links)).collect()}
    assert span == {1: (1, 3), 2: (1, 2), 3: (1, 1), 6: (2, 3), 7: (1, 3), 8: (1, 3)}


def test_forecast_matches_least_squares(spark):
    from trafficlens.plans.traffic import forecast_next_day
    rows = [("20170501", 1, 3), ("20170503", 1, 5), ("20170514", 1, 9), ("19700101", 1, 4),
            ("20170510", 2, 2)]
    views = spark.createDataFrame(rows, "day string, cms_id long, times long")
    got = {r["cms_id"]: r for r in forecast_next_day(views, 14).collect()}
    for vid in (1, 2):
        y = np.zeros(14)
        for d, v, t in rows:
            if v == vid and d.startswith("201705"):
                y[int(d[-2:]) - 1] += t
        slope, intercept = np.polyfit(np.arange(14), y, 1)
        assert abs(got[vid]["forecast_views"] - max(0.0, intercept + slope * 14)) < 1e-9
        assert got[vid]["forecast_day"] == "20170515"


def test_lower_median_when_values_share_high_digits(spark):
    rng = random.Random(4)
    rows = [("a", rng.randrange(70_000, 70_900)) for _ in range(501)] + [("b", 5), ("b", 5), ("c", 65_536)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: (r["rows"], r["median"]) for r in sketches.lower_median_per_key(df, "k", "v").collect()}
    a = sorted(v for k, v in rows if k == "a")
    assert got == {"a": (501, a[250]), "b": (2, 5), "c": (1, 65_536)}
    same = spark.createDataFrame([("x", 9), ("x", 9), ("y", 9)], "k string, v long")
    assert sorted(tuple(r) for r in sketches.lower_median_per_key(same, "k", "v").collect()) == [("x", 2, 9), ("y", 1, 9)]


def test_distinct_estimates_are_exact_for_small_groups(spark):
    rows = [(k, f"10.{k % 256}.{i}.{j}") for k in range(3000) for i in range(k % 5 + 1) for j in range(2)]
    df = spark.createDataFrame(rows, "k long, ip string")
    got = {r["k"]: r["distinct_est"] for r in sketches.approx_distinct_per_key(df, ["k"], "ip").collect()}
    assert all(got[k] == 2 * (k % 5 + 1) for k in range(3000))


@pytest.mark.parametrize("session_zone", ["America/New_York", "Europe/Berlin"])
def test_sessions_ignore_daylight_saving_of_the_session(spark, session_zone):
    import datetime as dt
    # 2017-03-12 and 2017-03-26 are the spring changes in New York and Berlin.
    # 01:50 and 03:10 are 80 wall-clock minutes apart but 20 real minutes.
    times = ["2017-03-12 01:50:00", "2017-03-12 03:10:00", "2017-03-26 01:50:00", "2017-03-26 03:10:00",
             "2017-11-05 01:10:00", "2017-11-05 01:50:00", "2017-10-29 02:10:00", "2017-10-29 02:50:00"]
    rows = [("a", dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")) for t in times]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(k, t.isoformat(sep=" ")) for k, t in rows], "k string, s string") \
            .selectExpr("k", "cast(s as timestamp_ntz) as t")
        got = sorted(tuple(r) for r in sessionize(df, "k", "t", 1800).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == brute_sessions(rows, 1800)


def test_backtest_scores_the_held_out_day(spark):
    from trafficlens.plans.traffic import forecast_backtest
    # Video 1 grows by 2 a day (a line forecasts it exactly); video 2 stops.
    rows = [(f"201705{d:02d}", 1, 3 + 2 * d) for d in range(1, 15)]
    rows += [(f"201705{d:02d}", 2, 5) for d in range(1, 14)]
    views = spark.createDataFrame(rows, "day string, cms_id long, times long")
    got = {r["cms_id"]: r for r in forecast_backtest(views, 7).collect()}
    assert got[1]["day"] == "20170514" and got[1]["actual"] == 31
    assert abs(got[1]["forecast_views"] - 31) < 1e-9 and got[1]["abs_error"] < 1e-9
    assert got[2]["actual"] == 0 and abs(got[2]["forecast_views"] - 5) < 1e-9


def test_flattened_table_is_reused_only_for_unchanged_files(spark, scratch):
    import os
    import time
    path = os.path.join(scratch, "ranges")
    spark.createDataFrame([(0, 99, "A"), (10, 20, "B")], "ip_start bigint, ip_end bigint, city string") \
        .write.parquet(path)
    first = sorted(map(tuple, flatten_ranges(spark.read.parquet(path)).collect()))
    again = flatten_ranges(spark.read.parquet(path))
    assert sorted(map(tuple, again.collect())) == first == [(0, 9, "A"), (10, 20, "B"), (21, 99, "A")]
    time.sleep(1.1)
    spark.createDataFrame([(0, 99, "C")], "ip_start bigint, ip_end bigint, city string") \
        .write.mode("overwrite").parquet(path)
    assert sorted(map(tuple, flatten_ranges(spark.read.parquet(path)).collect())) == [(0, 99, "C")]
    narrowed = spark.read.parquet(path).where("city = 'none'")
    assert flatten_ranges(narrowed).count() == 0


def test_hierarchy_deep_chain_with_loop(spark):
    # A 150-level chain whose top reports back into the middle, plus a tree.
    people = [(1, None)] + [(i, i - 1) for i in range(2, 151)]
    people[0] = (1, 75)
    people += [(1000 + i, 100 + i % 7) for i in range(30)]
    df = spark.createDataFrame(people, "empno long, mgr long")
    got = sorted(tuple(r) for r in hierarchy.reachable_managers(hierarchy.manager_links(df)).collect())
    mgr = {e: m for e, m in people if m is not None}
    expected = []
    for e in mgr:
        seen, node, d = {}, e, 0
        while node in mgr:
            node, d = mgr[node], d + 1
            if node == e or node in seen:
                break
            seen[node] = d
        expected += [(e, m, dist) for m, dist in seen.items()]
    assert got == sorted(expected)
