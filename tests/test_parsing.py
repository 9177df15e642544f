"""Edge cases of the log rules, on hand-made lines."""

# Every log line, address, URL, name and number built in this file is made up
# for the test; none comes from real traffic.

import pytest
from pyspark.sql import functions as F

from trafficlens.functions import logtime
from trafficlens.functions.ipv4 import ipv4_to_long
from trafficlens.operators.iprange import flatten_ranges, lookup_city
from trafficlens.plans import weblog

P = "http://www.learnsite.test/"


def one_col(spark, values, name="line"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize("url,expected", [
    (f"{P}video/4500", ("video", 4500)),
    (f"{P}video/4500/2", ("video", 4500)),
    (f"{P}", ("", 0)),
    (f"{P}video", ("", 0)),
    (f"{P}video/", ("", 0)),
    (f"{P}/7", ("", 7)),
    (f"http://x.test/?u={P}video/7", ("video", 7)),
    (f"{P}Video/7", ("Video", 7)),
    (f"{P}course/list", None),
    (f"{P}video/4500?t=1", None),
    (f"{P}video//7", None),
    ("-", None),
    ("http://www.foo.test/video/7", None),
])
def test_url_rules(spark, url, expected):
    line = f"2017-05-01 10:00:00\t{url}\t100\t1.2.3.4"
    parsed = weblog.clean_rules(one_col(spark, [line])).collect()[0]
    if expected is None:
        assert parsed["clean_reason"] in ("prefix", "cms_id")
    else:
        assert parsed["clean_reason"] is None
        assert (parsed["cms_type"], parsed["cms_id"]) == expected


@pytest.mark.parametrize("traffic,ok", [
    ("-", False), ("1.5", False), (" 12", False), ("9223372036854775808", False), ("", False),
    ("4500?x=1", False), ("+5", True), ("-5", True), ("9223372036854775807", True),
])
def test_traffic_rule(spark, traffic, ok):
    line = f"2017-05-01 10:00:00\t{P}video/1\t{traffic}\t1.2.3.4"
    reason = weblog.clean_rules(one_col(spark, [line])).collect()[0]["clean_reason"]
    assert (reason is None) == ok


@pytest.mark.parametrize("line,reason", [
    ("2017-05-01 10:00:00\turl\t100", "fields"),
    (f"2017-05-01 10:00:00\t{P}video/1\t100\t", "fields"),
    (f"2017-05-0\t{P}video/1\t100\t1.2.3.4", "fields"),
    ("", "fields"),
    (f"2017-05-01 10:00:00\t{P}video/1\t100\t1.2.3.4\textra", None),
])
def test_field_count_rule(spark, line, reason):
    assert weblog.clean_rules(one_col(spark, [line])).collect()[0]["clean_reason"] == reason


@pytest.mark.parametrize("raw,expected", [
    ("[10/Nov/2016:00:01:02 +0800])", "2016-11-10 00:01:02"),
    ("[10/Nov/2016:20:00:00 +0000]", "2016-11-11 04:00:00"),
    ("10/Nov/2016:00:01:02 +0800]", "2016-11-10 00:01:02"),
    ("[10/Nov/2016:00:01:02 +0800", "1970-01-01 08:00:00"),
    ("[junk]", "1970-01-01 08:00:00"),
    ("[31/Feb/2016:00:01:02 +0800]", "1970-01-01 08:00:00"),
    ("[1/Nov/2016:00:01:02 +0800]", "1970-01-01 08:00:00"),
    ("[10/Nov/2016:00:01:02 +08:00]", "1970-01-01 08:00:00"),
])
@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_time_normalisation_ignores_session_zone(spark, raw, expected, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        got = one_col(spark, [raw], "t").select(logtime.normalize_server_time(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == expected


def test_raw_line_needs_twelve_tokens(spark):
    good = ('1.2.3.4 - - [01/May/2017:08:59:57 +0800] "GET /x HTTP/1.1" 200 512 www.learnsite.test '
            f'"{P}video/7" "agent"')
    short = "1.2.3.4 - - [01/May/2017:08:59:57 +0800] \"GET /x HTTP/1.1\" 200 512 host"
    accepted, rejects = weblog.format_lines(one_col(spark, [good, short, "", good + "   "]))
    lines = sorted(r["line"] for r in accepted.collect())
    assert lines == [f"2017-05-01 08:59:57\t{P}video/7\t512\t1.2.3.4"] * 2
    assert sorted(r["reason"] for r in rejects.collect()) == ["tokens", "tokens"]


@pytest.mark.parametrize("ip,number", [
    ("10.0.0.1", 167772161), ("255.255.255.255", 4294967295), ("0.0.0.0", 0),
    ("300.1.1.1", None), ("1.2.3", None), ("::1", None), (" 1.2.3.4", None), ("1.2.3.4.5", None),
])
def test_ipv4_numbers(spark, ip, number):
    assert one_col(spark, [ip], "ip").select(ipv4_to_long(F.col("ip"))).first()[0] == number


def test_lookup_bounds_gaps_and_invalid(spark):
    ranges = spark.createDataFrame(
        [(167772160, 167772160 + 3 * 65536 + 10, "Wide"),   # spans four /16 blocks
         (167772200, 167772210, "Inner"),                   # nested: narrower wins
         (167772200, 167772210, "Alpha"),                   # same width: smaller name wins
         (200, 100, "Inverted")],
        "ip_start bigint, ip_end bigint, city string")
    ips = ["10.0.0.0", "10.3.0.10", "10.3.0.11", "10.0.0.40", "10.0.0.50", "10.0.0.51",
           "300.1.1.1", "fe80::1", "0.0.0.150"]
    got = {r["ip"]: r["city"] for r in lookup_city(one_col(spark, ips, "ip"), flatten_ranges(ranges)).collect()}
    assert got == {"10.0.0.0": "Wide", "10.3.0.10": "Wide", "10.3.0.11": "unknown",
                   "10.0.0.40": "Alpha", "10.0.0.50": "Alpha", "10.0.0.51": "Wide",
                   "300.1.1.1": "unknown", "fe80::1": "unknown", "0.0.0.150": "unknown"}


def test_clean_keeps_row_count(spark, data_root):
    import os
    base = os.path.join(data_root, "sf0.01")
    lines = spark.read.parquet(f"{base}/formatted_log.parquet")
    access, rejects = weblog.clean_lines(lines, spark.read.parquet(f"{base}/ip_ranges.parquet"))
    assert access.count() + rejects.count() == lines.count()
    raw = spark.read.parquet(f"{base}/access_log.parquet")
    access, rejects = weblog.raw_lines_to_access(raw, spark.read.parquet(f"{base}/ip_ranges.parquet"))
    assert access.count() + rejects.count() == raw.count()


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_local_times_ignore_daylight_saving_of_the_session(spark, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        raw = one_col(spark, ["[12/Mar/2017:02:30:00 +0800]", "[11/Mar/2017:18:30:00 +0000]"], "t")
        got = [r[0] for r in raw.select(logtime.normalize_server_time(F.col("t"))).collect()]
        assert got == ["2017-03-12 02:30:00", "2017-03-12 02:30:00"]
        ts = one_col(spark, ["2017-03-12 02:30:59"], "s").select(
            logtime.hour_start(logtime.local_time_to_timestamp(F.col("s"))).cast("string")).first()[0]
        assert ts == "2017-03-12 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("raw,expected", [
    ("10/Nov/2016:00:01:02 +0800][x", "1970-01-01 08:00:00"),
    ("[[10/Nov/2016:00:01:02 +0800]", "1970-01-01 08:00:00"),
    ("x[10/Nov/2016:00:01:02 +0800]]", "1970-01-01 08:00:00"),
    ("[]", "1970-01-01 08:00:00"),
    ("]", "1970-01-01 08:00:00"),
])
def test_bracket_rule_edges(spark, raw, expected):
    got = one_col(spark, [raw], "t").select(logtime.normalize_server_time(F.col("t"))).first()[0]
    assert got == expected


def test_long_agent_keeps_first_tokens(spark):
    agent = " ".join(f"w{i}" for i in range(300))
    line = ('1.2.3.4 - - [01/May/2017:08:59:57 +0800] "GET /x HTTP/1.1" 200 512 www.learnsite.test '
            f'"{P}video/7" "{agent}"')
    accepted, _ = weblog.format_lines(one_col(spark, [line]))
    assert [r["line"] for r in accepted.collect()] == [f"2017-05-01 08:59:57\t{P}video/7\t512\t1.2.3.4"]
