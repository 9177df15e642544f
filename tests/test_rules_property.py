"""The parsing rules against a plain-Python statement of the same rules, on
random lines built from plausible and broken pieces."""

# Every line, address and URL generated here is made up for the test.

import datetime as dt
import re
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st

from trafficlens.functions.ipv4 import ipv4_to_long
from trafficlens.plans import weblog

P = "http://www.learnsite.test/"
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
INT64 = re.compile(r"^[+-]?[0-9]+$")


def java_split(text, sep):
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts or [""]


def strict_long(text):
    if text is None or not INT64.match(text):
        return None
    v = int(text)
    return v if -2**63 <= v < 2**63 else None


def python_time(raw, zone="Asia/Shanghai"):
    start = raw.find("[") + 1
    end = raw.rfind("]")
    value = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if end >= start:
        inner = raw[start:end]
        m = re.fullmatch(r"(\d\d)/([A-Za-z]{3})/(\d{4}):(\d\d):(\d\d):(\d\d) ([+-])(\d\d)(\d\d)", inner)
        # Month names are matched without regard to case, as Java parsers do.
        if m and m.group(2).title() in MONTHS:
            try:
                off = dt.timedelta(hours=int(m.group(8)), minutes=int(m.group(9)))
                local = dt.datetime(int(m.group(3)), MONTHS.index(m.group(2).title()) + 1, int(m.group(1)),
                                    int(m.group(4)), int(m.group(5)), int(m.group(6)))
                value = (local - (off if m.group(7) == "+" else -off)).replace(tzinfo=dt.timezone.utc)
            except ValueError:
                pass
    return value.astimezone(ZoneInfo(zone)).strftime("%Y-%m-%d %H:%M:%S")


def python_format(line):
    tok = java_split(line, " ")
    if len(tok) < 12:
        return None
    return "\t".join([python_time(tok[3] + " " + tok[4]), tok[11].replace('"', ""), tok[9], tok[0]])


def python_clean(line):
    f = java_split(line, "\t")
    if len(f) < 4 or len(f[0]) < 10:
        return ("fields",)
    traffic = strict_long(f[2])
    if traffic is None:
        return ("traffic",)
    pos = f[1].find(P)
    if pos < 0:
        return ("prefix",)
    segs = java_split(f[1][pos + len(P):], "/")
    segs = [] if segs == [""] else segs
    if len(segs) >= 2:
        cms_id = strict_long(segs[1])
        if cms_id is None:
            return ("cms_id",)
        cms_type = segs[0]
    else:
        cms_type, cms_id = "", 0
    return (None, cms_type, cms_id, traffic, f[3], f[0][:10].replace("-", ""))


# Mostly well-formed pieces, so that single faults are surrounded by valid parts.
day = st.one_of(st.sampled_from(["01", "10", "31", "29", "28"]),
                st.sampled_from(["1", "00", "32"]), st.text("0123456789", max_size=2))
month = st.one_of(st.sampled_from(MONTHS), st.sampled_from(["may", "FEB", "Foo", ""]))
clock = st.one_of(st.sampled_from(["00:00:00", "12:30:59", "23:59:59"]), st.sampled_from(["24:00:00", "1:2:3"]))
offset = st.one_of(st.sampled_from(["+0800", "+0000", "-0530"]), st.sampled_from(["+08:00", "Z", ""]))
stamp = st.builds(lambda d, m, y, c, o, a, b: f"{a}{d}/{m}/{y}:{c} {o}{b}",
                  day, month, st.sampled_from(["2016", "2017", "2020", "99"]), clock, offset,
                  st.one_of(st.just("["), st.sampled_from(["", "[[", "x["])),
                  st.one_of(st.just("]"), st.sampled_from(["", "]]", "])", "][x"])))
url = st.one_of(
    st.builds(lambda t, i, tail: f"{P}{t}/{i}{tail}", st.sampled_from(["video", "Video", "article", ""]),
              st.sampled_from(["4500", "-7", "+3", "", "9223372036854775808", "12a"]),
              st.sampled_from(["", "/", "/2", "//", "?t=1"])),
    st.sampled_from(["-", P, f"{P}video", "http://x.test/?u=" + P + "code/9", "http://foo.test/video/7"]))
traffic = st.sampled_from(["512", "-", "+5", "-5", " 12", "1.5", "", "9223372036854775807", "9223372036854775808"])
ip = st.sampled_from(["1.2.3.4", "10.0.0.255", "300.1.1.1", "::1", "1.2.3", "01.2.3.4", "1.2.3.4.5", ""])
raw_line = st.builds(
    lambda i, s, u, t, extra: f'{i} - - {s} "GET / HTTP/1.1" 200 {t} host "{u}"{extra}',
    ip, stamp, url, traffic, st.sampled_from([' "agent"', "", "  ", ' "a b c"', " \t"]))


@settings(max_examples=12, deadline=None)
@given(st.lists(raw_line, min_size=60, max_size=120))
def test_format_rules_match_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r["formatted"] for r in weblog.format_rules(df).select("formatted").collect()]
    assert got == [python_format(x) for x in lines]


tsv_line = st.builds(lambda t, u, tr, i, tail: "\t".join([t, u, tr, i]) + tail,
                     st.sampled_from(["2017-05-01 10:00:00", "2017-05-0", "1970-01-01 08:00:00", ""]),
                     url, traffic, ip, st.sampled_from(["", "\t", "\textra", "\t\t"]))


@settings(max_examples=4, deadline=None)
@given(st.lists(tsv_line, min_size=40, max_size=80))
def test_clean_rules_match_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = weblog.clean_rules(df).select("clean_reason", "cms_type", "cms_id", "traffic", "ip", "day").collect()
    got = [(r[0],) if r[0] else tuple(r) for r in rows]
    assert got == [python_clean(x) for x in lines]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.one_of(ip, st.text("0123456789.", max_size=16)), min_size=30, max_size=60))
def test_ipv4_matches_python(spark, ips):
    from pyspark.sql import functions as F

    def expected(text):
        if not re.fullmatch(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}", text):
            return None
        o = [int(p) for p in text.split(".")]
        return None if max(o) > 255 else o[0] * 2**24 + o[1] * 2**16 + o[2] * 2**8 + o[3]

    df = spark.createDataFrame([(x,) for x in ips], "ip string")
    assert [r[0] for r in df.select(ipv4_to_long(F.col("ip"))).collect()] == [expected(x) for x in ips]


def test_month_names_ignore_case(spark):
    lines = [f'1.2.3.4 - - [01/{m}/2017:10:00:00 +0800] "GET / HTTP/1.1" 200 1 h "{P}video/1" "a"'
             for m in ("May", "may", "MAY", "Mai")]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in weblog.format_rules(df).select("formatted").collect()]
    assert got == [python_format(x) for x in lines]
    assert [g.split("\t")[0] for g in got] == ["2017-05-01 10:00:00"] * 3 + ["1970-01-01 08:00:00"]
