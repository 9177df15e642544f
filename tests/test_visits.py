"""Taking in files twice, subtotals of visitors, and search words against Python's own decoding."""

import itertools
import os
import random
import re
from collections import Counter
from urllib.parse import unquote_to_bytes

import duckdb
import pytest

import oracle
from trafficlens.operators.iprange import flatten_ranges
from trafficlens.plans import intake, visits

SITE = "http://www.learnsite.test/"


def test_files_are_taken_in_once_and_read_in_one_scan(spark, scratch):
    base = oracle.data_dir("sf0.001")
    raw, ranges = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("access_log", "ip_ranges"))
    taken = intake.taken_lines(scratch)
    some = raw.where("source_file LIKE 'edge-01/%'")
    results = []
    for files in (some, raw, raw):
        intake.take_in(spark, files, ranges, taken)
        results.append(sorted(map(tuple, intake.receipts(taken.read(spark)).collect())))
    assert results[1] == results[2] and set(results[0]) < set(results[1])
    rows = taken.read(spark)
    assert rows.count() == raw.select("log_id").distinct().count() == rows.select("log_id").distinct().count()
    assert rows.where("outcome = 'rejected'").where("day IS NOT NULL OR reason IS NULL OR line IS NULL").count() == 0
    plan = intake.sorted_out(raw, flatten_ranges(ranges))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[[^]]*source_file", plan)) == 1


def plain_words(lines):
    found = {}
    for log_id, line in lines:
        toks = line.rstrip(" ").split(" ")
        if len(toks) < 12 or SITE not in toks[11]:
            continue
        path, mark, query = toks[11].replace('"', "").split(SITE, 1)[1].split("#")[0].partition("?")
        parts = path.split("/")
        if len(parts) < 2 or parts[0] != "video" or not re.fullmatch("[+-]?[0-9]+", parts[1]) or not -2**63 <= int(parts[1]) < 2**63:
            continue
        coded = next((p[3:] for p in query.split("&") if p.startswith("kw=")), "") if mark else ""
        if not coded or re.search("%(?![0-9A-Fa-f]{2})", coded):
            continue
        try:
            found[log_id] = unquote_to_bytes(coded.replace("+", " ")).decode(), int(parts[1])
        except UnicodeDecodeError:
            continue
    return Counter(found.values())


def check_words(spark, raw, lines):
    got = {(r["word"], r["cms_id"]): r["hits"] for r in visits.search_words(raw).collect()}
    assert got == plain_words(lines)
    return got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_search_words_of_the_log(spark, scale):
    path = os.path.join(oracle.data_dir(scale), "access_log.parquet")
    assert check_words(spark, spark.read.parquet(path), duckdb.sql(f"SELECT log_id, line FROM '{path}'").fetchall())


def test_odd_search_words(spark):
    """Made-up URLs with broken escapes, bytes that are no UTF-8, and the replacement character itself."""
    urls = ["video/1?kw=a+b", "video/1?kw=a%20b&kw=c", "video/1/x?y=1&kw=%C3%A4", "video/1?kw=%C3", "video/1?kw=%zz", "video/1?kw=%",
            "video/1?kw=%+1", "video/1?kw=", "video/1?kwx=a", "video/1?KW=a", "video/x?kw=a", "Video/1?kw=a", "video/1#?kw=a",
            "video/1?kw=a#b", "video/1?kw=%EF%BF%BD", "video/1?kw=%ef%bf%bd%FF", "video/2?a?kw=b&kw=d=e", "video/3", "video/99999999999999999999?kw=a",
            "video/-4?kw=%E5%A4%A7", "video/1?kw=�", "video/1?kw=%ED%A0%80", "video/1?kw=%F0%9F%98%80"]
    lines = [(i, f'ip - - [t +0800] "GET / H" 200 5 host "{SITE}{url}" "agent"') for i, url in enumerate(urls)]
    assert len(check_words(spark, spark.createDataFrame(lines * 2, "log_id long, line string"), lines)) >= 6


def test_cube_counts_each_address_once_without_copying_addresses(spark):
    """Addresses in several cells, one without a city, and repeated rows."""
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.choice(["video", "Video", ""]), rng.choice(["x", "y", None]), f"10.0.0.{rng.randint(1, 9)}", rng.randint(0, 5))
            for _ in range(60)]
    groups = {}
    for *cell, ip, traffic in rows * 2:
        for summed in itertools.product([True, False], repeat=3):
            key = (*summed, *[None if s else value for s, value in zip(summed, cell)])
            groups.setdefault(key, []).append((ip, traffic))
    expected = {(*key, len(hits), sum(t for _, t in hits), len({ip for ip, _ in hits})) for key, hits in groups.items()}
    cube = visits.traffic_cube(spark.createDataFrame(rows * 2, "day string, cms_type string, city string, ip string, traffic long"))
    got = [tuple(r) for r in cube.collect()]
    assert len(got) == len(expected) and set(got) == expected
    copied = re.findall(r"Expand .*", cube._jdf.queryExecution().optimizedPlan().toString())
    assert copied and not any("ip#" in line for line in copied)
