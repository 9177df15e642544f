import gzip
import hashlib
import os

import pytest

from trafficlens.llm import warc

# Made-up pages: copies of long and short payloads, nulls and odd characters.
LONG = "<p>é" + "x" * 200
PAGES = [(5, "http://a/ü b", LONG), (3, "http://b", LONG), (9, None, LONG), (1, "http://c", "short"), (2, "http://d", "short"),
         (4, "http://e", None), (6, "http://f", ""), (7, "http://g\r\nX: y", "WARC/1.1\r\n\r\n" * 30), (8, "h", "y" * 600_000)]


def expected():
    first = {}
    for i, _, html in sorted(PAGES, key=lambda p: p[0]):
        body = (html or "").encode()
        if len(body) >= 100:
            first.setdefault(body, i)
    for i, _, html in PAGES:
        body = (html or "").encode()
        to = first.get(body, i)
        yield i, len(body), hashlib.sha256(body).hexdigest(), "response" if to == i else "revisit", None if to == i else to


def test_pages_survive_the_round_trip(spark, scratch):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, digest int").repartition(3)
    got = warc.archive_pages(pages, f"{scratch}/kept")
    assert {tuple(r) for r in got.collect()} == set(expected())
    files = [f for f in os.listdir(f"{scratch}/kept") if f.endswith(".gz")]
    records = 0
    for name in files:
        data = open(f"{scratch}/kept/{name}", "rb").read()
        for line in open(f"{scratch}/kept/{name}.idx"):
            offset, length = map(int, line.split())
            assert gzip.decompress(data[offset:offset + length]).startswith(b"WARC/1.1\r\n")
            records += 1
    assert records == len(PAGES)


def test_normaliser_reads_members_and_refuses_cut_files(scratch):
    record = warc.record("response", "u", "1", b"abc", "0", 3)
    for name, data in (("one", gzip.compress(record * 3)), ("many", gzip.compress(record) * 3), ("none", gzip.compress(b""))):
        open(f"{scratch}/{name}", "wb").write(data)
        assert len(list(warc.normalize_archive(f"{scratch}/{name}", f"{scratch}/{name}.out"))) == (0 if name == "none" else 3)
    open(f"{scratch}/cut", "wb").write(gzip.compress(record * 3)[:-20])
    with pytest.raises((EOFError, ValueError)):
        list(warc.normalize_archive(f"{scratch}/cut", f"{scratch}/cut.out"))
    assert not os.path.exists(f"{scratch}/cut.out")


def test_empty_table_and_repeated_rows(spark):
    schema = "page_id long, url string, html string"
    assert warc.archive_pages(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(1, "u", "z" * 100)] * 2 + [(None, None, None)], schema)
    assert [r["record_type"] for r in warc.archive_pages(rows).collect()] == ["response"] * 3
