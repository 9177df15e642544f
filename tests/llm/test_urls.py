"""URL rules against a plain reading of them."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from trafficlens.llm import urls
from trafficlens.llm.urls import judge_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/e", "allow"), ("Example.COM", "", "block"), ("b.example.com", "/x", None)]


def plain(url, rules, default="allow"):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(h) + len(p), len(h), v == "block", h.lower() + p, v or default) for h, p, v in rules
               if (host == h.lower() or host.endswith("." + h.lower()) or not h) and path.startswith(p)]
    best = max(fitting, default=None)
    return host, path, best and best[3], best[4] if best else default


def check(spark, found, rules=RULES):
    pages = spark.createDataFrame(list(enumerate(found)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, table).collect()}
    assert got == {i: plain(url, rules) for i, url in enumerate(found)}


ODD = [None, "", "no address", "http://", "http://com", "http://com/", "http://example.com/en/a?b#c", "x://y://z/en/",
       "https://WWW.Example.com/en/", "https://b.example.com/x", "http://notexample.com/en/", "http://a.net/es", "http://a.net/es/#/fr/",
       "http://a.net?/es/", "http://ÄA.net/es/", "http://a..com/", "http://.com/x", "http://a\nb.com/\n", "http://" + "a." * 3000 + "com/" + "x/" * 3000]


def test_rules_on_odd_urls(spark):
    check(spark, ODD + ODD)


def test_a_rule_for_all_urls_and_no_rules(spark):
    check(spark, ODD, [("", "", "block"), ("com", "/", "allow")])
    check(spark, ODD, [])


def test_a_large_rule_table_gives_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(urls, "BROADCAST_BYTES", 0)
    check(spark, ODD)


@settings(max_examples=5, deadline=None)
@given(found=st.lists(st.from_regex(r"(http://)?(www\.|b\.)*(example\.com|a\.net|com)(/e|/en/|/es/|/x)*[?#]?", fullmatch=True), min_size=1, max_size=30))
def test_rules_on_generated_urls(spark, found):
    check(spark, found)


def test_extra_columns_and_null_ids(spark):
    pages = spark.createDataFrame([(None, "http://a.com/", 1, "r"), (3, None, 2, "s")],
                                  "page_id long, url string, row int, host string")
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    assert sorted(map(tuple, judge_urls(pages, rules).collect()), key=str) == [
        (3, "", "", None, "allow"), (None, "a.com", "/", "com/", "block")]
