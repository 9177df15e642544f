"""Filtering URLs by rules on hosts and paths.

A rule names a host and the start of a path. It fits that host and all its
subdomains. Every URL is expanded into the suffixes of its host joined to the
starts of its path, in only those shapes (labels of the host, characters of
the path) that some rule has. The expressions meet the rules in an equi-join on
the first 32 bits of their SHA-256; the full digests then confirm the match, and
the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of rules that may be sent to every task; larger tables are joined by
#: a shuffle, each rule copied once per salt.
BROADCAST_BYTES, SALTS = 64 << 20, 32

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"\A(?s:.*?)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    A-Z in lower case; empty for a null URL or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.when(host == "", 0).otherwise(F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1)


def _keyed(df: DataFrame, host: Column, path: Column) -> DataFrame:
    """Add the digest of an expression, and its first 32 bits as the join key.
    Hosts hold no slash, so the pair can be told from the joined text."""
    digest = F.sha2(F.concat(host, F.lit("/"), path), 256)
    return df.withColumn("digest", digest).withColumn("short", F.conv(F.substring("digest", 1, 8), 16, 10).cast("long"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``rules(host, path, verdict)`` fit URLs whose host is the rule's or ends in
    it after a dot, and whose path starts with the rule's. The rule with most
    characters decides; among equally long ones that with the longer host, then
    ``block``. Without a rule, ``rule`` is null and ``verdict`` the default. An
    empty host stands for all URLs. Null parts of a rule count as empty, a
    null verdict as the default. Repeated pages each get a row; other columns
    are not read.
    """
    empty = F.lit("")
    named = rules.select(F.translate(F.coalesce("host", empty), _UPPER, _LOWER).alias("rule_host"),
                         F.coalesce("path", empty).alias("rule_path"),
                         F.coalesce("verdict", F.lit(default)).alias("verdict")).distinct()
    # One entry per pair of lengths: bounded by the longest rule, however many there are.
    shapes = named.select(_labels(F.col("rule_host")), F.length("rule_path")).distinct().collect()
    shape = F.array(*[F.struct(F.lit(k).alias("labels"), F.lit(n).alias("chars")) for k, n in sorted(shapes)])
    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id",
                        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not shapes:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    urls = urls.withColumns({"labels": _labels(F.col("host")), "chars": F.length("path")})
    fitting = F.filter(shape, lambda s: (s["labels"] <= F.col("labels")) & (s["chars"] <= F.col("chars")))
    expanded = urls.select("row", "page_id", "host", "path", F.explode_outer(fitting).alias("shape"))
    expanded = _keyed(expanded, F.expr("substring_index(host, '.', -shape.labels)"), F.expr("substring(path, 1, shape.chars)"))

    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule).alias("chars"), F.length("rule_host").alias("host_chars"),
                    (F.col("verdict") == "block").alias("blocks"), rule.alias("rule"), F.col("verdict").alias("verdict"))
    table = _keyed(named, F.col("rule_host"), F.col("rule_path")).select(
        F.col("short").alias("rule_short"), F.col("digest").alias("rule_digest"), rank.alias("rank"))
    size = named.agg(F.sum(F.octet_length(rule) * 2 + 150)).first()[0]
    on = F.col("short") == F.col("rule_short")
    if size <= BROADCAST_BYTES:
        table = F.broadcast(table)
    else:  # a rule like "com/" meets a large part of all URLs
        expanded = expanded.withColumn("salt", F.pmod("row", F.lit(SALTS)))
        table = table.withColumn("rule_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        on = on & (F.col("salt") == F.col("rule_salt"))
    confirmed = F.when(F.col("digest") == F.col("rule_digest"), F.col("rank"))
    judged = (expanded.join(table, on, "left").groupBy("row")
              .agg(*[F.first(c).alias(c) for c in ("page_id", "host", "path")], F.max(confirmed).alias("best")))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
