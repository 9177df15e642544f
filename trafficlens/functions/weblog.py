"""Rules for raw server lines and tab-separated formatted lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficlens.functions.text import field, split_keep_inner, strict_long

# Token positions of a raw server line split on single spaces:
# 0 client IP, 3 and 4 "[time zone]", 8 HTTP status, 9 bytes, 11 quoted URL.
RAW_MIN_TOKENS = 12
RAW_IP, RAW_TIME_A, RAW_TIME_B, RAW_STATUS, RAW_BYTES, RAW_URL = 0, 3, 4, 8, 9, 11

# Field positions of a formatted line: time, url, traffic, ip.
TSV_MIN_FIELDS = 4
MIN_TIME_CHARS = 10

DEFAULT_SITE_PREFIX = "http://www.learnsite.test/"


def raw_tokens(line: Column) -> Column:
    """Tokens of a raw line. Only tokens 0-11 and whether there are at
    least 12 matter, so the split stops after 12 separators: the free-text
    tail (user agent) stays one piece instead of being cut into words."""
    return split_keep_inner(line, " ", RAW_MIN_TOKENS + 1)


def raw_time_text(tokens: Column) -> Column:
    return F.concat_ws(" ", field(tokens, RAW_TIME_A), field(tokens, RAW_TIME_B))


def raw_url(tokens: Column) -> Column:
    return F.replace(field(tokens, RAW_URL), F.lit('"'), F.lit(""))


def tsv_fields(line: Column) -> Column:
    return split_keep_inner(line, "\t")


def url_tail(url: Column, prefix: str) -> Column:
    """Text after the first occurrence of ``prefix``; NULL when absent."""
    pos = F.instr(url, prefix)
    return F.when(pos > 0, F.substring(url, pos + F.lit(len(prefix)), F.lit(1 << 30)))


def tail_segments(tail: Column) -> Column:
    return split_keep_inner(tail, "/")


def classify_segments(segs: Column) -> tuple[Column, Column, Column]:
    """(cms_type, cms_id, ok) from the URL tail split on '/'.

    With two or more segments the first is the content type (verbatim) and
    the second must be an integer id; otherwise the type is '' and the id 0.
    ``ok`` is false when the id is not a 64-bit integer.
    """
    two = F.size(segs) >= 2
    second = strict_long(field(segs, 1))
    cms_type = F.when(two, field(segs, 0)).otherwise(F.lit(""))
    cms_id = F.when(two, second).otherwise(F.lit(0).cast("bigint"))
    ok = ~two | second.isNotNull()
    return cms_type, cms_id, ok
