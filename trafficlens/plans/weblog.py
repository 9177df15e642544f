"""From raw server lines to the day-partitioned access table.

Formatting turns a raw line into ``time<TAB>url<TAB>traffic<TAB>ip``;
cleaning turns such a line into the typed access row and looks up the city.
Both are pure column expressions over a single ``line`` column, so one stage
reads, parses and writes without a shuffle. The only join is the city
lookup against a flattened, size-checked range table.

Lines that break a rule are not dropped silently: each transform also gives a
rejects frame with the stage and the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import logtime, weblog
from trafficlens.functions.text import computed_once, field, strict_long
from trafficlens.operators.iprange import flatten_ranges, lookup_city
from trafficlens.schemas import ACCESS_COLUMNS
from trafficlens.tables import read_table

# Reject reasons, in the order the rules are checked.
RAW_TOO_FEW_TOKENS = "tokens"
TSV_FIELDS, TSV_TRAFFIC, TSV_PREFIX, TSV_CMS_ID = "fields", "traffic", "prefix", "cms_id"

# Access columns produced by parsing; the city comes from the lookup.
_PARSED = [c for c in ACCESS_COLUMNS if c != "city"]


def format_rules(df: DataFrame, line_col: str = "line", zone: str = logtime.DEFAULT_ZONE) -> DataFrame:
    """Add ``formatted`` (the tab-separated line, NULL when rejected) and
    ``format_reason`` (NULL when accepted) to ``df``.

    The token array is a column of its own, so the optimizer computes the
    split once and every field reads from it.
    """
    toks = df.withColumn("_toks", weblog.raw_tokens(F.col(line_col)))
    t = F.col("_toks")
    ok = F.size(t) >= weblog.RAW_MIN_TOKENS
    time_text = logtime.normalize_server_time(weblog.raw_time_text(t), zone)
    formatted = F.concat_ws("\t", time_text, weblog.raw_url(t),
                            field(t, weblog.RAW_BYTES), field(t, weblog.RAW_IP))
    return toks.withColumns({
        "formatted": F.when(ok, formatted),
        "format_reason": F.when(~ok, F.lit(RAW_TOO_FEW_TOKENS)),
    }).drop("_toks")


def clean_rules(df: DataFrame, line_col: str = "line",
                prefix: str = weblog.DEFAULT_SITE_PREFIX) -> DataFrame:
    """Add the access columns (without city) and ``clean_reason`` to ``df``.

    Checks, in order: at least four fields and a time of ten or more
    characters; an integer traffic; a URL holding the site prefix; an
    integer id when the URL names one.
    """
    step = df.withColumn("_parts", weblog.tsv_fields(F.col(line_col)))
    parts = F.col("_parts")
    step = step.withColumns({
        "_n": F.size(parts),
        "time": field(parts, 0), "url": field(parts, 1), "ip": field(parts, 3),
        "traffic": strict_long(field(parts, 2)),
    })
    step = step.withColumn("_tail", weblog.url_tail(F.col("url"), prefix))
    step = step.withColumn("_segs", weblog.tail_segments(F.col("_tail")))
    cms_type, cms_id, id_ok = weblog.classify_segments(F.col("_segs"))
    reason = (F.when((F.col("_n") < weblog.TSV_MIN_FIELDS)
                     | (F.length("time") < weblog.MIN_TIME_CHARS), F.lit(TSV_FIELDS))
              .when(F.col("traffic").isNull(), F.lit(TSV_TRAFFIC))
              .when(F.col("_tail").isNull(), F.lit(TSV_PREFIX))
              .when(~id_ok, F.lit(TSV_CMS_ID)))
    return step.withColumns({
        "cms_type": cms_type, "cms_id": cms_id,
        "day": logtime.day_of_local_time(F.col("time")),
        "clean_reason": reason,
    }).drop("_parts", "_n", "_tail", "_segs")


def _rejected(reason: F.Column, line_col: str, stage: F.Column) -> dict[str, F.Column]:
    """What is kept of a line set aside; NULL for all others."""
    bad = reason.isNotNull()
    return {"reject_stage": F.when(bad, stage), "reject_reason": reason, "rejected_line": F.when(bad, F.col(line_col))}


_REJECTED = ["reject_stage", "reject_reason", "rejected_line"]


def set_aside(parsed: DataFrame) -> DataFrame:
    """The rejected lines among parsed ones: ``(stage, reason, line)``."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        F.col("reject_stage").alias("stage"), F.col("reject_reason").alias("reason"), F.col("rejected_line").alias("line"))


def parse_for_format(lines: DataFrame, line_col: str = "line", zone: str = logtime.DEFAULT_ZONE) -> DataFrame:
    """One row per raw server line: the formatted line, or why it has none."""
    parsed = format_rules(lines.select(F.col(line_col).alias("_raw")), "_raw", zone)
    parsed = parsed.withColumns(_rejected(F.col("format_reason"), "_raw", F.lit("format")))
    return computed_once(parsed, ["formatted", *_REJECTED])


def formatted_lines(parsed: DataFrame) -> DataFrame:
    """The accepted lines of :func:`parse_for_format` as ``[line]``."""
    return parsed.where(F.col("reject_reason").isNull()).select(F.col("formatted").alias("line"))


def format_lines(lines: DataFrame, line_col: str = "line",
                 zone: str = logtime.DEFAULT_ZONE) -> tuple[DataFrame, DataFrame]:
    """Raw server lines → (formatted lines ``[line]``, rejects)."""
    parsed = parse_for_format(lines, line_col, zone)
    return formatted_lines(parsed), set_aside(parsed)


def parse_formatted_lines(lines: DataFrame, line_col: str = "line", prefix: str = weblog.DEFAULT_SITE_PREFIX,
                          keep: list[str] | None = None) -> DataFrame:
    """One row per formatted line: the columns in ``keep`` and the access columns
    without the city, or why it has none."""
    keep = keep or []
    parsed = clean_rules(lines.select(F.col(line_col).alias("_tsv"), *keep), "_tsv", prefix)
    parsed = parsed.withColumns(_rejected(F.col("clean_reason"), "_tsv", F.lit("clean")))
    return computed_once(parsed, [*keep, *_PARSED, *_REJECTED])


def clean_lines(lines: DataFrame, ranges: DataFrame, line_col: str = "line",
                prefix: str = weblog.DEFAULT_SITE_PREFIX, keep: list[str] | None = None
                ) -> tuple[DataFrame, DataFrame]:
    """Formatted lines → (access rows, rejects).

    ``keep`` names extra input columns carried into the access rows (a log
    id, for instance) ahead of the eight access columns.
    """
    return split_parsed(parse_formatted_lines(lines, line_col, prefix, keep), flatten_ranges(ranges), keep)


def parse_raw_lines(lines: DataFrame, line_col: str = "line", zone: str = logtime.DEFAULT_ZONE,
                    prefix: str = weblog.DEFAULT_SITE_PREFIX, keep: list[str] | None = None) -> DataFrame:
    """One row per raw server line, taken through both stages: the columns in
    ``keep``, the formatted line, the access columns without the city, and for
    rejected lines the stage, the reason and the raw line (else NULL)."""
    keep = keep or []
    fmt = format_rules(lines.select(F.col(line_col).alias("_raw"), *keep), "_raw", zone)
    stage = F.when(F.col("format_reason").isNotNull(), "format").otherwise("clean")
    parsed = clean_rules(fmt, "formatted", prefix).withColumns(
        _rejected(F.coalesce("format_reason", "clean_reason"), "_raw", stage))
    return computed_once(parsed, [*keep, "formatted", *_PARSED, *_REJECTED])


def split_parsed(parsed: DataFrame, blocks: DataFrame, keep: list[str] | None = None
                 ) -> tuple[DataFrame, DataFrame]:
    """Rows of :func:`parse_raw_lines` or :func:`parse_formatted_lines` → (access rows
    with their city from the flattened ranges ``blocks``, rejects)."""
    good = parsed.where(F.col("reject_reason").isNull()).select(*(keep or []), *_PARSED)
    access = lookup_city(good, blocks).select(*(keep or []), *ACCESS_COLUMNS)
    return access, set_aside(parsed)


def raw_lines_to_access(lines: DataFrame, ranges: DataFrame, line_col: str = "line",
                        zone: str = logtime.DEFAULT_ZONE,
                        prefix: str = weblog.DEFAULT_SITE_PREFIX,
                        keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw server lines → (access rows, rejects from either stage).

    The formatted line is built and re-read exactly as the two separate jobs
    would exchange it, but inside one projection: no intermediate files.
    """
    return split_parsed(parse_raw_lines(lines, line_col, zone, prefix, keep), flatten_ranges(ranges), keep)


def clean_reject_counts(lines: DataFrame, line_col: str = "line",
                        prefix: str = weblog.DEFAULT_SITE_PREFIX) -> DataFrame:
    """Rejected formatted lines per reason ``[reason, lines]``."""
    parsed = clean_rules(lines.select(F.col(line_col).alias("_tsv")), "_tsv", prefix)
    parsed = computed_once(parsed, ["clean_reason"])
    return (parsed.where(F.col("clean_reason").isNotNull())
            .groupBy(F.col("clean_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines")))


def rejected_url_hosts(lines: DataFrame, line_col: str = "line",
                       prefix: str = weblog.DEFAULT_SITE_PREFIX) -> DataFrame:
    """``[day, host, lines]`` for formatted lines set aside because their URL
    lacks the site prefix: which foreign hosts (or '' for URLs without one)
    the traffic carries, per day of the line's time."""
    parsed = clean_rules(lines.select(F.col(line_col).alias("_tsv")), "_tsv", prefix)
    parsed = computed_once(parsed, ["clean_reason", "url", "day"])
    host = F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    return (parsed.where(F.col("clean_reason") == F.lit(TSV_PREFIX))
            .groupBy("day", host.alias("host")).agg(F.count(F.lit(1)).alias("lines")))


# Queries over stored tables -------------------------------------------------

def clean_reject_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_reject_counts(read_table(spark, base_dir, "formatted_log"))


def rejected_url_hosts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected_url_hosts(read_table(spark, base_dir, "formatted_log"))
