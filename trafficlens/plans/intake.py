"""Taking in raw log files, each exactly once, with a receipt for every file.

Every line is parsed once and written once, into a table partitioned by what became
of it: ``outcome=accepted`` is the access table by day, ``outcome=rejected`` holds the
lines set aside. A receipt is a count over the stored lines, so it cannot disagree with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import logtime, weblog
from trafficlens.operators.iprange import flatten_ranges, lookup_city
from trafficlens.plans.weblog import parse_raw_lines
from trafficlens.schemas import ACCESS_COLUMNS, ACCESS, REJECTS
from trafficlens.session import scratch_path
from trafficlens.sinks.versioned import VersionedTable
from trafficlens.tables import read_table

ACCEPTED, REJECTED = "accepted", "rejected"
_KEPT = [T.StructField("log_id", T.LongType()), T.StructField("source_file", T.StringType()), T.StructField("copies", T.LongType())]
#: Accepted lines fill the access columns, rejected ones stage, reason and line.
TAKEN = T.StructType([*_KEPT, *ACCESS.fields, *REJECTS.fields,
                      T.StructField("batch", T.StringType()), T.StructField("outcome", T.StringType())])


def taken_lines(root: str) -> VersionedTable:
    """The table of all lines taken in, one part per intake."""
    return VersionedTable(root, TAKEN, "batch", ("outcome", "day"))


def sorted_out(raw: DataFrame, blocks: DataFrame, zone: str = logtime.DEFAULT_ZONE,
               prefix: str = weblog.DEFAULT_SITE_PREFIX) -> DataFrame:
    """One row per log id of ``raw(log_id, source_file, line)`` with its ``outcome`` and the number
    of its ``copies``; cities come from the flattened ranges ``blocks``."""
    lines = raw.groupBy("log_id", "source_file", "line").agg(F.count(F.lit(1)).alias("copies"))
    parsed = lookup_city(parse_raw_lines(lines, zone=zone, prefix=prefix, keep=["log_id", "source_file", "copies"]), blocks)
    good = F.col("reject_reason").isNull()
    return parsed.select("log_id", "source_file", "copies", *[F.when(good, F.col(c)).alias(c) for c in ACCESS_COLUMNS],
                         F.col("reject_stage").alias("stage"), F.col("reject_reason").alias("reason"),
                         F.col("rejected_line").alias("line"), F.when(good, ACCEPTED).otherwise(REJECTED).alias("outcome"))


def take_in(spark: SparkSession, raw: DataFrame, ranges: DataFrame, taken: VersionedTable, **rules) -> None:
    """Add the files in ``raw`` that were not taken in before. All of their lines
    appear in one step, so a run that breaks off leaves nothing behind."""
    known = taken.read(spark).select("source_file").distinct()
    batch = uuid.uuid4().hex
    rows = sorted_out(raw.join(known, "source_file", "left_anti"), flatten_ranges(ranges), **rules)
    taken.replace(rows.withColumn("batch", F.lit(batch)).hint("rebalance", "outcome", "day"), [batch])


def receipts(taken: DataFrame) -> DataFrame:
    """``(source_file, delivered, lines, accepted, unformatted, uncleaned)``: rows delivered with each
    file, its distinct lines, and what became of these."""
    return taken.groupBy("source_file").agg(
        F.sum("copies").alias("delivered"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == ACCEPTED).alias("accepted"),
        F.count_if(F.coalesce("stage", F.lit("")) == "format").alias("unformatted"),
        F.count_if(F.coalesce("stage", F.lit("")) == "clean").alias("uncleaned"))


def log_file_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take in the whole log and give the receipts of its files."""
    taken = taken_lines(scratch_path(spark, "intake"))
    take_in(spark, read_table(spark, base_dir, "access_log"), read_table(spark, base_dir, "ip_ranges"), taken)
    return receipts(taken.read(spark))
