"""Alerts on servers that answer too many requests with an error.

Lines are counted per server and five minutes of their own time, so a late
line still changes the interval it belongs to. Which lines were counted, and
the counts, are streaming state in the checkpoint. Each micro-batch writes the
counts it changed, and the alerts that it is the first to raise.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import logtime, weblog
from trafficlens.functions.text import computed_once, field
from trafficlens.streaming.ingest import raw_stream
from trafficlens.streaming.runs import state_on_disk
from trafficlens.streaming.totals import RunningTotals

KEYS = ["server", "interval_start"]
COUNTS = "server string, interval_start timestamp_ntz, lines bigint, errors bigint"

#: An interval raises an alert from this many lines on, if more than this share are errors.
LEAST_LINES = 10
ERROR_SHARE = 0.25


def server_answers(raw: DataFrame, zone: str = logtime.DEFAULT_ZONE) -> DataFrame:
    """``[log_id, server, t, error]``: each line's server, local time and whether the
    server failed to answer it (status 5xx). Lines that are too short or have no
    readable time are left out."""
    toks = F.col("_toks")
    parsed = raw.select("log_id", F.substring_index("source_file", "/", 1).alias("server"),
                        weblog.raw_tokens(F.col("line")).alias("_toks"))
    seconds = logtime.server_time_seconds(weblog.raw_time_text(toks))
    parsed = parsed.select(
        "log_id", "server", F.size(toks).alias("_n"),
        logtime.epoch_seconds_to_local_text(seconds, zone).try_cast("timestamp_ntz").alias("t"),
        F.coalesce(field(toks, weblog.RAW_STATUS).rlike(r"\A5[0-9]{2}\z"), F.lit(False)).alias("error"))
    parsed = computed_once(parsed, ["log_id", "server", "_n", "t", "error"])
    return parsed.where((F.col("_n") >= weblog.RAW_MIN_TOKENS) & F.col("t").isNotNull()).drop("_n")


def is_alert() -> F.Column:
    """Whether the counts of an interval call for an alert."""
    return (F.col("lines") >= LEAST_LINES) & (F.col("errors") > F.col("lines") * ERROR_SHARE)


def _counts(spark: SparkSession, out_dir: str) -> RunningTotals:
    return RunningTotals(spark, f"{out_dir}/counts", KEYS, COUNTS)


def run_error_alerts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     zone: str = logtime.DEFAULT_ZONE, files_per_batch: int | None = None,
                     until_caught_up: bool = True):
    """Start (or resume) the watch; returns the streaming query.

    Below ``out_dir``, ``counts`` holds the counts of all intervals and ``alerts`` one
    row per interval that ever called for an alert, with its counts at that moment,
    in a folder per micro-batch that raised any. A re-delivered line counts once,
    however late it comes, so the ids of all lines stay in the state."""
    counts = _counts(spark, out_dir)
    raised = RunningTotals(spark, f"{checkpoint_dir}/raised", KEYS, COUNTS)

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist(StorageLevel.MEMORY_AND_DISK)
        known = raised.read(before=batch_id).select(*(F.col(k).alias(f"_{k}") for k in KEYS))
        same = F.col("server").eqNullSafe(F.col("_server")) & (F.col("interval_start") == F.col("_interval_start"))
        new = changed.where(is_alert()).join(known, same, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts.write(changed, batch_id)
            if not new.isEmpty():
                new.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")
                raised.write(new, batch_id)
        finally:
            new.unpersist()
            changed.unpersist()

    lines = server_answers(raw_stream(spark, source_dir, files_per_batch), zone).dropDuplicates(["log_id"])
    per_interval = lines.groupBy("server", F.window("t", "5 minutes").alias("_interval")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("error").alias("errors"))
    changes = per_interval.select("server", F.col("_interval.start").alias("interval_start"), "lines", "errors")
    w = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{checkpoint_dir}/progress")
    w = w.trigger(availableNow=True) if until_caught_up else w.trigger(processingTime="1 minute")
    with state_on_disk(spark):
        return w.start()


def read_error_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """``[server, interval_start, lines, errors, alert]``: the counts of every interval
    so far, and whether they call for an alert now."""
    return _counts(spark, out_dir).read().withColumn("alert", is_alert())


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert raised so far. Fails if there is none yet."""
    return spark.read.schema(COUNTS).parquet(f"{out_dir}/alerts")
