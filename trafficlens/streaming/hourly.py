"""Hourly video hits by event time from a stream of raw lines, with late
lines dropped behind a watermark.

The rule: the watermark for micro-batch b is the largest event time seen in
earlier batches minus the allowed delay; a row of batch b older than the
watermark is dropped. Spark's built-in late-row check for window
aggregations compares window ends rather than row times, so the rule is
applied in ``foreachBatch`` with explicit state kept in the checkpoint
folder, one small table per batch id holding three kinds of rows:

* ``m``: the largest event time so far;
* ``w``: counts of hours that can still receive rows;
* ``s``: log ids already counted whose time is not yet behind the
  watermark (older ones could only come back as late rows, which are
  dropped anyway), so each line counts once with bounded state.

Hours that end at or before the next watermark are final: they are written
out (see :mod:`trafficlens.streaming.totals`) and leave the state. Every write
replaces its batch's folder, so a batch re-run after a failure gives the same
result. Of the states, the last few stay.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import logtime, weblog
from trafficlens.functions.logtime import hour_start, local_time_to_timestamp
from trafficlens.plans.weblog import raw_lines_to_access
from trafficlens.session import discard, track
from trafficlens.streaming.ingest import raw_stream
from trafficlens.streaming.totals import CHANGES, RunningTotals, complete_folders

WINDOWS = "window_start timestamp_ntz, views bigint"
SEEN = "log_id bigint, t timestamp_ntz"
STATE = "kind string, window_start timestamp_ntz, views bigint, log_id bigint, t timestamp_ntz"


#: A batch starts from the state before it; older ones stay a little for readers.
KEPT_STATES = 3


def _ntz(value: dt.datetime) -> F.Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _final_hours(spark: SparkSession, out_dir: str) -> RunningTotals:
    return RunningTotals(spark, out_dir, ["window_start"], WINDOWS)


class HourlyWatermarkCounter:
    """``foreachBatch`` function holding the watermark rule (see module doc)."""

    def __init__(self, state_dir: str, out_dir: str, delay: dt.timedelta = dt.timedelta(hours=24)):
        self.state_dir = state_dir.rstrip("/")
        self.out_dir = out_dir
        self.delay = delay

    def _state(self, spark: SparkSession, batch_id: int):
        base = f"{self.state_dir}/batch_id={batch_id}"
        if batch_id < 0:
            return None, spark.createDataFrame([], WINDOWS), spark.createDataFrame([], SEEN)
        if batch_id not in complete_folders(spark, self.state_dir, CHANGES):
            raise FileNotFoundError(f"the counts up to batch {batch_id} are missing: no complete state in {base}")
        state = spark.read.schema(STATE).parquet(base)
        max_t = state.where(F.col("kind") == "m").agg(F.max("t")).first()[0]
        return (max_t, state.where(F.col("kind") == "w").select("window_start", "views"),
                state.where(F.col("kind") == "s").select("log_id", "t"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("log_id", "t").where(F.col("t").isNotNull()).persist(
            StorageLevel.MEMORY_AND_DISK)
        merged = None
        try:
            prev_max, windows, seen = self._state(spark, batch_id - 1)
            fresh = rows.dropDuplicates(["log_id"]).join(seen.select("log_id"), "log_id", "left_anti")
            if prev_max is not None:
                fresh = fresh.where(F.col("t") >= _ntz(prev_max - self.delay))
            batch_max = rows.agg(F.max("t")).first()[0]
            new_max = max([t for t in (prev_max, batch_max) if t is not None], default=None)
            counts = fresh.groupBy(hour_start(F.col("t")).alias("window_start")) \
                .agg(F.count(F.lit(1)).alias("views"))
            # Open hours plus this batch's counts; small, and read twice below.
            merged = windows.unionByName(counts).groupBy("window_start").agg(
                F.sum("views").cast("bigint").alias("views")).persist(StorageLevel.MEMORY_AND_DISK)
            seen_all = seen.unionByName(fresh.select("log_id", "t"))
            if new_max is None:
                final = merged.where(F.lit(False))
                open_windows, keep_seen = merged, seen_all
            else:
                next_wm = _ntz(new_max - self.delay)
                ends = F.timestamp_add("HOUR", F.lit(1), F.col("window_start"))
                final = merged.where(ends <= next_wm)
                open_windows = merged.where(ends > next_wm)
                keep_seen = seen_all.where(F.col("t") >= next_wm)
            _final_hours(spark, self.out_dir).write(final, batch_id)
            none_ts = F.lit(None).cast("timestamp_ntz")
            none_long = F.lit(None).cast("bigint")
            meta = spark.createDataFrame([(new_max,)], "t timestamp_ntz")
            state = (open_windows.select(F.lit("w").alias("kind"), "window_start", "views",
                                         none_long.alias("log_id"), none_ts.alias("t"))
                     .unionByName(keep_seen.select(F.lit("s").alias("kind"), none_ts.alias("window_start"),
                                                   none_long.alias("views"), "log_id", "t"))
                     .unionByName(meta.select(F.lit("m").alias("kind"), none_ts.alias("window_start"),
                                              none_long.alias("views"), none_long.alias("log_id"), "t")))
            state.write.mode("overwrite").parquet(track(f"{self.state_dir}/batch_id={batch_id}", lasting=True))
            discard(spark, f"{self.state_dir}/batch_id={batch_id - KEPT_STATES}")
        finally:
            if merged is not None:
                merged.unpersist()
            rows.unpersist()


def run_hourly_video_views(spark: SparkSession, source_dir: str, ranges: DataFrame,
                           out_dir: str, checkpoint_dir: str,
                           delay: dt.timedelta = dt.timedelta(hours=24),
                           zone: str = logtime.DEFAULT_ZONE,
                           prefix: str = weblog.DEFAULT_SITE_PREFIX,
                           files_per_batch: int = 1, until_caught_up: bool = True):
    """Start (or resume) the hourly count; returns the streaming query.

    The watermark advances between micro-batches, so ``files_per_batch``
    decides what a batch is: one arriving file per batch by default."""
    access, _ = raw_lines_to_access(raw_stream(spark, source_dir, files_per_batch), ranges,
                                    zone=zone, prefix=prefix, keep=["log_id"])
    videos = access.where(F.col("cms_type") == F.lit("video")).select(
        "log_id", local_time_to_timestamp(F.col("time")).alias("t"))
    counter = HourlyWatermarkCounter(f"{checkpoint_dir}/state", out_dir, delay)
    w = (videos.writeStream.foreachBatch(counter)
         .option("checkpointLocation", f"{checkpoint_dir}/progress"))
    w = w.trigger(availableNow=True) if until_caught_up else w.trigger(processingTime="1 minute")
    return w.start()


def read_hourly_video_views(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Final hours written so far plus the hours still open in the newest
    state."""
    final = _final_hours(spark, out_dir).read()
    states = complete_folders(spark, f"{checkpoint_dir}/state", CHANGES)
    if not states:
        return final
    open_windows = (spark.read.schema(STATE).parquet(f"{checkpoint_dir}/state/batch_id={states[-1]}")
                    .where(F.col("kind") == "w").select("window_start", "views"))
    return final.unionByName(open_windows)
