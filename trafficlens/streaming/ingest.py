"""Continuous ingest: newly collected raw lines → the day-partitioned access
table, exactly once across restarts.

Two streaming queries share the source folder: one appends accepted rows to
the access table through the Parquet file sink (whose commit log makes the
output exactly-once), the other appends rejected lines with their stage and
reason. Re-delivered lines are dropped by their log id with streaming state
kept in the checkpoint; a late line lands in its own event day because the
table is partitioned by the day of its event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import logtime, weblog
from trafficlens.plans.weblog import raw_lines_to_access
from trafficlens.schemas import ACCESS
from trafficlens.streaming.runs import state_on_disk

RAW_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

INGESTED = T.StructType([T.StructField("log_id", T.LongType()), *ACCESS.fields])


def raw_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw log rows from Parquet files arriving in ``source_dir``, oldest
    first; ``files_per_batch`` caps the files of one micro-batch (default:
    everything that has arrived)."""
    reader = spark.readStream.schema(RAW_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_access_ingest(spark: SparkSession, source_dir: str, ranges: DataFrame, table_path: str,
                      rejects_path: str, checkpoint_dir: str, zone: str = logtime.DEFAULT_ZONE,
                      prefix: str = weblog.DEFAULT_SITE_PREFIX, files_per_batch: int | None = None,
                      until_caught_up: bool = True, redelivery_horizon: str | None = None):
    """Start (or resume) the ingest; returns the two streaming queries.

    With ``until_caught_up`` both queries process what has arrived and stop
    (``availableNow``); otherwise they keep running.

    By default every ingested log id stays in the de-duplication state, which
    is exact but grows with the table (on the executors' disks). Given ``redelivery_horizon`` (for
    example ``"3 days"``), a re-delivery is only recognised within that span
    of collection days, and older ids leave the state.
    """
    access, rejects = raw_lines_to_access(raw_stream(spark, source_dir, files_per_batch), ranges,
                                          zone=zone, prefix=prefix, keep=["log_id", "source_file"])
    if redelivery_horizon:
        collected = F.to_timestamp(
            F.regexp_extract("source_file", r"access_([0-9]{8})", 1), "yyyyMMdd")
        access = (access.withColumn("_collected", F.coalesce(collected, F.current_timestamp()))
                  .withWatermark("_collected", redelivery_horizon)
                  .dropDuplicatesWithinWatermark(["log_id"]).drop("_collected"))
    else:
        access = access.dropDuplicates(["log_id"])
    access = access.drop("source_file")

    def start(df, path, name, partition=None):
        """One Parquet file-sink query with its own checkpoint folder."""
        w = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/{name}")
        if partition:
            w = w.partitionBy(partition)
        w = w.trigger(availableNow=True) if until_caught_up else w.trigger(processingTime="1 minute")
        return w.start(path)

    with state_on_disk(spark):
        return start(access, table_path, "access", "day"), start(rejects, rejects_path, "rejects")


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table (only files committed by the stream are read)."""
    return spark.read.schema(INGESTED).parquet(table_path)
