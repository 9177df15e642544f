"""Sessions of activity split by idle gaps, computed without putting all rows
of one client in one task.

Rows are first aggregated to one summary per client and short block of time
(a minute, or the gap if that is shorter), inside which no session can end. A
window over a client's summaries then finds the gaps. It sees at most one row
per active block, however many requests a client sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.logtime import wall_seconds


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int = 1800) -> DataFrame:
    """``[key, session_seq, session_start, session_end, requests]``.

    A session starts at a key's first row and at every row more than
    ``gap_seconds`` after the previous row (exactly ``gap_seconds`` continues
    it). Rows with a NULL timestamp are left out. ``ts`` is a
    TIMESTAMP_NTZ column.
    """
    seconds = wall_seconds(F.col(ts))
    block = F.floor(seconds / min(60, gap_seconds)) if gap_seconds > 0 else seconds
    blocks = (df.where(F.col(ts).isNotNull()).groupBy(key, block.alias("_block")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_rows")))
    by_time = Window.partitionBy(key).orderBy("_block")
    idle = wall_seconds(F.col("_first")) - F.lag(wall_seconds(F.col("_last"))).over(by_time)
    starts = F.coalesce(idle > gap_seconds, F.lit(True)).cast("int")
    numbered = (blocks.withColumn("_starts", starts)
                .withColumn("session_seq", F.sum("_starts").over(by_time).cast("int")))
    return numbered.groupBy(key, "session_seq").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_rows").alias("requests"))
