"""Numbering rows within groups without collecting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import materialize

#: Rows of a group that are numbered together, roughly, and the most parts of a group.
ROWS_PER_PART, MOST_PARTS = 20_000, 100_000


def numbered(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each value of ``group``.

    Every group is dealt into parts by a hash of ``order``; the parts are
    numbered by themselves and continue where the part before ends. Equal rows
    get different numbers; which of them gets which is open.
    """
    parts = max(1, min(MOST_PARTS, rows.count() // ROWS_PER_PART))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    firsts = materialize(
        dealt.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).count()
        .select("_group", "_of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    inside = Window.partitionBy(group, "_part").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(inside) - 1)
            .join(firsts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
            .select(*rows.columns, (F.col("_first") + F.col("_place")).alias(name)))
