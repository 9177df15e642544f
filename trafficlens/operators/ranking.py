"""Rankings: top rows per group and over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under a total ``order``,
    numbering them 1..n in ``rank_col`` (ties never share a rank).

    Filtering directly on ``row_number`` lets Spark insert a per-partition
    group limit before the shuffle, so only ``n`` rows per group and task
    travel.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under a total ``order``, with their
    position 1..k.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one
    merge of at most k rows per task; the rank is then added over those k
    rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
