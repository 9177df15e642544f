"""Bounded-memory summaries: heavy hitters, distinct counts, quantiles, and
an exact per-key median that never gathers a key's values in one task.

Each summary is mergeable, so Spark builds it per task and merges partial
results in the shuffle: a key holding a third of all rows costs one small
summary per task, not one task full of rows.
"""

from __future__ import annotations

import math
from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.operators.broadcast import broadcast_if_small
from trafficlens.session import discard, store


# Heavy hitters --------------------------------------------------------------

def _misra_gries(column: str, capacity: int):
    """Per-partition Misra-Gries summary of ``column`` over Arrow batches.

    Counters never exceed ``capacity``: after adding a batch, every counter
    is lowered by the (capacity+1)-th largest value and non-positive ones are
    dropped. Each such step removes at least (capacity+1) times the amount,
    so an item's count is underestimated by at most rows/(capacity+1).
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[column].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({column: counters.index.astype("int64"),
                            "est": counters.values.astype("int64")})
    return summarize


def heavy_hitters(df: DataFrame, column: str, phi: float, eps: float) -> DataFrame:
    """Values of a bigint ``column`` occurring in at least ``phi`` of the
    rows, with estimated counts ``est`` (double).

    Guarantees for N rows: every value with count >= phi*N is returned, none
    with count < (phi-eps)*N is, and ``est`` is within eps*N below the true
    count. Memory per task is O(1/eps) counters.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    capacity = math.ceil(1 / eps)
    schema = T.StructType([T.StructField(column, T.LongType()), T.StructField("est", T.LongType())])
    values = df.select(column).where(F.col(column).isNotNull())
    summaries = values.mapInPandas(_misra_gries(column, capacity), schema)
    total = df.select(F.count(F.lit(1))).scalar()
    merged = summaries.groupBy(column).agg(F.sum("est").cast("double").alias("est"))
    return merged.where(F.col("est") >= F.lit(phi - eps) * total)


# Distinct counts and quantiles ---------------------------------------------

def approx_distinct_per_key(df: DataFrame, keys: list[str], column: str, lg_k: int = 12,
                            count_name: str = "rows", distinct_name: str = "distinct_est"
                            ) -> DataFrame:
    """Rows and an estimate of distinct ``column`` values per key group from
    mergeable HLL sketches with 2^lg_k slots (relative standard error about
    1.04/sqrt(2^lg_k): 1.6% at the default).

    The sketch keeps small sets as a list of 26-bit coupons before it
    switches to registers, so groups with few distinct values are counted
    exactly instead of suffering register collisions.
    """
    sketch = F.hll_sketch_agg(F.col(column), lg_k)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.hll_sketch_estimate(sketch).cast("double").alias(distinct_name))


def approx_quantiles_per_key(df: DataFrame, key: str, column: str, quantiles: list[float],
                             names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``column`` per ``key`` from mergeable
    quantile summaries; rank error at most 1/accuracy of the group size."""
    q = F.percentile_approx(column, quantiles, accuracy)
    out = df.groupBy(key).agg(q.alias("_q"))
    return out.select(key, *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


# Exact median ---------------------------------------------------------------

_DIGIT_SHIFTS = (48, 32, 16, 0)


def _digit(value: Column, shift: int) -> Column:
    """16-bit digit of a bigint in an order-preserving positional form: the
    top digit keeps its sign, lower digits are unsigned."""
    if shift == 48:
        return F.shiftright(value, 48)
    return F.shiftright(value, shift).bitwiseAND(0xFFFF)


def lower_median_per_key(df: DataFrame, key: str, column: str, weight: str | None = None
                         ) -> DataFrame:
    """``[key, rows, median]``: the value at 1-based rank ceil(n/2) of each
    key's sorted non-NULL ``column`` values (bigint). With ``weight``, each
    row stands for that many copies of its value.

    Radix selection over four 16-bit digits. Rows are first reduced to
    (key, value, weight). Each pass builds, per key, a histogram of the next
    digit among values matching the digits chosen so far (a plain
    aggregation) and picks the digit holding the target rank with a running
    sum over that histogram, at most 65,536 rows per key. No task ever
    holds all values of a key.
    """
    spark = df.sparkSession
    copies = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    weighted, weighted_path = store(df.where(F.col(column).isNotNull())
                                    .groupBy(key, column).agg(copies.alias("_w"))
                                    .where(F.col("_w") > 0))
    # Digits above the first one where the smallest and largest value differ
    # are shared by every value, so selection starts below them.
    lo, hi = weighted.agg(F.min(column), F.max(column)).first()
    if lo is None:
        discard(spark, weighted_path)
        return df.select(key, F.lit(0).cast("bigint").alias("rows"),
                               F.col(column).cast("bigint").alias("median")).where(F.lit(False))
    first = next((i for i, sh in enumerate(_DIGIT_SHIFTS) if (lo >> sh) != (hi >> sh)),
                 len(_DIGIT_SHIFTS) - 1)
    shared = lo >> (_DIGIT_SHIFTS[first] + 16) if first > 0 else 0
    state, state_path = store(weighted.groupBy(key).agg(F.sum("_w").cast("bigint").alias("rows"))
                              .withColumn("_need", ((F.col("rows") + 1) / 2).cast("bigint"))
                              .withColumn("_prefix", F.lit(shared).cast("bigint")))
    for level in range(first, len(_DIGIT_SHIFTS)):
        shift = _DIGIT_SHIFTS[level]
        cand = weighted
        if level > first:
            higher = F.shiftright(F.col(column), shift + 16)
            cand = weighted.join(broadcast_if_small(state.select(key, "_prefix")), key).where(
                higher == F.col("_prefix")).drop("_prefix")
        hist = cand.groupBy(key, _digit(F.col(column), shift).alias("_d")).agg(
            F.sum("_w").cast("bigint").alias("_c"))
        w = Window.partitionBy(key).orderBy("_d").rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        chosen = hist.join(state, key).where(
            (F.col("_cum") >= F.col("_need")) & (F.col("_cum") - F.col("_c") < F.col("_need")))
        state, previous = store(chosen.select(
            key, "rows",
            (F.col("_need") - (F.col("_cum") - F.col("_c"))).alias("_need"),
            (F.shiftleft(F.col("_prefix"), 16) + F.col("_d")).alias("_prefix")))
        discard(spark, state_path)
        state_path = previous
    # The final state is its own stored table; the weights are no longer read.
    discard(spark, weighted_path)
    return state.select(key, "rows", F.col("_prefix").alias("median"))
