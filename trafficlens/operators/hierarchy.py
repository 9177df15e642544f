"""Reachability in a reporting hierarchy that may contain loops.

Every employee has at most one manager, so the managers above an employee
form a single chain: its first L nodes are distinct and after them the chain
repeats (a loop) or ends. The pairs are built by pointer doubling: after
round k the table holds every manager within 2^k links of each employee, and
round k+1 adds those at 2^k+1 .. 2^(k+1) links by joining each employee's
2^k-th manager with that manager's own pairs. About log2(depth) rounds
suffice, and a round that adds no pair ends the work (a chain whose next
2^k nodes are all known has no unknown node left). Each round is stored in
the checkpoint folder, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.broadcast import broadcast_if_small
from trafficlens.session import discard, store


def manager_links(people: DataFrame, id_col: str = "empno", mgr_col: str = "mgr") -> DataFrame:
    """``[emp, mgr]`` links whose manager exists in the table."""
    ids = people.select(F.col(id_col).alias("mgr")).distinct()
    return (people.select(F.col(id_col).alias("emp"), F.col(mgr_col).alias("mgr"))
            .where(F.col("mgr").isNotNull()).join(ids, "mgr").select("emp", "mgr"))


def reachable_managers(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``[emp, manager, depth]``: every manager reachable from ``emp`` through
    one or more links, other than ``emp`` itself, at its fewest links.

    ``links`` holds at most one manager per employee.
    """
    spark = links.sparkSession
    pairs, pairs_path = store(links.where(F.col("emp") != F.col("mgr")).select(
        "emp", F.col("mgr").alias("manager"), F.lit(1).alias("depth")))
    # jump: the node 2^k links above each employee (loops keep it defined).
    jump, jump_path = store(links.select("emp", F.col("mgr").alias("jump")))
    known = pairs.count()
    for k in range(max_rounds):
        step = 1 << k
        ahead = pairs.select(F.col("emp").alias("_at"), F.col("manager").alias("_m"),
                             F.col("depth").alias("_d"))
        grown = (jump.join(ahead, jump["jump"] == ahead["_at"])
                 .where(F.col("_m") != F.col("emp"))
                 .select("emp", F.col("_m").alias("manager"), (F.col("_d") + step).alias("depth")))
        merged, merged_path = store(pairs.unionByName(grown).groupBy("emp", "manager")
                                    .agg(F.min("depth").alias("depth")))
        total = merged.count()
        discard(spark, pairs_path)
        pairs, pairs_path = merged, merged_path
        if total == known:
            discard(spark, jump_path)
            return pairs
        known = total
        further = broadcast_if_small(jump.select(F.col("emp").alias("_via"), F.col("jump").alias("_next")))
        doubled, doubled_path = store(jump.join(further, jump["jump"] == further["_via"])
                                      .select("emp", F.col("_next").alias("jump")))
        discard(spark, jump_path)
        jump, jump_path = doubled, doubled_path
    raise RuntimeError(f"hierarchy deeper than 2^{max_rounds} levels")


def management_span(links: DataFrame, closure: DataFrame) -> DataFrame:
    """``[empno, direct_reports, total_reports]`` for everyone some other
    employee reports to."""
    direct = (links.where(F.col("emp") != F.col("mgr")).groupBy(F.col("mgr").alias("empno"))
              .agg(F.count(F.lit(1)).alias("direct_reports")))
    total = closure.groupBy(F.col("manager").alias("empno")).agg(
        F.count(F.lit(1)).alias("total_reports"))
    return direct.join(total, "empno", "left").select(
        "empno", "direct_reports", F.coalesce("total_reports", F.lit(0)).alias("total_reports"))
