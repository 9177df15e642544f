"""Recommendations from what customers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators.ranking import top_n_per_group
from trafficlens.session import materialize
from trafficlens.tables import read_table


def bought_together(payments: DataFrame, n: int = 5, min_common: int = 2) -> DataFrame:
    """``[item_id, rank, other_item_id, common_buyers, similarity]``: the ``n`` items
    whose buyers overlap most with an item's own, as a share of the buyers of either.

    Refunds and rows without an item are left out, and repeated purchases count
    once. Purchases of one customer meet in a join on the customer, whose pairs are
    counted within each task before they travel; adaptive execution splits a
    customer with very many items over several tasks.
    """
    bought = payments.where(F.col("item_id").isNotNull() & ~F.coalesce(F.col("amount_paid") < 0, F.lit(False)))
    baskets = materialize(bought.select("customer_id", "item_id").distinct())
    buyers = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
    other = baskets.select("customer_id", F.col("item_id").alias("other_item_id"))
    common = (baskets.join(other, "customer_id").where(F.col("item_id") < F.col("other_item_id"))
              .groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("common_buyers"))
              .where(F.col("common_buyers") >= min_common))
    either = F.col("buyers") + F.col("other_buyers") - F.col("common_buyers")
    similar = (common.join(buyers, "item_id")
               .join(buyers.select(F.col("item_id").alias("other_item_id"), F.col("buyers").alias("other_buyers")),
                     "other_item_id")
               .withColumn("similarity", F.col("common_buyers") / either))
    # Each pair serves both of its items.
    both = similar.select("common_buyers", "similarity", F.inline(F.array(
        F.struct(F.col("item_id").alias("item_id"), F.col("other_item_id").alias("other_item_id")),
        F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))))
    return top_n_per_group(both, ["item_id"], [F.col("similarity").desc(), F.col("other_item_id").asc()], n).select(
        "item_id", "rank", "other_item_id", "common_buyers", "similarity")


def items_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return bought_together(read_table(spark, base_dir, "payments"))
