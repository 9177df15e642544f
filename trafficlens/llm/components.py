"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.session import discard, store


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``, where
    ``component`` is the smallest id reachable.

    Every round points each vertex at its smallest neighbour, follows the
    pointers once more, and contracts the graph to the vertices pointed at.
    The smallest vertex of a component is never contracted into another, and
    at least half of the others are, so the rounds are logarithmic. Each
    round's tables are stored, which keeps lineage flat.
    """
    spark = links.sparkSession
    edges, edges_path = store(links.select("a", "b").where("a <> b").distinct())
    labels, labels_path = None, None
    while True:
        ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointers, pointers_path = store(ways.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
                                        .withColumnRenamed("a", "id"))
        onward = pointers.select(F.col("id").alias("to"), F.col("to").alias("next"))
        moved, moved_path = store(pointers.join(onward, "to", "left")
                                  .select("id", F.coalesce("next", "to").alias("component")))
        done = [pointers_path, edges_path]
        if labels is None:
            labels, labels_path = moved, moved_path
        else:
            step = moved.select(F.col("id").alias("component"), F.col("component").alias("next"))
            done += [labels_path, moved_path]
            labels, labels_path = store(labels.join(step, "component", "left")
                                        .select("id", F.coalesce("next", "component").alias("component")))
        at = moved.select(F.col("id").alias("a"), F.col("component").alias("new_a"))
        bt = moved.select(F.col("id").alias("b"), F.col("component").alias("new_b"))
        edges, edges_path = store(edges.join(at, "a").join(bt, "b")
                                  .select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
                                  .where("a <> b").distinct())
        left = edges.isEmpty()
        discard(spark, *done)
        if left:
            discard(spark, edges_path)
            return labels
