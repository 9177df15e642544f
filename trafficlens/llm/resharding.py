"""Moving documents to new shards while moving as few bytes as possible.

The old shards' sizes and the new shards' capacities form a transport network:
what stays in its shard costs nothing, every byte moved costs one. The
minimum-cost flow through it says how many bytes each shard hands to which
other. Whole blocks of documents then fill these transfers, and only files of
shards that gain or lose something are rewritten.

A block holds the documents of one shard whose texts fall into one part of the
hash range, so equal texts move together. A block larger than a fraction of a
shard's capacity is cut into smaller parts of the hash range. Texts whose copies
exceed that size by themselves are placed whole before all others, and the flow is solved
for what room they leave; only copies too many for any shard are dealt out by id. The
network and the blocks are summaries whose size depends on the number of shards, not on that of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.session import discard, materialize, store

#: Parts of the hash range for each shard's blocks, and for each block that is cut (powers of two).
BLOCKS, CUTS = 2048, 1024
#: A block larger than this share of a shard's capacity is cut.
LARGEST_BLOCK = 1 / 4
#: Numbers from here on stand for single texts that are placed whole.
WHOLE = 4 * BLOCKS * CUTS


def cheapest_flow(supply: list[int], demand: list[int], cost) -> dict[tuple[int, int], int]:
    """The flow ``{(from, to): amount}`` of least total cost that ships all of
    ``supply`` within ``demand``, by successive shortest augmenting paths.

    ``cost(i, j)`` is the price of one unit and not negative; the total demand
    must cover the supply.
    """
    n, m = len(supply), len(demand)
    flow: dict[tuple[int, int], int] = {}
    left, room = list(supply), list(demand)
    height = [0] * (n + m)
    while any(left):
        distance = [0 if i < n and left[i] else None for i in range(n + m)]
        origin: list[int | None] = [None] * (n + m)
        queue = [(0, i) for i in range(n) if left[i]]
        heapq.heapify(queue)
        settled: set[int] = set()
        while queue:
            far, v = heapq.heappop(queue)
            if v in settled:
                continue
            settled.add(v)
            steps = ([(n + j, cost(v, j)) for j in range(m)] if v < n
                     else [(i, -cost(i, v - n)) for i in range(n) if flow.get((i, v - n))])
            for w, price in steps:
                new = far + price + height[v] - height[w]
                if distance[w] is None or new < distance[w]:
                    distance[w], origin[w] = new, v
                    heapq.heappush(queue, (new, w))
        end = min((n + j for j in range(m) if room[j] and distance[n + j] is not None),
                  key=lambda v: distance[v] + height[v])
        farthest = max(d for d in distance if d is not None)
        height = [h + (farthest if d is None else d) for h, d in zip(height, distance, strict=True)]
        path = [end]
        while origin[path[-1]] is not None:
            path.append(origin[path[-1]])
        path.reverse()
        back = [flow[(w, v - n)] for v, w in zip(path, path[1:], strict=False) if v >= n]
        amount = min([left[path[0]], room[end - n], *back])
        for v, w in zip(path, path[1:], strict=False):
            edge, sign = ((v, w - n), 1) if v < n else ((w, v - n), -1)
            flow[edge] = flow.get(edge, 0) + sign * amount
        left[path[0]] -= amount
        room[end - n] -= amount
    return {edge: amount for edge, amount in flow.items() if amount}


def assign_blocks(blocks: list[tuple[int, int, int]], capacities: list[int]) -> dict[tuple[int, int], int]:
    """The new shard of every block ``(shard, block, bytes)``.

    Each old shard's blocks, the largest first, go to the transfer (or the
    stay) with most bytes still open. The smallest blocks come last, so the
    shards' sizes hardly differ from their capacities.
    """
    supply = [0] * max([len(capacities), *(shard + 1 for shard, _, _ in blocks)])
    for shard, _, size in blocks:
        supply[shard] += size
    open_: dict[int, dict[int, int]] = {}
    for (a, b), amount in cheapest_flow(supply, capacities, lambda i, j: int(i != j)).items():
        open_.setdefault(a, {})[b] = amount
    placed = {}
    for shard, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        transfers = open_[shard]
        to = max(transfers, key=lambda j: (transfers[j], j == shard, -j))
        placed[shard, block] = to
        transfers[to] -= size
    return placed


def place_whole(texts: list[tuple[int, int]], capacities: list[int]) -> tuple[list[int], list[int]]:
    """A shard for each large text ``(present shard, bytes)``, and the room left in all shards.

    The largest come first. A text stays where it is if it fits, or else goes
    where most room is left.
    """
    room, placed = list(capacities), [0] * len(texts)
    for k in sorted(range(len(texts)), key=lambda k: (-texts[k][1], k)):
        home, size = texts[k]
        fits = home < len(room) and room[home] >= size
        placed[k] = home if fits else max(range(len(room)), key=lambda j: (room[j], -j))
        room[placed[k]] -= size
    return placed, [max(0, r) for r in room]


def byte_size(text: str) -> Column:
    """UTF-8 bytes of a text plus one for its end; a null text has only the latter."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def with_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, size, text_crc32, shard`` of ``docs(doc_id, text, shard)``."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), byte_size("text").alias("size"),
                       F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), "shard")


def reshard(docs: DataFrame, shards: int) -> DataFrame:
    """New shards of equal bytes for ``docs(doc_id, text, shard)``, where
    ``shard`` (0 or more) is the present one.

    Returns ``doc_id, text_hash, size, text_crc32, old_shard, shard``, a row
    per document. Equal texts end in one shard, unless together they are larger
    than a whole one. A null text counts as one byte, a null shard as shard 0; old
    shards beyond the new number are emptied, and an empty table gives an empty
    result. Other columns are not read.
    """
    spark = docs.sparkSession
    rows, rows_path = store(with_sizes(docs).select(
        "doc_id", "text_hash", "size", "text_crc32", F.coalesce("shard", F.lit(0)).cast("int").alias("old_shard")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    capacities = [total // shards + (i < total % shards) for i in range(shards)]
    limit = max(1, int(capacities[0] * LARGEST_BLOCK))

    # Copies in several shards count with the first of these.
    spread = (rows.groupBy(F.col("text_hash").alias("copied")).agg(
        F.min("old_shard").alias("home"), F.max("old_shard").alias("last"), F.sum("size").alias("bytes"))
        .where((F.col("home") < F.col("last")) & (F.col("bytes") <= capacities[-1])).select("copied", "home"))
    homed = rows.join(spread, F.col("text_hash") == F.col("copied"), "left").select(
        *rows.columns, F.coalesce("home", "old_shard").alias("home"), F.pmod("text_hash", F.lit(BLOCKS)).cast("int").alias("block"))
    homed, homed_path = store(homed)
    large = homed.groupBy("home", "block").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > limit)
    marked = homed.join(F.broadcast(large.select("home", "block", F.lit(True).alias("large"))), ["home", "block"], "left")
    # At most 1 / LARGEST_BLOCK texts for each shard.
    hot = (marked.where("large").groupBy("home", "text_hash").agg(F.sum("size").alias("bytes"))
           .where(F.col("bytes") > limit).orderBy("home", "text_hash").collect())
    whole = [r for r in hot if r["bytes"] <= capacities[-1]]
    own = {(r["home"], r["text_hash"]): WHOLE + k for k, r in enumerate(whole)}
    numbered = spark.createDataFrame([(r["home"], r["text_hash"], own.get((r["home"], r["text_hash"]), 0)) for r in hot],
                                     "home int, text_hash long, own int")
    inner = BLOCKS + F.col("block") * CUTS
    cut = (marked.join(F.broadcast(numbered), ["home", "text_hash"], "left")
           .withColumn("block", F.when(F.col("own") > 0, F.col("own"))
                       .when(F.col("own") == 0, inner + BLOCKS * CUTS + F.pmod(F.xxhash64("doc_id"), F.lit(CUTS)))
                       .when(F.col("large"), inner + F.pmod(F.shiftright("text_hash", BLOCKS.bit_length() - 1), F.lit(CUTS)))
                       .otherwise(F.col("block")).cast("int")))
    sizes = cut.where(F.col("block") < WHOLE).groupBy("home", "block").agg(F.sum("size").alias("bytes")).collect()
    shard_of, room = place_whole([(r["home"], r["bytes"]) for r in whole], capacities)
    placed = assign_blocks([tuple(r) for r in sizes], room)
    placed |= {(r["home"], WHOLE + k): shard for k, (r, shard) in enumerate(zip(whole, shard_of, strict=True))}
    table = spark.createDataFrame([(a, b, to) for (a, b), to in placed.items()], "home int, block int, shard int")
    result = materialize(cut.join(F.broadcast(table), ["home", "block"])
                         .select("doc_id", "text_hash", "size", "text_crc32", "old_shard", "shard"))
    discard(spark, rows_path, homed_path)
    return result


def rewrite_shards(docs: DataFrame, placement: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> list[int]:
    """Write the shards that gain or lose documents to ``folder/shard=<number>``
    and return their numbers; the files of all other shards stay as they are.

    ``docs`` are the rows with their present ``shard``, ``placement`` is the
    result of :func:`reshard` for them. Shards left empty get no folder.
    """
    moved = placement.where("shard <> old_shard")
    affected = sorted(r[0] for r in moved.select("shard").union(moved.select("old_shard")).distinct().collect())
    if not affected:
        return []
    target = (placement.where(F.col("shard").isin(affected))
              .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("shard").alias("_to")).distinct())
    rows = docs.join(target, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
    (rows.withColumn("shard", F.col("_to")).drop("_id", "_hash", "_to")
     .write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(folder))
    return affected
