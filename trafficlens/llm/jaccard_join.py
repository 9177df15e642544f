"""Grouped prefix join: documents whose word shingles overlap enough.

Two sets of sizes m and n reach Jaccard similarity t only if, in any common
order of all shingles, their first ``size - ceil(t * size) + 1`` shingles (the
prefix) meet. The join therefore

1. collapses documents with equal sets, then sets with the same prefix and
   size, into groups;
2. orders shingles so that very common ones come last, which keeps the lists
   of groups sharing a prefix shingle short;
3. compares every group with one leader per shared shingle, which is linear in
   the lists and already connects groups of many near copies;
4. expands the lists that still hold different components to the groups'
   members, compares these by a parity sketch inside the join, and verifies
   what is left on the whole sets.

Nothing is capped: a pair is left out only when both sides are already known
to be connected, so the components are exactly those of the full join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.components import connected_components
from trafficlens.llm.words import BASE, mix, shingles, utf8_values, word_hashes
from trafficlens.session import discard, materialize, store

#: Shingles below this share of the hash range may be demoted for being common.
ZONE = 1 / 4
#: Shingles are counted by the leading 31 bits of their place in that zone.
BUCKET_SHIFT = 30
#: At most so many common shingles are demoted (8 bytes each, sent to every
#: task). The bound only affects the order of comparison, never the result.
COMMON_SHINGLES = 400_000
#: A shingle is common when at least so many distinct sets hold it.
COMMON_FROM = 4


#: 64-bit words of a parity sketch: each shingle flips one bit, so two sets
#: differ in at least as many shingles as their sketches do in bits.
PARITY_WORDS = 8


def prefix_length(size, percent: int):
    return size - (size * percent + 99) // 100 + 1


def _digest(values: np.ndarray) -> int:
    """Order-dependent 63-bit hash of an array."""
    turns = np.arange(1, len(values) + 1, dtype=np.uint64) * np.uint64(BASE)
    total = np.add.reduce(mix(values.astype(np.uint64) ^ mix(turns)))
    return int(mix(np.array([total], np.uint64))[0] >> np.uint64(1))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))


def _in_parts(batches, rows: int = 256):
    """The batches in smaller ones, so that few shingle sets are held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _sketches(words_per_shingle: int, percent: int):
    """Per document: set size, two hashes of the set, and the shingles that
    can become its prefix."""
    bound = int(ZONE * 2**63)

    def run(batches):
        for batch in _in_parts(batches):
            sizes, first, second, low, parity = [], [], [], [], []
            for text in utf8_values(batch.column(1)):
                found = shingles(word_hashes(text), words_per_shingle) if text is not None else np.zeros(0, np.int64)
                sizes.append(len(found))
                first.append(int(np.bitwise_xor.reduce(found)) if len(found) else 0)
                second.append(_digest(found) if len(found) else 0)
                flips = np.bincount(found & (64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS) & 1
                parity.append(np.packbits(flips.astype(np.uint8)).view(np.int64))
                keep = max(int(np.searchsorted(found, bound)), prefix_length(len(found), percent))
                low.append(found[:keep] if len(found) else found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), _lists(low), _lists(parity)],
                ["doc_id", "n_shingles", "set_a", "set_b", "low", "parity"])
    return run


def _prefixes(common, percent: int):
    """The prefix of each set in the order: rare, then common, then beyond the zone."""
    bound = int(ZONE * 2**63)

    def run(batches):
        frequent = common.value  # buckets of shingles, sorted
        for batch in batches:
            prefixes, keys = [], []
            flat = np.asarray(batch.column(2).values)
            ends = np.asarray(batch.column(2).offsets)
            for i, size in enumerate(batch.column(1).to_pylist()):
                low = flat[ends[i]:ends[i + 1]]
                rank = (low >= bound) * 2
                if len(frequent):
                    bucket = low >> BUCKET_SHIFT
                    at = np.minimum(np.searchsorted(frequent, bucket), len(frequent) - 1)
                    rank = np.where((rank == 0) & (frequent[at] == bucket), 1, rank)
                prefix = low[np.argsort(rank, kind="stable")][:prefix_length(size, percent)]
                prefixes.append(prefix)
                keys.append(_digest(prefix))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.int64()), _lists(prefixes)],
                ["id", "size", "prefix_key", "prefix"])
    return run


def _sets(words_per_shingle: int):
    def run(batches):
        for batch in _in_parts(batches):
            found = [shingles(word_hashes(text), words_per_shingle) for text in utf8_values(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in found], pa.int64()), _lists(found)], ["id", "size", "part"])
    return run


def _reaching(percent: int):
    """Pairs ``(a, b, size_a, size_b, part_a, part_b)`` whose similarity can
    still reach the threshold, judging by a part of either set: all shingles
    up to the same hash. What is missing there is missing in the whole, so with
    whole sets the answer is exact."""
    def run(batches):
        for batch in batches:
            sides = [(np.asarray(c.values), np.asarray(c.offsets)) for c in (batch.column(4), batch.column(5))]
            keep = []
            for i, (m, n) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)):
                a, b = (values[ends[i]:ends[i + 1]] for values, ends in sides)
                small, large = (a, b) if len(a) < len(b) else (b, a)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                found = int(np.count_nonzero(large[at] == small)) if len(small) else 0
                shared = min(m - len(a), n - len(b)) + found
                keep.append(100 * shared >= percent * (m + n - shared))
            kept = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept), batch.column(1).filter(kept)], ["a", "b"])
    return run


def _reaching_pairs(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs that pass :func:`_reaching` with ``parts(id, size, part)``."""
    a, b = parts.toDF("a", "size_a", "part_a"), parts.toDF("b", "size_b", "part_b")
    return (pairs.join(a, "a").join(b, "b").select("a", "b", "size_a", "size_b", "part_a", "part_b")
            .mapInArrow(_reaching(percent), "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words_per_shingle``-word shingles is at least ``percent`` / 100;
    ``component_id`` is the smallest id reachable over links, the document's
    own included. A text shorter than one shingle counts as a single shingle;
    null and blank texts have none and are linked with nothing. Rows repeating
    an id or a text each get their row; ids must be integers, and a row whose
    id is null has a null component. An id is expected to stand for one text:
    where it has several, which of their links count is open. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches, sketches_path = store(texts.mapInArrow(
        _sketches(words_per_shingle, percent),
        "doc_id long, n_shingles long, set_a long, set_b long, low array<long>, parity array<long>"))

    # Of documents with equal sets, the smallest id stands for all.
    keys = ["set_a", "set_b", "n_shingles"]
    keyed, keyed_path = store(sketches.select("doc_id", *keys))
    distinct, distinct_path = store(keyed.where("n_shingles > 0 and doc_id is not null")
                                    .groupBy(*keys).agg(F.min("doc_id").alias("id"), F.count("*").alias("rows")))
    copies, copies_path = store(keyed.where("doc_id is not null")
                                .join(distinct.where("rows > 1"), keys).where("doc_id <> id").select("doc_id").distinct())
    apart = sketches.where("n_shingles > 0 and doc_id is not null").join(copies, "doc_id", "left_anti")

    common = (apart.select(F.explode("low").alias("shingle")).where(F.col("shingle") < int(ZONE * 2**63))
              .select(F.shiftright("shingle", BUCKET_SHIFT).cast("int").alias("bucket")).groupBy("bucket").count()
              .where(F.col("count") >= COMMON_FROM).orderBy(F.desc("count"), "bucket").limit(COMMON_SHINGLES)
              .select("bucket").toPandas())
    shipped = spark.sparkContext.broadcast(np.sort(common["bucket"].to_numpy(np.int64)))
    members, members_path = store(
        apart.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "low")
        .mapInArrow(_prefixes(shipped, percent), "id long, size long, prefix_key long, prefix array<long>"))

    # Sets with the same prefix and size form a group; its smallest id leads it.
    grouped, grouped_path = store(
        members.select("id", "size", "prefix_key").distinct().join(
            members.groupBy("prefix_key", "size").agg(F.min("id").alias("group")), ["prefix_key", "size"])
        .select("id", "size", "group"))
    led, led_path = store(grouped.where("id <> group").select("id"))
    postings = (members.join(led, "id", "left_anti").select(F.explode("prefix").alias("shingle"), F.col("id").alias("group"), "size")
                .repartition(F.col("shingle")))
    # Reading the sizes here too lets both sides of the join share one shuffle.
    sized = F.struct("group", "size")
    leaders = (postings.groupBy("shingle").agg(F.min(sized).alias("leader"), F.max(sized).alias("last"))
               .where("leader.group < last.group"))
    shared, shared_path = store(postings.join(leaders, "shingle").distinct())
    discard(spark, members_path, copies_path, led_path)

    # Pairs are first judged by the zone of low hashes, then by whole sets. Of the
    # former, 31 bits will do: where they meet by chance, a pair is only judged again.
    concerned, concerned_path = store(
        grouped.join(shared.select("group").union(grouped.where("id <> group").select("group")).distinct(), "group", "left_semi")
        .select("id").distinct())
    low = F.filter("low", lambda x: x < int(ZONE * 2**63))
    # An inner join, since a semi join would be made before the hashes are shortened.
    zones, zones_path = store(sketches.select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"),
        F.transform(low, lambda x: F.shiftright(x, BUCKET_SHIFT).cast("int")).alias("part"), "parity")
        .join(concerned, "id").dropDuplicates(["id"]))
    discard(spark, sketches_path, concerned_path)

    def verified(pairs: DataFrame) -> tuple[DataFrame, str]:
        near, near_path = store(_reaching_pairs(pairs.where("a <> b").distinct(), zones.drop("parity"), percent))
        wanted, wanted_path = store(near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct())
        sets, sets_path = store(texts.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                                .mapInArrow(_sets(words_per_shingle), "id long, size long, part array<long>"))
        found = store(_reaching_pairs(near, sets, percent))
        discard(spark, near_path, wanted_path, sets_path)
        return found

    fits = f"100 * least(size_a, size_b) >= {int(percent)} * greatest(size_a, size_b)"
    # The last of a list leads too: fewer near copies are then far from both.
    to_leaders = (shared.select("group", F.col("size").alias("size_a"), F.inline(F.array("leader", "last")).alias("leader", "size_b"))
                  .where(f"group <> leader and {fits}")
                  .select(F.least("leader", "group").alias("a"), F.greatest("leader", "group").alias("b")))
    in_groups = grouped.where("id <> group").select(F.col("group").alias("a"), F.col("id").alias("b"))
    near, near_path = verified(to_leaders.unionByName(in_groups))
    first = connected_components(near)

    # What is left: pairs of members that are in different components.
    placed, placed_path = store(grouped.join(first, "id", "left")
                                .select("id", "size", "group", F.coalesce("component", "id").alias("component")))
    of_leader = lambda name: placed.select(F.col("id").alias(name), F.col("component").alias("led"))
    by_shingle, by_shingle_path = store(
        shared.select("shingle", "group", F.col("leader.group").alias("leader")).join(placed, "group").join(of_leader("leader"), "leader")
        .select(F.col("shingle").alias("key"), "id", "size", "component", "led"))
    by_group = placed.join(of_leader("group"), "group").select(F.col("group").alias("key"), "id", "size", "component", "led")

    def crossing(lists: DataFrame) -> DataFrame:
        """Pairs of a list's members that are in different components and may
        be similar; one of them isn't in the leader's component."""
        open_lists = lists.join(lists.where("component <> led").select("key").distinct(), "key", "left_semi")
        rows = open_lists.join(zones.select("id", "parity"), "id")
        a = rows.where("component <> led").select(
            "key", *[F.col(c).alias(f"{c}_a") for c in ("id", "size", "component", "parity")])
        b = rows.select("key", *[F.col(c).alias(f"{c}_b") for c in ("id", "size", "component", "parity")])
        differ = " + ".join(f"bit_count(parity_a[{i}] ^ parity_b[{i}])" for i in range(PARITY_WORDS))
        may = f"{100 + percent} * ({differ}) <= {100 - percent} * (size_a + size_b)"
        return (a.join(b, (a["key"] == b["key"]) & F.expr(f"component_a <> component_b and {fits} and {may}"))
                .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")))

    pairs = crossing(by_shingle).unionByName(crossing(by_group))
    more, more_path = verified(pairs)
    if more.isEmpty():
        final = first
    else:
        final = connected_components(near.unionByName(more))

    labels = (distinct.join(final, "id", "left")
              .select(*keys, F.coalesce("component", "id").alias("component")))
    result = materialize(
        keyed.join(labels, keys, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                .alias("component_id")))
    shipped.unpersist()
    discard(spark, keyed_path, distinct_path, shared_path, grouped_path, zones_path, near_path,
            placed_path, by_shingle_path, more_path)
    return result
