import itertools
import random

import pytest
from pyspark.sql import functions as F

from trafficlens.llm.numbering import numbered
from trafficlens.llm.queries import document_shards
from trafficlens.llm.resharding import cheapest_flow, reshard, rewrite_shards


@pytest.mark.parametrize("seed", range(5))
def test_flow_costs_least(seed):
    """Against every way to ship a few units one by one."""
    rng = random.Random(seed)
    price = [[rng.randint(0, 5) for _ in range(3)] for _ in range(3)]
    supply, demand = [2, 1, 2], [1, 3, 2]
    flow = cheapest_flow(supply, demand, lambda i, j: price[i][j])
    assert [sum(a for (i, _), a in flow.items() if i == k) for k in range(3)] == supply
    assert all(sum(a for (_, j), a in flow.items() if j == k) <= demand[k] for k in range(3))
    units = [i for i, n in enumerate(supply) for _ in range(n)]
    best = min(sum(price[i][j] for i, j in zip(units, to, strict=True)) for to in itertools.product(range(3), repeat=5)
               if all(to.count(k) <= demand[k] for k in range(3)))
    assert sum(a * price[i][j] for (i, j), a in flow.items()) == best


def made_up_docs(spark, spread):
    rng = random.Random(2)
    rows = [(i, f"{i}" + "é" * rng.randint(0, 400), rng.choice(spread)) for i in range(600)]
    rows += [(1000 + i, "the same text " * 9, i % 3) for i in range(20)] + [(2000, None, None), (2001, "", 0), (5, "again", 1), (5, "again", 1)]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, shard int, size string")


def test_shards_get_equal_bytes_and_few_bytes_move(spark, scratch):
    docs = made_up_docs(spark, [0, 0, 0, 1, 2, 5])
    placement = reshard(docs, 4)
    rows = placement.collect()
    assert len(rows) == docs.count()
    sizes, old = [0] * 4, [0] * 6
    for r in rows:
        sizes[r["shard"]] += r["size"]
        old[r["old_shard"]] += r["size"]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)
    moved = sum(r["size"] for r in rows if r["shard"] != r["old_shard"])
    needed = sum(max(0, size - (sum(sizes) / 4 if i < 4 else 0)) for i, size in enumerate(old))
    assert moved <= 1.1 * needed
    assert len({r["shard"] for r in rows if 1000 <= r["doc_id"] < 1020}) == 1
    assert rewrite_shards(docs, placement, f"{scratch}/new") == [0, 1, 2, 3, 5]
    written = spark.read.parquet(f"{scratch}/new").groupBy("shard").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).collect()
    assert dict(map(tuple, written)) == dict(enumerate(sizes))


def test_only_a_text_too_large_by_itself_is_split(spark, monkeypatch):
    monkeypatch.setattr("trafficlens.llm.resharding.BLOCKS", 1)
    rows = [(i, "a very common text", i % 4) for i in range(1000)] + [(1000 + i, f"text number {i // 3:06d}", i % 4) for i in range(1800)]
    placed = reshard(spark.createDataFrame(rows, "doc_id long, text string, shard int"), 4).collect()
    shards, sizes = {}, [0] * 4
    for r in placed:
        shards.setdefault(r["text_hash"], set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert len(placed) == len(rows) and sum(len(s) > 1 for s in shards.values()) <= 1
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)


def test_large_texts_that_fit_into_a_shard_stay_whole(spark):
    """Copies of three texts with 60, 50 and 45 % of a shard's bytes, spread over all present shards."""
    rows = [(i, f"{i:09d}", i % 4) for i in range(2450)]
    rows += [(5000 + 1000 * k + i, "abc"[k] * 9, i % 4) for k, copies in enumerate((600, 500, 450)) for i in range(copies)]
    placed = reshard(spark.createDataFrame(rows, "doc_id long, text string, shard int"), 4).collect()
    shards, sizes = {}, [0] * 4
    for r in placed:
        shards.setdefault(r["text_hash"], set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert len(placed) == len(rows) and all(len(s) == 1 for s in shards.values())
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)


def test_documents_are_reported_from_their_new_shards(spark, scratch):
    docs = made_up_docs(spark, [0]).drop("shard", "size")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    got = document_shards(spark, scratch, 4).collect()
    assert sorted((r["doc_id"], r["size"]) for r in got) == sorted((r["doc_id"], len((r["text"] or "").encode()) + 1) for r in docs.collect())
    for shard in range(4):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots))) != []


def test_untouched_shards_are_not_written(spark, scratch):
    docs = spark.createDataFrame([(i, chr(97 + i), i % 2) for i in range(8)], "doc_id long, text string, shard int")
    assert rewrite_shards(docs, reshard(docs, 2), f"{scratch}/none") == []
    empty = docs.limit(0)
    assert reshard(empty, 3).count() == 0


def test_numbers_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr("trafficlens.llm.numbering.ROWS_PER_PART", 7)
    rows = spark.createDataFrame([(i // 3, i % 2) for i in range(100)], "id long, kind int")
    got = numbered(rows, "kind", ["id"], "n").collect()
    assert sorted((r["kind"], r["n"]) for r in got) == [(k, n) for k in (0, 1) for n in range(50)]
