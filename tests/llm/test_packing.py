import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trafficlens.llm import packing
from trafficlens.llm.queries import packed_documents
from trafficlens.session import materialize


def best_sum(counts, room):
    sums = {0}
    for length, times in counts.items():
        for _ in range(times):
            sums |= {s + length for s in sums if s + length <= room}
    return max(sums)


@pytest.mark.parametrize("seed", range(6))
def test_fullest_combination_and_whole_packing(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 60): rng.randint(1, 5) for _ in range(9)}
    room = rng.randint(1, 60)
    found = packing.fullest(counts, room)
    assert sum(a * b for a, b in found) == best_sum(counts, room)
    assert all(times <= counts[length] for length, times in found)
    packed = dict.fromkeys(counts, 0)
    for sequences, combination in packing.pack_lengths(counts, 60):
        assert sum(a * b for a, b in combination) <= 60
        for length, times in combination:
            packed[length] += sequences * times
    assert packed == counts


def test_packing_keeps_every_token(spark, monkeypatch):
    """Made-up texts, odd ones included, against the JSON form of the vocabulary."""
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "TASKS_AT_ONCE", 1)
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["ab", "naïve", "\n", "x1", "  ", "don't", "日本", "!!"]) for _ in range(rng.randint(0, 90))))
            for i in range(80)] + [(90, None), (91, ""), (92, "<|endoftext|>"), (5, "twice"), (5, "twice")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, rank int")
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode.encode_special_tokens = True
    expected = sorted([*encode.encode(t or "", add_special_tokens=False).ids, 0] for _, t in rows)
    packed = packing.pack(materialize(packing.tokenized_pieces(docs, packing.vocabulary(), 64)), 64)
    got, documents, fills = packed.collect(), {}, {}
    for r in sorted(got, key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(bytes(r["ids"]), "<u4")
        assert len(ids) == r["length"] <= 64 and (r["piece"] == 0 or r["length"] == 64)
        if r["doc_id"] != 5:
            own = documents.setdefault(r["doc_id"], [])
            assert r["start"] == len(own)
            own += ids.tolist()
        fills.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], bytes(r["ids"])))
    assert sorted(documents.values()) == sorted(x for x, (i, _) in zip([[*encode.encode(t or "", add_special_tokens=False).ids, 0] for _, t in rows], rows, strict=True) if i != 5)
    assert sum(r["length"] for r in got) == sum(map(len, expected))
    for parts in fills.values():
        ends = np.cumsum([0, *[length for _, length, _ in sorted(parts)]])
        assert [o for o, _, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(fills) <= -(-sum(map(len, expected)) // 64) + 2
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(packed).collect()}
    assert whole == {k: b"".join(x for _, _, x in sorted(v)) for k, v in fills.items()}


def test_packed_documents_hold_their_tokens(spark, scratch):
    """The last stage of the pipeline returns the texts' ids, the query their checksums."""
    docs = spark.createDataFrame([(1, "some text " * 3000), (2, "other"), (3, None)], "doc_id long, text string")
    encode = packing.encoder(packing.vocabulary())
    expected = {r["doc_id"]: np.array([*encode(r["text"] or ""), 0], "<u4").tobytes() for r in docs.collect()}
    packed = corpus_pipeline.pack_into_sequences(spark, docs, scratch)
    pieces = sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"]))
    assert {i: b"".join(bytes(r["ids"]) for r in pieces if r["doc_id"] == i) for i in expected} == expected
    assert sum(len(r["ids"]) for r in packing.sequences(packed).collect()) == sum(map(len, expected.values()))
    docs.write.parquet(f"{scratch}/documents.parquet")
    sums = {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in packed_documents(spark, scratch).collect()}
    assert sums == {(r["doc_id"], r["piece"]): zlib.crc32(bytes(r["ids"])) for r in pieces}


def test_any_text_is_tokenized():
    """Two million blanks in a row, as the JSON form of the vocabulary cuts them."""
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "a" + " " * 2_000_000 + "b"
    assert packing.encoder(packing.vocabulary())(text) == whole.encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs).count() == 0
