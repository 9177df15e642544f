"""Packing tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut into whole sequences with a shorter
first piece; nothing else is cut. The pieces are then packed by minimum bin
slack: a sequence is opened with the longest piece left, and a subset-sum
search over the lengths still available, kept as bits of one integer, finds
the fullest combination for the rest. It is repeated as long as enough pieces
of its lengths remain, then removed.

Only the number of pieces of each length is gathered (one row per length, at
most as many as a sequence has tokens); the pieces find their places by their
rank among the pieces of equal length. Every tokenizing task counts its own
pieces, so the ranks follow from one number per task and length, and the token
ids stay where they were written.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import materialize

#: How byte-level pair encoding splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space on which the fast encoder would run out of stack.
LONG_BLANK = re.compile(r"\s{100000}")
#: Tokenizing tasks whose pieces are placed together: their counts go to every task.
TASKS_AT_ONCE = 512


def vocabulary(folder: str | None = None) -> tuple[bytes, str]:
    """The 50k byte-level vocabulary, from the folder of tokenizer files (by
    default the one that TOKENIZER_DIR names): its ranks and its JSON form.
    Both give the same ids; the ranks do so faster."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with (open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks,
          open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as whole):
        return ranks.read(), whole.read()


_ENCODERS: dict[int, object] = {}


def encoder(forms: tuple[bytes, str]):
    """A function from a text to its ids, built once per process."""
    import tiktoken
    from tokenizers import Tokenizer

    key = hash(forms)
    if key not in _ENCODERS:
        pairs = (line.split() for line in forms[0].splitlines() if line)
        fast = tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens={},
                                 mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}).encode_ordinary

        def encode(text: str) -> list[int]:
            if len(text) < 100_000 or not LONG_BLANK.search(text):
                return fast(text)
            careful = Tokenizer.from_str(forms[1])
            careful.encode_special_tokens = True
            return careful.encode(text, add_special_tokens=False).ids

        _ENCODERS[key] = encode
    return _ENCODERS[key]


def tokenized_pieces(docs: DataFrame, forms: tuple[bytes, str], capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids, task, nth)`` for ``docs(doc_id, text)``.

    A document is its text's ids and ``end_id``; a null text has only the
    latter. ``ids`` holds little-endian unsigned 32-bit numbers, and ``nth`` counts
    the pieces of equal length that one task makes. Repeated rows each get their
    pieces; other columns are not read.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(forms)

    def run(batches):
        encode, task, made = encoder(shipped.value), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows, size = [], 0
            for i, text in enumerate(batch.column(1)):
                found = np.array([*(encode(text.as_py()) if text.is_valid else ()), end_id], "<u4")
                cuts = [0, *range(len(found) % capacity or capacity, len(found), capacity), len(found)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((i, k, a, b - a, found[a:b].tobytes(), made[b - a]))
                    made[b - a] += 1
                    size += b - a
                    if size > 1 << 21:  # keeps what is held small for long texts
                        yield _pieces(batch, rows, task)
                        rows, size = [], 0
            yield _pieces(batch, rows, task)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary, task int, nth long")


def _pieces(batch, rows: list[tuple], task: int) -> pa.RecordBatch:
    place, piece, start, length, ids, nth = zip(*rows, strict=True) if rows else [()] * 6
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array(place, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
         pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array([task] * len(rows), pa.int32()),
         pa.array(nth, pa.int64())],
        ["doc_id", "piece", "start", "length", "ids", "task", "nth"])


def fullest(counts: dict[int, int], room: int) -> list[tuple[int, int]]:
    """``(length, times)`` of the available lengths with the largest sum up to ``room``.

    Bit s of ``reached`` tells whether sum s can be made of the lengths seen so
    far; lengths are tried from the longest, and the search ends once the room
    can be filled.
    """
    reached, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            take = min(times, left)
            steps.append((length, take, reached))
            reached |= (reached << (length * take)) & within
            left, times = left - take, times * 2
            if reached >> room & 1:
                break
        if reached >> room & 1:
            break
    total, used = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            used[length] = used.get(length, 0) + take
    return list(used.items())


def pack_lengths(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """``(sequences, [(length, times)])``: how many sequences get which combination."""
    left = dict(counts)
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            left[longest] -= 1
            used = dict(fullest(left, capacity - longest))
            left[longest] += 1
            used[longest] = used.get(longest, 0) + 1
            sequences = min(left[length] // times for length, times in used.items())
            for length, times in used.items():
                left[length] -= sequences * times
            yield sequences, sorted(used.items(), reverse=True)


def places(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """For runs of pieces of equal length, ordered by length and rank: the
    first rank, the first sequence, pieces per sequence, and the offset there."""
    rows, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for sequences, combination in pack_lengths(counts, capacity):
        offset = 0
        for length, times in combination:
            rows.append((length, ranks[length], sequence, times, offset))
            ranks[length] += sequences * times
            offset += length * times
        sequence += sequences
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "times", "offset"), table.T, strict=True))


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give the rows of :func:`tokenized_pieces` their ``sequence_id`` and ``offset``,
    in place of ``task`` and ``nth``.

    Sequences are filled without gaps from offset 0. Equal rows are all packed.
    ``pieces`` is read twice and has to be the same each time, so store it first.
    """
    spark = pieces.sparkSession
    held = materialize(pieces.groupBy("task", "length").agg((F.max("nth") + 1).alias("pieces")))
    counts = {r["length"]: r["pieces"] for r in held.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    at = spark.sparkContext.broadcast(places(counts, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = materialize(held.select("task", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first")))
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    schema = ", ".join(f"`{name}` {pieces.schema[name].dataType.simpleString()}" for name in kept)

    def placed(start: int) -> DataFrame:
        """The pieces of one group of tasks. The filter skips the files of all others."""
        own = (F.col("task") >= start) & (F.col("task") < start + TASKS_AT_ONCE)
        table = firsts.where(own).orderBy("task", "length").toArrow()
        task, length, first = (table[name].to_numpy().astype(np.int64) for name in ("task", "length", "first"))
        ranks = spark.sparkContext.broadcast((task * (capacity + 1) + length, first))

        def run(batches):
            known, (keys, firsts) = at.value, ranks.value
            edges = known["length"] * 2**48 + known["rank"]
            for batch in batches:
                length, task, nth = (batch.column(name).to_numpy().astype(np.int64) for name in ("length", "task", "nth"))
                rank = firsts[np.searchsorted(keys, task * (capacity + 1) + length)] + nth if len(batch) else nth
                row = np.searchsorted(edges, length * 2**48 + rank, side="right") - 1
                turn, times = rank - known["rank"][row], known["times"][row]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in kept), pa.array(known["sequence"][row] + turn // times),
                     pa.array(known["offset"][row] + turn % times * length)], [*kept, "sequence_id", "offset"])

        return pieces.where(own).mapInArrow(run, f"{schema}, sequence_id long, `offset` long")

    last = held.agg(F.max("task")).first()[0] or 0
    return reduce(DataFrame.unionAll, map(placed, range(0, last + 1, TASKS_AT_ONCE)))


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the packed pieces' ids joined to whole sequences
    (``packed`` needs the column ``ids``); a group holds one sequence at most."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.unhex(F.array_join(F.transform(ordered, lambda p: F.hex(p["ids"])), "")).alias("ids"))


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs(doc_id, text)``: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    A null or empty text is one piece with only the end id, repeated rows are all
    packed, and an empty table gives an empty result. :func:`sequences` joins the
    result to whole sequences. The ids stay stored below the checkpoint folder as
    long as the result is in use."""
    pieces = materialize(tokenized_pieces(docs, vocabulary(tokenizer_dir), capacity))
    return pack(pieces, capacity)
