"""Repairing the turn structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant
turns in alternation, ending with the assistant; it may also be empty. Turns
can be kept, given another role, deleted or inserted, each at a price, and blank and
repeated turns have to go. Which edits are cheapest is a small dynamic program
over four states, run from the last turn to the first.

It takes the turns in blocks of fixed length (the method of the Four Russians).
The costs of the four states, less their minimum, form one of few possible vectors. For
every vector and every block of turn kinds a table holds the vector before the block, so
a block costs one lookup. The edits are then read forward: each block is
expanded backward from the vector after it, and of equally cheap edits the
one whose letter comes first is taken.

A task holds one byte per turn of a conversation for this, as many as the list of
edits in the result has. Texts are then read once, in order, beside the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

DELETE, INSERT, KEEP, REROLE = "DIKR"
#: Price of each edit, and what a truncated turn costs on top unless it is deleted.
PRICE = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_PRICE = 5

# Where a conversation stands: at its start, after a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The states that a kept system, user or assistant turn leads to.
FOLLOWS = {START: {SYSTEM: SYSTEM, USER: USER}, SYSTEM: {USER: USER}, USER: {ASSISTANT: ASSISTANT}, ASSISTANT: {USER: USER}}
#: The state after a turn whose role the repair chooses, and that role.
CHOSEN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}

# A turn's kind is one byte: its role's initial (0 other, else as the states) plus 4 times its fault.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
#: For the repair all turns that have to go are alike, which leaves nine kinds.
KINDS = 9
REPAIR_KINDS = bytes(min(k, KINDS - 1) for k in range(256))
BLANKS = "\t\n\x0b\x0c\r "


def consuming_edits(state: int, kind: int) -> Iterator[tuple[str, int, int]]:
    """``(letter, price, next state)`` of what can be done to a turn, letters ascending."""
    role, fault = kind % 4, kind // 4
    yield DELETE, PRICE[DELETE], state
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_PRICE * fault
        if role in FOLLOWS[state]:
            yield KEEP, PRICE[KEEP] + extra, FOLLOWS[state][role]
        yield REROLE, PRICE[REROLE] + extra, CHOSEN[state]


def _with_insertions(costs: list[int]) -> list[int]:
    """Costs of the states when turns may be inserted first (two at most help)."""
    for _ in range(2):
        costs = [min(c, PRICE[INSERT] + costs[CHOSEN[state]]) for state, c in enumerate(costs)]
    return costs


class BlockTables:
    """Transitions of normalised cost vectors over single turns and over blocks."""

    def __init__(self, block: int = 4):
        far = 10**6
        self.block = block
        self.vectors = [tuple(_with_insertions([0, far, far, 0]))]
        place, before, added = {self.vectors[0]: 0}, [], []
        for vector in self.vectors:  # grows until no new vector is found
            rows = []
            for kind in range(KINDS):
                costs = _with_insertions([min(price + vector[to] for _, price, to in consuming_edits(state, kind))
                                          for state in range(4)])
                least = min(costs)
                new = tuple(c - least for c in costs)
                if new not in place:
                    place[new] = len(self.vectors)
                    self.vectors.append(new)
                rows.append((place[new], least))
            before.append([r[0] for r in rows])
            added.append([r[1] for r in rows])
        self.before, self.added = before, added
        # Blocks of turns, as numbers of base KINDS with the first turn on top.
        one, cost = np.array(before), np.array(added)
        over, total = one, cost
        for _ in range(block - 1):
            total = (total[one] + cost[:, :, None]).transpose(0, 2, 1).reshape(len(one), -1)
            over = over[one].transpose(0, 2, 1).reshape(len(one), -1)
        self.over, self.total = over.tolist(), total.tolist()
        self.traced: dict[tuple[bytes, int, int], tuple[str, int]] = {}

    def solve(self, kinds: bytes) -> tuple[int, str]:
        """Cost and edits of the cheapest repair, the first in ASCII order among equals."""
        kinds = kinds.translate(REPAIR_KINDS)
        head = len(kinds) % self.block
        starts = range(head, len(kinds), self.block)
        codes = [self._code(kinds[i:i + self.block]) for i in starts]
        after, cost, vector = [0] * len(codes), 0, 0
        for i in range(len(codes) - 1, -1, -1):
            after[i] = vector
            cost += self.total[vector][codes[i]]
            vector = self.over[vector][codes[i]]
        parts, state = [], START
        steps = [(kinds[:head], vector)] if head else []
        for k in reversed(kinds[:head]):
            cost += self.added[vector][k]
            vector = self.before[vector][k]
        cost += self.vectors[vector][START]
        steps += [(kinds[i:i + self.block], v) for i, v in zip(starts, after, strict=True)]
        for turns, right in steps:
            key = turns, right, state
            if key not in self.traced:  # as many as there are blocks, vectors and states, at most
                self.traced[key] = self._trace(*key)
            letters, state = self.traced[key]
            parts.append(letters)
        while state in (SYSTEM, USER):
            parts.append(INSERT)
            state = CHOSEN[state]
        return cost, "".join(parts)

    @staticmethod
    def _code(turns: bytes) -> int:
        code = 0
        for k in turns:
            code = code * KINDS + k
        return code

    def _trace(self, turns: bytes, right: int, state: int) -> tuple[str, int]:
        """The edits of a block entered in ``state``, given the vector after it, and the state it ends in."""
        vectors = [right]
        for k in reversed(turns):
            vectors.append(self.before[vectors[-1]][k])
        vectors.reverse()
        letters = []
        for i, kind in enumerate(turns):
            here, there = self.vectors[vectors[i]], self.vectors[vectors[i + 1]]
            base = self.added[vectors[i + 1]][kind]
            while True:
                options = [(price + there[to], letter, to) for letter, price, to in consuming_edits(state, kind)]
                options.append((PRICE[INSERT] + base + here[CHOSEN[state]], INSERT, CHOSEN[state]))
                _, letter, state = min(options)
                letters.append(letter)
                if letter != INSERT:
                    break
        return "".join(letters), state


@lru_cache(maxsize=1)
def tables() -> BlockTables:
    return BlockTables()


def _described(turns: DataFrame) -> DataFrame:
    """The key that orders a conversation's turns, and what the repair needs to know of each."""
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    initial = F.when(role.startswith("s"), SYSTEM).when(role.startswith("u"), USER).when(role.startswith("a"), ASSISTANT).otherwise(0)
    fault = (F.when(F.coalesce(last, F.lit("")) == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    return turns.withColumns({
        "start": F.left(text, F.lit(16)), "digest": F.md5(F.concat(F.length(role), F.lit(":"), role, text)),
        "kind": (initial + 4 * fault).cast("int")})


def _order() -> list:
    """The order of a conversation's turns. Whole conversations come to one task each,
    where Spark sorts on disk if need be, so none has to fit into memory."""
    return [F.asc_nulls_first("turn"), "role", "start", "digest"]


def _changes(values: pa.Array) -> list[int]:
    """Places at which a value differs from the one before, the first included."""
    codes = pc.dictionary_encode(values, null_encoding="encode").indices.to_numpy()
    return [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist()]


PLAN_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
PLAN = ", ".join(f"{name} long" for name in PLAN_COLUMNS[:-1]) + ", audit string"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns(conv_id, turn, role, text)`` and its cheapest repair:
    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    Turns are ordered by ``turn``, nulls first, then role and text. ``gaps`` counts missing turn
    numbers. Each turn counts with its first fault: ``blank`` (nothing but white space, or null),
    ``duplicate`` (role and text occurred before) or ``truncated`` (no ``.!?`` at its end). ``illegal``
    counts neighbours whose roles don't follow each other. ``audit`` has a letter per edit: Keep, Rerole,
    Delete, Insert. Only initials of roles count. A null ``conv_id`` is a conversation of its own; other columns aren't read.
    """
    told = _described(turns.select("conv_id", "turn", "role", "text")).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", "start", "digest", "kind")
    again = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    sound = F.col("kind") % 4
    told = told.repartition("conv_id").withColumn(
        "kind", F.when((F.col("kind") < 4 * BLANK) & again, sound + 4 * DUPLICATE).otherwise(F.col("kind")).cast("int"))

    key = turns.schema["conv_id"].dataType
    types = [to_arrow_type(key), *[pa.int64()] * 6, pa.string()]

    def run(batches):
        conv, numbers, kinds = None, [], []
        for batch in batches:
            if not len(batch):
                continue
            ids, turn = batch.column(0), batch.column(1)
            kind = batch.column(2).to_numpy().astype(np.uint8)
            edges = [*_changes(ids), len(batch)]
            found = []
            for start, end in zip(edges, edges[1:], strict=False):
                if conv is not None and (start or conv != (ids[0].as_py(),)):
                    found.append((*conv, *_plan(numbers, kinds)))
                    numbers, kinds = [], []
                conv = (ids[start].as_py(),)
                numbers.append(turn.slice(start, end - start))
                kinds.append(kind[start:end].tobytes())
            yield _batch(found, types, ["conv_id", *PLAN_COLUMNS])
        if conv is not None:
            yield _batch([(*conv, *_plan(numbers, kinds))], types, ["conv_id", *PLAN_COLUMNS])

    ordered = told.sortWithinPartitions("conv_id", *_order())
    return ordered.select("conv_id", "turn", "kind").mapInArrow(
        run, f"conv_id {key.simpleString()}, {PLAN}")


_INITIALS = bytes.maketrans(bytes(range(16)), b"-sua" * 4)


def _plan(numbers: list[pa.Array], kinds: list[bytes]) -> tuple:
    """The plan of one conversation from its turn numbers and kinds, in order."""
    turns = pa.chunked_array(numbers).drop_null().to_numpy()
    gaps = int(turns[-1] - turns[0] - np.count_nonzero(np.diff(turns))) if len(turns) else 0
    told = b"".join(kinds)
    count = [sum(map(told.count, range(4 * fault, 4 * fault + 4))) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    roles = told.translate(_INITIALS)
    illegal = len(roles) - 1 - sum(map(roles.count, (b"su", b"ua", b"au")))
    cost, audit = tables().solve(told)
    return gaps, *count, illegal, cost, audit


def _edited(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Every conversation's plan, followed by its turns in order."""
    told = _described(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text"))
    heads = plans.select("conv_id", F.struct(*plans.columns[1:]).alias("plan"), F.lit(False).alias("is_turn"))
    both = heads.unionByName(told.withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_order())
            .select("conv_id", "turn", "role", "text", "plan"))


def _walk(batches) -> Iterator[tuple]:
    """``(plan, None)`` at the start of each conversation, then ``(plan, (turn, role, text, edit))`` for each turn of its repair."""
    plan, at, state = None, 0, START

    def inserted():
        nonlocal at, state
        while at < len(plan["audit"]) and plan["audit"][at] == INSERT:
            at, state = at + 1, CHOSEN[state]
            yield plan, (None, ROLE[state], "", INSERT)

    for batch in batches:
        columns = [batch.column(name) for name in ("turn", "role", "text", "plan")]
        heads = columns[3].is_valid().to_pylist()
        for i, (turn, role, text) in enumerate(zip(*(c.to_pylist() for c in columns[:3]), strict=True)):
            if heads[i]:
                plan, at, state = {**columns[3][i].as_py(), "conv_id": batch.column(0)[i].as_py()}, 0, START
                yield plan, None
                yield from inserted()
                continue
            edit = plan["audit"][at]
            at += 1
            if edit == REROLE:
                state = CHOSEN[state]
                yield plan, (turn, ROLE[state], text, edit)
            elif edit == KEEP:
                state = FOLLOWS[state]["-sua".index(role[0])]
                yield plan, (turn, role, text, edit)
            yield from inserted()


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, turn, role, text, edit``, with
    ``place`` from 0 and null ``turn`` in inserted turns. ``plans`` is the result of
    :func:`plan_repairs`; of conversations without a turn left there is no row."""
    key = turns.schema["conv_id"].dataType
    types = [to_arrow_type(key), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    names = ["conv_id", "place", "turn", "role", "text", "edit"]

    def run(batches):
        rows, place, size = [], 0, 0
        for plan, turn in _walk(batches):
            if turn is None:
                place = 0
                continue
            rows.append((plan["conv_id"], place, *turn))
            place, size = place + 1, size + len(turn[2]) + 100
            if size > 1 << 23:  # keeps what is held small for long texts
                yield _batch(rows, types, names)
                rows, size = [], 0
        yield _batch(rows, types, names)

    return _edited(turns, plans).mapInArrow(
        run, f"conv_id {key.simpleString()}, place long, turn long, role string, text string, edit string")


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`plan_repairs` with ``repaired_sha256``, the hash of each repaired
    conversation written as ``role:text`` lines (of nothing, if no turn is left)."""
    key = turns.schema["conv_id"].dataType
    names = ["conv_id", *PLAN_COLUMNS, "repaired_sha256"]
    types = [to_arrow_type(key), *[pa.int64()] * 6, pa.string(), pa.string()]

    def run(batches):
        rows, current, digest, gap = [], None, None, ""

        def finish():
            if current is not None:
                rows.append((*[current[name] for name in names[:-1]], digest.hexdigest()))

        for plan, turn in _walk(batches):
            if turn is None:
                finish()
                if len(rows) >= 10_000:
                    yield _batch(rows, types, names)
                    rows.clear()
                current, digest, gap = plan, hashlib.sha256(), ""
            else:
                digest.update(f"{gap}{turn[1]}:{turn[2]}".encode())
                gap = "\n"
        finish()
        yield _batch(rows, types, names)

    return _edited(turns, plan_repairs(turns)).mapInArrow(run, f"conv_id {key.simpleString()}, {PLAN}, repaired_sha256 string")
