"""Conversation repair against a search over all edits. All turns here are made up for the test."""

import hashlib
import heapq
import re
from itertools import product

import numpy as np
import pytest

from trafficlens.llm.conversations import BlockTables, plan_repairs, repair_report, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?\Z")


def searched(kinds):
    """Cheapest edits by trying edit strings in order of cost, then of letters. A kind is
    (initial, fault); the roles so far are kept as text and checked at the end."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(kinds) and SOUND.match(roles):
            return cost, audit
        options = [("I", 5, at, r) for r in "ua"]
        if at < len(kinds):
            initial, fault = kinds[at]
            options.append(("D", 2, at + 1, ""))
            if fault < 2:
                options += [("K", 5 * fault, at + 1, initial)] + [("R", 1 + 5 * fault, at + 1, r) for r in "ua"]
        for letter, price, to, role in options:
            if re.match(r"s?(ua)*u?\Z", roles + role):
                heapq.heappush(queue, (cost + price, audit + letter, to, roles + role))


@pytest.mark.parametrize("block", [1, 3, 4])
def test_cheapest_edits_match_a_search(block):
    tables = BlockTables(block)
    kinds = [("-sua"[k % 4], k // 4) for k in range(9)]
    rng = np.random.default_rng(block)
    cases = [c for n in range(4) for c in product(range(9), repeat=n)]
    cases += [tuple(rng.integers(0, 9, n).tolist()) for n in (5, 6, 7, 8) for _ in range(40)]
    for case in cases:
        assert tables.solve(bytes(case)) == searched([kinds[k] for k in case]), case


def plain_report(turns):
    """Report of one conversation from its (turn, role, text) rows."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    kinds, seen, count = [], set(), [0, 0, 0]
    for _, role, text in turns:
        letters = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        fault = 3 if not letters else 2 if (role, text) in seen else int(letters[-1] not in ".!?")
        seen.add((role, text))
        kinds.append((role[0] if role and role[0] in "sua" else "-", fault))
        if fault:
            count[3 - fault] += 1
    roles = "".join(k for k, _ in kinds)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    cost, audit = searched(kinds)
    lines, at, last = [], 0, ""
    for edit in audit:
        role = "assistant" if last == "u" else "user"
        if edit == "I":
            lines.append(f"{role}:")
        else:
            if edit != "D":
                role = turns[at][1] if edit == "K" else role
                lines.append(f"{role}:{turns[at][2]}")
            at += 1
        if edit != "D":
            last = role[0]
    return (gaps, *count, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


TEXTS = ["Well.", "Well.", "No end", "", " \t", None, "What?\n", "Yes! ", "ä…", "one.two"]


def made_up(seed, conversations=60):
    rng = np.random.default_rng(seed)
    rows = []
    for c in range(conversations):
        for i in range(rng.integers(1, 8)):
            role = ["system", "user", "assistant", "tool", "", None][rng.choice(6, p=[.1, .4, .35, .05, .05, .05])]
            turn = None if rng.random() < .1 else int(rng.integers(0, 12))
            rows.append((c if c else None, turn, role, TEXTS[rng.integers(len(TEXTS))], "x"))
    return rows


def test_reports_match_plain_rules(spark):
    rows = made_up(1)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, plan string").repartition(5)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(df).collect()}
    grouped = {}
    for conv, *turn, _ in rows:
        grouped.setdefault(conv, []).append(tuple(turn))
    assert got == {conv: plain_report(turns)[0] for conv, turns in grouped.items()}
    repaired = {}
    for r in repaired_turns(df, plan_repairs(df)).orderBy("place").collect():
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert repaired == {c: lines for c, turns in grouped.items() if (lines := plain_report(turns)[1])}


def test_empty_table_and_one_long_conversation(spark):
    schema = "conv_id string, turn long, role string, text string"
    assert repair_report(spark.createDataFrame([], schema)).collect() == []
    rows = [("c", i, ("user", "assistant")[i % 2], f"{i}.") for i in range(25_001)] + [("d", 0, "user", "long " * 400_000 + ".")]
    got = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, schema)).collect()}
    assert (got["c"]["cost"], got["c"]["audit"]) == (2, "K" * 25_000 + "D")
    assert (got["d"]["cost"], got["d"]["audit"]) == (2, "D")
