import random

import pytest

from trafficlens.llm.decontamination import find_leaks, without_leaks


def grams(text, size=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_leaks_equal_the_full_comparison(spark):
    """Invented texts: items of many sizes, whole or with some words changed, inside long documents."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 6, 12, 30, 60])))) for i in range(30)]
    items += [(98, items[4][1].replace("a", "A")), (99, items[4][1]), (99, items[4][1]), (100, None), (101, "  ")]
    docs = []
    for i in range(120):
        words = [word() for _ in range(rng.randint(0, 300))]
        if i % 2:
            leak = (items[rng.randrange(30)][1]).split()
            for _ in range(rng.randint(0, 2)):
                leak[rng.randrange(len(leak))] = word()
            at = rng.randint(0, len(words))
            words[at:at] = leak
        docs.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    docs += [(200, None), (201, items[0][1]), (None, items[9][1])]
    expected = {(d, i) for d, text in docs for i, item in items
                if d is not None and grams(item) and 100 * len(grams(item) & grams(text)) >= 80 * len(grams(item))}
    docs_df = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item int")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    found = [(r["doc_id"], r["item_id"]) for r in find_leaks(docs_df, items_df).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 30
    kept = {r["doc_id"] for r in without_leaks(docs_df, items_df).collect()}
    assert kept == {d for d, _ in docs} - {d for d, _ in expected}


@pytest.mark.parametrize("empty", ["docs", "items"])
def test_empty_tables(spark, empty):
    docs = spark.createDataFrame([] if empty == "docs" else [(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([] if empty == "items" else [(1, "a b c d e f")], "item_id long, text string")
    assert find_leaks(docs, items).count() == 0
