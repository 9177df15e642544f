import random
import re

import pytest

from trafficlens.llm.components import connected_components
from trafficlens.llm.jaccard_join import similar_documents


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_force(rows, size, percent):
    """Every pair compared, components by repeated relabelling."""
    sets = [(i, shingle_set(t, size)) for i, t in rows]
    label = {i: i for i, _ in sets}
    links = [(a, b) for x, (a, s) in enumerate(sets) for b, t in sets[x + 1:]
             if s and t and 100 * len(s & t) >= percent * len(s | t)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return {(i, len(s), label[i]) for i, s in sets}


def made_up_texts(seed, count=260):
    """Texts invented for the test: families of near copies, a passage that
    many unrelated texts share, repeated texts, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeßé") for _ in range(rng.randint(2, 5)))
    passage = " ".join(word() for _ in range(12))
    family = [word() for _ in range(60)]
    out = [None, "", " \t\n", "one", "ONE", "two words", "Two  words"]
    while len(out) < count:
        kind = rng.random()
        if kind < 0.5:
            words = list(family)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
            out.append(" ".join(words))
        elif kind < 0.7:
            out.append(" ".join([word() for _ in range(8)] + [passage] + [word() for _ in range(rng.randint(0, 6))]))
        elif kind < 0.8:
            out.append(rng.choice(out[7:] or ["x y"]))
        else:
            family = family if rng.random() < 0.7 else [word() for _ in range(rng.randint(5, 90))]
            out.append(" ".join(word() for _ in range(rng.randint(1, 40))))
    return list(enumerate(out))


@pytest.mark.parametrize(("seed", "size", "percent"), [(1, 4, 85), (2, 5, 80), (3, 2, 60)])
def test_components_equal_the_full_comparison(spark, seed, size, percent):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    got = {tuple(r) for r in similar_documents(docs, words_per_shingle=size, percent=percent).collect()}
    assert got == brute_force(rows, size, percent)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(3, "a b c d e f")] * 2 + [(1, "A b c d e f"), (None, "a b c d e f"), (9, None)], schema)
    assert sorted(map(str, map(tuple, similar_documents(twice).collect()))) == [
        "(1, 2, 1)", "(3, 2, 1)", "(3, 2, 1)", "(9, 0, 9)", "(None, 2, None)"]


def test_components_of_a_long_chain(spark):
    ids = list(range(60))
    random.Random(5).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])) + [(100, 101), (102, 101)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {**{i: 0 for i in ids}, 100: 100, 101: 100, 102: 100}
