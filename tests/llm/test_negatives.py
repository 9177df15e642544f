"""Hard negatives against plain integer arithmetic, and exact products from residues."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficlens.llm import negatives
from trafficlens.llm.negatives import choose_primes, exact_scores, hard_negatives, residues

SCHEMA = "vec_id long, embedding array<float>, label int, score double, id string"


def plain(rows, positives=5, kept=3):
    good = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
            if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in good:
        if i % 50:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in good)
        for p, j, other in [s for s in scored if s[1] != i and s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:kept]
            out += [(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fitting)]
    return sorted(out)


def made_up_vectors(n, dims, seed, labels=3):
    rng = np.random.default_rng(seed)
    centre = rng.normal(size=dims)
    rows = [(i, (centre + rng.normal(size=dims)).astype(np.float32).tolist(), int(rng.integers(labels)), 0.5, "x") for i in range(n)]
    same = rows[1][1]
    rows = [(i, same if i % 4 == 0 else v, *rest) for i, v, *rest in rows]  # many ties
    odd = [(1000, None, 1), (1050, [1.0] * dims, None), (1100, [None] + [1.0] * (dims - 1), 1),
           (1150, [float("nan")] * dims, 0), (1200, [float("inf")] * dims, 0), (None, [1.0] * dims, 0), (1250, [], 1), (1301, [2.0], 1)]
    return rows + [(*r, None, None) for r in odd]


def found(spark, rows, parts=3):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    return sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 50 == 0).collect()))


@pytest.mark.parametrize("dims", [2, 64])
def test_matches_plain_arithmetic(spark, dims):
    rows = made_up_vectors(260, dims, dims)
    expected = plain(rows)
    assert expected and found(spark, rows) == expected


def test_blocks_of_anchors_give_the_same_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", 2)
    rows = made_up_vectors(260, 8, 1)
    assert found(spark, rows) == plain(rows)


def test_empty_and_single_tables(spark):
    assert found(spark, []) == []
    assert found(spark, [(50, [1.0], 1, None, None)]) == []
    assert found(spark, [(50, [1.0], 1, None, None), (51, [1.0], 1, None, None), (52, [0.9], 2, None, None)]) == [
        (50, 51, 1, 52, 65536, 256 * 230)]


def test_scores_beyond_exact_numbers_are_refused(spark):
    with pytest.raises(ValueError, match="too large"):
        found(spark, [(50, [1e30], 1, None, None)])


@pytest.mark.parametrize("dims,reach", [(1, 10**3), (64, 300), (64, 10**5), (1500, 2000)])
def test_products_from_residues_are_exact(dims, reach):
    rng = np.random.default_rng(dims)
    a, b = (rng.integers(-reach, reach + 1, (n, dims)) for n in (7, 9))
    a[0], b[0], b[1] = reach, reach, -reach
    primes = choose_primes(dims, dims * reach * reach)
    got = exact_scores(residues(a.astype(float), primes), residues(b.astype(float), primes), primes)
    assert (got.astype(np.int64) == a @ b.T).all()
