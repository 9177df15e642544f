"""Mining hard negatives: rows of another label that score close to a positive.

Scores are inner products of integer vectors, and exact. The component
matrices are multiplied modulo a few small primes in float32, where every sum
stays below 2**24, and the signed scores follow from their residues by Chinese
remaindering. The primes are chosen so that their product exceeds twice the
largest score possible (the largest squared length, by Cauchy and Schwarz).

Anchors are taken in blocks of bounded size. Each block is sent to all tasks
and meets every row twice: first for the nearest rows of its own label, then
for rows of other labels within the window that these set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import discard, scratch_path, store, track

#: Anchors sent to the tasks at once, and anchors multiplied with a batch at once.
ANCHORS_PER_BLOCK, TILE = 32_768, 512
#: Squared vector lengths from here on would need more than float64 to be exact.
LARGEST_SCORE = 2**50


def choose_primes(dimensions: int, largest_score: int) -> list[int]:
    """Odd primes whose residues (at most half a prime) sum to less than 2**24
    over all dimensions, with a product above twice the largest score."""
    limit = int(2 * (2**24 / max(dimensions, 1)) ** 0.5)
    sieve = np.ones(limit + 1, bool)
    sieve[:3] = False
    sieve[4::2] = False
    for n in range(3, int(limit**0.5) + 1, 2):
        if sieve[n]:
            sieve[n * n::n] = False
    primes, product = [], 1
    for p in np.flatnonzero(sieve)[::-1]:
        if product > 2 * largest_score + 1:
            break
        primes.append(int(p))
        product *= int(p)
    if product <= 2 * largest_score + 1:
        raise ValueError(f"vectors of {dimensions} dimensions are too long for exact scores")
    return primes


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -(prime - 1) / 2 and (prime - 1) / 2."""
    return values - prime * np.rint(values / prime)


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [centred(vectors, p).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of ``left`` with all rows of ``right``, given
    as residues: one signed digit per prime, the first the lowest."""
    wide = np.float32 if np.prod([float(p) for p in primes]) < 2**24 else np.float64
    scores = centred(left[0] @ right[0].T, primes[0]).astype(wide)
    base = primes[0]
    for a, b, p in zip(left[1:], right[1:], primes[1:], strict=True):
        digit = centred((a @ b.T).astype(wide) - centred(scores, p), p)
        scores += base * centred(digit * wide(pow(base, -1, p)), p)
        base *= p
    return scores


@dataclass
class Anchors:
    """A block of anchors, ordered by label."""
    ids: np.ndarray
    labels: list
    codes: np.ndarray              # place of each anchor's label in ``labels``
    vectors: list[np.ndarray]      # residues for each prime
    windows: np.ndarray | None = None  # (anchors, positives, 2): lowest and highest score of a negative


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Rows of float64; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), dimensions))
    out[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def first_of(scores: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest scores of each row and their ids. ``ids`` ascend, so the
    smaller one comes first in a tie. Missing ones score minus infinity."""
    best, found = np.full((len(scores), n), -np.inf), np.zeros((len(scores), n), np.int64)
    rows = np.arange(len(scores))
    for k in range(min(n, scores.shape[1])):
        at = scores.argmax(axis=1)
        best[:, k], found[:, k] = scores[rows, at], ids[at]
        scores[rows, at] = -np.inf
    return best, found


def merged(old: tuple, new: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The first of two lists of equal length per row, by score, then id."""
    scores, ids = (np.concatenate(pair, axis=-1) for pair in zip(old, new, strict=True))
    order = np.lexsort((ids, -scores), axis=-1)[..., :old[0].shape[-1]]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def nearest(rows: DataFrame, anchors: Anchors, primes: list[int], dimensions: int, n: int) -> DataFrame:
    """``(anchor_id, window, id, score)``: for each anchor the first ``n`` other rows of
    its label, or with windows, for each window the first ``n`` rows of other
    labels inside it. Every task reports its own first; the merged list follows."""
    shipped = rows.sparkSession.sparkContext.broadcast((anchors, primes))

    def run(batches):
        block, moduli = shipped.value
        windows = 1 if block.windows is None else block.windows.shape[1]
        best = np.full((len(block.ids), windows, n), -np.inf)
        found = np.zeros(best.shape, np.int64)
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0)))
            ids = batch.column(0).to_numpy()
            codes = pc.fill_null(pc.index_in(batch.column(1), pa.array(block.labels, batch.column(1).type)), -1).to_numpy()
            vectors = residues(as_matrix(batch.column(2), dimensions), moduli)
            for label, (start, end) in enumerate(_runs(block.codes, len(block.labels))):
                chosen = (codes == label) == (block.windows is None)
                if not chosen.any():
                    continue
                these, right = ids[chosen], [v[chosen] for v in vectors]
                for a in range(start, end, TILE):
                    tile = slice(a, min(a + TILE, end))
                    scores = exact_scores([v[tile] for v in block.vectors], right, moduli)
                    for w in range(windows):
                        if block.windows is None:
                            inside = np.where(these == block.ids[tile, None], -np.inf, scores)
                        else:
                            low, high = block.windows[tile, w, :1], block.windows[tile, w, 1:]
                            inside = np.where((scores >= low) & (scores <= high), scores, -np.inf)
                        best[tile, w], found[tile, w] = merged((best[tile, w], found[tile, w]), first_of(inside, these, n))
        anchor, window, place = np.nonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[anchor]), pa.array(window.astype(np.int32)), pa.array(found[anchor, window, place]),
             pa.array(best[anchor, window, place].astype(np.int64))], ["anchor_id", "window", "id", "score"])

    parts = rows.select("id", "label", "vector").mapInArrow(run, "anchor_id long, window int, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _runs(codes: np.ndarray, labels: int) -> list[tuple[int, int]]:
    """Start and end of each label's anchors."""
    edges = np.searchsorted(codes, np.arange(labels + 1))
    return list(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))


def usable(rows: DataFrame, scale: int) -> DataFrame:
    """``(id, label, vector)`` with integer components ``floor(scale * x)``; rows
    with a null id, label or vector, or a null or non-finite component, are left out."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound).select(
        F.col("id").cast("long").alias("id"), "label", whole.alias("vector"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Of each anchor's rows of the same label, the first ``positives`` by score
    (ties: the smaller id) are its positives. For each of these, its negatives
    are the first ``negatives`` rows of other labels whose score lies between
    ``low`` and ``high`` percent of the positive's. Where there are fewer, all
    count; a positive without negatives gives no row.

    ``is_anchor`` is a condition on the columns of ``vectors``. Rows without
    label or vector, or with a null or non-finite component, take no part. Ids
    are expected to be unique: of an anchor's rows the least vector counts, and
    a repeated row may appear once per copy. Shorter vectors count as ending in
    zeros. Scores of 2**50 or more raise an error.
    """
    spark = vectors.sparkSession
    named = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"),
                           is_anchor.alias("is_anchor"))
    rows = usable(named, scale)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest, dimensions = rows.agg(F.max(squares), F.max(F.size("vector"))).first()
    if (longest or 0) >= LARGEST_SCORE:
        raise ValueError("scores of these vectors are too large to be exact; use a smaller scale")
    primes = choose_primes(dimensions or 1, int(longest or 0))

    chosen, chosen_path = store(usable(named.where("is_anchor"), scale).groupBy("id")
                                .agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    blocks = -(-chosen.count() // ANCHORS_PER_BLOCK)
    folder = track(scratch_path(spark, "negatives"))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/block=none")
    for k in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).orderBy("label", "id").toArrow().combine_chunks()
        if not len(part):
            continue
        codes = pc.rank(part["label"], tiebreaker="dense").to_numpy().astype(np.int64) - 1
        anchors = Anchors(part["id"].to_numpy(), pc.unique(part["label"]).to_pylist(), codes,
                          residues(as_matrix(part["vector"].combine_chunks(), dimensions), primes))
        near = nearest(rows, anchors, primes, dimensions, positives).orderBy("anchor_id", "rank").toArrow().to_pandas()
        # Windows in whole numbers: low * p <= 100 * s <= high * p.
        anchors.windows = np.tile(np.array([np.inf, -np.inf]), (len(anchors.ids), positives, 1))
        place = {anchor: i for i, anchor in enumerate(anchors.ids.tolist())}
        at = near["anchor_id"].map(place).to_numpy(np.int64)
        score = near["score"].to_numpy()
        anchors.windows[at, near["rank"] - 1] = np.stack([-(-low * score // 100), high * score // 100], axis=1)
        known = spark.createDataFrame(
            near.assign(window=near["rank"] - 1)[["anchor_id", "window", "id", "score"]],
            "anchor_id long, window int, positive_id long, positive_score long")
        (nearest(rows, anchors, primes, dimensions, negatives).join(F.broadcast(known), ["anchor_id", "window"])
         .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                 "positive_score", F.col("score").alias("negative_score"))
         .write.parquet(f"{folder}/block={k}"))
    discard(spark, chosen_path)
    return spark.read.schema(schema).parquet(f"{folder}/block=*")
