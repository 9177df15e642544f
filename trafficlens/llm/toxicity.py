"""Toxicity from a bidirectional gated recurrent network.

Every word enters as two learned vectors: one for the word itself and the mean
of those of its character triples, so that unseen forms of a word resemble the
known ones. Overlapping windows of ``WINDOW`` words, one every ``STEP`` words,
cover the whole text. In each, one recurrent network reads forwards and one
backwards, attention weighs their states, and a logistic unit gives the
window's probability. A text is as toxic as its worst window.

Only whole texts are labelled, so training repeatedly picks the window that
now scores highest in each text and learns the text's label on it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.labelled import fold, sample_texts
from trafficlens.llm.words import LETTERS, utf8_values, word_hashes, word_starts

WINDOW, STEP = 24, 16
WORDS, TRIPLES = 1 << 14, 1 << 13
#: Texts are scored together until they hold so many bytes, and longer texts
#: are read in pieces of so many bytes that share a window of words.
BYTES_AT_ONCE = 1 << 18
PLAIN = LETTERS.copy()
PLAIN[[i for i in range(128) if not chr(i).isalnum()]] = 0

Network = dict[str, np.ndarray]


def new_network(size: int = 8, states: int = 8, seed: int = 3) -> Network:
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    net = {"word": normal(WORDS, size, scale=0.1), "triple": normal(TRIPLES, size, scale=0.3),
           "attend": normal(2 * states, scale=0.3), "out": normal(2 * states, scale=0.3), "out_bias": np.zeros(1, np.float32) - 1}
    for way in ("ahead", "back"):
        net |= {f"{way}_in": normal(2 * size, 3 * states, scale=(2 * size)**-0.5),
                f"{way}_state": normal(states, 3 * states, scale=states**-0.5),
                f"{way}_bias": np.zeros(3 * states, np.float32)}
    return net


def read_words(texts: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Words of all texts in one row, with the number of words of each text."""
    sizes = np.array([len(t) + 1 for t in texts])
    buffer = np.full(sizes.sum(), 0x20, np.uint8)
    offsets = np.cumsum(sizes) - sizes
    for at, text in zip(offsets, texts, strict=True):
        buffer[at:at + len(text)] = text
    starts = word_starts(buffer)
    values = PLAIN[buffer]
    triples = values * np.uint64(3)
    triples[1:] += values[:-1] * np.uint64(5)
    triples[:-1] += values[1:] * np.uint64(7)
    triples = (triples >> np.uint64(51)).astype(np.int32)
    triples[values == 0] = 0
    counts = np.diff(np.append(np.searchsorted(starts, offsets), len(starts)))
    return {"starts": starts, "counts": counts, "triples": triples,
            "lengths": np.diff(np.append(starts, len(buffer))),
            "words": (word_hashes(buffer, starts, PLAIN) >> np.uint64(50)).astype(np.int32)}


def vectors(net: Network, read: dict[str, np.ndarray]) -> np.ndarray:
    """A row per word, and a last row of zeros for the places after a text's end."""
    size = net["word"].shape[1]
    out = np.zeros((len(read["words"]) + 1, 2 * size), np.float32)
    if len(read["words"]):
        out[:-1, :size] = net["word"][read["words"]]
        out[:-1, size:] = np.add.reduceat(net["triple"][read["triples"]], read["starts"], axis=0) / read["lengths"][:, None]
    return out


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions ``(window, place)`` of all windows, -1 after a text's
    end, and the number of windows of each text (one at least)."""
    many = np.maximum(1, -(-(counts - WINDOW) // STEP) + 1)
    first = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), many)
    start = (np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)) * STEP
    place = start[:, None] + np.arange(WINDOW)
    return np.where(place < counts[text][:, None], first[text][:, None] + place, -1), many


def run_way(net: Network, way: str, given: np.ndarray, at: np.ndarray, trace: list | None) -> np.ndarray:
    """States ``(place, state, window)`` of one direction; ``trace`` gets what the gradient needs."""
    size = net[f"{way}_state"].shape[0]
    fed = net[f"{way}_in"].T @ given.T + net[f"{way}_bias"][:, None]
    recur = np.ascontiguousarray(net[f"{way}_state"].T)
    h = np.zeros((size, len(at)), np.float32)
    out = np.empty((WINDOW, *h.shape), np.float32)
    for t in range(WINDOW) if way == "ahead" else range(WINDOW - 1, -1, -1):
        x, u = np.take(fed, at[:, t], axis=1), recur @ h
        gates = 0.5 + 0.5 * np.tanh(0.5 * (x[:2 * size] + u[:2 * size]))
        reset, keep = gates[:size], gates[size:]
        fresh = np.tanh(x[2 * size:] + reset * u[2 * size:])
        if trace is not None:
            trace.append((t, h, reset, keep, fresh, u[2 * size:]))
        h = fresh + keep * (h - fresh)
        out[t] = h
    return out


def forward(net: Network, given: np.ndarray, at: np.ndarray, traces: dict[str, list] | None = None) -> dict:
    """The log-odds of each window and the values behind them."""
    states = np.concatenate([run_way(net, way, given, at, traces[way] if traces else None) for way in ("ahead", "back")], axis=1)
    weight = np.where(at.T >= 0, net["attend"] @ states, -30)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tw,tsw->sw", weight, states)
    return {"odds": net["out"] @ pooled + net["out_bias"][0], "states": states, "weight": weight, "pooled": pooled}


def way_gradient(net: Network, way: str, given: np.ndarray, at: np.ndarray, trace: list,
                 to_states: np.ndarray, gradient: Network) -> np.ndarray:
    """Back through one direction; returns the gradient of the words' vectors."""
    to_fed = np.zeros((len(given), 3 * to_states.shape[1]), np.float32)
    to_h = np.zeros(to_states.shape[1:], np.float32)
    for t, before, reset, keep, fresh, u in reversed(trace):
        to_h = to_h + to_states[t]
        to_fresh = to_h * (1 - keep) * (1 - fresh**2)
        to_keep = to_h * (before - fresh) * keep * (1 - keep)
        to_reset = to_fresh * u * reset * (1 - reset)
        to_x = np.concatenate([to_reset, to_keep, to_fresh])
        to_fed[at[:, t]] += to_x.T  # the words at one place of all windows differ
        gradient[f"{way}_bias"] += to_x.sum(axis=1)
        to_u = np.concatenate([to_reset, to_keep, to_fresh * reset])
        gradient[f"{way}_state"] += before @ to_u.T
        to_h = to_h * keep + net[f"{way}_state"] @ to_u
    gradient[f"{way}_in"] += given.T @ to_fed
    return to_fed @ net[f"{way}_in"].T


def summed(rows: int, index: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A table with the sum of the values that go to each row."""
    columns = values.shape[1]
    cells = (index[:, None] * columns + np.arange(columns)).ravel()
    return np.bincount(cells, values.ravel(), rows * columns).reshape(rows, columns).astype(np.float32)


def gradients(net: Network, read: dict[str, np.ndarray], at: np.ndarray, label: np.ndarray) -> Network:
    """Gradient of the mean cross-entropy of windows with the given labels."""
    given = vectors(net, read)
    traces = {"ahead": [], "back": []}
    seen = forward(net, given, at, traces)
    out = {k: np.zeros_like(v) for k, v in net.items()}
    error = ((1 / (1 + np.exp(-np.clip(seen["odds"], -30, 30))) - label) / len(label)).astype(np.float32)
    out["out"], out["out_bias"] = seen["pooled"] @ error, np.array([error.sum()])
    to_pooled = np.outer(net["out"], error)
    to_weight = (seen["states"] * to_pooled).sum(axis=1)
    to_score = seen["weight"] * (to_weight - (seen["weight"] * to_weight).sum(axis=0)) * (at.T >= 0)
    out["attend"] = np.einsum("tw,tsw->s", to_score, seen["states"])
    to_states = seen["weight"][:, None] * to_pooled + to_score[:, None] * net["attend"][:, None]
    half = to_states.shape[1] // 2
    to_given = (way_gradient(net, "ahead", given, at, traces["ahead"], to_states[:, :half], out)
                + way_gradient(net, "back", given, at, traces["back"], to_states[:, half:], out))[:-1]
    size = net["word"].shape[1]
    out["word"] = summed(WORDS, read["words"], to_given[:, :size])
    if len(read["starts"]):
        inside = slice(read["starts"][0], None)
        out["triple"] = summed(TRIPLES, read["triples"][inside],
                               np.repeat(to_given[:, size:] / read["lengths"][:, None], read["lengths"], axis=0))
    out["triple"][0] = 0
    return out


def cut_windows(text: np.ndarray) -> list[np.ndarray]:
    """The windows of a text as texts of their own."""
    starts = np.append(word_starts(text), len(text))
    return [text[starts[i]:starts[min(i + WINDOW, len(starts) - 1)]]
            for i in range(0, max(1, len(starts) - 1 - WINDOW + STEP), STEP)] if len(starts) > 1 else [text]


def fit_network(sample: pd.DataFrame, epochs: int = 14, batch: int = 64, rate: float = 0.01, seed: int = 5) -> Network | None:
    """Train on ``(text, label 0/1)`` rows with Adam; None without both labels."""
    label = sample["label"].to_numpy(np.float32) if len(sample) else np.zeros(0, np.float32)
    if len(set(label)) < 2:
        return None
    rng, net = np.random.default_rng(seed), new_network()
    net["triple"][0] = 0
    pieces = [cut_windows(np.frombuffer(t.encode(), np.uint8)) for t in sample["text"]]
    flat = [w for p in pieces for w in p]
    ends = np.cumsum([len(p) for p in pieces])
    first = {k: np.zeros_like(v) for k, v in net.items()}
    second = {k: np.zeros_like(v) for k, v in net.items()}
    step = 0
    for epoch in range(epochs):
        if epoch < 3:  # before anything is learned, any window stands for its text
            chosen = [int(rng.integers(len(p))) for p in pieces]
        elif epoch % 2:
            odds = np.concatenate([score_texts(net, flat[i:i + 2048]) for i in range(0, len(flat), 2048)])
            chosen = [int(odds[e - len(p):e].argmax()) for e, p in zip(ends, pieces, strict=True)]
        order = rng.permutation(len(pieces))
        for some in np.array_split(order, max(1, len(order) // batch)):
            # Beside the worst window, a random one of the texts without toxicity.
            clean = [i for i in some if label[i] == 0]
            read = read_words([pieces[i][chosen[i]] for i in some]
                              + [pieces[i][int(rng.integers(len(pieces[i])))] for i in clean])
            found = gradients(net, read, windows(read["counts"])[0], np.append(label[some], np.zeros(len(clean), np.float32)))
            step += 1
            for k, g in found.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                net[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    return net


def pieces_of(text: np.ndarray) -> list[np.ndarray]:
    """A long text in pieces that overlap by a window of words, so that
    memory stays bounded and no window's words are torn apart."""
    if len(text) <= BYTES_AT_ONCE:
        return [text]
    starts, out, at = word_starts(text), [], 0
    while True:
        end = int(np.searchsorted(starts, (starts[at] if len(starts) else 0) + BYTES_AT_ONCE))
        end = max(end, at + WINDOW + STEP)
        if end >= len(starts):
            return [*out, text[starts[at]:] if len(starts) else text[:0]]
        end = at + (end - at - WINDOW) // STEP * STEP + WINDOW
        out.append(text[starts[at]:starts[end]])
        at = end - WINDOW + STEP


def score_texts(net: Network, texts: list[np.ndarray]) -> np.ndarray:
    """Probability of the worst window of each text."""
    read = read_words(texts)
    at, many = windows(read["counts"])
    odds = np.maximum.reduceat(forward(net, vectors(net, read), at)["odds"], np.cumsum(many) - many)
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def score_toxicity(docs: DataFrame, net: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the probability that the
    text is toxic, over all of its windows. Null and blank texts score as one
    empty window; without a network (no labels of both kinds) every score is 0.
    Only the id and the text are read; repeated rows each get a row."""
    shipped = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches):
        fitted = shipped.value
        for batch in batches:
            scores = np.zeros(len(batch))
            if fitted is not None:
                owners, waiting, held = [], [], 0

                def settle(owners, waiting):
                    np.maximum.at(scores, owners, score_texts(fitted, waiting))

                for i, text in enumerate(utf8_values(batch.column(1))):
                    for piece in pieces_of(text) if text is not None else [np.zeros(0, np.uint8)]:
                        owners.append(i)
                        waiting.append(piece)
                        held += len(piece)
                        if held >= BYTES_AT_ONCE:
                            settle(owners, waiting)
                            owners, waiting, held = [], [], 0
                if waiting:
                    settle(owners, waiting)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double"))


def classify_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1,
                      threshold: float = 0.7, rows_per_label: int = 1000) -> DataFrame:
    """Learn from labels outside the held-out part, score every document:
    ``(doc_id, held_out, score, predicted)``."""
    known = labels.where(fold("doc_id", folds) != held_out).select("doc_id", F.col("toxic").alias("label"))
    net = fit_network(sample_texts(docs, known, rows_per_label))
    return score_toxicity(docs, net).select(
        "doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
