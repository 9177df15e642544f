"""Text quality from a small convolutional network over bytes.

The learned filters read overlapping chunks of ``WIDTH`` bytes, one every
``STRIDE`` bytes, over the whole document. Each filter's strongest response
anywhere in the document is kept (max pooling); a dense layer combines these
into the probability that the text is good. The first layer sees one-hot
bytes, so its convolution is a sum of table rows and needs no multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.labelled import fold, sample_texts
from trafficlens.llm.words import utf8_values

WIDTH, STRIDE = 8, 4
#: Texts are scored together until they hold so many bytes; one text may be longer.
BYTES_AT_ONCE = 1 << 20
#: Chunks convolved at a time, which bounds memory for very long texts.
CHUNKS_AT_ONCE = 1 << 17


@dataclass
class ByteNetwork:
    filters: np.ndarray  # (WIDTH, 256, filters)
    bias: np.ndarray
    hidden: np.ndarray   # (filters, hidden)
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.hidden, self.hidden_bias, self.out, self.out_bias]


def lay_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one buffer, zero bytes after each so that the last chunk
    is whole; the chunks' positions; and the first chunk of each text."""
    counts = np.array([max(1, -(-len(t) // STRIDE)) for t in texts])
    first = np.concatenate([[0], np.cumsum(counts + WIDTH // STRIDE)])
    buffer = np.zeros(first[-1] * STRIDE + WIDTH, np.uint8)
    for at, text in zip(first, texts, strict=False):
        buffer[at * STRIDE:at * STRIDE + len(text)] = text
    starts = np.concatenate([[0], np.cumsum(counts)])
    chunks = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], counts)
    return buffer, chunks * STRIDE, starts[:-1]


def convolve(network: ByteNetwork, buffer: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    total = network.filters[0][buffer[chunks]]
    for i in range(1, WIDTH):
        total += network.filters[i][buffer[chunks + i]]
    return total


def pooled(network: ByteNetwork, texts: list[np.ndarray]) -> np.ndarray:
    """Each filter's strongest response in each text."""
    buffer, chunks, starts = lay_out(texts)
    if len(chunks) <= CHUNKS_AT_ONCE:
        return np.maximum.reduceat(convolve(network, buffer, chunks), starts, axis=0)
    out = np.full((len(texts), len(network.bias)), -np.inf, np.float32)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(chunks))))
    for at in range(0, len(chunks), CHUNKS_AT_ONCE):
        part = owner[at:at + CHUNKS_AT_ONCE]
        heads = np.flatnonzero(np.diff(part, prepend=-1))
        most = np.maximum.reduceat(convolve(network, buffer, chunks[at:at + CHUNKS_AT_ONCE]), heads, axis=0)
        out[part[heads]] = np.maximum(out[part[heads]], most)
    return out


def forward(network: ByteNetwork, strongest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    active = np.tanh(strongest + network.bias)
    inner = np.maximum(active @ network.hidden + network.hidden_bias, 0)
    return active, inner, 1 / (1 + np.exp(-np.clip(inner @ network.out + network.out_bias[0], -30, 30)))


def fit_network(sample: pd.DataFrame, filters: int = 24, hidden: int = 16, epochs: int = 12,
                batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNetwork | None:
    """Train on ``(text, label 0/1)`` rows with Adam; both labels weigh the same. None without both."""
    label = sample["label"].to_numpy(np.float32) if len(sample) else np.zeros(0, np.float32)
    if len(set(label)) < 2:
        return None
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    net = ByteNetwork(normal(WIDTH, 256, filters, scale=0.15), np.zeros(filters, np.float32) - 0.5,
                      normal(filters, hidden, scale=filters**-0.5), np.zeros(hidden, np.float32),
                      normal(hidden, scale=hidden**-0.5), np.zeros(1, np.float32))
    texts = [np.frombuffer(t.encode(), np.uint8) for t in sample["text"]]
    weight = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean())).astype(np.float32)
    first = [np.zeros_like(p) for p in net.parameters()]
    second = [np.zeros_like(p) for p in net.parameters()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            buffer, chunks, starts = lay_out([texts[i] for i in rows])
            response = convolve(net, buffer, chunks)
            ends = np.append(starts[1:], len(chunks))
            where = np.array([s + response[s:e].argmax(axis=0) for s, e in zip(starts, ends, strict=True)])
            active, inner, found = forward(net, response[where, np.arange(filters)])
            error = (found - label[rows]) * weight[rows] / len(rows)
            to_inner = np.outer(error, net.out) * (inner > 0)
            to_active = to_inner @ net.hidden.T * (1 - active**2)
            to_filters = np.zeros_like(net.filters)
            columns = np.broadcast_to(np.arange(filters), where.shape)
            for i in range(WIDTH):
                np.add.at(to_filters[i], (buffer[chunks[where] + i], columns), to_active)
            gradients = [to_filters, to_active.sum(axis=0), active.T @ to_inner, to_inner.sum(axis=0),
                         inner.T @ error, np.array([error.sum()])]
            step += 1
            for p, g, m, v in zip(net.parameters(), gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def score_texts(network: ByteNetwork, texts: list[np.ndarray]) -> np.ndarray:
    return forward(network, pooled(network, texts))[2]


def score_quality(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: the probability that the
    whole text is good. A null text is scored like an empty one; without a
    network (no labels of both kinds) every score is 0.5. Only the id and the
    text are read; repeated rows each get a row."""
    shipped = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        net = shipped.value
        for batch in batches:
            if net is None:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.full(len(batch), 0.5))], ["doc_id", "score"])
                continue
            scores, waiting, held = [], [], 0
            for text in utf8_values(batch.column(1)):
                waiting.append(text if text is not None else np.zeros(0, np.uint8))
                held += len(waiting[-1])
                if held >= BYTES_AT_ONCE:
                    scores.append(score_texts(net, waiting))
                    waiting, held = [], 0
            if waiting:
                scores.append(score_texts(net, waiting))
            found = np.concatenate(scores).astype(np.float64) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double"))


def classify_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                     threshold: float = 0.3, rows_per_label: int = 1000) -> DataFrame:
    """Learn from labels outside the held-out part, score every document:
    ``(doc_id, held_out, score, predicted)``."""
    known = labels.where(fold("doc_id", folds) != held_out).select("doc_id", F.col("quality").alias("label"))
    network = fit_network(sample_texts(docs, known, rows_per_label))
    return score_quality(docs, network).select(
        "doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
