"""Language identification with a string kernel.

The kernel of two texts is the share of character n-grams (as UTF-8 bytes, all
lengths from 1 to ``max_gram``, the most widespread of each language) present in both: ``|A & B| / sqrt(|A| |B|)``
over the presence of n-grams, whatever their counts. The Nystroem method maps
every text to its kernel values with a few landmark texts, whitened by the
landmarks' own kernel matrix; one ridge regression per language on those
features scores it. Texts are scored in batches by matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trafficlens.llm.labelled import fold, sample_texts
from trafficlens.llm.words import mix, utf8_values

UNDETERMINED = "und"
#: Bytes that letters share with digits, signs and blanks are told apart so:
#: A-Z count as a-z, everything else below 128 that is no letter as a blank.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[[i for i in range(128) if not chr(i).isalpha()]] = 32
BUCKETS = 1 << 20


def gram_codes(text: np.ndarray, max_gram: int) -> np.ndarray:
    """Bucket of every n-gram at every position, blanks at both ends included."""
    padded = np.full(len(text) + 2, 32, np.uint32)
    padded[1:-1] = FOLDED[text]
    code, out = np.zeros(len(padded), np.uint32), []
    for n in range(1, max_gram + 1):
        code = code[:len(padded) - n + 1] * np.uint32(257) + padded[n - 1:]
        if not len(code):
            break
        out.append((code + np.uint32(n)) * np.uint32(2654435761) >> np.uint32(12))
    return np.concatenate(out)


@dataclass
class KernelModel:
    languages: list[str]
    slot: np.ndarray       # bucket -> column of ``landmarks``, or -1
    landmarks: np.ndarray  # (n-grams, landmarks): presence over the root of the landmark's size
    weights: np.ndarray    # (landmarks + 1, languages)
    max_gram: int

    def kernel(self, texts: list[np.ndarray]) -> np.ndarray:
        present = np.zeros((len(texts), len(self.landmarks)), np.float32)
        for row, text in zip(present, texts, strict=True):
            columns = self.slot[gram_codes(text, self.max_gram)]
            row[columns] = 1  # column -1, the last, collects the unknown and is empty in ``landmarks``
        present[:, -1] = 0
        sizes = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return present @ self.landmarks / sizes

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Estimated probability of each language: the regressions' values, clipped and normalised."""
        values = self.kernel(texts) @ self.weights[:-1] + self.weights[-1]
        values = np.clip(values, 1e-6, None)
        return values / values.sum(axis=1, keepdims=True)


def fit_kernel(sample: pd.DataFrame, max_gram: int = 3, landmarks_per_language: int = 24,
               grams_per_language: int = 3000, ridge: float = 1e-2) -> KernelModel | None:
    """Fit on ``(text, label)`` rows; None without any.

    The kernel compares the n-grams found in most texts of each language, so
    that every language has as many of its own as any other."""
    if not len(sample):
        return None
    texts = [np.frombuffer(t.encode(), np.uint8) for t in sample["text"]]
    languages = sorted(set(sample["label"]))
    sets = [np.unique(gram_codes(t, max_gram)) for t in texts]
    kept = np.zeros(0, np.int64)
    for language in languages:
        own = [s for s, label in zip(sets, sample["label"], strict=True) if label == language]
        spread = np.bincount(np.concatenate(own), minlength=BUCKETS)
        most = np.argsort(-spread, kind="stable")[:grams_per_language]
        kept = np.union1d(kept, most[spread[most] > 0])
    slot = np.full(BUCKETS, -1, np.int64)
    slot[kept] = np.arange(len(kept))
    target = np.array([[label == x for x in languages] for label in sample["label"]], np.float32)
    order = np.argsort([-len(s) for s in sets], kind="stable")
    chosen = np.concatenate([[i for i in order if target[i, k]][:landmarks_per_language] for k in range(len(languages))]).astype(int)
    landmarks = np.zeros((len(kept) + 1, len(chosen)), np.float32)
    for column, i in enumerate(chosen):
        landmarks[slot[sets[i]], column] = 1
    landmarks[-1] = 0
    landmarks /= np.sqrt(np.maximum(landmarks.sum(axis=0), 1))
    model = KernelModel(languages, slot, landmarks, np.zeros((len(chosen) + 1, len(languages)), np.float32), max_gram)

    values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    mapped = np.concatenate([model.kernel(texts) @ whiten, np.ones((len(texts), 1))], axis=1)
    balance = 1 / np.maximum(target.sum(axis=0), 1)
    importance = (target @ balance)[:, None]
    solved = np.linalg.solve(mapped.T @ (importance * mapped) + ridge * np.eye(mapped.shape[1]) * len(languages) / len(chosen),
                             mapped.T @ (importance * target))
    model.weights = np.concatenate([whiten @ solved[:-1], solved[-1:]]).astype(np.float32)
    return model


def predict_language(docs: DataFrame, model: KernelModel | None, id_col: str = "doc_id",
                     text_col: str = "text", rows_at_once: int = 256) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``.

    The whole text counts. ``und`` with score 0 stands for a null text, a text
    without any letter, or when there is no model; repeated rows each get a
    row. Only the id and the text are read.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(model)
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))

    def run(batches):
        fitted = shipped.value
        for batch in batches:
            known = np.asarray(batch.column(2).to_pylist(), dtype=bool)
            names, best = np.full(len(known), UNDETERMINED, object), np.zeros(len(known))
            waiting = []

            def score(waiting):
                found = fitted.scores([t for _, t in waiting])
                at = [i for i, _ in waiting]
                names[at] = np.array(fitted.languages, object)[found.argmax(axis=1)]
                best[at] = found.max(axis=1)

            for i, text in enumerate(utf8_values(batch.column(1))):
                if known[i] and fitted is not None:
                    waiting.append((i, text))
                    if len(waiting) == rows_at_once:
                        score(waiting)
                        waiting = []
            if waiting:
                score(waiting)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(np.clip(best, 0, 1))],
                ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), has_letter.alias("has_letter"))
            .mapInArrow(run, StructType().add("doc_id", docs.schema[id_col].dataType).add("lang_pred", "string").add("score", "double")))


def train_language_model(docs: DataFrame, folds: int = 4, held_out: int = 2, rows_per_language: int = 300, **fit) -> KernelModel | None:
    """Fit on a bounded sample of ``docs(doc_id, text, lang)`` outside the held-out part."""
    labels = docs.where(fold("doc_id", folds) != held_out).select("doc_id", F.col("lang").alias("label"))
    return fit_kernel(sample_texts(docs, labels, rows_per_language), **fit)


def identify_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Learn from the labelled documents outside the held-out part and predict
    the language of all: ``(doc_id, held_out, lang_pred, score)``."""
    predicted = predict_language(docs, train_language_model(docs, folds, held_out))
    return predicted.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "lang_pred", "score")
