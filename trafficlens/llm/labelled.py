"""Bounded, repeatable samples of labelled texts for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The part (0 to folds - 1) that a document falls into: the CRC-32 of its
    id written as text, modulo the number of parts."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def sample_texts(docs: DataFrame, labels: DataFrame, rows_per_label: int, most_chars: int = 1_000_000) -> pd.DataFrame:
    """``(doc_id, text, label)`` of at most ``rows_per_label`` documents (up to
    1000) for each label value, chosen by a hash of the id.

    The number of rows is bounded so that the sample fits on one machine; the texts
    are whole. Null labels, documents with null text and those of over
    ``most_chars`` characters are left out; an id with several labels counts with
    the smallest. The narrow ``labels(doc_id, label)`` are read once, and each
    task passes on only the first rows of every label.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_label).drop("place").collect()
    if not picked:
        return pd.DataFrame({"doc_id": [], "text": [], "label": []})
    chosen = docs.sparkSession.createDataFrame([tuple(r) for r in picked], known.schema)
    found = (docs.select("doc_id", "text").where(F.length("text") <= most_chars)
             .join(F.broadcast(chosen), "doc_id").toPandas())
    return found.sort_values(["doc_id", "text"]).drop_duplicates("doc_id").reset_index(drop=True)
