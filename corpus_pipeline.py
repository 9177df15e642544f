"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; its
result is written as Parquet and read again as the next one's documents. All
stages but the last keep the columns of the documents.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.decontamination import without_leaks
from trafficlens.llm.jaccard_join import similar_documents
from trafficlens.llm.language import UNDETERMINED, predict_language, train_language_model
from trafficlens.llm.packing import pack_documents
from trafficlens.llm.secrets import redact
from trafficlens.session import discard, materialize, store_alone
from trafficlens.tables import read_table

#: Documents whose best language is less probable than this have none.
LEAST_PROBABLE = 0.35


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, row)``: every row of ``docs`` as a document of its own.
    Ids may be null or stand for several texts; these numbers are unique, and
    are stored so that they stay the same."""
    number = "_row"
    while number in map(str.lower, docs.columns):
        number += "_"
    rows = materialize(docs.select(F.monotonically_increasing_id().alias(number), "*"))
    return rows.select(F.col(number).alias("doc_id"), "text", F.struct(*docs.columns).alias("row"))


#: Stored files whose rows are chosen together: the choice goes to every task, a bit for each row.
FILES_AT_ONCE = 512


def chosen(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of :func:`with_own_ids` whose number is in ``kept(doc_id)``.

    However many they are, the texts stay where they are stored and the choice is
    sent to them, as one number for 64 rows. A row's number begins with that of
    the task which wrote it, so the filters skip the files of other groups."""
    marks = materialize(kept.groupBy(F.shiftright("doc_id", 6).alias("block"))
                        .agg(F.expr("bit_or(shiftleft(1L, int(doc_id & 63)))").alias("bits")))
    last = marks.agg(F.max(F.shiftright("block", 27))).first()[0] or 0

    def among(start: int) -> DataFrame:
        low, high = start << 33, (start + FILES_AT_ONCE) << 33
        own = marks.where((F.col("block") >= low >> 6) & (F.col("block") < high >> 6))
        return rows.where((F.col("doc_id") >= low) & (F.col("doc_id") < high)).join(
            F.broadcast(own), F.expr("shiftright(doc_id, 6) = block and getbit(bits, int(doc_id & 63)) = 1"), "left_semi")

    return reduce(DataFrame.unionAll, map(among, range(0, last + 1, FILES_AT_ONCE)))


def keep_documents_with_a_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no learned language.
    Where no document names its language, nothing can be learned and all are kept."""
    model = train_language_model(docs)
    if model is None:
        return docs
    found = predict_language(docs.select(F.struct(*docs.columns).alias("row"), "text"), model, id_col="row")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_PROBABLE)).select("doc_id.*")


def keep_one_of_similar_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies,
    and of rows that repeat an id and its text, one."""
    rows = with_own_ids(docs)
    groups = similar_documents(rows).join(rows.select("doc_id", F.col("row.doc_id").alias("id")), "doc_id")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc_id")).alias("first")
    kept = groups.where("n_shingles > 0").groupBy("component_id").agg(first).select("first.doc_id")
    # Texts without words are linked with nothing, so only these can still repeat.
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    blank = rows.where(~worded).groupBy(F.col("row.doc_id").alias("id"), "text").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    return chosen(rows, kept.unionByName(blank)).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_leaks(with_own_ids(docs), read_table(spark, base_dir, "benchmark")).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return redact(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece, with its token ids, its place in a sequence."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_documents_with_a_language),
    ("near-duplicate removal", keep_one_of_similar_documents),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``base_dir``. Of what they
    store below the checkpoint folder, only the result stays."""
    docs, before = read_table(spark, base_dir, "documents"), None
    for _, stage in STAGES:
        docs, path = store_alone(spark, partial(stage, spark, docs, base_dir))
        if before is not None:
            discard(spark, before)
        before = path
    return docs
