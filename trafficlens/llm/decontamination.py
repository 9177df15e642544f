"""Finding benchmark items inside training documents.

An item is contained in a document when enough of its distinct word shingles
occur there. An item of n shingles may miss at most ``n - ceil(t * n)`` of
them, so of any one more than that, one must occur. Each item's sketch is
therefore its smallest shingle hashes, one more than it may miss. Items are
partitioned by size: the sketch length is the one that the largest item of a
partition needs, and documents with fewer words than the partition's smallest
item could do with are not compared. A document that holds a sketch value is a
candidate, however long it is; candidates are verified on whole shingle sets,
so the search misses nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.session import discard, materialize, store

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column) -> Column:
    """Words between white space, A-Z as a-z."""
    cleaned = F.translate(text, LETTERS + "\t\n\x0b\f\r", LETTERS.lower() + "     ")
    return F.filter(F.split(cleaned, " "), lambda w: w != "")


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row: as a lambda's
    variable, it isn't written out at each place where it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def shingle_hashes(words: Column, size: int) -> Column:
    """A hash of each run of ``size`` words, in order; a shorter text is one run."""
    return once(words, lambda w: _runs(w, size))


def _runs(words: Column, size: int) -> Column:
    spans = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.when(F.size(words) >= size,
                  F.transform(spans, lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(size)]))
                  ).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<long>"))


def item_sketches(items: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """``(item, n_shingles, needed, smallest, sketch)``: distinct shingles of
    each item, how many must occur, and the sketch that its size partition asks for."""
    sized = (items.withColumn("shingles", F.array_sort(F.array_distinct(shingle_hashes(F.col("words"), words_per_shingle))))
             .withColumn("n_shingles", F.size("shingles")).where("n_shingles > 0"))
    # Partition i holds items of 2^i to 2^(i+1) - 1 shingles.
    part = F.floor(F.log2("n_shingles")).cast("int")
    most = (F.pow(F.lit(2), part + 1) - 1).cast("int")
    needed = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    return sized.select("item", "n_shingles", needed.alias("needed"), "shingles",
                        F.ceil(F.pow(F.lit(2), part) * percent / 100).cast("int").alias("smallest"),
                        F.slice("shingles", 1, most - F.ceil(most * percent / 100).cast("int") + 1).alias("sketch"))


def find_leaks(docs: DataFrame, items: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, item_id, matched_shingles, item_shingles, containment)`` for
    every pair of a document and an item of which at least ``percent`` % of the
    distinct shingles occur in the document.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are not read. Null and blank texts contain nothing
    and are contained in nothing. An item shorter than one shingle is found only
    in documents that hold nothing else. Items with the same words share one search
    and are each reported; repeated rows are reported once.
    """
    spark = docs.sparkSession
    texts = items.select("item_id", F.array_join(words_of(F.col("text")), " ").alias("item")).where("item <> ''").distinct()
    sketches, sketches_path = store(item_sketches(
        texts.select("item").distinct().withColumn("words", F.split("item", " ")), words_per_shingle, percent))
    keys = (sketches.select(F.explode("sketch").alias("hash"), "smallest")
            .groupBy("hash").agg(F.min("smallest").alias("smallest")))
    known = docs.select("doc_id", "text").where("doc_id is not null and text is not null")

    def hashed(texts: DataFrame) -> DataFrame:
        return texts.select("doc_id", shingle_hashes(words_of(F.col("text")), words_per_shingle).alias("hashes"))

    candidates, candidates_path = store(
        hashed(known).select("doc_id", F.size("hashes").alias("n_hashes"), F.explode("hashes").alias("hash"))
        .join(keys, "hash").where("n_hashes >= smallest").select("doc_id").distinct())
    wanted = sketches.select("item", "needed", "n_shingles", F.explode("shingles").alias("hash"))
    matched = (hashed(known.join(candidates, "doc_id", "left_semi"))
               .select("doc_id", F.explode(F.array_distinct("hashes")).alias("hash"))
               .join(wanted, "hash").groupBy("doc_id", "item", "needed", "n_shingles")
               .agg(F.countDistinct("hash").alias("matched_shingles")).where("matched_shingles >= needed"))
    leaks = materialize(matched.join(texts, "item").select(
        "doc_id", "item_id", "matched_shingles", F.col("n_shingles").cast("long").alias("item_shingles"),
        (F.col("matched_shingles") / F.col("n_shingles")).alias("containment")))
    discard(spark, sketches_path, candidates_path)
    return leaks


def without_leaks(docs: DataFrame, items: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents that contain no item; rows with a null id are kept."""
    leaks = find_leaks(docs, items, words_per_shingle, percent).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
