"""Corpus queries over a folder of tables, each taking ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.decontamination import find_leaks
from trafficlens.llm.fingerprints import fingerprint_documents
from trafficlens.llm.jaccard_join import similar_documents
from trafficlens.llm.language import identify_languages
from trafficlens.llm.numbering import numbered
from trafficlens.llm.packing import pack_documents
from trafficlens.llm.quality import classify_quality
from trafficlens.llm.resharding import reshard, rewrite_shards, with_sizes
from trafficlens.llm.secrets import secret_report
from trafficlens.llm.toxicity import classify_toxicity
from trafficlens.llm.urls import judge_urls
from trafficlens.llm.warc import archive_pages
from trafficlens.session import discard, materialize, scratch_path, track
from trafficlens.tables import read_table

#: Which pages to keep by their URL; the longest rule that fits decides.
URL_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the URL rules allow, with the rule that decided."""
    return judge_urls(read_table(spark, base_dir, "pages"), spark.sql(URL_RULES))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    return classify_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to (four-word shingles, 85 % alike)."""
    return similar_documents(read_table(spark, base_dir, "documents"), words_per_shingle=4, percent=85)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return classify_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from the labelled ones."""
    return identify_languages(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_shards(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """Reshard the documents from their present files into 16 shards of equal bytes.

    The files of the table are the present shards, dealt over the shard
    numbers by a hash of their names. The affected shards are written anew, and
    their documents reported as read back from there.
    """
    docs = read_table(spark, base_dir, "documents").select(
        "*", F.pmod(F.xxhash64("_metadata.file_name"), F.lit(shards)).cast("int").alias("shard"))
    placement = reshard(docs, shards)
    folder = track(scratch_path(spark, "shards"))
    affected = rewrite_shards(docs, placement, folder)
    columns = ["doc_id", "text_hash", "size", "text_crc32", "shard"]
    held = placement.select(columns)
    if affected:
        written = with_sizes(spark.read.schema(docs.schema).parquet(folder))
        held = held.where(~F.col("shard").isin(affected)).unionByName(written.select(columns))
    held = materialize(held)
    discard(spark, folder)
    return numbered(held, "shard", ["doc_id", "text_hash"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all pages in web archives, normalise these and read them back."""
    return archive_pages(read_table(spark, base_dir, "pages"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials found in each document."""
    return secret_report(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The places of all documents' pieces in sequences of 2048 tokens, with a checksum of each piece's ids."""
    return pack_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it."""
    return fingerprint_documents(read_table(spark, base_dir, "documents"))
