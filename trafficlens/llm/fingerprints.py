"""Document fingerprints that add up: a homomorphic hash of paragraphs.

A paragraph is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, every entry modulo a power of two. Documents with
the same paragraphs in any order therefore have the same fingerprint, and
adding or removing a paragraph adds or subtracts its vector without reading
the rest of the document.

A vector has three parts: ``EXACT`` 62-bit hashes of the whole paragraph, which
decide equality; the number of its runs of ``RUN`` words; and
``SKETCH`` numbers made of two 31-bit fields, each counting the runs
for which one bit of their hash is set. These counts point in similar
directions for documents that share text, so their correlation estimates the
share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT, SKETCH, FIELDS, WIDTH, RUN = 4, 16, 2, 31, 3
EXACT_MASK = (1 << 62) - 1
SKETCH_MASK = (1 << (FIELDS * WIDTH)) - 1
#: The lowest bit of each field.
FIELD_BITS = sum(1 << (WIDTH * i) for i in range(FIELDS))
#: Documents per block when neighbours by id are looked up, and the most blocks.
ROWS_PER_BLOCK, MOST_BLOCKS = 4000, 10_000


# The expressions below are SQL text over named columns, because the sums run
# through arrays with lambda functions, which SQL states most briefly.

def paragraphs(text: str) -> Column:
    """The lines of the column ``text`` that aren't empty."""
    return F.expr(f"filter(split({text}, '\\n'), p -> p <> '')")


def paragraph_sum(parts: str) -> Column:
    """The fingerprint of an array of paragraphs: an array of longs."""
    whole = [f"aggregate({parts}, 0L, (t, p) -> (t + shiftrightunsigned(xxhash64(p, {i}), 2)) & {EXACT_MASK}L)"
             for i in range(EXACT)]
    words = ", ".join(f"get(w, i + {k})" for k in range(RUN))
    runs = (f"flatten(transform(transform({parts}, p -> split(p, ' ')), w -> "
            f"transform(sequence(0, greatest(size(w) - {RUN}, 0)), i -> xxhash64({words}))))")
    counts = [f"aggregate(runs, 0L, (t, r) -> (t + (shiftright(r, {i + 2}) & {FIELD_BITS}L)) & {SKETCH_MASK}L)"
              for i in range(SKETCH)]
    # As a lambda's variable, the runs are computed once for all the sums.
    sketch = f"get(transform(array({runs}), runs -> array(cast(size(runs) as bigint), {', '.join(counts)})), 0)"
    return F.expr(f"concat(array({', '.join(whole)}), {sketch})")


def _entrywise(a: str, b: str, sign: str) -> Column:
    masks = [EXACT_MASK] * (EXACT + 1) + [SKETCH_MASK] * SKETCH
    return F.expr("array(" + ", ".join(f"({a}[{i}] {sign} {b}[{i}]) & {mask}L" for i, mask in enumerate(masks)) + ")")


def added(a: str, b: str) -> Column:
    """The fingerprint of two documents' paragraphs taken together."""
    return _entrywise(a, b, "+")


def removed(a: str, b: str) -> Column:
    """The fingerprint of ``a`` without the paragraphs behind ``b``."""
    return _entrywise(a, b, "-")


def as_text(fingerprint: str) -> Column:
    """16 hexadecimal digits for each entry."""
    return F.expr(f"array_join(transform({fingerprint}, x -> lpad(lower(hex(x)), 16, '0')), '')")


def direction(lanes: str) -> Column:
    """The fields minus half the number of runs (zero on average), scaled to length 1."""
    fields = ", ".join(f"((shiftright(x, {WIDTH * i}) & {(1 << WIDTH) - 1}) - {lanes}[{EXACT}] / 2)" for i in range(FIELDS))
    return F.expr(f"get(transform(array(flatten(transform(slice({lanes}, {EXACT + 2}, {SKETCH}), x -> array({fields})))),"
                  " v -> transform(array(sqrt(aggregate(v, 0D, (s, x) -> s + x * x))),"
                  " n -> transform(v, x -> if(n > 0, x / n, 0D)))[0]), 0)")


def likeness(a: str, b: str) -> Column:
    """0 to 1: the estimated share of text in common, from two directions;
    0 when one has no text or is null."""
    return F.expr(f"coalesce(least(greatest(aggregate(zip_with({a}, {b}, (x, y) -> x * y), 0D, (s, x) -> s + x), 0D), 1D), 0D)")


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` for each of ``columns``, from the document with the
    next smaller ``doc_id``; the smallest one's next is the largest.

    The ids are cut into blocks at ids that occur. A block's largest document
    is copied to the end of the block above, so that every block finds all
    its neighbours by itself. Of rows sharing an id, each precedes another;
    null ids come last.
    """
    rows = docs.count()
    blocks = max(1, min(MOST_BLOCKS, rows // ROWS_PER_BLOCK))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks + 1)], 10 * MOST_BLOCKS).alias("c"),
                    F.max("doc_id").alias("m")).first()
    tops = F.lit(sorted({*(cuts["c"] or []), cuts["m"]})) if cuts["m"] is not None else F.array().cast("array<long>")
    count = F.greatest(F.size(tops), F.lit(1))
    block = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(tops, lambda t: t < F.col("doc_id"))))
    placed = docs.withColumn("block", block)
    copies = F.when(F.col("doc_id") == F.get(tops, F.col("block")), F.array(
        F.struct(F.col("block").alias("block"), F.lit(False).alias("copy")),
        F.struct(((F.col("block") + 1) % count).alias("block"), F.lit(True).alias("copy")))
        ).otherwise(F.array(F.struct(F.col("block").alias("block"), F.lit(False).alias("copy"))))
    order = Window.partitionBy("at.block").orderBy("at.copy", F.desc("doc_id"), *columns)
    return (placed.withColumn("at", F.explode(copies))
            .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where("not at.copy").drop("at", "block"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs(doc_id, text)`` and of an edited version of each.

    The edited text has its last third replaced by the beginning of the next
    document in descending order of id. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    A null text counts as empty; repeated rows each get a row; other columns
    are not read.
    """
    own = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
           .withColumn("parts", paragraphs("text")).select("doc_id", "text", paragraph_sum("parts").alias("lanes")))
    third = F.floor(F.length("text") / 3).cast("int")
    edited = with_next_document(own, ["text", "lanes"]).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "lanes", "next_lanes",
        F.concat(F.substring("text", F.lit(1), F.length("text") - third),
                 F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third)).alias("edited"))
    both = (edited.withColumn("parts", paragraphs("edited"))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "lanes", "next_lanes",
                    paragraph_sum("parts").alias("edited_lanes")))
    ways = both.select("*", direction("lanes").alias("way"), direction("edited_lanes").alias("edited_way"),
                       direction("next_lanes").alias("next_way"))
    near = lambda other: F.when(F.col("lanes") == F.col(f"{other}_lanes"), 1.0).otherwise(likeness("way", f"{other}_way"))
    return ways.select("doc_id", "n_chars", "edited_sha256", as_text("lanes").alias("fingerprint"),
                       as_text("edited_lanes").alias("edited_fingerprint"),
                       near("edited").alias("near_edited"), near("next").alias("near_next"))
