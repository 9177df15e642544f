"""IP-to-city range tables: validation, flattening and lookup.

A range table maps inclusive numeric address ranges to cities. Ranges may be
nested, repeated or inverted. Lookups want the narrowest range containing an
address (ties to the smallest city), so the table is first flattened into
disjoint blocks; a lookup then has at most one match and plans as a hash join
on the /16 block of the address with a ``BETWEEN`` check.

Everything is expressed with joins, aggregations and windows whose groups are
bounded: windows run either inside one /16 block (at most 65,536 distinct
addresses) or over per-block summaries (at most 65,537 rows).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.ipv4 import ipv4_to_long
from trafficlens.session import discard, materialize, store

BLOCK_BITS = 16
UNKNOWN_CITY = "unknown"


def valid_ranges(ranges: DataFrame) -> DataFrame:
    """Distinct (ip_start, ip_end, city) rows with ip_start <= ip_end."""
    return (ranges.select("ip_start", "ip_end", "city")
            .where(F.col("ip_start") <= F.col("ip_end"))
            .dropDuplicates())


def _explode_blocks(ranges: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """One row per (range, /16 block it touches), keyed by ``block``."""
    return ranges.withColumn(
        "block",
        F.explode(F.sequence(F.shiftright("ip_start", bits), F.shiftright("ip_end", bits))))


def validate_ranges(ranges: DataFrame) -> DataFrame:
    """Problems that make a range table unfit for lookups.

    ``inverted``: a distinct row with ip_start > ip_end. ``repeated``: a
    distinct row stored more than once. ``overlap``: an unordered pair of
    distinct valid rows sharing an address, the lesser row (by ip_start,
    ip_end, city) first and the greater in ``other_*``.
    """
    base = ranges.select("ip_start", "ip_end", "city")
    counted = base.groupBy("ip_start", "ip_end", "city").count()
    null_other = [F.lit(None).cast("bigint").alias("other_ip_start"),
                  F.lit(None).cast("bigint").alias("other_ip_end"),
                  F.lit(None).cast("string").alias("other_city")]
    inverted = counted.where(F.col("ip_start") > F.col("ip_end")).select(
        F.lit("inverted").alias("kind"), "ip_start", "ip_end", "city", *null_other)
    repeated = counted.where(F.col("count") > 1).select(
        F.lit("repeated").alias("kind"), "ip_start", "ip_end", "city", *null_other)

    valid = counted.where(F.col("ip_start") <= F.col("ip_end")).drop("count")
    # The lesser row of a pair starts no later than the greater, so the pair
    # overlaps exactly when the greater starts inside the lesser. The lesser
    # row is spread over the blocks it covers; the greater is keyed by the
    # block of its start, so each pair meets in exactly one block.
    lo = _explode_blocks(valid).alias("lo")
    hi = valid.withColumn("block", F.shiftright("ip_start", BLOCK_BITS)).alias("hi")
    lesser = ((F.col("lo.ip_start") < F.col("hi.ip_start"))
              | ((F.col("lo.ip_start") == F.col("hi.ip_start"))
                 & ((F.col("lo.ip_end") < F.col("hi.ip_end"))
                    | ((F.col("lo.ip_end") == F.col("hi.ip_end"))
                       & (F.col("lo.city") < F.col("hi.city"))))))
    overlap = lo.join(
        hi,
        (F.col("lo.block") == F.col("hi.block"))
        & (F.col("hi.ip_start") >= F.col("lo.ip_start"))
        & (F.col("hi.ip_start") <= F.col("lo.ip_end"))
        & lesser,
    ).select(F.lit("overlap").alias("kind"),
             F.col("lo.ip_start").alias("ip_start"), F.col("lo.ip_end").alias("ip_end"),
             F.col("lo.city").alias("city"),
             F.col("hi.ip_start").alias("other_ip_start"), F.col("hi.ip_end").alias("other_ip_end"),
             F.col("hi.city").alias("other_city"))
    return inverted.unionByName(repeated).unionByName(overlap)


def _next_in_order(points: DataFrame, col: str, bits: int = BLOCK_BITS) -> DataFrame:
    """Add ``next_<col>``: the smallest value of ``col`` greater than each row's.

    ``points`` holds distinct non-negative integers below 2^33. The window
    runs per /16 block; the last point of a block takes the first point of
    the next non-empty block from a per-block summary of bounded size.
    """
    blk = points.withColumn("_blk", F.shiftright(col, bits))
    in_block = Window.partitionBy("_blk").orderBy(col)
    blk = blk.withColumn("_next_in", F.lead(col).over(in_block))
    firsts = blk.groupBy("_blk").agg(F.min(col).alias("_first"))
    # At most 2^(33-bits) rows: the per-block summary is small by construction.
    firsts = firsts.withColumn("_next_blk_first", F.lead("_first").over(Window.orderBy("_blk")))
    return (blk.join(firsts.select("_blk", "_next_blk_first"), "_blk")
            .withColumn(f"next_{col}", F.coalesce("_next_in", "_next_blk_first"))
            .drop("_blk", "_next_in", "_next_blk_first"))


def narrowest_city_at(points: DataFrame, ranges: DataFrame, point_col: str) -> DataFrame:
    """For each distinct address in ``points[point_col]`` covered by a valid
    range, the city of the narrowest covering range (ties: smallest city).
    Returns (point_col, city)."""
    pts = points.select(point_col).where(F.col(point_col).isNotNull()).dropDuplicates()
    rng = _explode_blocks(valid_ranges(ranges))
    pts = pts.withColumn("block", F.shiftright(point_col, BLOCK_BITS))
    hits = pts.join(rng, (pts["block"] == rng["block"])
                    & (F.col(point_col) >= F.col("ip_start"))
                    & (F.col(point_col) <= F.col("ip_end")))
    best = F.min(F.struct((F.col("ip_end") - F.col("ip_start")).alias("width"), F.col("city")))
    return hits.groupBy(point_col).agg(best["city"].alias("city"))


# Flattened tables already stored by this application, by input signature.
_FLATTENED: dict[tuple, str] = {}


def _input_signature(ranges: DataFrame) -> tuple | None:
    """What the flattened table depends on: the range frame's plan and the
    path, size and modification time of every file it reads. None when the
    frame does not come from files alone."""
    files = ranges.inputFiles()
    if not files:
        return None
    spark = ranges.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stats = []
    for f in sorted(files):
        path = jvm.org.apache.hadoop.fs.Path(f)
        st = path.getFileSystem(conf).getFileStatus(path)
        stats.append((f, st.getLen(), st.getModificationTime()))
    return (spark.sparkContext.applicationId, ranges.semanticHash(), tuple(stats))


def flatten_ranges(ranges: DataFrame) -> DataFrame:
    """Disjoint blocks (ip_start, ip_end, city) equivalent to the narrowest-
    range rule, with touching neighbours of the same city merged.

    The result is stored below the checkpoint folder. Within one
    application, flattening the same unchanged range files again reads the
    stored table instead of recomputing it.
    """
    spark = ranges.sparkSession
    signature = _input_signature(ranges)
    stored = _FLATTENED.get(signature) if signature else None
    if stored:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stored)
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return spark.read.schema(_BLOCKS_SCHEMA).parquet(stored)
    blocks, path = _flatten(ranges)
    if signature:
        _FLATTENED[signature] = path
    return blocks


_BLOCKS_SCHEMA = "ip_start bigint, ip_end bigint, city string"


def _flatten(ranges: DataFrame) -> tuple[DataFrame, str]:
    segments = _segments(valid_ranges(ranges))
    covered = narrowest_city_at(segments, ranges, "p")
    return _merge_touching(segments.join(covered, "p"), ["city"])


def _segments(*tables: DataFrame) -> DataFrame:
    """Elementary segments ``[p, next_p - 1]`` between consecutive boundaries of the
    ranges in ``tables``; a range covers a whole segment exactly when it
    covers its first address."""
    ends = [t.select(edge.alias("p")) for t in tables for edge in (F.col("ip_start"), F.col("ip_end") + 1)]
    return _next_in_order(reduce(DataFrame.unionByName, ends).dropDuplicates(), "p").where(F.col("next_p").isNotNull())


def _merge_touching(segments: DataFrame, labels: list[str]) -> tuple[DataFrame, str]:
    """``(ip_start, ip_end, *labels)``: runs of touching segments with equal labels
    (never null) as one range, stored; returns it with its path."""
    segs, segs_path = store(segments.select(F.col("p").alias("seg_start"), (F.col("next_p") - 1).alias("seg_end"), *labels))
    # A segment starts a block unless the segment ending just before it has
    # the same labels.
    prev = segs.select((F.col("seg_end") + 1).alias("seg_start"), *labels)
    starts = segs.join(prev, ["seg_start", *labels], "left_anti").select(
        "seg_start", F.lit(True).alias("is_start"))
    marked = segs.join(starts, "seg_start", "left")
    # Each segment belongs to the block opened by the latest start at or
    # before it: a running maximum inside the /16 block, carried across
    # blocks through a bounded per-block summary.
    marked = marked.withColumn("_blk", F.shiftright("seg_start", BLOCK_BITS))
    start_pos = F.when(F.col("is_start"), F.col("seg_start"))
    in_block = (Window.partitionBy("_blk").orderBy("seg_start")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked, marked_path = store(marked.withColumn("_open", F.max(start_pos).over(in_block)))
    per_blk = marked.groupBy("_blk").agg(F.max(start_pos).alias("_last_start"))
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per_blk = per_blk.withColumn("_carried", F.max("_last_start").over(earlier))
    marked = marked.join(per_blk.select("_blk", "_carried"), "_blk")
    owner = F.coalesce("_open", "_carried")
    blocks, path = store(marked.groupBy(owner.alias("ip_start"))
                         .agg(F.max("seg_end").alias("ip_end"), *[F.min(c).alias(c) for c in labels]))
    discard(segments.sparkSession, segs_path, marked_path)
    return blocks, path


def range_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(ip_start, ip_end, old_city, new_city)``: the longest runs of addresses whose
    city differs between two range tables, addresses in no range being 'unknown'."""
    before, after = flatten_ranges(old), flatten_ranges(new)
    segments, path = store(_segments(before, after))
    for name, blocks in (("old_city", before), ("new_city", after)):
        found = narrowest_city_at(segments, blocks, "p").withColumnRenamed("city", name)
        segments = segments.join(found, "p", "left").fillna(UNKNOWN_CITY, [name])
    changed, _ = _merge_touching(segments.where("old_city <> new_city"), ["old_city", "new_city"])
    discard(old.sparkSession, path)
    return changed


#: Bytes of ranges that may be sent to every task, and the rows with addresses in one
#: /16 block above which a shuffle join deals them over several tasks.
BROADCAST_BYTES, BUSY_ROWS = 128 << 20, 5_000_000


def in_range(df: DataFrame, blocks: DataFrame, value: str, ip_col: str = "ip") -> DataFrame:
    """Add the column ``value`` of the disjoint ranges ``blocks(ip_start, ip_end, value)``
    to every row of ``df`` whose address lies in one; NULL in all others.

    The join is on the /16 block of the address with a ``BETWEEN`` check. The
    ranges are broadcast if their measured size allows. Otherwise both sides are
    shuffled: rows without a valid address are spread over many keys, and the rows
    of busy blocks over several parts, to each of which the block's ranges are copied.
    """
    keyed = _explode_blocks(blocks.select("ip_start", "ip_end", F.col(value).alias("_value"))).select(
        F.col("block").alias("_blk"), F.col("ip_start").alias("_lo"), F.col("ip_end").alias("_hi"), "_value")
    size = keyed.agg(F.sum(F.octet_length(F.col("_value").cast("string")) + 48)).first()[0] or 0
    spread = -1 - F.pmod(F.xxhash64(F.col(ip_col)), F.lit(4096))
    left = df.withColumn("_num", ipv4_to_long(F.col(ip_col))).withColumn(
        "_key", F.coalesce(F.shiftright("_num", BLOCK_BITS), spread))
    on = (F.col("_key") == F.col("_blk")) & F.col("_num").between(F.col("_lo"), F.col("_hi"))
    if size <= BROADCAST_BYTES:
        keyed = F.broadcast(keyed)
    elif not df.isStreaming:  # the rows of a stream cannot be counted beforehand
        # One row per BUSY_ROWS input rows at most, so these may be broadcast.
        busy = materialize(left.groupBy("_key").count().where(F.col("count") > BUSY_ROWS)
                           .select(F.col("_key").alias("_busy"), F.ceil(F.col("count") / BUSY_ROWS).alias("_parts")))
        parts = F.coalesce("_parts", F.lit(1))
        left = (left.join(F.broadcast(busy), F.col("_key") == F.col("_busy"), "left")
                .withColumn("_part", F.pmod(F.xxhash64(*df.columns), parts)).drop("_busy", "_parts"))
        keyed = (keyed.join(F.broadcast(busy), F.col("_blk") == F.col("_busy"), "left")
                 .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_busy", "_parts"))
        on = on & (F.col("_part") == F.col("_copy"))
    return left.join(keyed, on, "left").select(*df.columns, F.col("_value").alias(value))


def lookup_city(df: DataFrame, blocks: DataFrame, ip_col: str = "ip", city_col: str = "city") -> DataFrame:
    """Add ``city_col`` to ``df`` from flattened ``blocks``.

    Each row keeps its place (a left join with at most one match per
    address); an address in no block, or text that is not an IPv4 address,
    gets 'unknown'. See :func:`in_range` for how the join is planned.
    """
    found = in_range(df, blocks.withColumnRenamed("city", city_col), city_col, ip_col)
    return found.withColumn(city_col, F.coalesce(city_col, F.lit(UNKNOWN_CITY)))
