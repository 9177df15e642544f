"""Regular upkeep of the stored access table while others read it.

The table is versioned by day. Every step rewrites only the days that need it and
replaces them all at once.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.ipv4 import ipv4_to_long
from trafficlens.operators.iprange import flatten_ranges, in_range, lookup_city, range_changes
from trafficlens.schemas import ACCESS, ACCESS_COLUMNS
from trafficlens.session import discard, store
from trafficlens.sinks.versioned import VersionedTable

#: Rows of one video stand together, and a filter on its id skips all other row groups.
VIDEO_ORDER = ("cms_type", "cms_id")
LOOKUP_OPTIONS = {"parquet.bloom.filter.enabled#cms_id": "true", "parquet.bloom.filter.expected.ndv#cms_id": "100000",
                  "parquet.block.size": str(32 << 20)}
DAY = 24 * 3600

RANGES_FOLLOWED = T.StructType([T.StructField("ip_start", T.LongType()), T.StructField("ip_end", T.LongType()),
                                T.StructField("city", T.StringType()), T.StructField("name", T.StringType())])
DAYS_FOLLOWING = T.StructType([T.StructField(c, T.StringType()) for c in ("day", "stored_as", "name")])


def access_store(root: str) -> VersionedTable:
    """The access table below ``root``, laid out for looking up single videos."""
    return VersionedTable(root, ACCESS, options=LOOKUP_OPTIONS)


def merge_day_files(spark: SparkSession, access: VersionedTable, largest_file: int = 4 << 30,
                    keep_seconds: float = 7 * DAY) -> DataFrame:
    """Rewrite the days that lie in more files than their size calls for, ordered by
    video, then remove versions outdated for ``keep_seconds``.

    Which days these are follows from file sizes alone. A day gets one file for every
    ``largest_file`` bytes; large days are cut by ranges of videos, and a busy video by its
    rows' times. Returns ``(day, rows, files_before, files_after, rewritten)``.
    """
    before = access.files(spark)
    wanted = {day: max(1, -(-sum(sizes) // largest_file)) for day, sizes in before.items()}
    scattered = sorted(day for day, sizes in before.items() if len(sizes) > wanted[day])
    if scattered:
        rows = access.read(spark)
        small = [day for day in scattered if wanted[day] == 1]
        dealt = [rows.where(F.col("day").isin(small)).repartition("day")] if small else []
        dealt += [rows.where(F.col("day") == day).repartitionByRange(wanted[day], *VIDEO_ORDER, "time", "ip")
                  for day in scattered if wanted[day] > 1]
        access.replace(reduce(DataFrame.unionAll, dealt).sortWithinPartitions("day", *VIDEO_ORDER), scattered)
    access.remove_outdated(spark, keep_seconds)
    after = access.files(spark)
    files = spark.createDataFrame([(day, len(before[day]), len(after[day]), day in scattered) for day in before],
                                  "day string, files_before int, files_after int, rewritten boolean")
    return access.read(spark).groupBy("day").agg(F.count(F.lit(1)).alias("rows")).join(F.broadcast(files), "day").select(
        "day", "rows", "files_before", "files_after", "rewritten")


def shortened_address(ip) -> F.Column:
    """An IPv4 address with 0 as its last number; any other text becomes empty."""
    return F.when(ipv4_to_long(ip).isNotNull(), F.regexp_replace(ip, r"[0-9]+\z", "0")).otherwise("")


def anonymize_before(spark: SparkSession, access: VersionedTable, cutoff: str) -> list[str]:
    """Shorten the client addresses of all days before ``cutoff`` (compared as text)
    and leave no version that still holds them whole; returns the rewritten days.

    Readers of such a version are cut off. Versions written by earlier processes
    are not removed here: an error names them, for whoever looks after the table.
    """
    rows, short = access.read(spark), shortened_address(F.col("ip"))
    whole = rows.where((F.col("day") < cutoff) & ~F.col("ip").eqNullSafe(short))
    days = sorted(row.day for row in whole.select("day").distinct().collect())
    if days:
        access.replace(rows.where(F.col("day").isin(days)).withColumn("ip", short).hint("rebalance", "day"), days)
    left = access.remove_outdated(spark, 0)
    if left:
        raise RuntimeError(f"remove these folders, which may hold whole addresses: {left}")
    return days


class CityRecord:
    """Which ranges the cities of the stored days follow, kept below ``root``: one range
    table, and the version of each day that was brought in line with it.

    A day that was replaced since, by whichever job, has another version and so counts as unknown.
    """

    def __init__(self, root: str):
        self.ranges = VersionedTable(f"{root}/ranges", RANGES_FOLLOWED, "name")
        self.days = VersionedTable(f"{root}/days", DAYS_FOLLOWING, "name")

    def following(self, spark: SparkSession, access: VersionedTable) -> tuple[DataFrame | None, list[str]]:
        """The recorded ranges (None without a record) and the days of ``access`` that still follow them."""
        names = self.days.parts(spark)
        if not names:
            return None, []
        now = access.versions(spark)
        days = sorted(row.day for row in self.days.read(spark).collect() if now.get(row.day) == row.stored_as)
        return self.ranges.read(spark).where(F.col("name").isin(*names)).drop("name"), days

    def update(self, spark: SparkSession, versions: dict[str, str], blocks: DataFrame) -> None:
        """Record that these ``versions`` of the days follow ``blocks``. The ranges are stored
        first, so a run that breaks off leaves the earlier record in force."""
        name, before = uuid.uuid4().hex, self.ranges.parts(spark)
        self.ranges.replace(blocks.select("*", F.lit(name).alias("name")), [name])
        rows = [(day, version, name) for day, version in versions.items()]
        self.days.replace(spark.createDataFrame(rows, DAYS_FOLLOWING).coalesce(1), [name, *self.days.parts(spark)])
        self.ranges.replace(self.ranges.read(spark).limit(0), sorted(before))


def refresh_cities(spark: SparkSession, access: VersionedTable, ranges: DataFrame,
                   record: CityRecord | None = None) -> list[str]:
    """Make the city of every row of the stored ``access`` table follow ``ranges`` and
    rewrite the days in which one changed; returns these days.

    Without a ``record``, every row's address is looked up. With one, days that are known
    to follow an earlier range table are searched only for addresses whose city
    differs between the two tables, and the record is brought up to date.
    """
    blocks, versions = flatten_ranges(ranges), access.versions(spark)
    rows = access.read(spark)
    earlier, known = record.following(spark, access) if record else (None, [])
    located = lookup_city(rows.where(~F.col("day").isin(known)).withColumnRenamed("city", "_before"), blocks)
    if known:
        moved = in_range(rows.where(F.col("day").isin(known)), range_changes(earlier, ranges), "new_city")
        located = located.unionByName(moved.withColumnRenamed("city", "_before").withColumn(
            "city", F.coalesce("new_city", "_before")).drop("new_city"))
    changed = sorted(row.day for row in located.where(~F.col("_before").eqNullSafe(F.col("city")))
                     .select("day").distinct().collect())
    if changed:
        corrected = located.where(F.col("day").isin(changed)).select(*ACCESS_COLUMNS)
        versions |= dict.fromkeys(changed, access.replace(corrected.hint("rebalance", "day"), changed))
    if record:
        record.update(spark, versions, blocks)
    return changed


def follow_range_change(spark: SparkSession, access: VersionedTable, old: DataFrame, new: DataFrame) -> DataFrame:
    """Correct the stored cities, known to follow the range table ``old``, to ``new``.

    Only addresses in changed ranges are searched, each once per day, and only days that
    hold one are rewritten. Returns ``(ip_start, ip_end, old_city, new_city, rows)``: the changed
    ranges with the stored rows in each.
    """
    changes = range_changes(old, new)
    addresses = access.read(spark).groupBy("day", "ip").agg(F.count(F.lit(1)).alias("rows"))
    hits, path = store(in_range(addresses, changes.withColumn("start", F.col("ip_start")), "start")
                       .where("start IS NOT NULL").groupBy("day", "start").agg(F.sum("rows").alias("rows")))
    days = sorted(row.day for row in hits.select("day").distinct().collect())
    if days:
        rows = in_range(access.read(spark).where(F.col("day").isin(days)), changes, "new_city")
        corrected = rows.withColumn("city", F.coalesce("new_city", "city")).select(*ACCESS_COLUMNS)
        access.replace(corrected.hint("rebalance", "day"), days)
    found = changes.join(hits.groupBy("start").agg(F.sum("rows").alias("rows")), F.col("ip_start") == F.col("start"), "left")
    report, _ = store(found.select(*changes.columns, F.coalesce("rows", F.lit(0)).alias("rows")))
    discard(spark, path)
    return report
