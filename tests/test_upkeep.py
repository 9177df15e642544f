"""Upkeep of the stored access table while others read it."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trafficlens.operators import iprange
from trafficlens.plans import upkeep
from trafficlens.schemas import ACCESS
from trafficlens.session import _PUBLISHED
from trafficlens.sinks.versioned import VersionedTable


def stored(spark, scratch, rows=4000, **options):
    """Two days of made-up requests, the first in several files."""
    table = VersionedTable(f"{scratch}/access", ACCESS, options={**upkeep.LOOKUP_OPTIONS, **options})
    made = spark.range(rows).select(
        F.lit("u").alias("url"), F.lit("video").alias("cms_type"), (F.col("id") * 7919 % 1000).alias("cms_id"),
        F.col("id").alias("traffic"), F.format_string("10.0.%d.7", F.col("id") % 250).alias("ip"), F.lit("Lund").alias("city"),
        F.lit("2017-05-01 10:00:00").alias("time"), F.lit("20170501").alias("day"))
    table.replace(made.repartition(3), ["20170501"])
    table.replace(made.withColumn("day", F.lit("20170502")).coalesce(1), ["20170502"])
    return table


def test_only_scattered_days_are_merged_and_versions_stay_bounded(spark, scratch):
    table = stored(spark, scratch)
    rows = sorted(map(tuple, table.read(spark).collect()))
    untouched = table._current(spark)[1]["20170502"]
    reader = table.read(spark)  # began before the run
    report = upkeep.merge_day_files(spark, table)
    assert sorted(map(tuple, report.collect())) == [("20170501", 4000, 3, 1, True), ("20170502", 4000, 1, 1, False)]
    assert table._current(spark)[1]["20170502"] == untouched
    assert sorted(map(tuple, table.read(spark).collect())) == sorted(map(tuple, reader.collect())) == rows
    assert not [r for r in upkeep.merge_day_files(spark, table).collect() if r.rewritten]
    for _ in range(4):
        table.replace(table.read(spark).where("day = '20170501'"), ["20170501"])
        assert table.remove_outdated(spark, 0) == []
    assert len(glob.glob(f"{scratch}/access/data/*")) == 2 and len(glob.glob(f"{scratch}/access/manifests/*.json")) == 1
    assert sorted(map(tuple, table.read(spark).collect())) == rows


def test_large_days_are_cut_by_video(spark, scratch):
    table = stored(spark, scratch)
    size = sum(table.files(spark)["20170501"])
    report = upkeep.merge_day_files(spark, table, largest_file=size // 2 + 1)
    assert {r.day: (r.rows, r.files_after) for r in report.collect()}["20170501"] == (4000, 2)


def test_looking_up_a_video_skips_most_row_groups(spark, scratch):
    table = stored(spark, scratch, rows=60_000, **{"parquet.block.size": "20000", "parquet.page.size.row.check.min": "100"})
    upkeep.merge_day_files(spark, table)
    version = table._current(spark)[1]["20170501"]
    (path,) = glob.glob(f"{scratch}/access/data/version={version}/day=20170501/*.parquet")
    meta = pq.ParquetFile(path).metadata
    column = [i for i in range(meta.num_columns) if meta.schema.column(i).name == "cms_id"][0]
    groups = [meta.row_group(i).column(column).statistics for i in range(meta.num_row_groups)]
    assert len(groups) > 5 and sum(g.min <= 500 <= g.max for g in groups) <= 2


def test_whole_addresses_are_gone_for_good(spark, scratch):
    table = stored(spark, scratch)
    assert upkeep.anonymize_before(spark, table, "20170502") == ["20170501"]
    assert upkeep.anonymize_before(spark, table, "20170502") == []
    assert {r.ip for r in table.read(spark).where("day = '20170501'").collect()} == {f"10.0.{i}.0" for i in range(250)}
    files = glob.glob(f"{scratch}/access/data/*/day=20170501/*.parquet")
    assert files and not any(ip.endswith(".7") for f in files for ip in pq.ParquetFile(f).read(["ip"])["ip"].to_pylist())


def test_versions_of_other_runs_are_named_and_not_removed(spark, scratch, monkeypatch):
    table = stored(spark, scratch)
    for path in [p for p in _PUBLISHED if p.startswith(scratch)]:
        _PUBLISHED.discard(path)  # as if an earlier process had written them
    with pytest.raises(RuntimeError, match="day=20170501|version="):
        upkeep.anonymize_before(spark, table, "20170502")
    assert len(os.listdir(f"{scratch}/access/data")) == 3


@pytest.mark.parametrize("busy", [1, 10**9])
def test_ranges_too_large_to_broadcast(spark, monkeypatch, busy):
    """Half of all rows on one address, beside addresses without a city and text that is none."""
    ips = spark.range(900).select(F.when(F.col("id") % 2 == 0, "10.0.0.1").when(F.col("id") % 3 == 0, "x")
                                  .otherwise(F.format_string("10.%d.0.9", F.col("id") % 200)).alias("ip"), "id")
    blocks = spark.createDataFrame([(10 << 24, (10 << 24) + 5, "Lund"), ((10 << 24) + (7 << 16), (10 << 24) + (90 << 16), "Umeå")],
                                   "ip_start long, ip_end long, city string")
    expected = sorted(map(tuple, iprange.lookup_city(ips, blocks).collect()))
    monkeypatch.setattr(iprange, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(iprange, "BUSY_ROWS", busy)
    assert sorted(map(tuple, iprange.lookup_city(ips, blocks).collect())) == expected
    assert {city for _, _, city in expected} == {"Lund", "Umeå", "unknown"}


def test_following_a_range_change_rewrites_only_days_with_changed_addresses(spark, scratch):
    table = stored(spark, scratch)
    schema = "ip_start long, ip_end long, city string"
    old = spark.createDataFrame([(10 << 24, (10 << 24) + 65535, "Lund")], schema)
    new = spark.createDataFrame([(10 << 24, (10 << 24) + 65535, "Lund"), ((10 << 24) + 256, (10 << 24) + 511, "Umeå")], schema)
    table.replace(table.read(spark).where("day = '20170502' AND ip <> '10.0.1.7'"), ["20170502"])
    before = table._current(spark)[1]
    report = upkeep.follow_range_change(spark, table, old, new)
    assert list(map(tuple, report.collect())) == [((10 << 24) + 256, (10 << 24) + 511, "Lund", "Umeå", 16)]
    after = table._current(spark)[1]
    assert after["20170502"] == before["20170502"] and after["20170501"] != before["20170501"]
    assert upkeep.refresh_cities(spark, table, new) == []


def test_days_known_to_follow_ranges_are_searched_only_for_changes(spark, scratch):
    table, record = stored(spark, scratch), upkeep.CityRecord(f"{scratch}/cities")
    schema, ten = "ip_start long, ip_end long, city string", 10 << 24
    old = spark.createDataFrame([(ten, ten + 65535, "Lund")], schema)
    new = spark.createDataFrame([(ten, ten + 65535, "Lund"), (ten + 256, ten + 511, "Umeå")], schema)
    cities = lambda day: {r.city: r.rows for r in table.read(spark).where(F.col("day") == day).groupBy("city").agg(
        F.count("*").alias("rows")).collect()}
    assert upkeep.refresh_cities(spark, table, old, record) == []
    assert record.following(spark, table)[1] == ["20170501", "20170502"]

    # A day replaced since, here with cities that follow nothing, is searched in full.
    table.replace(table.read(spark).where("day = '20170502'").withColumn("city", F.lit("Oslo")), ["20170502"])
    assert record.following(spark, table)[1] == ["20170501"]
    assert upkeep.refresh_cities(spark, table, new, record) == ["20170501", "20170502"]
    assert cities("20170501") == cities("20170502") == {"Lund": 3984, "Umeå": 16}
    assert len(record.ranges.parts(spark)) == len(record.days.parts(spark)) == 1

    # A day recorded as following the ranges is not searched for other cities.
    table.replace(table.read(spark).where("day = '20170502'").withColumn("city", F.lit("Oslo")), ["20170502"])
    record.update(spark, table.versions(spark), new)
    assert upkeep.refresh_cities(spark, table, new, record) == []
    assert upkeep.refresh_cities(spark, table, old, record) == ["20170501", "20170502"]
    assert cities("20170501") == {"Lund": 4000} and cities("20170502") == {"Oslo": 3984, "Lund": 16}
    assert upkeep.refresh_cities(spark, table, old) == ["20170502"]
