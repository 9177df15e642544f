"""IP range table checks, flattening and address lookups over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators.iprange import flatten_ranges, lookup_city, validate_ranges
from trafficlens.tables import read_table


def ip_range_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_ranges(read_table(spark, base_dir, "ip_ranges"))


def ip_range_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return flatten_ranges(read_table(spark, base_dir, "ip_ranges")).select(
        "ip_start", "ip_end", "city")


def ip_city_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city of every distinct client address in the access table,
    resolved afresh from the range table."""
    ips = read_table(spark, base_dir, "access_facts").select("ip").distinct()
    return lookup_city(ips, flatten_ranges(read_table(spark, base_dir, "ip_ranges")))
