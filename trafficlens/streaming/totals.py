"""Totals per key that a stream keeps writing out.

Every micro-batch writes the totals it changed to ``<root>/batch_id=<n>``,
replacing that folder if the batch is run again after a failure. Totals only
grow, so a key's current value is its largest one, wherever that stands.

So that a stream can run for months, folders are merged once
``merge_after`` of them have piled up, into ``<root>/merged_to=<n>``. What a
merge replaces stays until the next merge: a reader that has just listed the
folders still finds them, and a batch that is run again finds the state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import discard, track

CHANGES, MERGED = "batch_id", "merged_to"


def complete_folders(spark: SparkSession, root: str, kind: str) -> list[int]:
    """The numbers of the completely written folders ``<root>/<kind>=<n>``, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(root)):
        return []
    found = [status.getPath() for status in fs.listStatus(path(root))]
    return sorted(int(folder.getName().split("=")[1]) for folder in found
                  if folder.getName().startswith(f"{kind}=") and fs.exists(path(folder, "_SUCCESS")))


class RunningTotals:
    """The totals in ``root``; ``schema`` names the keys and the totals.

    Folders that earlier runs of the program wrote are never removed. Those which
    nobody needs any more are listed by :meth:`outdated`."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, merge_after: int = 20):
        self.spark, self.root, self.keys, self.schema = spark, root.rstrip("/"), keys, schema
        self.merge_after = merge_after

    def _folder(self, kind: str, number: int) -> str:
        return f"{self.root}/{kind}={number}"

    def read(self, before: int | None = None) -> DataFrame:
        """The current totals, or those before the batch with the number ``before``."""
        merged, changes = (
            [n for n in complete_folders(self.spark, self.root, kind) if before is None or n < before]
            for kind in (MERGED, CHANGES))
        last = max(merged, default=-1)
        paths = [self._folder(MERGED, last)] if merged else []
        paths += [self._folder(CHANGES, n) for n in changes if n > last]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*paths)
        return rows.groupBy(*self.keys).agg(*(F.max(c).alias(c) for c in rows.columns if c not in self.keys))

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Store the totals that a micro-batch changed, and merge folders when it is time."""
        changed.write.mode("overwrite").parquet(track(self._folder(CHANGES, batch_id), lasting=True))
        last = max((n for n in complete_folders(self.spark, self.root, MERGED) if n < batch_id), default=-1)
        if sum(n > last for n in complete_folders(self.spark, self.root, CHANGES)) >= self.merge_after:
            replaced = self.outdated()
            self.read(batch_id + 1).write.mode("overwrite").parquet(track(self._folder(MERGED, batch_id), lasting=True))
            discard(self.spark, *replaced)

    def outdated(self) -> list[str]:
        """Folders whose totals the last merge holds as well."""
        merged = complete_folders(self.spark, self.root, MERGED)
        last = max(merged, default=-1)
        return ([self._folder(MERGED, n) for n in merged if n < last]
                + [self._folder(CHANGES, n) for n in complete_folders(self.spark, self.root, CHANGES) if n <= last])
