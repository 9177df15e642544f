"""Parquet tables whose parts are replaced in one step."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trafficlens.session import discard, track


class VersionedTable:
    """A table in parts, one for each value of ``key`` (such as a day).

    A batch of parts is written to a folder of its own,
    ``data/version=<token>/<key>=<value>``. A numbered manifest names the version
    that holds each part, and the highest number counts. A new manifest appears
    by one rename, so readers see all parts of a batch as they were or all of
    them replaced, wherever a run breaks off. Earlier versions and manifests stay,
    for rollback and for readers that began with them, until :meth:`remove_outdated`.

    ``within`` names columns that partition each part further. ``file_format`` may be
    ``text`` for a schema with one text column besides the partition columns.
    ``options`` go to the writer.
    """

    def __init__(self, root: str, schema: StructType, key: str = "day", within: tuple[str, ...] = (),
                 file_format: str = "parquet", options: dict[str, str] | None = None):
        self.root, self.schema, self.key = root.rstrip("/"), schema, key
        self.within, self.file_format, self.options = within, file_format, options or {}

    def _fs(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _manifests(self, spark: SparkSession) -> dict[int, int]:
        """The time at which each manifest was published, in milliseconds."""
        folder, fs = self._fs(spark, f"{self.root}/manifests")
        if not fs.exists(folder):
            return {}
        found = {status.getPath().getName(): status.getModificationTime() for status in fs.listStatus(folder)}
        return {int(name.removesuffix(".json")): time for name, time in sorted(found.items()) if name.endswith(".json")}

    def _versions(self, spark: SparkSession, number: int) -> dict[str, str]:
        """The version of each part in a manifest."""
        path, fs = self._fs(spark, f"{self.root}/manifests/{number}.json")
        stream = fs.open(path)
        try:
            return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _current(self, spark: SparkSession) -> tuple[int, dict[str, str]]:
        """Number of the last manifest (0 if there is none) and the version of each part."""
        last = max(self._manifests(spark), default=0)
        return last, self._versions(spark, last) if last else {}

    def _publish(self, spark: SparkSession, number: int, versions: dict[str, str]) -> None:
        """Make ``versions`` the manifest with this number."""
        draft, fs = self._fs(spark, f"{self.root}/manifests/_draft-{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(versions, sort_keys=True).encode()))
        out.close()
        manifest, _ = self._fs(spark, f"{self.root}/manifests/{number}.json")
        if fs.exists(manifest) or not fs.rename(draft, manifest):
            raise RuntimeError(f"another run published {manifest} meanwhile; publish again")
        track(f"{self.root}/manifests/{number}.json", lasting=True)

    def parts(self, spark: SparkSession) -> set[str]:
        """Values of the key that have rows."""
        return set(self._current(spark)[1])

    def versions(self, spark: SparkSession) -> dict[str, str]:
        """The version of each part, which changes whenever the part is replaced."""
        return self._current(spark)[1]

    def replace(self, df: DataFrame, parts: list[str]) -> str:
        """Make the table hold exactly ``df``'s rows for ``parts``, and its
        earlier rows for all others; returns the new version of these parts."""
        spark = df.sparkSession
        number, versions = self._current(spark)
        token = uuid.uuid4().hex
        written = f"{self.root}/data/version={token}"
        track(written, lasting=True)
        (df.where(F.col(self.key).isin(parts)).write.mode("errorifexists").format(self.file_format)
         .options(**self.options).partitionBy(self.key, *self.within).save(written))
        versions = {part: version for part, version in versions.items() if part not in parts}
        for part in parts:
            folder, fs = self._fs(spark, f"{written}/{self.key}={part}")
            if fs.exists(folder):
                versions[part] = token
                track(f"{written}/{self.key}={part}", lasting=True)
        self._publish(spark, number + 1, versions)
        return token

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole table (empty when nothing was published yet)."""
        _, versions = self._current(spark)
        if not versions:
            return spark.createDataFrame([], self.schema)
        data = f"{self.root}/data"
        return (spark.read.format(self.file_format).schema(self.schema).option("basePath", data)
                .load([f"{data}/version={version}/{self.key}={part}" for part, version in sorted(versions.items())])
                .select(*self.schema.fieldNames()))

    def files(self, spark: SparkSession) -> dict[str, list[int]]:
        """The sizes in bytes of each part's data files in use, from the file system alone."""
        sizes = {}
        for part, version in self._current(spark)[1].items():
            folder, fs = self._fs(spark, f"{self.root}/data/version={version}/{self.key}={part}")
            found, listed = [], fs.listFiles(folder, True)
            while listed.hasNext():
                status = listed.next()
                if not status.getPath().getName().startswith(("_", ".")):
                    found.append(status.getLen())
            sizes[part] = found
        return sizes

    def outdated(self, spark: SparkSession, keep_seconds: float) -> list[str]:
        """Paths that nobody needs: manifests replaced longer ago than ``keep_seconds``, and
        stored parts of that age which no other manifest names, those of broken-off runs
        included. The limit has to exceed the longest time that a run or a reader takes."""
        oldest = spark.sparkContext._jvm.System.currentTimeMillis() - keep_seconds * 1000
        manifests = self._manifests(spark)
        numbers = sorted(manifests)
        old = [n for n, following in zip(numbers, numbers[1:], strict=False) if manifests[following] <= oldest]
        used = {(version, part) for n in numbers if n not in old for part, version in self._versions(spark, n).items()}
        paths = [f"{self.root}/manifests/{n}.json" for n in old]
        data, fs = self._fs(spark, f"{self.root}/data")
        for written in fs.listStatus(data) if fs.exists(data) else ():
            name = written.getPath().getName()
            version = name.removeprefix("version=")
            if written.getModificationTime() > oldest or not name.startswith("version="):
                continue
            if not any(v == version for v, _ in used):
                paths.append(f"{self.root}/data/{name}")
                continue
            parts = [status.getPath().getName() for status in fs.listStatus(written.getPath())]
            paths += [f"{self.root}/data/{name}/{part}" for part in parts if part.startswith(f"{self.key}=")
                      and (version, part.removeprefix(f"{self.key}=")) not in used]
        return paths

    def remove_outdated(self, spark: SparkSession, keep_seconds: float) -> list[str]:
        """Remove outdated paths that this process wrote. Those of earlier runs are
        returned, for whoever looks after the table to remove."""
        return discard(spark, *self.outdated(spark, keep_seconds))
