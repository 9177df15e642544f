"""Web archives (WARC): writing, normalising and reading.

An archive may be compressed as a single gzip stream over the whole file, which
can only be read from its beginning. The normaliser inflates such a stream
once, rewrites every record as a gzip member of its own, and writes a sidecar
index with each record's offset and length, so that any record can be read by
itself afterwards.

Files are written by the tasks of a job, through Arrow's file systems, below a
folder that all executors share. Each is written under a name of its attempt
and renamed when it is complete, so a task that runs again replaces its file.
Records stream through; a task holds one record's payload at a time.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import discard, materialize, scratch_path, store, track

#: Smaller payloads are always stored in full.
LEAST_SHARED = 100
CHUNK = 1 << 18


def file_system(url: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system and the path in it of a URL or a local path."""
    return pa.fs.FileSystem.from_uri(url if "://" in url or url.startswith("file:") else f"file://{url}")


class _Replacing:
    """A file that appears under its name only once it is written completely."""

    def __init__(self, url: str):
        self.fs, self.path = file_system(url)
        self.own = f"{self.path}.{uuid.uuid4().hex}"

    def __enter__(self):
        self.fs.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.out = self.fs.open_output_stream(self.own, compression=None)
        return self.out

    def __exit__(self, failed, *_):
        self.out.close()
        if failed is None:
            self.fs.move(self.own, self.path)
        else:
            self.fs.delete_file(self.own)


def record(kind: str, uri: str, record_id: str, payload: bytes, digest: str, size: int, refers_to: str | None = None) -> bytes:
    """A WARC record; a revisit names the record that has its payload."""
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{record_id}>"), ("WARC-Target-URI", uri),
            ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("X-Payload-Length", str(size))]
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head += [("Content-Type", "text/html"), ("Content-Length", str(len(payload)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + payload + b"\r\n\r\n"


def read_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """The headers, the payload and all bytes of the next record; None at the end."""
    lines = [stream.readline()]
    if not lines[0]:
        return None
    if not lines[0].startswith(b"WARC/"):
        raise ValueError("no WARC record where one should begin")
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    headers = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines[1:-1])
    payload = stream.read(int(headers["Content-Length"]))
    end = stream.read(4)
    if len(payload) < int(headers["Content-Length"]) or end != b"\r\n\r\n":
        raise ValueError("a WARC record is cut short")
    return headers, payload, b"".join([*lines, payload, end])


class Inflated(io.RawIOBase):
    """The content of a gzip file, of one member or several, read once from start to end."""

    def __init__(self, source):
        self.source, self.engine, self.ready, self.rest = source, zlib.decompressobj(31), b"", b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.ready:
            if self.engine.eof:
                self.rest = self.engine.unused_data or self.source.read(CHUNK)
                if not self.rest:
                    return 0
                self.engine = zlib.decompressobj(31)
            else:
                self.rest = self.engine.unconsumed_tail or self.source.read(CHUNK)
                if not self.rest:
                    raise EOFError("a gzip stream is cut short")
            self.ready = self.engine.decompress(self.rest, CHUNK)
        n = min(len(buffer), len(self.ready))
        buffer[:n], self.ready = self.ready[:n], self.ready[n:]
        return n


def normalize_archive(source: str, target: str) -> Iterator[tuple[int, int]]:
    """Rewrite ``source`` with one gzip member per record; yields each member's offset and length."""
    fs, path = file_system(source)
    with fs.open_input_stream(path, compression=None) as raw, _Replacing(target) as out:
        stream, offset = io.BufferedReader(Inflated(raw), CHUNK), 0
        while (found := read_record(stream)) is not None:
            engine = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = engine.compress(found[2]) + engine.flush()
            out.write(member)
            yield offset, len(member)
            offset += len(member)


def _batch(rows: list, names: list[str], types: list) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, payload, digest, refers_to)`` as archives of
    one gzip stream each, one per partition. Returns their ``path`` and
    ``records``; the files are written when the result is computed."""
    def run(batches):
        from pyspark import TaskContext

        path, records = f"{folder}/whole-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with _Replacing(path) as out:
            engine = zlib.compressobj(1, zlib.DEFLATED, 31)  # read only once
            for batch in batches:
                for page_id, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                    body = payload.as_py()
                    kept = body if not refers_to.is_valid else b""
                    out.write(engine.compress(record(
                        "revisit" if refers_to.is_valid else "response", quote(url.as_py() or "", safe=":/?#[]@!$&'()*+,;=%"),
                        str(page_id.as_py()), kept, digest.as_py(), len(body), refers_to.is_valid and str(refers_to.as_py()) or None)))
                    records += 1
            out.write(engine.flush())
        yield _batch([(path, records)], ["path", "records"], [pa.string(), pa.int64()])

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, "path string, records long")


def normalize_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Normalise every archive of ``paths(path)`` into ``folder``, with a sidecar
    index ``<archive>.idx`` of ``offset<TAB>length`` lines beside each. Returns
    ``path`` and ``index``; the files are written when the result is computed."""
    def run(batches):
        for batch in batches:
            for source in batch.column(0).to_pylist():
                target = f"{folder}/{source.rpartition('/')[2].removeprefix('whole-')}"
                with _Replacing(f"{target}.idx") as index:
                    for offset, length in normalize_archive(source, target):
                        index.write(f"{offset}\t{length}\n".encode())
                yield _batch([(target, f"{target}.idx")], ["path", "index"], [pa.string(), pa.string()])

    return paths.select("path").mapInArrow(run, "path string, index string")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives ``(path, index)``, each read by its
    index entry: ``record_id, record_type, refers_to, payload_bytes,
    payload_digest``. Responses are measured and hashed anew; a payload that
    doesn't match its record's digest raises an error."""
    names = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
    bare = lambda urn: urn and urn.removeprefix("<urn:page:").removesuffix(">")

    def run(batches):
        for batch in batches:
            for path, index in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                (fs, at), (index_fs, index_at) = file_system(path), file_system(index)
                rows = []
                with fs.open_input_file(at) as archive, index_fs.open_input_stream(index_at, compression=None) as entries:
                    for entry in io.BufferedReader(entries):
                        offset, length = map(int, entry.split(b"\t"))
                        archive.seek(offset)
                        headers, payload, _ = read_record(io.BytesIO(zlib.decompress(archive.read(length), 31)))
                        digest, size = headers["WARC-Payload-Digest"].removeprefix("sha256:"), int(headers["X-Payload-Length"])
                        if headers["WARC-Type"] == "response":
                            if hashlib.sha256(payload).hexdigest() != digest:
                                raise ValueError(f"{path}, offset {offset}: the payload doesn't match its digest")
                            size = len(payload)
                        rows.append((bare(headers["WARC-Record-ID"]), headers["WARC-Type"], bare(headers.get("WARC-Refers-To")), size, digest))
                        if len(rows) == 5000:
                            yield _batch(rows, names, types)
                            rows = []
                yield _batch(rows, names, types)

    return archives.select("path", "index").mapInArrow(
        run, "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string")


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` of ``pages(page_id, url,
    html)``: of pages with equal payloads of at least ``LEAST_SHARED`` bytes,
    all but the smallest ``page_id`` refer to that one."""
    read = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
                        ).withColumn("digest", F.sha2("payload", 256))
    first = (read.where((F.length("payload") >= LEAST_SHARED) & F.col("page_id").isNotNull()).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    return read.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to web archives, normalise them and
    read them back: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    A null page is stored with an empty payload. Repeated rows each get a
    record; rows that repeat the id of a response are responses too. Other
    columns are not read. The normalised archives stay in ``folder`` if one is
    given, else they are removed with the steps between.
    """
    spark: SparkSession = pages.sparkSession
    work = scratch_path(spark, "warc")
    kept = folder or f"{work}/archives"
    whole, whole_path = store(write_archives(with_revisits(pages), f"{work}/whole"))
    track(f"{work}/whole")
    # One archive per task: their number is that of the partitions before.
    one_each = lambda paths: paths.repartition(max(1, paths.count()), "path")
    archives, archives_path = store(normalize_archives(one_each(whole), kept))
    kind = pages.schema["page_id"].dataType
    result = materialize(read_archives(one_each(archives)).select(
        F.col("record_id").try_cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast(kind).alias("refers_to")))
    if folder is None:
        track(kept)
        discard(spark, kept)
    discard(spark, f"{work}/whole", whole_path, archives_path)
    return result
