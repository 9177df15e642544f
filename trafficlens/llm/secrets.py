"""Finding credentials in text.

Three patterns state well-known forms: assignments to words such as
``password``, access keys and long hexadecimal strings. Beyond them, a string
counts as a secret if it stands near a sensitive word and is new to a
compressor: zstandard, primed with a dictionary of identifiers, packs the
surrounding text with and without the candidate, and the difference tells how
many bytes the candidate adds. Names, paths and words repeat what the
dictionary or the surroundings hold and add little; random strings cost nearly
their length. In ``name=value`` the name belongs to the surroundings. The body
of a private key between its BEGIN and END marks is always a secret, as a whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")

#: Words that make a nearby string suspicious.
SENSITIVE = re.compile(r"auth|bearer|cert|credential|key|passphrase|passw|private|pwd|secret|session|signature|token", re.I | re.A)
#: A candidate: one long string with letters and digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
#: A part of a candidate between equals signs, with its padding, and the fewest characters of a value.
PART, SHORTEST_VALUE = re.compile(r"[^=]+(?:=+\Z)?"), 12
#: What may stand between the lines of a key: white space, also escaped, quotes, marks of quoted or commented lines.
_GAP = r"(?:\\[nrt]|\s\+\s|-(?!-)|[^A-Za-z0-9+/\\=-])"
#: A header line between the mark and the key. It ends with its line, at the next mark or where a key begins.
_HEADER = rf"{_GAP}{{0,40}}+[A-Za-z-]++:\x20(?:(?!-----|[A-Za-z0-9+/]{{48}})[^\n\\])*+"
#: A private key; group 1 is its body, the short last line included.
PRIVATE_KEY = re.compile(
    rf"-----BEGIN (?=[A-Z0-9 ]*PRIVATE KEY)[A-Z0-9 ]*+-----(?:{_HEADER})*+{_GAP}{{0,40}}"
    rf"([A-Za-z0-9+/]{{16,}}={{0,2}}(?:{_GAP}{{1,40}}[A-Za-z0-9+/]{{16,}}={{0,2}})*"
    rf"(?:{_GAP}{{1,40}}=?[A-Za-z0-9+/]{{1,15}}={{0,2}}(?={_GAP}{{0,40}}(?:-----END|=|\Z)))?)")
#: Characters on each side that count as surroundings, and of a name joined to its value.
NEARBY, LONGEST_NAME = 48, 256
#: Bytes added for each character from which a candidate is incompressible.
NOVELTY = 0.7

IDENTIFIERS = """access account address admin app application archive array auth backup base64 bearer bool branch
bucket buffer build bytes cache callback certificate char class client cluster commit config configuration connection
const container content context cookie count create credentials data database debug default delete deploy device digest
directory docker document domain double download email enable encoding endpoint environment error event exception
export field file filename filter final float folder format function gateway github global group handler hash header
host http https image import index info input insert install instance int integer interface internal item json key
label language length level library license limit list local localhost location log login long main manager message
metadata method model module name namespace network node null number object option order origin output package page
parameter parent parse password path payload permission pipeline platform plugin pointer policy port prefix primary
private process production profile project property protocol provider proxy public query queue random range read
record reference region release remote repository request resource response result return role root route schema
script search secondary secret secure select self server service session setting signature size socket source stage
staging static status storage stream string struct suffix system table tag target task template test text thread
timeout timestamp title token type unicode update upload uri url user username utf8 uuid value variable vector
version view void web webhook window worker workspace write www yaml
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ""".encode()


class Novelty:
    """How many bytes a string adds to its surroundings when compressed."""

    def __init__(self, identifiers: bytes = IDENTIFIERS):
        primer = zstandard.ZstdCompressionDict(identifiers, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.pack = zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False).compress

    def added(self, before: str, string: str, after: str) -> float:
        """Bytes added per character of ``string``."""
        around = (before + "\n" + after).encode()
        return (len(self.pack(around + string.encode())) - len(self.pack(around))) / len(string)


def values(candidate: re.Match) -> list[tuple[int, int]]:
    """The spans to measure: of ``name=value`` the parts that are long enough and
    have letters and digits, or else the whole candidate."""
    string, at = candidate[0], candidate.start()
    if "=" not in string.rstrip("="):
        return [candidate.span()]
    parts = [(at + m.start(), at + m.end()) for m in PART.finditer(string)
             if len(m[0]) >= SHORTEST_VALUE and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    return parts or [candidate.span()]


def find_spans(text: str, novelty: Novelty) -> Iterator[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret in a text, kinds as in ``KINDS``."""
    known = []
    lowered = text.lower()
    if any(word in lowered for word in ("passw", "secret", "token", "api")):
        known += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        known += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    known += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "PRIVATE KEY" in text:
        known += [(m.start(1), 3, m.end(1)) for m in PRIVATE_KEY.finditer(text)]
    yield from known
    starts = sorted(a for a, _, _ in known)
    reach = list(accumulate((b for _, _, b in sorted(known)), max))  # how far the first spans extend
    for m in CANDIDATE.finditer(text):
        for start, end in values(m):
            earlier = bisect_left(starts, end)
            if earlier and reach[earlier - 1] > start:
                continue
            before, after = text[max(0, m.start() - NEARBY, start - LONGEST_NAME):start], text[end:end + NEARBY]
            if (SENSITIVE.search(before) or SENSITIVE.search(after)) and novelty.added(before, text[start:end], after) >= NOVELTY:
                yield start, 3, end


def scan(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with ``secrets``, an array of ``(kind, start, end)``
    ordered by start, then kind; positions count characters, the end exclusive.

    The text is kept and null counts as empty. Repeated rows each get a row;
    other columns are not read.
    """
    def run(batches):
        novelty = Novelty()
        for batch in batches:
            found = [sorted(find_spans(text.as_py(), novelty)) if text.is_valid else [] for text in batch.column(1)]
            spans = pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found],
                             pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of secrets per document: ``doc_id, n_assign,
    n_access, n_hex, n_novel, base_sha256, spans``. ``base_sha256`` is the hash
    of the spans of the three patterns, written as in ``spans``."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda name: F.size(F.filter("secrets", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return scan(docs).select("doc_id", *[count(k) for k in KINDS], F.sha2(written(base), 256).alias("base_sha256"),
                             written(F.col("secrets")).alias("spans"))


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and
    columns stay, and ``n_chars``, if there is one, follows the new text."""
    place = docs.schema.fieldNames().index("text")

    def run(batches):
        novelty = Novelty()
        for batch in batches:
            texts = []
            for text in batch.column(place):
                text, out, at = text.as_py(), [], 0
                for start, _, end in sorted(find_spans(text, novelty)) if text else ():
                    if end > at:
                        out += [text[at:start], mask] if start >= at else []
                        at = end
                texts.append("".join([*out, text[at:]]) if out else text)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    cleaned = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_chars").isNotNull(), F.length("text"))
        cleaned = cleaned.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return cleaned
