r"""Web archives: writing pages as WARC records and reading archives back record by record.

Every record is a gzip member of its own, so a reader can start at any record whose place it
knows. The reader goes through an archive once from its start: it inflates a member piece by
piece, takes the block by the length that the record's header states, and verifies the digests.

A page whose payload another record holds already is a revisit: its record names that response
and keeps only the HTTP header. Payloads longer than a segment continue in records of their own.

Archives are written by Spark's text writer, which works on any file system that Spark
reaches and puts a separator after each record. The last byte of a gzip member is the top byte
of its length, which is 0 for a segment, so that byte is left to the separator.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import with_values

VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are always stored.
LEAST_REVISITED = 1000
SEGMENT = 8 << 20
CHUNK = 1 << 16
MEMBER_END = "\0"
ID = "<urn:page:{}>"


class BadArchive(ValueError):
    """An archive that breaks off or isn't framed as its headers say."""


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _member(fields: dict[str, object], block: bytes) -> bytes:
    lines = [VERSION, *(f"{name}: {value}" for name, value in fields.items()), f"Content-Length: {len(block)}", "", ""]
    deflate = zlib.compressobj(wbits=31)
    return deflate.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + deflate.flush()


def page_records(page: object, url: str | None, payload: bytes, refers_to: object, date: str, segment: int = SEGMENT) -> Iterator[bytes]:
    """The gzip members of one page: a response or revisit, and continuations of a long payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    name = ID.format("" if page is None else page)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c for c in url or "" if c >= " "),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": _digest(payload),
    }
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": ID.format(refers_to)}
    if len(block) > segment:
        fields["WARC-Segment-Number"] = 1
    yield _member(fields | {"WARC-Block-Digest": _digest(block[:segment])}, block[:segment])
    for number, start in enumerate(range(segment, len(block), segment), 2):
        part = block[start : start + segment]
        yield _member({
            "WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Date": date,
            "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number, "WARC-Block-Digest": _digest(part),
        }, part)


@dataclass
class Record:
    """A record with its whole block; ``intact`` tells whether every stated digest is right."""

    fields: dict[str, str]
    block: bytearray = field(default_factory=bytearray)
    intact: bool = True

    def payload(self) -> bytes:
        """What follows the HTTP header."""
        return bytes(self.block.partition(b"\r\n\r\n")[2])

    def stated_length(self) -> int:
        """The payload's length by the HTTP header; a revisit has no other trace of it."""
        for line in self.block.partition(b"\r\n\r\n")[0].split(b"\r\n"):
            name, _, value = line.partition(b":")
            if name.lower() == b"content-length":
                return int(value)
        return len(self.payload())


class _Member:
    """Bytes of one gzip member, inflated as they are asked for."""

    def __init__(self, archive: memoryview, start: int):
        self._archive, self._next = archive, start
        self._inflate = zlib.decompressobj(wbits=31)
        self._ready = bytearray()

    def _more(self) -> bool:
        if self._inflate.eof:
            return False
        if self._next >= len(self._archive):
            raise BadArchive("the archive ends within a record")
        chunk = self._archive[self._next : self._next + CHUNK]
        self._next += len(chunk)
        try:
            self._ready += self._inflate.decompress(chunk)
        except zlib.error as error:
            raise BadArchive(str(error)) from error
        return True

    def until(self, mark: bytes) -> bytes:
        seen = 0
        while (at := self._ready.find(mark, max(0, seen - len(mark)))) < 0:
            seen = len(self._ready)
            if not self._more():
                raise BadArchive("a record has no end of its header")
        return self.take(at + len(mark))

    def take(self, size: int) -> bytes:
        while len(self._ready) < size:
            if not self._more():
                raise BadArchive("a record is shorter than its stated length")
        taken = bytes(self._ready[:size])
        del self._ready[:size]
        return taken

    def end(self) -> int:
        """Where the next member starts."""
        while self._more():
            pass
        return self._next - len(self._inflate.unused_data)


def read_members(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and block of every record in turn."""
    view, at = memoryview(archive), 0
    while at < len(view):
        member = _Member(view, at)
        version, *lines = member.until(b"\r\n\r\n").decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise BadArchive("a record doesn't start with its version")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}
        block = member.take(int(fields["content-length"]))
        if member.take(4) != b"\r\n\r\n":
            raise BadArchive("a record is longer than its stated length")
        yield fields, block
        at = member.end()


def read_records(archive: bytes) -> Iterator[Record]:
    """Every record of an archive in turn, with its continuations joined on."""
    held: Record | None = None
    for fields, block in read_members(archive):
        if fields.get("warc-type") == "continuation" and held:
            held.block += block
        else:
            if held:
                yield _verified(held)
            held = Record(fields, bytearray(block))
        held.intact &= fields.get("warc-block-digest", _digest(block)) == _digest(block)
    if held:
        yield _verified(held)


def _verified(record: Record) -> Record:
    stated = record.fields.get("warc-payload-digest")
    if stated and record.fields["warc-type"] == "response":
        record.intact &= stated == _digest(record.payload())
    return record


def frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Rows in frames of some megabytes; a row's last value has most of its bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 100
        if size > SEGMENT:
            yield pd.DataFrame(held, columns=columns, dtype=object)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns, dtype=object)


def with_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", least: int = LEAST_REVISITED) -> DataFrame:
    """``pages`` with ``refers_to``: the largest id among equal payloads, null for that page itself.

    Payloads shorter than ``least`` bytes refer to none. Rows that share the largest id all keep
    their payload, and so do rows whose equals have no id.
    """
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    hashed = pages.drop("refers_to").withColumn("__digest", F.when(F.octet_length(payload) >= least, F.sha2(payload, 256)))
    copied = hashed.where("__digest IS NOT NULL").groupBy("__digest").agg(
        F.max(id_col).alias("__kept"), F.count("*").alias("__rows")
    ).where("__rows > 1")
    found = with_values(hashed, copied, "__digest", "__rows")
    refers = F.when(~F.col(id_col).eqNullSafe(F.col("__kept")), F.col("__kept"))
    return found.withColumn("refers_to", refers).drop("__digest", "__kept")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to archives below ``path``, one archive for each task.

    ``pages`` comes from :func:`with_revisits`. A null payload is an empty one, a null url is
    left blank, and pages with a null id get a record without one. Other columns are left behind.
    """
    rows = pages.select(
        F.col(id_col).cast("string").alias("page"), F.col(url_col).alias("url"), F.col(payload_col).alias("html"),
        F.col("refers_to").cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages = batch.astype(object).where(batch.notna(), None).itertuples(index=False)
            yield from frames(
                ((member[:-1],) for page, url, html, refers_to in pages
                 for member in page_records(page, url, (html or "").encode("utf-8", "surrogatepass"), refers_to, date)),
                ["member"],
            )

    members = rows.mapInPandas(write, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", MEMBER_END).text(path)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives below ``path``.

    Columns: ``record_id, record_type, url, refers_to, payload_bytes, payload_digest, intact,
    payload``. The digest is the bare SHA-1 in lower-case hex. A revisit has the length and digest
    of the payload that it leaves out. ``payload`` is null for revisits, and for all records
    without ``payloads``. An archive is read by one task and must fit into its memory; one that
    breaks off makes the job fail.
    """
    def row(record: Record) -> tuple:
        get = record.fields.get
        digest = (get("warc-payload-digest") or _digest(record.payload())).partition(":")[2]
        return (
            get("warc-record-id"), get("warc-type"), get("warc-target-uri") or None, get("warc-refers-to"),
            record.stated_length(), base64.b32decode(digest).hex(), record.intact,
            record.payload() if payloads and get("warc-type") != "revisit" else None,
        )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                yield from frames(map(row, read_records(archive)), columns)

    columns = ["record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest", "intact", "payload"]
    archives = spark.read.format("binaryFile").load(path).select("content")
    return archives.mapInPandas(
        read, "record_id string, record_type string, url string, refers_to string, payload_bytes long, "
        "payload_digest string, intact boolean, payload binary"
    )


def page_of(record_col: str) -> F.Column:
    """The id of the page that a record id stands for; null if it had none."""
    return F.expr(f"try_cast(regexp_extract({record_col}, '^<urn:page:(.*)>$', 1) AS BIGINT)")
