"""Archives read back as they were written, by this reader and by plain gzip."""

import glob
import gzip
import hashlib

import pytest

from rivulet.llm import warc

# Made-up pages: copies, a short text, markup that looks like a record, nulls and a repeated row.
COPY = "<html>" + "copied é " * 200
PAGES = [
    (1, "http://a/1", COPY), (5, "http://a/5", COPY), (3, None, COPY), (None, "http://a/0", COPY),
    (7, "http://a/7", "short"), (8, "http://a/8", "short"), (9, "http://a/9", None), (10, "http://a/10", ""),
    (11, "http://a/\r\nX: 1", "WARC/1.1\r\n\r\n" * 100), (12, "u", "x" * 1000), (12, "u", "x" * 1000),
]
SCHEMA = "page_id long, url string, html string"


def archived(spark, path, rows=PAGES):
    pages = spark.createDataFrame([(*r, "z") for r in rows], SCHEMA + ", payload string")
    warc.write_warc(warc.with_revisits(pages), path)
    return warc.read_warc(spark, path).withColumn("page_id", warc.page_of("record_id")).withColumn("of", warc.page_of("refers_to"))


def test_round_trip(spark, tmp_out):
    got = archived(spark, f"{tmp_out}/warc").collect()
    want = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        ids = [p for p, _, other in PAGES if other == html and p is not None]
        refers = max(ids) if len(data) >= 1000 and max(ids) != page else None
        want.append((str(page), len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers, True, None if refers else data))
    found = [
        (str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.of, r.intact, None if r.payload is None else bytes(r.payload))
        for r in got
    ]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert {r.url for r in got if r.page_id == 11} == {"http://a/X: 1"}


def test_archives_are_plain_gzip_files(spark, tmp_out):
    archived(spark, f"{tmp_out}/warc")
    whole = b"".join(gzip.open(f).read() for f in glob.glob(f"{tmp_out}/warc/part-*"))
    assert whole.count(b"WARC-Record-ID: ") == len(PAGES)


def test_long_payload_continues():
    payload = bytes(range(256)) * 40
    members = list(warc.page_records(4, "u", payload, None, "2026-01-01T00:00:00Z", segment=1000))
    assert len(members) == 11 and all(m.endswith(warc.MEMBER_END.encode()) for m in members)
    [record] = warc.read_records(b"".join(members))
    assert record.payload() == payload and record.intact


def test_damage_is_noticed():
    archive = b"".join(warc.page_records(4, "u", b"some text", None, "d"))
    assert [r.intact for r in warc.read_records(archive)] == [True]
    # Made up: a record whose stated digest belongs to another block.
    fields = {"WARC-Type": "response", "WARC-Block-Digest": warc._digest(b"other")}
    assert [r.intact for r in warc.read_records(warc._member(fields, b"a\r\n\r\nb"))] == [False]
    for cut in (5, len(archive) // 2, len(archive) - 1):
        with pytest.raises(warc.BadArchive):
            list(warc.read_records(archive[:cut]))


def test_empty_table(spark, tmp_out):
    assert archived(spark, f"{tmp_out}/warc", []).collect() == []
