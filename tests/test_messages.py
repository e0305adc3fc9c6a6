"""Messages of several types against fixed bytes worked out by hand, and round trips."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rivulet.functions.messages import MALFORMED, MISSING_REQUIRED, MessageType, decode_message, define, encode_message, set_fields

TYPES = define(
    User=[("required", "string", "name", 1), ("optional", "int32", "favorite_number", 2), ("optional", "string", "favorite_color", 3)],
    Reply=[("required", "int64", "request_id", 1), ("repeated", "Answer", "answers", 2)],
    Answer=[("required", "string", "word", 1), ("optional", "int64", "count", 2)],
    Mixed=[("repeated", "uint64", "big", 5), ("optional", "sint32", "zigzag", 2), ("optional", "bytes", "raw", 3), ("optional", "Answer", "one", 4),
           ("optional", "double", "x", 1)],
)
USER, REPLY, MIXED = (MessageType(TYPES, n) for n in ("User", "Reply", "Mixed"))


def encoded(spark, kind, *records):
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(records)], f"i int, r {kind.struct().simpleString()}").coalesce(1)
    values = rows.select("i", "r", encode_message("r", kind).alias("value"))
    back = values.withColumn("back", decode_message("value", kind))
    out = back.orderBy("i").collect()
    for row in out:
        if row.value is not None:
            assert row.back.error is None and row.back.record == row.r
    return [None if row.value is None else bytes(row.value).hex() for row in out]


def test_fixed_bytes(spark):
    assert encoded(spark, USER, ("a", -1, None), ("", 0, ""), ("é", None, None), (None, 3, "x"), None) == [
        "0a016110ffffffffffffffffff01", "0a0010001a00", "0a02c3a9", None, None]
    assert encoded(spark, REPLY, (1, [("a", 3), ("b", None)]), (2**40, []), (1, [(None, 3)])) == [
        "080112050a0161100312030a0162", "08808080808020", None]
    assert encoded(spark, MIXED, ([Decimal(1), Decimal(2**64 - 1)], -1, b"\xff", ("w", None), 0.5), ([], None, None, None, None)) == [
        "09000000000000e03f10011a01ff22030a0177280128ffffffffffffffffff01", ""]


def test_bad_payloads(spark):
    payloads = {"0a0161": None, "0a05": MALFORMED, "0a01ff": MALFORMED, "1001": MISSING_REQUIRED, "0a01610a01627a0161": None, "0f": MALFORMED}
    rows = spark.createDataFrame([(p, bytearray.fromhex(p)) for p in payloads] + [("null", None)], "p string, value binary")
    got = {r.p: r.m for r in rows.select("p", decode_message("value", USER).alias("m")).collect()}
    assert got.pop("null") is None
    assert {p: m.error for p, m in got.items()} == payloads
    assert got["0a01610a01627a0161"].record.name == "b"


def test_set_fields(spark):
    row = spark.createDataFrame([((7, [("a", None)]),)], f"r {REPLY.struct().simpleString()}")
    assert [tuple(r) for r in row.select(F.inline(set_fields("r", REPLY))).collect()] == [
        (1, "request_id", "Reply.request_id", "7"), (2, "answers", "Reply.answers", '[{"word":"a"}]')]


def test_recursive_type_is_refused():
    with pytest.raises(ValueError):
        MessageType(define(Node=[("repeated", "Node", "children", 1)]), "Node").struct()
