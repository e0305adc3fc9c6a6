"""The ``Person`` protocol-buffer message: decoding, field metadata and encoding.

``Person`` is a proto2 message with required ``name`` (string, field 1),
required ``id`` (int32, field 2) and optional ``email`` (string, field 3).

Decoding runs the protobuf runtime inside Arrow-batched UDFs (one Python call
per batch of payloads, never per row across the JVM boundary). Encoding needs
no Python at all: the wire format of three scalar fields is a concatenation of
tags, varints and UTF-8 bytes, built from Spark expressions.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

# Field metadata of Person: (number, name, full name), in field-number order.
PERSON_FIELDS = [
    (1, "name", "Person.name"),
    (2, "id", "Person.id"),
    (3, "email", "Person.email"),
]
PERSON_REQUIRED = ["name", "id"]

DECODED = StructType(
    [
        StructField("parsed", BooleanType()),
        StructField("name", StringType()),
        StructField("id", IntegerType()),
        StructField("email", StringType()),
        StructField("has_name", BooleanType()),
        StructField("has_id", BooleanType()),
        StructField("has_email", BooleanType()),
    ]
)

_DECODED_ARROW = pa.struct(
    [
        ("parsed", pa.bool_()),
        ("name", pa.string()),
        ("id", pa.int32()),
        ("email", pa.string()),
        ("has_name", pa.bool_()),
        ("has_id", pa.bool_()),
        ("has_email", pa.bool_()),
    ]
)

_PERSON_CLASS = None


def _person_class():
    """Build the message class from a descriptor defined in code (once per worker)."""
    global _PERSON_CLASS
    if _PERSON_CLASS is None:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

        field = descriptor_pb2.FieldDescriptorProto
        proto = descriptor_pb2.FileDescriptorProto(name="person.proto", syntax="proto2")
        msg = proto.message_type.add(name="Person")
        # Texts are read as lists: a later value replaces an earlier one, but each must be valid.
        msg.field.add(name="name", number=1, type=field.TYPE_STRING, label=field.LABEL_REPEATED)
        msg.field.add(name="id", number=2, type=field.TYPE_INT32, label=field.LABEL_OPTIONAL)
        msg.field.add(name="email", number=3, type=field.TYPE_STRING, label=field.LABEL_REPEATED)
        pool = descriptor_pool.DescriptorPool()
        pool.Add(proto)
        _PERSON_CLASS = message_factory.GetMessageClass(pool.FindMessageTypeByName("Person"))
    return _PERSON_CLASS


_NOT_PARSED = {"parsed": False, "name": None, "id": None, "email": None,
               "has_name": None, "has_id": None, "has_email": None}


def _decode_one(payload: bytes | None, person) -> dict | None:
    if payload is None:
        return None
    msg = person()
    try:
        msg.ParseFromString(payload)
    except Exception:
        return _NOT_PARSED
    names, emails, has_id = list(msg.name), list(msg.email), msg.HasField("id")
    # proto2 strings are not checked by the parser; bytes come back for invalid UTF-8.
    if any(isinstance(text, bytes) for text in (*names, *emails)):
        return _NOT_PARSED
    has_name, has_email = bool(names), bool(emails)
    name, email = names[-1] if names else None, emails[-1] if emails else None
    return {"parsed": True, "name": name, "id": msg.id if has_id else None, "email": email,
            "has_name": has_name, "has_id": has_id, "has_email": has_email}


@arrow_udf(DECODED)
def _decode_batch(payloads: pa.Array) -> pa.Array:
    person = _person_class()
    return pa.array([_decode_one(p, person) for p in payloads.to_pylist()], type=_DECODED_ARROW)


# Marked non-deterministic only so that the optimiser never copies the call into a
# pushed-down filter: each payload is then parsed exactly once per plan.
_DECODE_ONCE = _decode_batch.asNondeterministic()


def decode_person(value: Column | str) -> Column:
    """Parse each payload as one ``Person`` (no length prefix).

    Returns ``struct(parsed, name, id, email, has_name, has_id, has_email)``.
    A payload that is truncated, has a bad wire type or invalid UTF-8, in a replaced
    value too, gives ``parsed = false``; a repeated field keeps its last value and unknown fields
    are skipped. A null payload gives null.
    """
    return _DECODE_ONCE(F.col(value) if isinstance(value, str) else value)


def _varint_sql(x: str) -> str:
    """SQL for the protocol-buffer varint of the 64-bit value ``x`` (negative values as two's complement).

    One ``transform`` over the byte positions: each byte holds 7 bits, with the
    high bit set while more bits follow. A single small expression keeps the
    generated code compact.
    """
    size = " + ".join(f"(CASE WHEN {x} >= {1 << (7 * k)} THEN 1 ELSE 0 END)" for k in range(1, 9))
    count = f"(CASE WHEN {x} < 0 THEN 10 ELSE 1 + {size} END)"
    byte = (f"(shiftrightunsigned({x}, i * 7) & 127) | "
            f"(CASE WHEN i < 9 AND shiftrightunsigned({x}, (i + 1) * 7) != 0 THEN 128 ELSE 0 END)")
    return f"unhex(array_join(transform(sequence(0, {count} - 1), i -> lpad(hex({byte}), 2, '0')), ''))"


def _length_delimited_sql(tag: str, text: str) -> str:
    data = f"encode({text}, 'UTF-8')"
    return f"concat(unhex('{tag}'), {_varint_sql(f'CAST(octet_length({data}) AS BIGINT)')}, {data})"


def encode_person(name: str = "name", id_: str = "id", email: str = "email") -> Column:
    """Serialise a Person from the named columns with its present fields in field-number order.

    ``0A len name``, ``10 varint(id)``, then ``1A len email`` only when email is
    not null (an empty email gives ``1A 00``).
    """
    n, i, e = (f"`{c}`" for c in (name, id_, email))
    head = f"concat({_length_delimited_sql('0A', n)}, unhex('10'), {_varint_sql(f'CAST({i} AS BIGINT)')})"
    return F.expr(f"CASE WHEN {e} IS NULL THEN {head} ELSE concat({head}, {_length_delimited_sql('1A', e)}) END")
