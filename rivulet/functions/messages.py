"""Encoding and decoding protocol-buffer messages of any type, given by its definition.

A definition is a serialised ``FileDescriptorSet``, as ``protoc --descriptor_set_out`` writes it;
:func:`define` makes one from field lists. Records are structs: nested messages are structs
inside them, repeated fields arrays and enumerations their names. Absent fields are null,
which differs from a present empty string or 0. Map fields, groups and types that contain
themselves have no such struct and are refused.

The protobuf runtime works on Arrow batches inside the tasks; every worker builds a type's
classes once.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import pyarrow as pa
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.message import DecodeError
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MALFORMED, MISSING_REQUIRED = "malformed", "missing_required"

_Field = descriptor_pb2.FieldDescriptorProto
_SCALARS: dict[int, DataType] = {
    _Field.TYPE_DOUBLE: DoubleType(), _Field.TYPE_FLOAT: FloatType(), _Field.TYPE_BOOL: BooleanType(),
    _Field.TYPE_INT32: IntegerType(), _Field.TYPE_SINT32: IntegerType(), _Field.TYPE_SFIXED32: IntegerType(),
    _Field.TYPE_INT64: LongType(), _Field.TYPE_SINT64: LongType(), _Field.TYPE_SFIXED64: LongType(),
    _Field.TYPE_UINT32: LongType(), _Field.TYPE_FIXED32: LongType(),
    _Field.TYPE_UINT64: DecimalType(20, 0), _Field.TYPE_FIXED64: DecimalType(20, 0),
    _Field.TYPE_STRING: StringType(), _Field.TYPE_ENUM: StringType(), _Field.TYPE_BYTES: BinaryType(),
}


def define(**messages: list[tuple[str, str, str, int]]) -> bytes:
    """A definition of proto2 messages from their fields: (label, type, name, number).

    ``define(User=[("required", "string", "name", 1)])``. The type is a scalar's name or that of
    another message defined along with it.
    """
    file = descriptor_pb2.FileDescriptorProto(name="defined.proto", syntax="proto2")
    for name, fields in messages.items():
        message = file.message_type.add(name=name)
        for label, kind, field, number in fields:
            added = message.field.add(name=field, number=number, label=_Field.Label.Value(f"LABEL_{label.upper()}"))
            if kind in messages:
                added.type, added.type_name = _Field.TYPE_MESSAGE, f".{kind}"
            else:
                added.type = _Field.Type.Value(f"TYPE_{kind.upper()}")
    return descriptor_pb2.FileDescriptorSet(file=[file]).SerializeToString()


@functools.lru_cache(maxsize=64)
def _message_class(definition: bytes, name: str) -> type:
    pool = descriptor_pool.DescriptorPool()
    for file in descriptor_pb2.FileDescriptorSet.FromString(definition).file:
        pool.Add(file)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName(name))


def _struct_of(descriptor, outer: tuple[str, ...] = ()) -> StructType:
    if descriptor.full_name in outer:
        raise ValueError(f"{descriptor.full_name} contains itself and has no struct")
    fields = []
    for field in descriptor.fields:
        if field.type == _Field.TYPE_GROUP or field.message_type and field.message_type.GetOptions().map_entry:
            raise ValueError(f"{field.full_name}: maps and groups are not supported")
        inner = _SCALARS.get(field.type) or _struct_of(field.message_type, (*outer, descriptor.full_name))
        fields.append(StructField(field.name, ArrayType(inner) if field.is_repeated else inner))
    return StructType(fields)


@dataclass(frozen=True)
class MessageType:
    """A message type: its definition and full name."""

    definition: bytes
    name: str

    @property
    def descriptor(self):
        return _message_class(self.definition, self.name).DESCRIPTOR

    def struct(self) -> StructType:
        """The Spark type of the message's records."""
        return _struct_of(self.descriptor)


def _scalar_in(field, value):
    return int(value) if field.type in (_Field.TYPE_UINT64, _Field.TYPE_FIXED64) else value


def _fill(message, record: dict) -> None:
    """Set the fields of ``message`` that are not null in ``record``."""
    for field in message.DESCRIPTOR.fields:
        value = record.get(field.name)
        if value is None:
            continue
        if field.message_type is None:
            if field.is_repeated:
                getattr(message, field.name).extend([_scalar_in(field, v) for v in value])
            elif field.type == _Field.TYPE_ENUM:
                setattr(message, field.name, field.enum_type.values_by_name[value].number)
            else:
                setattr(message, field.name, _scalar_in(field, value))
        elif field.is_repeated:
            for item in value:
                _fill(getattr(message, field.name).add(), item or {})
        else:
            getattr(message, field.name).SetInParent()
            _fill(getattr(message, field.name), value)


def _text(value: str | bytes) -> str:
    # The runtime hands proto2 strings that are no valid UTF-8 over as bytes.
    return value if isinstance(value, str) else value.decode("utf-8")


def _record(message) -> dict:
    """The present fields of a message; absent repeated fields are empty."""
    record = {}
    for field in message.DESCRIPTOR.fields:
        if not field.is_repeated and not message.HasField(field.name):
            continue
        value = getattr(message, field.name)
        if field.message_type is not None:
            convert = _record
        elif field.type == _Field.TYPE_ENUM:
            convert = lambda number, names=field.enum_type.values_by_number: names[number].name
        elif field.type == _Field.TYPE_STRING:
            convert = _text
        else:
            convert = None
        if field.is_repeated:
            record[field.name] = [convert(v) for v in value] if convert else list(value)
        else:
            record[field.name] = convert(value) if convert else value
    return record


def encode_message(record: Column | str, kind: MessageType) -> Column:
    """Serialise struct ``record``: present fields in field-number order, without a length prefix.

    Null if the record is null or lacks a required field, also one of a nested message.
    """

    @arrow_udf(BinaryType())
    def encode(records: pa.Array) -> pa.Array:
        make = _message_class(kind.definition, kind.name)

        def one(values: dict | None) -> bytes | None:
            if values is None:
                return None
            message = make()
            _fill(message, values)
            return message.SerializeToString(deterministic=True) if message.IsInitialized() else None

        return pa.array([one(r) for r in records.to_pylist()], pa.binary())

    return encode(F.col(record) if isinstance(record, str) else record)


def decode_message(payload: Column | str, kind: MessageType) -> Column:
    """Parse each payload as one message: ``struct(record, error)``.

    ``record`` is null where ``error`` is set: ``malformed`` for a payload that is cut off, has a
    bad wire type or invalid UTF-8, and ``missing_required`` for one without a required field. A
    repeated scalar keeps its last value, and unknown fields are skipped. A null payload gives null.
    """
    result = StructType([StructField("record", kind.struct()), StructField("error", StringType())])

    @arrow_udf(result)
    def decode(payloads: pa.Array) -> pa.Array:
        make = _message_class(kind.definition, kind.name)

        def one(data: bytes | None) -> dict | None:
            if data is None:
                return None
            message = make()
            try:
                message.ParseFromString(data)
                if not message.IsInitialized():
                    return {"record": None, "error": MISSING_REQUIRED}
                return {"record": _record(message), "error": None}
            except (DecodeError, UnicodeDecodeError):
                return {"record": None, "error": MALFORMED}

        return pa.array([one(p) for p in payloads.to_pylist()], to_arrow_type(result))

    # Marked so that the optimiser never parses a payload once for each field that is used.
    return decode.asNondeterministic()(F.col(payload) if isinstance(payload, str) else payload)


def set_fields(record: Column | str, kind: MessageType) -> Column:
    """The set fields of a record: array of (number, field, full_name, value), by field number.

    Values are text; nested messages and repeated fields are JSON. A repeated field without items
    is not set.
    """
    record = F.col(record) if isinstance(record, str) else record
    entries = []
    for field in sorted(kind.descriptor.fields, key=lambda f: f.number):
        value = record[field.name]
        is_set = F.size(value) > 0 if field.is_repeated else value.isNotNull()
        text = F.to_json(value) if field.is_repeated or field.message_type else value.cast("string")
        entries.append(F.when(is_set, F.struct(
            F.lit(field.number).alias("number"), F.lit(field.name).alias("field"),
            F.lit(field.full_name).alias("full_name"), text.alias("value"),
        )))
    return F.array_compact(F.array(*entries))
