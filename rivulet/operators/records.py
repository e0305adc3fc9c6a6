"""Typed records: Person messages from the log and User records for Avro files."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.messages import MessageType, encode_message, set_fields
from rivulet.functions.protobuf import PERSON_FIELDS, decode_person, encode_person

KEY = ["topic", "partition", "offset"]

# Avro schema of the User record: name required; the optional fields are unions
# with null second and no default.
USER_AVRO_SCHEMA = json.dumps(
    {
        "namespace": "example.avro",
        "type": "record",
        "name": "User",
        "fields": [
            {"name": "name", "type": "string"},
            {"name": "favorite_number", "type": ["int", "null"]},
            {"name": "favorite_color", "type": ["string", "null"]},
        ],
    }
)
USER_FIELDS = ["name", "favorite_number", "favorite_color"]
USER_REQUIRED = ["name"]

# Spark's Avro file format, addressed by class name where the short name is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def missing_fields(required: Sequence[str], present: dict[str, Column]) -> Column:
    """Array of the required fields that are absent, in the given order (empty when none)."""
    return F.array_compact(F.array(*[F.when(~present[f], F.lit(f)) for f in required]))


def decoded_people(log: DataFrame, topic: str = "people") -> DataFrame:
    """Person payloads of ``topic`` decoded: ``(topic, partition, offset, timestamp, p)``.

    Tombstones are skipped. ``p`` is the struct of :func:`decode_person`.
    """
    return log.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(
        *KEY, "timestamp", decode_person("value").alias("p")
    )


def person_errors(decoded: DataFrame) -> DataFrame:
    """Decoded people with an error column: ``malformed``, ``missing_required`` or null.

    ``(topic, partition, offset, name, id, email, error)``; the fields are null
    unless the message decodes without error.
    """
    p = F.col("p")
    error = (
        F.when(~p["parsed"], F.lit("malformed"))
        .when(~(p["has_name"] & p["has_id"]), F.lit("missing_required"))
    )
    ok = error.isNull()
    return decoded.select(
        *KEY,
        F.when(ok, p["name"]).alias("name"),
        F.when(ok, p["id"]).alias("id"),
        F.when(ok, p["email"]).alias("email"),
        error.alias("error"),
    )


def person_validation(decoded: DataFrame) -> DataFrame:
    """Required-field check per message: ``(topic, partition, offset, parsed, missing, valid)``.

    ``missing`` lists absent required fields in field order, null when the
    message does not parse.
    """
    p = F.col("p")
    missing = F.when(
        p["parsed"], missing_fields(["name", "id"], {"name": p["has_name"], "id": p["has_id"]})
    )
    return decoded.select(
        *KEY,
        p["parsed"].alias("parsed"),
        missing.alias("missing"),
        (p["parsed"] & (F.size(missing) == 0)).alias("valid"),
    )


def person_field_list(decoded: DataFrame) -> DataFrame:
    """Set fields of each fully valid message with their metadata.

    ``(topic, partition, offset, number, field, full_name, value)``; the value is
    text (the id in signed decimal). A message without email gives two rows.
    """
    p = F.col("p")
    valid = decoded.where(p["parsed"] & p["has_name"] & p["has_id"])
    values = {"name": p["name"], "id": p["id"].cast("string"), "email": p["email"]}
    present = {"name": F.lit(True), "id": F.lit(True), "email": p["has_email"]}
    entries = [
        F.when(present[name], F.struct(
            F.lit(number).alias("number"), F.lit(name).alias("field"),
            F.lit(full).alias("full_name"), values[name].alias("value"),
        ))
        for number, name, full in PERSON_FIELDS
    ]
    return valid.select(*KEY, F.inline(F.array_compact(F.array(*entries))))


def merge_people(decoded: DataFrame) -> DataFrame:
    """Apply partial Person updates in log order to get each person's record.

    Every parsed message with an id counts, with or without name. Per id, a field
    set in a later message (order: timestamp, partition, offset) overwrites the
    value; unset fields leave it. ``max_by`` over the order of the messages that
    set each field does this as one partial aggregate, so even a very busy id
    is combined on the map side.

    Returns ``(id, name, email, updates, last_partition, last_offset)``.
    """
    p = F.col("p")
    usable = decoded.where(p["parsed"] & p["has_id"])
    order = F.struct("timestamp", "partition", "offset")
    return usable.groupBy(p["id"].alias("id")).agg(
        F.max_by(p["name"], F.when(p["has_name"], order)).alias("name"),
        F.max_by(p["email"], F.when(p["has_email"], order)).alias("email"),
        F.count(F.lit(1)).alias("updates"),
        F.max_by(F.struct("partition", "offset"), order).alias("last"),
    ).select("id", "name", "email", "updates",
             F.col("last.partition").alias("last_partition"), F.col("last.offset").alias("last_offset"))


def encode_people(people: DataFrame) -> DataFrame:
    """Person messages of records with a name: ``(id, value, size)``."""
    named = people.where(F.col("name").isNotNull())
    value = encode_person("name", "id", "email")
    return named.select("id", value.alias("value")).select(
        "id", "value", F.octet_length("value").cast("int").alias("size")
    )


def user_required_check(users: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Required-field check of User records: ``(record_id, missing, valid)``.

    Only ``name`` is required; an empty or blank name is present.
    """
    missing = missing_fields(USER_REQUIRED, {f: F.col(f).isNotNull() for f in USER_REQUIRED})
    return users.select(id_col, missing.alias("missing"), (F.size(missing) == 0).alias("valid"))


def write_avro(df: DataFrame, path: str, schema: str) -> None:
    """Write the fields of an Avro record schema as container files that carry the schema.

    Rows with null in a field that the schema requires make the job fail.
    """
    fields = [f["name"] for f in json.loads(schema)["fields"]]
    df.select(*fields).write.format(AVRO_FORMAT).option("avroSchema", schema).save(path)


def read_avro(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Avro containers under ``schema``, which may be newer than the one they were written with.

    Fields that it lacks are skipped, new ones get their default, and numbers are widened.
    """
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema).load(path)


def write_users_avro(users: DataFrame, path: str, rejects_path: str) -> None:
    """Write User records to Avro container files with the User schema.

    Records without a name cannot be written and go to ``rejects_path`` (parquet)
    instead; all others are written unchanged, duplicates included.
    """
    fields = users.select(*USER_FIELDS)
    fields.where(F.col("name").isNull()).write.parquet(rejects_path)
    write_avro(fields.where(F.col("name").isNotNull()), path, USER_AVRO_SCHEMA)


def read_users_avro(spark, path: str) -> DataFrame:
    """Read User Avro containers against the User reader schema."""
    return read_avro(spark, path, USER_AVRO_SCHEMA)


PEOPLE = "id int, name string, email string, updates long, last_partition int, last_offset long"


def upsert_people(table: DataFrame, updates: DataFrame) -> DataFrame:
    """The result of :func:`people_after` without its last column."""
    return people_after(table, updates).drop("change")


def people_after(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold merged updates (from later messages) into an existing person table.

    Both sides have the columns of :func:`merge_people`. A field set in the
    updates overwrites the table's value, an unset one keeps it; update counts
    add up and the last message moves to the updates' last one. The two sides
    are joined on ``id`` with a shuffle, as neither has a size bound. ``change`` is
    ``inserted`` for new people, ``updated`` where name or email differ from before, else null.
    """
    t, u = table.alias("t"), updates.alias("u")
    joined = t.join(u, F.col("t.id") == F.col("u.id"), "full_outer")
    has_update = F.col("u.id").isNotNull()
    name, email = F.coalesce("u.name", "t.name"), F.coalesce("u.email", "t.email")
    same = name.eqNullSafe(F.col("t.name")) & email.eqNullSafe(F.col("t.email"))
    return joined.select(
        F.coalesce(F.col("u.id"), F.col("t.id")).alias("id"),
        name.alias("name"),
        email.alias("email"),
        (F.coalesce(F.col("t.updates"), F.lit(0)) + F.coalesce(F.col("u.updates"), F.lit(0))).alias("updates"),
        F.when(has_update, F.col("u.last_partition")).otherwise(F.col("t.last_partition")).alias("last_partition"),
        F.when(has_update, F.col("u.last_offset")).otherwise(F.col("t.last_offset")).alias("last_offset"),
        F.when(F.col("t.id").isNull(), "inserted").when(~same, "updated").alias("change"),
    )


def typed_messages(records: DataFrame, id_col: str, kind: MessageType) -> DataFrame:
    """Each record as an encoded message of its type: ``(type, id, value)``.

    Columns are matched to the message's fields by name. ``value`` is null for a record that
    lacks a required field.
    """
    fields = F.struct(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in kind.struct()))
    return records.select(F.lit(kind.name).alias("type"), F.col(id_col).alias("id"), encode_message(fields, kind).alias("value"))


def record_fields(records: DataFrame, keys: Sequence[str], record_col: str, kind: MessageType) -> DataFrame:
    """The set fields of each decoded record with their metadata: ``(keys..., number, field, full_name, value)``."""
    return records.select(*keys, F.inline(set_fields(record_col, kind)))


def merge_records(records: DataFrame, key: str, order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Apply partial records of any type in order: fields that are set overwrite, null ones don't.

    Returns ``(key, fields..., updates)``. Every field is a partial aggregate, so a busy key is
    combined on the tasks before the shuffle.
    """
    place = F.struct(*order)
    return records.where(F.col(key).isNotNull()).groupBy(key).agg(
        *(F.max_by(f, F.when(F.col(f).isNotNull(), place)).alias(f) for f in fields), F.count("*").alias("updates")
    )
