"""Jobs over typed records: Person messages on the log and User records in Avro files."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.messages import MessageType, define
from rivulet.operators import records as rec
from rivulet.plans.outputs import materialize, run_folder
from rivulet.sources.keyed_table import KeyedTable
from rivulet.sources.streams import landing_stream
from rivulet.sources.tables import read_table, spread
from rivulet.streaming import jobs

PEOPLE_TOPIC = "people"


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    people = read_table(spark, tables_dir, "log_messages").where(F.col("topic") == PEOPLE_TOPIC)
    return rec.decoded_people(spread(people), PEOPLE_TOPIC)


def proto_person_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode Person messages; failed ones are also written apart with their error.

    ``(topic, partition, offset, name, id, email, error)``
    """
    folder = run_folder(spark, "proto_person_decode")
    decoded = materialize(rec.person_errors(_decoded(spark, tables_dir)), f"{folder}/decoded")
    decoded.where(F.col("error").isNotNull()).write.parquet(f"{folder}/failed")
    return decoded


def proto_decode_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, how many Person messages decode, are malformed or lack required fields."""
    d = rec.person_errors(_decoded(spark, tables_dir))
    e = F.col("error")
    return d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(e.isNull()).alias("decoded"),
        F.count_if(e == "malformed").alias("malformed"),
        F.count_if(e == "missing_required").alias("missing_required"),
    )


def person_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required-field check per Person message; invalid ones are quarantined."""
    folder = run_folder(spark, "person_validation")
    checked = materialize(rec.person_validation(_decoded(spark, tables_dir)), f"{folder}/checked")
    checked.where(~F.col("valid")).write.parquet(f"{folder}/quarantine")
    return checked


def person_field_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set fields of each valid Person message with field metadata."""
    return rec.person_field_list(_decoded(spark, tables_dir))


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.merge_people(_decoded(spark, tables_dir))


def person_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all partial updates, in log order, into a person table, and return its rows."""
    folder = run_folder(spark, "person_merge")
    people = KeyedTable(f"{folder}/people", rec.PEOPLE, "id")
    people.update("all", materialize(_merged(spark, tables_dir), f"{folder}/updates"), rec.people_after)
    return people.rows(spark)


def person_table_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring a person table up to date day by day: ``(run_date, id, change, name, email)``."""
    folder = run_folder(spark, "person_table_update")
    return update_people_daily(_decoded(spark, tables_dir), KeyedTable(f"{folder}/people", rec.PEOPLE, "id"), folder)


def update_people_daily(decoded: DataFrame, people: KeyedTable, folder: str) -> DataFrame:
    """One run for each UTC day of messages, in order; returns what every run inserted or changed.

    Days that the table has taken before leave it as it is and report the same changes again.
    """
    spark = decoded.sparkSession
    usable = decoded.where("p.parsed AND p.has_id").withColumn("day", F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())))
    usable.write.partitionBy("day").parquet(f"{folder}/messages")
    messages = spark.read.schema(usable.schema).parquet(f"{folder}/messages")
    days = sorted(r.day for r in messages.select("day").distinct().collect())
    for day in days:
        updates = materialize(rec.merge_people(messages.where(F.col("day") == day)), f"{folder}/updates/{day}")
        written = people.update(str(day), updates, rec.people_after)
        written.where("change IS NOT NULL").select("id", "change", "name", "email").write.parquet(f"{folder}/changes/run_date={day}")
    schema = "id int, change string, name string, email string, run_date date"
    if not days:
        return spark.createDataFrame([], schema).select("run_date", "id", "change", "name", "email")
    return spark.read.schema(schema).parquet(f"{folder}/changes").select("run_date", "id", "change", "name", "email")


USER = "User"
OEM_EVENT = "OemEvent"
STREAM_TYPES = define(
    User=[("required", "string", "name", 1), ("optional", "int32", "favorite_number", 2), ("optional", "string", "favorite_color", 3)],
    OemEvent=[("required", "int64", "event_id", 1), ("required", "int64", "batch_no", 2), ("required", "int64", "emitted_at", 3),
              ("optional", "string", "oemid", 4)],
)


def proto_typed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send users and OEM events through one stream of encoded messages: ``(type, id, value)``.

    Records without a required field are written apart. A streaming job then reads the messages
    back into one table for each type.
    """
    users = read_table(spark, tables_dir, "user_records")
    events = read_table(spark, tables_dir, "oem_events").withColumn("emitted_at", F.unix_micros(F.col("emitted_at").cast("timestamp")))
    folder = run_folder(spark, "proto_typed_stream")
    encoded = materialize(
        rec.typed_messages(users, "record_id", MessageType(STREAM_TYPES, USER)).unionByName(
            rec.typed_messages(events, "event_id", MessageType(STREAM_TYPES, OEM_EVENT))
        ),
        f"{folder}/encoded",
    )
    encoded.where("value IS NULL").select("type", "id").write.parquet(f"{folder}/incomplete")
    sent = materialize(encoded.where("value IS NOT NULL"), f"{folder}/messages")
    received = landing_stream(spark, f"{folder}/messages", sent.schema)
    jobs.decode_by_type(received, [MessageType(STREAM_TYPES, t) for t in (USER, OEM_EVENT)], f"{folder}/checkpoint", f"{folder}/received")
    return sent


def proto_person_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merged person with a name encoded as a Person message: ``(id, value, size)``."""
    return rec.encode_people(_merged(spark, tables_dir))


def user_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per group of equal users, the one with the smallest id, with the number of ``copies``."""
    fields = ["name", "favorite_number", "favorite_color"]
    users = read_table(spark, tables_dir, "user_records")
    return users.groupBy(*fields).agg(F.min("record_id").alias("record_id"), F.count("*").alias("copies")).select(
        "record_id", *fields, "copies"
    )


def user_required_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag User records without a name; invalid ones are quarantined."""
    users = read_table(spark, tables_dir, "user_records")
    folder = run_folder(spark, "user_required_check")
    checked = materialize(rec.user_required_check(users), f"{folder}/checked")
    checked.where(~F.col("valid")).write.parquet(f"{folder}/quarantine")
    return checked


def _export(spark: SparkSession, tables_dir: str) -> str:
    folder = run_folder(spark, "avro_users")
    rec.write_users_avro(read_table(spark, tables_dir, "user_records"), f"{folder}/avro", f"{folder}/rejected")
    return folder


def avro_user_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write User records as Avro containers; returns the records read back."""
    return rec.read_users_avro(spark, f"{_export(spark, tables_dir)}/avro")


def avro_user_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the exported Avro containers into a table against the User reader schema."""
    folder = _export(spark, tables_dir)
    return materialize(rec.read_users_avro(spark, f"{folder}/avro"), f"{folder}/imported")


def _fetch_schema(fields: list[tuple[str, object]], **defaults: int) -> str:
    typed = [{"name": n, "type": t} | ({"default": defaults[n]} if n in defaults else {}) for n, t in fields]
    return json.dumps({"type": "record", "name": "FetchCall", "fields": typed})


_MICROS = {"type": "long", "logicalType": "timestamp-micros"}
_FETCH_KEYS = [("fetch_id", "long"), ("consumer", "string"), ("topic", "string"), ("partition", "int"),
               ("fetched_at", _MICROS), ("latency_ms", ["long", "null"])]
FETCH_WRITER_SCHEMA = _fetch_schema([*_FETCH_KEYS, ("messages", "int"), ("bytes", "long")])
# The newer schema drops the bytes, widens the messages and counts retries.
FETCH_READER_SCHEMA = _fetch_schema([*_FETCH_KEYS, ("messages", "long"), ("retries", "int")], retries=0)


def avro_fetch_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive fetch calls as Avro containers, and read them back under a newer schema."""
    path = f"{run_folder(spark, 'avro_fetch_archive')}/avro"
    rec.write_avro(read_table(spark, tables_dir, "fetch_calls"), path, FETCH_WRITER_SCHEMA)
    return rec.read_avro(spark, path, FETCH_READER_SCHEMA)


# Reference SQL (DuckDB) for the record jobs whose input is plain columns.

USER_REQUIRED_CHECK_SQL = """
SELECT record_id, CASE WHEN name IS NULL THEN ['name'] ELSE [] END::VARCHAR[] AS missing, name IS NOT NULL AS valid
FROM user_records
"""

AVRO_USER_EXPORT_SQL = """
SELECT name, favorite_number, favorite_color FROM user_records WHERE name IS NOT NULL
"""

AVRO_USER_IMPORT_SQL = AVRO_USER_EXPORT_SQL

AVRO_FETCH_ARCHIVE_SQL = """
SELECT fetch_id, consumer, topic, "partition", fetched_at, latency_ms, CAST(messages AS BIGINT) AS messages, 0 AS retries
FROM fetch_calls
"""

USER_DEDUP_SQL = """
SELECT min(record_id) AS record_id, name, favorite_number, favorite_color, count(*) AS copies
FROM user_records GROUP BY name, favorite_number, favorite_color
"""
