"""Person messages and User records, checked against fixed bytes and a plain wire-format reader."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.functions.messages import MessageType, decode_message
from rivulet.functions.protobuf import decode_person, encode_person
from rivulet.operators import records as rec
from rivulet.plans import record_queries as rq
from rivulet.sources.keyed_table import KeyedTable
from tests.helpers import assert_same_rows, duck

# Hand-made payloads with what they must decode to: (hex, (name, id, email) or None, error)
FIXED = [
    ("0a046e616d651001", ("name", 1, None), None),
    ("0a046e616d6510011a00", ("name", 1, ""), None),
    ("0a016110ffffffffffffffffff01", ("a", -1, None), None),
    ("0a046e616d6510011002", ("name", 2, None), None),
    ("0a046e616d6510012007", ("name", 1, None), None),
    ("0a046e616d65", None, "missing_required"),
    ("0a046e61", None, "malformed"),
    ("0a02ff611001", None, "malformed"),  # invalid UTF-8 in name
    ("1001", None, "missing_required"),
    ("0a00100a", ("", 10, None), None),  # an empty name is present
]


def _varint(buf: bytes, i: int):
    shift = value = 0
    while True:
        if i >= len(buf) or shift > 63:
            raise ValueError("truncated")
        b = buf[i]
        i += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return value, i


def plain_decode(buf: bytes):
    """Independent reader of the Person wire format: (name, id, email) or an error string."""
    fields = {}
    i = 0
    try:
        while i < len(buf):
            key, i = _varint(buf, i)
            number, wire = key >> 3, key & 7
            if wire == 0:
                v, i = _varint(buf, i)
                if number == 2:
                    v &= 0xFFFFFFFF
                    fields[2] = v - (1 << 32) if v >= 1 << 31 else v
            elif wire == 2:
                n, i = _varint(buf, i)
                if i + n > len(buf):
                    raise ValueError("truncated")
                data, i = buf[i:i + n], i + n
                if number in (1, 3):
                    fields[number] = data.decode("utf-8")
            elif wire == 5:
                if i + 4 > len(buf):
                    raise ValueError("truncated")
                i += 4
            elif wire == 1:
                if i + 8 > len(buf):
                    raise ValueError("truncated")
                i += 8
            else:
                raise ValueError("bad wire type")
            if number == 0:
                raise ValueError("field zero")
    except (ValueError, UnicodeDecodeError):
        return "malformed"
    if 1 not in fields or 2 not in fields:
        return "missing_required"
    return (fields[1], fields[2], fields.get(3))


def test_fixed_payloads(spark):
    df = spark.createDataFrame([(bytes.fromhex(h),) for h, _, _ in FIXED], "value binary")
    rows = df.select(decode_person("value").alias("p")).collect()
    for (h, want, err), r in zip(FIXED, rows):
        p = r.p
        if err == "malformed":
            assert not p.parsed, h
        else:
            assert p.parsed, h
            got = (p.name, p.id, p.email) if p.has_name and p.has_id else None
            assert got == want, h
        assert plain_decode(bytes.fromhex(h)) == (want if want else err), h


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_decode_matches_plain_reader(spark, data_root, sf):
    tables = f"{data_root}/{sf}"
    con = duck(tables, ["log_messages"])
    raw = con.sql("""SELECT topic, "partition", "offset", "value" FROM log_messages
                     WHERE topic = 'people' AND "value" IS NOT NULL""").fetchall()
    want = {}
    for t, p, o, v in raw:
        d = plain_decode(bytes(v))
        want[(t, p, o)] = (None, None, None, d) if isinstance(d, str) else (*d, None)
    got = {(r.topic, r.partition, r.offset): (r.name, r.id, r.email, r.error)
           for r in rq.proto_person_decode(spark, tables).collect()}
    assert got == want


def test_merge_against_plain_replay(spark, sf_mid):
    con = duck(sf_mid, ["log_messages"])
    raw = con.sql("""SELECT "partition", "offset", "timestamp", "value" FROM log_messages
                     WHERE topic = 'people' AND "value" IS NOT NULL ORDER BY "timestamp", "partition", "offset" """).fetchall()
    state = {}
    spark_decoded = {(r.partition, r.offset): r.p for r in rec.decoded_people(
        spark.read.parquet(f"{sf_mid}/log_messages.parquet")).collect()}
    for p, o, _, _v in raw:
        d = spark_decoded[(p, o)]
        if not d.parsed or not d.has_id:
            continue
        cur = state.setdefault(d.id, {"name": None, "email": None, "updates": 0})
        if d.has_name:
            cur["name"] = d.name
        if d.has_email:
            cur["email"] = d.email
        cur["updates"] += 1
        cur["last"] = (p, o)
    got = {r.id: r for r in rq.person_merge(spark, sf_mid).collect()}
    assert set(got) == set(state)
    for k, s in state.items():
        r = got[k]
        assert (r.name, r.email, r.updates, (r.last_partition, r.last_offset)) == (
            s["name"], s["email"], s["updates"], s["last"])


def test_encode_round_trip_and_fixed_bytes(spark, sf_mid):
    fixed = spark.createDataFrame(
        [("name", 1, None), ("a", -1, None), ("name", 1, ""), ("é", 300, "x@y")],
        "name string, id int, email string",
    ).select(encode_person("name", "id", "email").alias("v")).collect()
    assert bytes(fixed[0].v).hex() == "0a046e616d651001"
    assert bytes(fixed[1].v).hex() == "0a016110ffffffffffffffffff01"
    assert bytes(fixed[2].v).hex() == "0a046e616d6510011a00"
    assert plain_decode(bytes(fixed[3].v)) == ("é", 300, "x@y")
    merged = {r.id: r for r in rq.person_merge(spark, sf_mid).collect()}
    encoded = rq.proto_person_encode(spark, sf_mid).collect()
    assert len(encoded) == sum(1 for r in merged.values() if r.name is not None)
    for r in encoded:
        m = merged[r.id]
        assert plain_decode(bytes(r.value)) == (m.name, m.id, m.email)
        assert r.size == len(r.value)


def test_field_list_and_validation(spark, sf_mid):
    decoded = {(r.partition, r.offset): r for r in rq.proto_person_decode(spark, sf_mid).collect()}
    fields = Counter((r.partition, r.offset) for r in rq.person_field_list(spark, sf_mid).collect())
    for k, d in decoded.items():
        if d.error is None:
            assert fields[k] == (3 if d.email is not None else 2)
        else:
            assert k not in fields
    for r in rq.person_validation(spark, sf_mid).collect():
        d = decoded[(r.partition, r.offset)]
        assert r.valid == (d.error is None)
        assert r.parsed == (d.error != "malformed")
        if r.parsed:
            assert (len(r.missing) == 0) == r.valid


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_user_queries(spark, data_root, sf):
    tables = f"{data_root}/{sf}"
    con = duck(tables, ["user_records"])
    assert_same_rows(rq.user_required_check(spark, tables), con, rq.USER_REQUIRED_CHECK_SQL)
    assert_same_rows(rq.user_dedup(spark, tables), con, rq.USER_DEDUP_SQL)
    fetches = duck(tables, ["fetch_calls"])
    assert_same_rows(rq.avro_fetch_archive(spark, tables), fetches, rq.AVRO_FETCH_ARCHIVE_SQL)
    assert_same_rows(rq.avro_user_export(spark, tables), con, rq.AVRO_USER_EXPORT_SQL)
    assert_same_rows(rq.avro_user_import(spark, tables), con, rq.AVRO_USER_IMPORT_SQL)


def test_avro_users_round_trip(spark, tmp_path):
    users = spark.createDataFrame(
        [("Mira", 12, "teal"), ("Mira", -3, "x" * 500), ("", 0, ""), ("Tove", None, None), (None, 7, "blue")],
        "name string, favorite_number int, favorite_color string",
    )
    rec.write_users_avro(users, str(tmp_path / "avro"), str(tmp_path / "rejected"))
    back = sorted(tuple(r) for r in rec.read_users_avro(spark, str(tmp_path / "avro")).collect())
    assert back == sorted([("Mira", 12, "teal"), ("Mira", -3, "x" * 500), ("", 0, ""), ("Tove", None, None)])
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "rejected")).collect()] == [(None, 7, "blue")]
    files = [p for p in (tmp_path / "avro").iterdir() if p.suffix == ".avro"]
    head = files[0].read_bytes()[:4096]
    assert head.startswith(b"Obj\x01") and b'"namespace":"example.avro"' in head


def test_upsert_of_two_halves_equals_one_merge(spark, sf_mid):
    decoded = rec.decoded_people(spark.read.parquet(f"{sf_mid}/log_messages.parquet"))
    cut = decoded.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    first = rec.merge_people(decoded.where(F.col("timestamp") < cut))
    second = rec.merge_people(decoded.where(F.col("timestamp") >= cut))
    together = {r.id: tuple(r) for r in rec.merge_people(decoded).collect()}
    upserted = {r.id: tuple(r) for r in rec.upsert_people(first, second).collect()}
    assert upserted == together


def test_replaced_text_must_be_valid_too(spark):
    """Made-up payloads: the first name is invalid UTF-8 and replaced by a valid one."""
    rows = [(bytes.fromhex("0a01ff0a01611001"),), (bytes.fromhex("0a01620a01611001"),)]
    found = spark.createDataFrame(rows, "value binary").select(decode_person("value").alias("p")).select("p.parsed", "p.name")
    assert sorted(map(tuple, found.collect()), key=str) == [(False, None), (True, "a")]


def test_person_table_lasts_from_run_to_run(spark, sf_small, tmp_out):
    decoded = rec.decoded_people(spark.read.parquet(f"{sf_small}/log_messages.parquet"))
    people = KeyedTable(f"{tmp_out}/people", rec.PEOPLE, "id", buckets=7)
    changes = rq.update_people_daily(decoded, people, f"{tmp_out}/first").collect()
    after = {tuple(r) for r in people.rows(spark).collect()}
    assert after == {tuple(r) for r in rec.merge_people(decoded).collect()}
    assert len({c.id for c in changes if c.change == "inserted"}) == len(after) == sum(c.change == "inserted" for c in changes)
    last = {}
    for c in sorted(changes, key=lambda c: c.run_date):
        assert (c.id in last) == (c.change == "updated") and last.get(c.id) != (c.name, c.email)
        last[c.id] = c.name, c.email
    assert last == {i: (name, email) for i, name, email, *_ in after}
    # Runs that are repeated change nothing and report the same.
    again = rq.update_people_daily(decoded, people, f"{tmp_out}/second").collect()
    assert sorted(again, key=str) == sorted(changes, key=str) and {tuple(r) for r in people.rows(spark).collect()} == after


def test_messages_of_two_types_in_one_stream(spark, sf_small):
    sent = rq.proto_typed_stream(spark, sf_small)
    read_back = {}
    for name in (rq.USER, rq.OEM_EVENT):
        kind = MessageType(rq.STREAM_TYPES, name)
        got = sent.where(F.col("type") == name).select("id", decode_message("value", kind).alias("m")).select("id", "m.error", "m.record.*")
        assert got.where("error IS NOT NULL").count() == 0
        read_back[name] = Counter(map(tuple, got.drop("error").collect()))
    con = duck(sf_small, ["user_records", "oem_events"])
    assert read_back[rq.USER] == Counter(con.sql("SELECT * FROM user_records WHERE name IS NOT NULL").fetchall())
    assert read_back[rq.OEM_EVENT] == Counter(con.sql("SELECT event_id, event_id, batch_no, epoch_us(emitted_at), oemid FROM oem_events").fetchall())


def test_merge_of_any_records(spark):
    rows = [(1, 1, "a", None), (1, 2, None, 5), (1, 3, "", None), (2, 1, None, None), (None, 1, "x", 1)]
    got = rec.merge_records(spark.createDataFrame(rows, "k int, at int, s string, n int"), "k", ["at"], ["s", "n"])
    assert sorted(map(tuple, got.collect())) == [(1, "", 5, 3), (2, None, None, 1)]
