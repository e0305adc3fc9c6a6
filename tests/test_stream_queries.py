"""Stream jobs over stored tables against reference SQL and plain answers."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.functions.messages import decode_message
from rivulet.operators.metrics import fetch_stats
from rivulet.plans import stream_queries as sq
from rivulet.sources import backfill as landing
from rivulet.sources.schemas import FETCH_CALLS
from rivulet.sources.streams import landing_stream, text_file_stream
from rivulet.streaming import fetches, jobs
from tests.helpers import assert_same_rows, duck, rows_of_spark


def test_provider_usage_after_a_restart(spark, sf_small):
    assert_same_rows(sq.provider_usage_hourly(spark, sf_small), duck(sf_small, ["oem_map", "oem_events"]), sq.PROVIDER_USAGE_HOURLY_SQL)


def test_replies_hold_the_answers_in_order(spark, sf_small):
    replies = sq.word_query_replies(spark, sf_small)
    got = {r.request_id: r.m.record for r in replies.select("request_id", decode_message("value", sq.REPLY).alias("m")).collect()}
    want = {}
    for request, pos, word, count in duck(sf_small, ["word_tuples", "rpc_requests"]).sql(sq.WORD_STATE_QUERY_SQL).fetchall():
        want.setdefault(request, []).append((pos, word, count))
    assert {k: [tuple(a) for a in r.answers] for k, r in got.items()} == {k: [a[1:] for a in sorted(v, key=lambda a: a[0])] for k, v in want.items()}
    assert all(k == r.request_id for k, r in got.items())


def test_late_fetches_are_counted_apart(spark, sf_small, tmp_path):
    got = sq.fetch_stats_live(spark, sf_small)
    assert {f.name for f in got.schema} >= {"late", "calls"}
    whole = got.groupBy("window_start", "consumer", "topic", "partition").agg(
        F.max("max_ms"), F.sum("calls"), F.sum("messages"), F.sum("fetched_bytes"))
    want = fetch_stats(spark.read.parquet(f"{sf_small}/fetch_calls.parquet")).drop("mean_ms")
    assert rows_of_spark(whole) == rows_of_spark(want)


def test_calls_after_the_close_are_late(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    for number, minutes in enumerate([[0, 1, 30], [0, 19, 20, 31], []]):
        rows = [(number, "c", "t", 0, start + dt.timedelta(minutes=m), 5, 1, 10) for m in minutes]
        spark.createDataFrame(rows, FETCH_CALLS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        fetches.follow_fetches(landing_stream(spark, str(tmp_path / "in"), FETCH_CALLS), str(tmp_path / "ck"), str(tmp_path / "out"))
    got = fetches.read_fetch_windows(spark, str(tmp_path / "out"))
    minute = (F.unix_seconds("window_start") - int(start.timestamp())) / 60
    assert sorted((int(m), late, n) for m, late, n in got.select(minute, "late", "calls").collect()) == [
        (0, False, 1), (0, True, 1), (1, False, 1), (19, True, 1), (20, False, 1), (30, False, 1), (31, False, 1)]


def test_small_text_files_share_a_micro_batch(spark, tmp_path):
    rows = [(i, dt.datetime(2026, 3, 2, 0, i % 60, tzinfo=dt.timezone.utc), f"word w{i}") for i in range(120)]
    files = spark.createDataFrame(rows, "file_id long, modified_at timestamp, body string")
    dest = landing.text_files(spark, "", files, str(tmp_path / "landing"))
    times = {p.parent.name: round(p.stat().st_mtime * 1000) for p in (tmp_path / "landing").glob("slot=*/part-*")}
    assert times == {f"slot={int(t.timestamp() * 1000)}-{i}": int(t.timestamp() * 1000) for i, t, _ in rows}
    for _ in range(2):
        jobs.text_word_counts(text_file_stream(spark, dest, bytes_per_trigger=1 << 20), f"{tmp_path}/ck")
    counts = {r.word: r.cnt for r in jobs.counts_in_state(spark, f"{tmp_path}/ck", "word", with_batch=False).collect()}
    assert counts == {"word": 120} | {f"w{i}": 1 for i in range(120)}
    assert [p.name for p in (tmp_path / "ck/commits").glob("[0-9]*")] == ["0"]
