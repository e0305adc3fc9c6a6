"""Streaming jobs over small hand-made batches, including restarts and a retried batch."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from rivulet.sources.schemas import INT_TUPLES, WORD_TUPLES
from rivulet.sources.streams import landing_stream
from rivulet.streaming import jobs

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def land(folder: str, batch_no: int, rows: list[dict], schema) -> None:
    """Write one batch file, timed in batch order like a file landing at its hour."""
    arrow = pa.schema([(f.name, {"bigint": pa.int64(), "string": pa.string(), "int": pa.int32(),
                                 "timestamp": pa.timestamp("us", tz="UTC")}[f.dataType.simpleString()])
                       for f in schema.fields])
    table = pa.Table.from_pylist(rows, schema=arrow)
    path = os.path.join(folder, f"batch-{batch_no:04d}.parquet")
    pq.write_table(table, path)
    stamp = (T0 + dt.timedelta(hours=batch_no)).timestamp()
    os.utime(path, (stamp, stamp))


def words(batch_no: int, items: list[tuple[int, str | None]]) -> list[dict]:
    return [{"tuple_id": i, "source": "feed", "batch_no": batch_no,
             "emitted_at": T0 + dt.timedelta(hours=batch_no), "word": w} for i, w in items]


def test_running_word_count_survives_restarts(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "job")
    os.makedirs(landing)
    batches = [
        words(0, [(1, "one"), (2, "two"), (3, "one"), (3, "one")]),  # tuple 3 is replayed
        words(1, [(4, "two"), (5, "three"), (6, None)]),
        words(2, [(7, "one"), (8, "two")]),
    ]
    for b, rows in enumerate(batches):
        land(landing, b, rows, WORD_TUPLES)
        jobs.word_stream_counts(landing_stream(spark, landing, WORD_TUPLES, 1), f"{out}/ck", f"{out}/changes")
    counts = {r.word: r.cnt for r in jobs.counts_in_state(spark, f"{out}/ck", "word").collect()}
    assert counts == {"one": 3, "two": 3, "three": 1}
    changes = {(r.batch_no, r.word): r.cnt for r in jobs.changes_by_batch(spark, f"{out}/changes", "word").collect()}
    assert changes == {(0, "one"): 2, (0, "two"): 1, (1, "two"): 2, (1, "three"): 1, (2, "one"): 3, (2, "two"): 3}
    # running again without new files changes nothing
    jobs.word_stream_counts(landing_stream(spark, landing, WORD_TUPLES, 1), f"{out}/ck", f"{out}/changes")
    assert {r.word: r.cnt for r in jobs.counts_in_state(spark, f"{out}/ck", "word").collect()} == counts


def test_micro_batches_save_only_the_keys_they_changed(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "job")
    os.makedirs(landing)
    for b in range(4):
        land(landing, b, words(b, [(b, "one")]), WORD_TUPLES)
    jobs.word_stream_counts(landing_stream(spark, landing, WORD_TUPLES, 1), f"{out}/ck", state_partitions=2)
    for operator in (0, 1):
        parts = sorted(p for p in os.listdir(f"{out}/ck/state/{operator}") if p.isdigit())
        assert parts == ["0", "1"]
        for part in parts:
            saved = os.listdir(f"{out}/ck/state/{operator}/{part}")
            assert {f"{b}.changelog" for b in range(1, 5)} <= set(saved)
    assert [tuple(r) for r in jobs.counts_in_state(spark, f"{out}/ck", "word").collect()] == [("one", 4)]


def ints(batch_no: int, items: list[tuple[int, str | None, int | None]]) -> list[dict]:
    return [{"tuple_id": i, "batch_no": batch_no, "emitted_at": T0 + dt.timedelta(hours=batch_no), "k": k, "v": v}
            for i, k, v in items]


def test_per_batch_maxima_sums_and_running_total(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    land(landing, 0, ints(0, [(1, "one", 3), (2, "one", 9), (3, "two", 0), (3, "two", 0), (4, "neg", -5)]), INT_TUPLES)
    land(landing, 1, ints(1, [(5, "one", 4), (6, None, 2_147_483_647), (7, "x", 2_147_483_647), (8, "x", None)]), INT_TUPLES)
    land(landing, 2, ints(2, [(9, "y", None)]), INT_TUPLES)
    out = str(tmp_path / "out")
    jobs.batch_maxima(landing_stream(spark, landing, INT_TUPLES, 2), f"{out}/ck1", f"{out}/max")
    maxima = {(r.batch_no, r.k): r.max_v for r in jobs.read_batch_maxima(spark, f"{out}/max").collect()}
    assert maxima == {(0, "one"): 9, (0, "two"): 0, (0, "neg"): -5, (1, "one"): 4, (1, "x"): 2_147_483_647, (2, "y"): None}
    jobs.batch_sums(landing_stream(spark, landing, INT_TUPLES, 2), f"{out}/ck2", f"{out}/sum")
    sums = {r.batch_no: r.total for r in jobs.read_batch_sums(spark, f"{out}/sum").collect()}
    assert sums == {0: 7, 1: 4 + 2 * 2_147_483_647, 2: 0}
    jobs.running_totals(landing_stream(spark, landing, INT_TUPLES, 1), f"{out}/ck3", f"{out}/tot")
    totals = {r.batch_no: r.total for r in jobs.read_running_totals(spark, f"{out}/tot").collect()}
    assert totals == {0: 7, 1: 7 + 4 + 2 * 2_147_483_647, 2: 7 + 4 + 2 * 2_147_483_647}


def test_retried_batch_leaves_one_copy(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    land(landing, 0, words(0, [(1, "a"), (2, "a")]), WORD_TUPLES)
    land(landing, 1, words(1, [(3, "b")]), WORD_TUPLES)
    jobs.batch_word_counts(landing_stream(spark, landing, WORD_TUPLES, 1), f"{out}/ck", f"{out}/batches")
    # run the same micro-batches again from scratch into the same output, as a retry would
    jobs.batch_word_counts(landing_stream(spark, landing, WORD_TUPLES, 1), f"{out}/ck-retry-{uuid.uuid4().hex}",
                           f"{out}/batches")
    rows = sorted((r.batch_no, r.word, r.cnt) for r in jobs.read_batch_word_counts(spark, f"{out}/batches").collect())
    assert rows == [(0, "a", 2), (1, "b", 1)]


def test_stream_merge_keeps_duplicates(spark, tmp_path):
    a, b, out = str(tmp_path / "a"), str(tmp_path / "b"), str(tmp_path / "out")
    os.makedirs(a)
    os.makedirs(b)
    land(a, 0, words(0, [(i, f"left {i % 4}") for i in range(9)]), WORD_TUPLES)
    land(b, 0, words(0, [(50 + i, "right") for i in range(6)] + [(50, "right")]), WORD_TUPLES)
    merged = jobs.merge_streams(landing_stream(spark, a, WORD_TUPLES), landing_stream(spark, b, WORD_TUPLES))
    jobs.to_table(merged, f"{out}/ck", f"{out}/table")
    assert spark.read.parquet(f"{out}/table").count() == 16


def test_batch_split_over_micro_batches(spark, tmp_path):
    """A batch whose rows land in two files, taken by two micro-batches, still counts once."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    first = words(0, [(1, "a"), (2, "a")])
    second = words(0, [(3, "a"), (2, "a")])  # tuple 2 replayed in the second file
    for i, rows in enumerate((first, second)):
        land(landing, 0, rows, WORD_TUPLES)
        os.rename(os.path.join(landing, "batch-0000.parquet"), os.path.join(landing, f"part-{i}.parquet"))
        stamp = (T0 + dt.timedelta(minutes=i)).timestamp()
        os.utime(os.path.join(landing, f"part-{i}.parquet"), (stamp, stamp))
    jobs.batch_word_counts(landing_stream(spark, landing, WORD_TUPLES, 1), f"{out}/ck", f"{out}/batches")
    assert [(r.batch_no, r.word, r.cnt) for r in jobs.read_batch_word_counts(spark, f"{out}/batches").collect()] == [
        (0, "a", 3)]


def land_parts(folder: str, parts: list[tuple[int, list[int]]]) -> None:
    """One file per part, in order: the batch number and the ids of its tuples."""
    for i, (batch_no, ids) in enumerate(parts):
        name = os.path.join(folder, f"part-{i}.parquet")
        land(folder, batch_no, words(batch_no, [(t, "a") for t in ids]), WORD_TUPLES)
        os.rename(os.path.join(folder, f"batch-{batch_no:04d}.parquet"), name)
        stamp = (T0 + dt.timedelta(minutes=i)).timestamp()
        os.utime(name, (stamp, stamp))


def test_late_rows_count(spark, tmp_path):
    """A batch in four files, then newer batches, then an old one: every tuple counts once."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    parts = [(0, [1]), (0, [2]), (0, [3, 1]), (0, [4]), (5, [5]), (6, [6]), (1, [7, 7])]
    for upto in (2, len(parts)):  # stops in the middle of a batch
        land_parts(landing, parts[:upto])
        jobs.word_stream_counts(landing_stream(spark, landing, WORD_TUPLES, 1), f"{out}/ck")
        jobs.batch_word_counts(landing_stream(spark, landing, WORD_TUPLES, 1), f"{out}/ck2", f"{out}/batches")
    assert [tuple(r) for r in jobs.counts_in_state(spark, f"{out}/ck", "word").collect()] == [("a", 7)]
    want = [(0, "a", 4), (1, "a", 1), (5, "a", 1), (6, "a", 1)]
    assert sorted(map(tuple, jobs.read_batch_word_counts(spark, f"{out}/batches").collect())) == want
    # A new run that takes all files at once replaces what the first one wrote.
    jobs.batch_word_counts(landing_stream(spark, landing, WORD_TUPLES, 99), f"{out}/ck3", f"{out}/batches")
    assert sorted(map(tuple, jobs.read_batch_word_counts(spark, f"{out}/batches").collect())) == want


def test_new_peaks_carry_over_batches_and_restarts(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    batches = [
        ints(0, [(1, "a", 3), (2, "a", 5), (3, "b", -1), (4, None, 9), (5, "c", None)]),
        ints(1, [(6, "a", 5), (7, "b", 0)]),
        ints(2, [(8, "a", 7), (9, "b", 1)]),
        ints(3, [(10, "a", 8), (11, "A", 2)]),
    ]
    for b, rows in enumerate(batches):
        land(landing, b, rows, INT_TUPLES)
        if b != 2:  # the third and fourth batch come in one micro-batch
            jobs.new_peaks(landing_stream(spark, landing, INT_TUPLES, 2), f"{out}/ck", out)
    rises = sorted((r.batch_no, r.k, r.old_peak, r.new_peak) for r in jobs.read_new_peaks(spark, out).collect())
    assert rises == [(0, "a", 0, 5), (2, "a", 5, 7), (2, "b", 0, 1), (3, "A", 0, 2), (3, "a", 7, 8)]


def test_hourly_top_words_count_late_tuples_in_their_hour(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "ck")
    os.makedirs(landing)
    late = [{**r, "batch_no": 2} for r in words(0, [(6, "b"), (7, "b"), (1, "a")])]  # tuple 1 is replayed
    for b, rows in enumerate([words(0, [(1, "a"), (2, "b"), (3, None)]), words(1, [(4, ""), (5, "a")]), late]):
        land(landing, b, rows, WORD_TUPLES)
        jobs.hourly_word_counts(landing_stream(spark, landing, WORD_TUPLES, 1), checkpoint)
    top = sorted((r.hour_start.astimezone(dt.timezone.utc).hour, r.pos, r.word, r.cnt)
                 for r in jobs.top_words_by_hour(spark, checkpoint, 2).collect())
    assert top == [(0, 1, "b", 3), (0, 2, "a", 1), (1, 1, "", 1), (1, 2, "a", 1)]


def test_frequent_words_from_sketches(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "job")
    os.makedirs(landing)
    said = ["often"] * 60 + ["some"] * 30 + [None] * 5 + [f"rare{i}" for i in range(10)]
    for b, at in enumerate((0, 50, 100)):
        land(landing, b, words(b, list(enumerate(said))[at : at + 50]), WORD_TUPLES)
    land(landing, 3, words(3, [(0, "often"), (95, None)]), WORD_TUPLES)  # replayed, and without a word
    jobs.word_sketches(landing_stream(spark, landing, WORD_TUPLES, 1), f"{out}/ck", f"{out}/sketches")
    got = {r.word: (r.est_cnt, r.share) for r in jobs.frequent_words(spark, f"{out}/sketches", 0.1).collect()}
    assert got == {"often": (60.0, 0.6), "some": (30.0, 0.3)}
