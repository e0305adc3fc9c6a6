"""Hand-worked cases: tokenising, ranking, count lines, offsets, seeks, replays and delivery frontiers."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rivulet.functions.text import split_request
from rivulet.operators import deliveries as dl
from rivulet.operators import logs, wordcount as wc
from rivulet.plans import commands


def test_word_counts_of_two_lines(spark):
    df = spark.createDataFrame([("The cat, the dog.\nthe cat don't (and/or) *** why?",)], "body string")
    counts = {r.word: r.cnt for r in wc.word_count(df).collect()}
    assert counts == {"cat": 2, "the": 2, "The": 1, "dog": 1, "dont": 1, "andor": 1, "why?": 1}
    norm = {r.word: r.cnt for r in wc.word_count_normalized(df).collect()}
    assert norm == {"cat": 2, "dog": 1, "dont": 1, "andor": 1, "why?": 1}
    ranks = {r.word: r.rnk for r in wc.word_rank(df).collect()}
    assert ranks["cat"] == ranks["the"] == 2 and ranks["dog"] == 1


def test_only_five_separators_split(spark):
    # vertical tab and no-break space stay inside words
    df = spark.createDataFrame([("a\x0bb c d e\tf\rg\fh",)], "body string")
    assert sorted(r.word for r in wc.word_count(df).collect()) == ["a\x0bb", "c d", "e", "f", "g", "h"]


def test_count_lines_parse_like_integer_parsing(spark):
    lines = ["neg -1", "a\t5", "b +5", "c 007", "solo", "x y 3", "d 1.0", "e 2147483648", "", "f 5\x0b",
             "g ١", " h\t\t9 "]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no long, line string")
    got = {r.line_no: (r.word, r.cnt, r.valid) for r in wc.parse_count_lines(df, keep=["line_no"]).collect()}
    assert got[0] == ("neg", -1, True) and got[1] == ("a", 5, True) and got[2] == ("b", 5, True)
    assert got[3] == ("c", 7, True) and got[11] == ("h", 9, True)
    for i in (4, 5, 6, 7, 8, 9, 10):
        assert got[i] == (None, None, False), lines[i]
    ranked = {r.line: r.rnk for r in wc.count_sort(df, keep=["line_no"]).collect()}
    assert ranked == {"neg -1": 1, "a\t5": 2, "b +5": 2, "c 007": 3, " h\t\t9 ": 4}


def test_request_split_keeps_empty_items(spark):
    df = spark.createDataFrame([("\x00 one  two\t\r\n",), ("   ",), ("",), ("a　",)], "args string")
    got = [r.items for r in df.select(split_request("args").alias("items")).collect()]
    assert got == [["one", "", "two"], [""], [""], ["a　"]]


@pytest.mark.skipif(not os.path.exists("/proc/stat"), reason="counts new processes in /proc/stat")
def test_copying_many_files_starts_no_process_for_each(spark, tmp_path):
    def started():
        with open("/proc/stat") as f:
            return next(int(line.split()[1]) for line in f if line.startswith("processes"))

    files = spark.range(1500).selectExpr("id AS file_id", "concat('one ', id, '\\n', 'two') AS body")
    before = started()
    run = commands.simple_file_copy(files, str(tmp_path / "out"))
    assert started() - before < 1500
    copied = spark.read.text(run.text_path)
    assert copied.count() == 3000 and copied.select("file_id").distinct().count() == 1500
    with open(next((tmp_path / "out").glob("run-*/text/file_id=7/part-*"))) as f:
        assert f.read() == "0\tone 7\n6\ttwo\n"


def test_command_writes_text_and_result(spark, tmp_path):
    df = spark.createDataFrame([("b a a",)], "body string")
    run = commands.simple_count_sort_chain(df, str(tmp_path / "out"))
    assert sorted(spark.read.text(run.text_path).collect()) == sorted(
        spark.createDataFrame([("1\tb\t1",), ("2\ta\t2",)], "value string").collect())


def test_lines_are_written_in_order_of_rank(spark, tmp_path):
    body = " ".join(f"w{i} " * (i % 7 + 1) for i in range(60))
    run = commands.simple_count_sort_chain(spark.createDataFrame([(body,)], "body string"), str(tmp_path / "out"))
    files = sorted(f for f in os.listdir(run.text_path) if f.startswith("part-"))
    lines = [line.split("\t") for f in files for line in open(f"{run.text_path}/{f}").read().splitlines()]
    want = sorted((i % 7 + 1, f"w{i}") for i in range(60))
    assert [(int(rank), word, int(n)) for rank, word, n in lines] == [(n, word, n) for n, word in want]


def test_readers_see_the_newest_run_only(spark, tmp_path):
    out = str(tmp_path / "out")
    for body in ("a a b", "c"):
        run = commands.simple_word_count(spark.createDataFrame([(body,)], "body string"), out)
    os.makedirs(f"{out}/run-unfinished")
    latest = commands.latest_result(spark, out)
    assert latest.folder == run.folder and [tuple(r) for r in latest.result.collect()] == [("c", 1)]
    assert [r.value for r in spark.read.text(latest.text_path).collect()] == ["c\t1"]


LOG = [("t", 0, o, dt.datetime(2026, 3, 1, o, tzinfo=dt.timezone.utc), None, bytes([o])) for o in range(5)]


def _log(spark):
    return spark.createDataFrame(LOG, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")


def _positions(spark, rows):
    return spark.createDataFrame(rows, "consumer_group string, partition int, offset long, instance_id string")


def _read(spark, positions, **kw):
    log = _log(spark)
    starts = logs.seek_starts(log, positions, "t", "g", **kw)
    return sorted(r.offset for r in logs.read_from(log, starts, "t").collect())


def test_seek_precedence(spark):
    none = _positions(spark, [])
    saved = _positions(spark, [("g", 0, 3, "me")])
    assert _read(spark, none) == []
    assert _read(spark, saved) == [3, 4]
    assert _read(spark, saved, force="earliest") == [0, 1, 2, 3, 4]
    assert _read(spark, saved, force="earliest", instance="me") == [3, 4]
    t = dt.datetime(2026, 3, 1, 2, tzinfo=dt.timezone.utc)
    assert _read(spark, none, force=t) == [2, 3, 4]


def test_seek_in_thousands_of_partitions(spark):
    rows = spark.range(20_000).selectExpr(
        "'t' topic", "cast(id % 5000 AS int) partition", "id div 5000 + 7 offset", "timestamp_seconds(id) timestamp",
        "cast(null AS binary) key", "cast(null AS binary) value")
    saved = spark.range(5000).selectExpr("'g' consumer_group", "cast(id AS int) partition", "9 + id % 2 offset", "'me' instance_id")
    unread = logs.read_from(rows, logs.seek_starts(rows, saved, "t", "g"), "t")
    assert unread.count() == 2 * 2500 + 2500
    assert "offset#" in (plan := unread._jdf.queryExecution().optimizedPlan().toString()) and ">= 9" in plan


def test_replay_and_lag(spark):
    log = _log(spark)
    ranges = spark.createDataFrame([(1, "t", 0, 1, 3), (2, "t", 0, 2, 2), (3, "t", 0, 4, 9)],
                                   "write_id long, topic string, partition int, offset long, next_offset long")
    checked = logs.check_ranges(log, ranges)
    assert sorted(r.write_id for r in checked.where("past_end").collect()) == [3]
    got = sorted((r.write_id, r.offset) for r in logs.replay(log, checked.where("not past_end").drop("past_end")).collect())
    assert got == [(1, 1), (1, 2)]
    endless = spark.createDataFrame([(4, "t", 0, 3, 3_000_000_000)], ranges.schema)
    assert sorted(r.offset for r in logs.replay(log, endless).collect()) == [3, 4]
    lag = logs.consumer_lag(log, _positions(spark, [("g", 0, 3, "me")]), "t", ["g", "h"]).collect()
    by = {(r.consumer_group, r.partition): (r.head, r.emitted, r.lag) for r in lag}
    assert by[("g", 0)] == (5, 3, 2) and by[("h", 0)] == (5, None, None)
    assert by[("g", None)] == (5, 3, 2) and by[("h", None)] == (5, None, None)


def _deliveries(spark, statuses):
    rows = [("c", "t", 0, o, 1, s, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)) for o, s in enumerate(statuses)]
    return spark.createDataFrame(rows, "consumer string, topic string, partition int, offset long, attempt int, "
                                       "status string, reported_at timestamp")


def test_frontier_and_redelivery(spark):
    assert dl.commit_frontier(_deliveries(spark, ["acked", "acked", "pending", "ACKED", None])).first().frontier == 2
    all_acked = dl.commit_frontier(_deliveries(spark, ["acked"] * 5)).first()
    assert (all_acked.frontier, all_acked.all_acked) == (5, True)
    again = dl.redelivery_set(dl.latest_status(_deliveries(spark, ["acked", "acked", "failed", "acked", "acked"])))
    assert sorted(r.offset for r in again.collect()) == [2, 3, 4]
    assert dl.redelivery_set(dl.latest_status(_deliveries(spark, ["acked"] * 3))).count() == 0


def test_undelivered_runs_cross_blocks_and_gaps(spark):
    block = logs.BLOCK_OFFSETS
    offsets = [0, 1, 5, block - 1, block, 3 * block, 3 * block + 1, 3 * block + 2]
    reported = {1, 3 * block + 1}
    marked = spark.createDataFrame([("c", "t", 0, o, o in reported) for o in offsets] + [("c", "t", 1, 7, False)],
                                   "consumer string, topic string, partition int, offset long, reported boolean")
    found = sorted((r.partition, r.offset, r.next_offset, r.messages) for r in dl.undelivered_ranges(marked).collect())
    assert found == [(0, 0, 1, 1), (0, 5, 3 * block + 1, 4), (0, 3 * block + 2, 3 * block + 3, 1), (1, 7, 8, 1)]


def test_last_attempt_decides_what_a_batch_takes(spark):
    attempts = [
        (0, 1, 2), (0, 2, 1),     # the retry sees less than the first try
        (1, 1, 4), (1, 2, None),  # the retry misses the partition
        (2, 1, 3),
        (3, 1, 2),                # a stale end
        (4, 1, 5),
    ]
    tried = spark.createDataFrame([("t", 0, *a) for a in attempts],
                                  "topic string, partition int, read_batch long, attempt int, end_offset long")
    taken = sorted((r.read_batch, r.offset, r.next_offset) for r in logs.opaque_batches(_log(spark), tried).collect())
    assert taken == [(0, 0, 1), (2, 1, 3), (4, 3, 5)]


def test_bucketed_dense_rank_equals_single_window(spark):
    rows = [(i, (i * 7919) % 997 - 300) for i in range(5000)]  # many repeats, negatives
    df = spark.createDataFrame(rows, "id long, cnt long")
    one = {r.id: r.rnk for r in wc.dense_rank_by(df).collect()}
    many = {r.id: r.rnk for r in wc.dense_rank_by(df, bucket_width=10).collect()}
    assert one == many
    assert sorted(set(one.values())) == list(range(1, 998))


def test_latest_status_needs_no_sort(spark):
    rows = [("c", "t", 0, 1, 1, "ACKED"), ("c", "t", 0, 1, 2, "failed"), ("c", "t", 0, 2, 1, None), ("c", "t", 0, 3, 1, "lost"), ("c", "t", 0, 3, 1, "lost")]
    reports = spark.createDataFrame(rows, "consumer string, topic string, partition int, offset long, attempt int, status string")
    latest = dl.latest_status(reports)
    assert {(r.offset, r.status, r.state, r.retried) for r in latest.collect()} == {
        (1, "failed", "failed", True), (2, None, "pending", False), (3, "other", "other", False)}
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()
