"""Log, saved-position and delivery jobs against their reference SQL."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from rivulet.operators import logs
from rivulet.plans import log_queries as lq
from tests.helpers import assert_same_rows, duck

TABLES = ["log_messages", "consumer_progress", "deliveries", "fetch_calls", "read_attempts"]

CASES = [
    ("consumer_positions", lq.consumer_positions, lq.CONSUMER_POSITIONS_SQL),
    ("consumer_lag", lq.consumer_lag, lq.CONSUMER_LAG_SQL),
    ("log_seek", lq.log_seek, lq.LOG_SEEK_SQL),
    ("log_seek_forced", lq.log_seek_forced, lq.LOG_SEEK_FORCED_SQL),
    ("log_offsets_for_time", lq.log_offsets_for_time, lq.LOG_OFFSETS_FOR_TIME_SQL),
    ("log_replay", lq.log_replay, lq.LOG_REPLAY_SQL),
    ("lag_history", lq.lag_history, lq.LAG_HISTORY_SQL),
    ("log_partition_bounds", lq.log_partition_bounds, lq.LOG_PARTITION_BOUNDS_SQL),
    ("top_message_keys", lq.top_message_keys, lq.TOP_MESSAGE_KEYS_SQL),
    ("utf8_decode_failures", lq.utf8_decode_failures, lq.UTF8_DECODE_FAILURES_SQL),
    ("commit_frontier", lq.commit_frontier, lq.COMMIT_FRONTIER_SQL),
    ("redelivery_set", lq.redelivery_set, lq.REDELIVERY_SET_SQL),
    ("undelivered_ranges", lq.undelivered_ranges, lq.UNDELIVERED_RANGES_SQL),
    ("opaque_log_batches", lq.opaque_log_batches, lq.OPAQUE_LOG_BATCHES_SQL),
    ("delivery_status_summary", lq.delivery_status_summary, lq.DELIVERY_STATUS_SUMMARY_SQL),
    ("fetch_stats", lq.fetch_stats, lq.FETCH_STATS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, sf, name, query, sql):
    tables = f"{data_root}/{sf}"
    assert_same_rows(query(spark, tables), duck(tables, TABLES), sql)


def test_progress_json_round_trip(spark, sf_mid):
    positions = {r.node_path: r for r in lq.consumer_positions(spark, sf_mid).collect()}
    docs = lq.progress_to_json(spark, sf_mid).collect()
    assert len(docs) == sum(1 for p in positions.values() if p.offset is not None)
    for d in docs:
        j = json.loads(d.json)
        p = positions[d.node_path]
        assert (j["offset"], j["partition"], j["topic"], j["topology"]["id"], j["topology"]["name"]) == (
            p.offset, p.partition, p.topic, p.instance_id, p.consumer_group)


def test_latency_percentiles_within_rank_error(spark, sf_mid):
    con = duck(sf_mid, ["fetch_calls"])
    got = {(r.consumer, r.topic, r.partition): r for r in lq.fetch_latency_percentiles(spark, sf_mid).collect()}
    groups = con.sql(
        'SELECT consumer, topic, "partition", list(latency_ms ORDER BY latency_ms) FROM fetch_calls '
        "WHERE latency_ms IS NOT NULL GROUP BY ALL").fetchall()
    assert len(groups) == len(got)
    for c, t, p, values in groups:
        r = got[(c, t, p)]
        n = len(values)
        assert r.calls == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_distinct_keys_close_to_exact(spark, sf_mid):
    con = duck(sf_mid, ["log_messages"])
    exact = {(t, p): (k, n) for t, p, k, n in con.sql(
        'SELECT topic, "partition", count(DISTINCT "key"), count(*) FROM log_messages GROUP BY ALL').fetchall()}
    got = lq.approx_distinct_keys(spark, sf_mid).collect()
    assert len(got) == len(exact)
    for r in got:
        k, n = exact[(r.topic, r.partition)]
        assert r.rows == n and abs(r.est_keys - k) <= 0.05 * k


def test_catch_up_counts_unread_words_once(spark, sf_mid, tmp_out):
    log, progress = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("log_messages", "consumer_progress"))
    want = Counter()
    for r in lq.log_seek(spark, sf_mid).where("value IS NOT NULL").collect():
        for token in re.split(r"[ \t\n\r\f]+", bytes(r.value).decode("utf-8", "replace")):
            want[token.translate(str.maketrans("", "", ",.\"()!*/'"))] += 1
    del want[""]
    assert want and {r.word: r.cnt for r in lq.catch_up(log, progress, f"{tmp_out}/first").collect()} == want
    saved = spark.read.parquet(f"{tmp_out}/first/positions")
    moved = progress.unionByName(saved.select(*progress.columns))
    assert lq.catch_up(log, moved, f"{tmp_out}/second").count() == 0


def test_key_samples_are_fair_and_repeatable(spark, sf_mid):
    log = spark.read.parquet(f"{sf_mid}/log_messages.parquet")
    got = {(r.topic, bytes(r.key)): r for r in lq.key_message_samples(spark, sf_mid).collect()}
    again = {(r.topic, bytes(r.key)): r for r in logs.key_samples(log.repartition(13, "value")).collect()}
    assert got == again
    messages = {}
    for r in log.where("key IS NOT NULL").select("topic", "key", "partition", "offset").collect():
        messages.setdefault((r.topic, bytes(r.key)), []).append((r.partition, r.offset))
    places = []
    for key, held in messages.items():
        sample = [(m.partition, m.offset) for m in got[key].sample]
        assert got[key].messages == len(held) and len(set(sample)) == min(20, len(held)) and sample == sorted(sample)
        number = {m: i for i, m in enumerate(sorted(held), 1)}
        places += [(number[m] - 0.5) / len(held) for m in sample if len(held) > 20]
    assert len(got) == len(messages) and abs(sum(places) / len(places) - 0.5) < 1.5 / len(places) ** 0.5
