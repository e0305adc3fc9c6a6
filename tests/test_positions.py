"""Live resume positions against a plain replay of all reports."""

import datetime as dt
import random

from rivulet.operators.deliveries import commit_frontier
from rivulet.plans import stream_queries as sq
from rivulet.streaming.positions import Acknowledgements


def resume_offset(latest):
    open_ = [o for o, (_, acked) in latest.items() if not acked]
    return min(open_) if open_ else max(latest) + 1


def test_intervals_match_a_plain_table():
    draw = random.Random(2)
    known, latest = Acknowledgements(), {}
    for _ in range(5000):
        offset, attempt, acked = draw.randrange(300), draw.randrange(1, 4), draw.random() < 0.8
        if offset not in latest or latest[offset][0] < attempt:
            latest[offset] = attempt, acked
        known.report(offset, attempt, acked)
        assert known.resume_offset() == resume_offset(latest)
        if draw.random() < 0.01:
            known = Acknowledgements(*known.columns())


def test_state_grows_with_gaps():
    known = Acknowledgements()
    for offset in random.Random(1).sample(range(10_000), 10_000):
        known.report(offset, 1, True)
    assert known.columns() == ([0], [10_000], [1], [], [])


def test_saved_positions_after_two_restarts(spark, sf_mid):
    got = {}
    for r in sq.position_commits(spark, sf_mid).collect():
        got.setdefault((r.consumer, r.topic, r.partition), []).append((r.committed_at, r.offset))
    table = spark.read.parquet(f"{sf_mid}/deliveries.parquet")
    reports, want = {}, {}
    for r in table.collect():
        tick = int(r.reported_at.replace(tzinfo=dt.timezone.utc).timestamp()) // 2 * 2 + 2
        reports.setdefault((r.consumer, r.topic, r.partition), []).append((tick, r.offset, r.attempt, (r.status or "").lower() == "acked"))
    for key, rows in reports.items():
        latest, saved = {}, []
        rows.sort()
        for i, (tick, offset, attempt, acked) in enumerate(rows):
            if offset not in latest or latest[offset][0] < attempt:
                latest[offset] = attempt, acked
            if i + 1 == len(rows) or rows[i + 1][0] != tick:
                now = resume_offset(latest)
                if not saved or saved[-1][1] != now:
                    saved.append((dt.datetime.fromtimestamp(tick, dt.timezone.utc).replace(tzinfo=None), now))
        want[key] = saved
    assert {k: sorted(v) for k, v in got.items()} == want
    last = {(r.consumer, r.topic, r.partition): r.frontier for r in commit_frontier(table).collect()}
    assert last == {k: v[-1][1] for k, v in want.items()}
