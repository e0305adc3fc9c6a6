"""Mixing against its targets, and against the same walk in plain Python."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rivulet.llm.mixing import emit_copies, mix_sources, share_out


def test_shares_add_up_and_respect_the_cap():
    assert share_out([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    assert share_out([300, 10, 50], [1, 2, 3], 3) == [180, 30, 150]
    assert share_out([0, 10], [1, 1], 3) == [0, 10]
    assert share_out([], [], 3) == []


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "abcd"[min(3, i % 9)], 5 + i * 7 % 90, "x") for i in range(6000)]
    rows += [(None, None, 4, "x")] * 50 + [(7, "z", 0, "x")] * 3 + [(9, "b", 50, "x")] * 200
    return spark.createDataFrame(rows, "doc_id long, source string, size long, target string").repartition(7)


def test_copies_meet_the_targets(docs):
    rows = mix_sources(docs, "size").collect()
    assert len(rows) == docs.count()
    taken, target, size = defaultdict(int), {}, {}
    for r in rows:
        rate = r.target / r.source_size if r.source_size else 0
        assert int(rate) <= r.copies <= min(3, int(rate) + 1)
        taken[r.source] += r.copies * r["size"]
        target[r.source], size[r.source] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source in target:
        assert taken[source] == pytest.approx(target[source], abs=100)
    weight = {"a": 1, "b": 2, "c": 3, "d": 1}
    free = [s for s in weight if target[s] < 3 * size[s] - 1e-6]
    assert len({round(target[s] / weight[s], 6) for s in free}) == 1


def test_runs_agree_and_copies_are_rows(docs):
    first, again = (sorted(map(str, mix_sources(docs.repartition(n), "size").collect())) for n in (3, 11))
    assert first == again
    mixed = mix_sources(docs, "size")
    assert emit_copies(mixed).count() == mixed.agg({"copies": "sum"}).first()[0]
    assert mix_sources(docs.limit(0), "size").count() == 0


def test_same_walk_in_plain_python(spark):
    rows = [(i, "abc"[i % 11 % 3] if i % 13 else None, i * 31 % 97) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5)
    draw = F.pmod(F.xxhash64(F.lit(17), "source"), F.lit(1 << 30)) / (1 << 30)
    offsets = dict(docs.select("source", draw).distinct().collect())
    sizes = {s: sum(n for _, source, n in rows if source == s) for s in ["a", "b", "c", None]}
    targets = dict(zip(sizes, share_out(list(sizes.values()), [1, 2, 3, 1], 3)))
    want = {}
    for source, offset in offsets.items():
        rate, passed = targets[source] / sizes[source], math.floor(offset)
        for place, (_, i) in enumerate(sorted((-n, i) for i, s, n in rows if s == source), 1):
            now = math.floor(offset + rate * place)
            want[i], passed = now - passed, now
    assert {r.doc_id: r.copies for r in mix_sources(docs, "size").collect()} == want
