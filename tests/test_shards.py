"""Shards of even size: equal keys stay together, and no shard is fuller than it must be."""

import random
from collections import Counter

import pytest

from rivulet.operators.shards import even_shards


def check(rows, shards):
    """``rows`` are (key, shard) pairs."""
    counts = sorted(Counter(key for key, _ in rows).values(), reverse=True)
    assert len(set(rows)) == len(counts)
    most = counts[0] if counts else 0
    next_ = counts[shards] if len(counts) > shards else 0
    loads = Counter(shard for _, shard in rows)
    assert set(loads) <= set(range(shards)) and max(loads.values(), default=0) <= max(most, len(rows) / shards + next_), loads


@pytest.mark.parametrize("kind", ["uniform", "skewed", "few", "heavy", "none"])
def test_even_shards(spark, kind):
    draw = random.Random(4)
    keys = {
        "uniform": [f"k{i}" for i in range(900)] * 2,
        "skewed": [None if (k := int(draw.paretovariate(0.5))) % 7 == 3 else f"k{k % 5000}" for _ in range(4000)],
        "few": ["a", None, "a", ""],
        "heavy": ["the"] * 3000 + [None] * 500 + [f"k{i % 40}" for i in range(400)],
        "none": [],
    }[kind]
    rows = spark.createDataFrame([(k,) for k in keys], "word string").repartition(3)
    for shards in (1, 6):
        check([tuple(r) for r in rows.select("word", even_shards(rows, "word", shards)).collect()], shards)
