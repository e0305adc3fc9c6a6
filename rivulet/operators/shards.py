"""Splitting rows into shards of even size that keep equal keys together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys that aren't placed one by one are cut into shards along so many buckets.
BUCKETS = 10_000


def even_shards(rows: DataFrame, key: str, shards: int) -> Column:
    """The shard, from 0 on, of each row's ``key`` (null is a key like any other).

    The most frequent keys, one per shard at most, are placed singly. All others stand in a fixed order, by
    a bucket of their hash and then by value, and are poured into the shards up to a common level, so
    a shard exceeds the level by less than one key. The result is a plain expression over
    ``key``: rows are placed where they are, without a join, and alike on every run.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("n"))
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS))
    top = counts.orderBy(F.desc("n"), F.asc_nulls_first(key)).limit(shards).collect()
    single = {r[key]: i for i, r in enumerate(top)}

    def is_key(value: object) -> Column:
        return F.col(key).eqNullSafe(F.lit(value))

    placed = F.lit(False)
    for value in single:
        placed |= is_key(value)
    others = counts.where(~placed).withColumn("bucket", bucket)
    sizes = {r.bucket: r.n for r in others.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    loads = [r.n for r in top] + [0] * (shards - len(top))
    ends = _levels(loads, sum(sizes.values()))
    # Where each shard's part ends: whole buckets, and a key within the last one.
    first, cuts, at, shard = {}, [], 0, 0
    for number in sorted(sizes):
        while shard < shards - 1 and at >= ends[shard]:
            shard += 1
        first[number] = shard
        at += sizes[number]
        for later in range(shard, shards - 1):
            if ends[later] < at:
                cuts.append((number, later + 1, ends[later] - (at - sizes[number])))
    table = ",".join(str(first.get(i, 0)) for i in range(BUCKETS))
    found = F.element_at(F.split(F.lit(table), ",").cast("array<int>"), (bucket + 1).cast("int"))
    if cuts:
        upto = Window.partitionBy("bucket").orderBy(F.asc_nulls_first(key))
        within = others.where(F.col("bucket").isin([c[0] for c in cuts])).withColumn("before", F.sum("n").over(upto) - F.col("n"))
        for number, later, offset in cuts:
            edge = within.where((F.col("bucket") == number) & (F.col("before") >= offset)).orderBy("before").first()
            if edge:
                # Null sorts first and so never lies beyond an edge.
                found = F.when((bucket == number) & F.coalesce(F.col(key) >= F.lit(edge[key]), F.lit(False)), F.greatest(found, F.lit(later))).otherwise(found)
    for value, shard in single.items():
        found = F.when(is_key(value), F.lit(shard)).otherwise(found)
    return found.cast("int")


def _levels(loads: list[int], rest: int) -> list[int]:
    """Running sums of what each shard takes of ``rest`` so that all fill up to one level."""
    order = sorted(loads)
    level = 0.0
    for n in range(1, len(order) + 1):
        level = (rest + sum(order[:n])) / n
        if n == len(order) or level <= order[n]:
            break
    ends, total = [], 0.0
    for load in loads:
        total += max(0.0, level - load)
        ends.append(round(total))
    return ends
