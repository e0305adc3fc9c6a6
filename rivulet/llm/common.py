"""Helpers that several operators of this package share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import job_dir

# A word is a run of anything but blank, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Cuts the lineage: later steps reread files that outlive any executor, and no step
    above is computed twice.
    """
    spark: SparkSession = df.sparkSession
    path = job_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, key_cols: list[str], rows: int) -> DataFrame:
    """The rows of ``df`` with the ``rows`` smallest hashes of their keys; all if there are fewer.

    Only hashes are sorted, so the width of a row does not matter. Repeats of the last key
    come along; rows with null keys count like any other.
    """
    place = F.xxhash64(*key_cols)
    last = df.select(place.alias("place")).orderBy("place").limit(rows).agg(F.max("place")).first()[0]
    return df.limit(0) if last is None else df.where(place <= last)


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Smallest node of every node's component, as (node, component).

    ``edges`` has two columns of one orderable type. Each round links every node's larger
    neighbours, then its smaller ones, to the smallest node around it; paths halve at
    least, so a component of n nodes needs about log(n) rounds. Nodes meet in aggregates
    and never as lists, so a node with very many neighbours is no larger than another.
    """
    a, b = edges.columns
    links = stored(_downward(edges.select(F.col(a).alias("hi"), F.col(b).alias("lo"))), job)
    while True:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy(F.col("hi").alias("mid")).agg(F.least(F.min("lo"), F.first("hi")).alias("root"))
        # Larger neighbours of a node move to the smallest node around it ...
        large = _downward(
            links.join(least, links["lo"] == least["mid"]).select("hi", F.col("root").alias("lo"))
        )
        # ... then a node and all its smaller neighbours do.
        floor = large.groupBy(F.col("hi").alias("mid")).agg(F.min("lo").alias("root"))
        small = _downward(
            large.join(floor, large["hi"] == floor["mid"]).select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
            .unionByName(floor.select(F.col("mid").alias("hi"), F.col("root").alias("lo")))
        )
        moved = stored(small, job)
        # Finished when every node has one link and no root has a link of its own.
        unfinished = moved.groupBy("hi").count().where("count > 1").limit(1).count() or moved.join(
            moved.select(F.col("hi").alias("lo")), "lo", "left_semi"
        ).limit(1).count()
        links = moved
        if not unfinished:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                links.select("lo", "lo").distinct().toDF("node", "component")
            )


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return (
        links.where("hi IS NOT NULL AND lo IS NOT NULL AND hi <> lo")
        .select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo"))
        .distinct()
    )


# A key is frequent if more than one row in so many has it, so fewer than that are.
FREQUENT_KEYS = 10_000


def with_values(rows: DataFrame, values: DataFrame, key: str, count_col: str) -> DataFrame:
    """``rows`` with the columns of ``values`` but ``count_col``; null where the key has no values.

    ``values`` has one row per key and in ``count_col`` the number of ``rows`` with it. Values of
    frequent keys are broadcast, which are few by definition, so no task gets all rows of a
    key. Rows without a key, or with a rare one, are spread by a shuffle.
    """
    held = stored(values, "values")
    total = held.agg(F.sum(count_col)).first()[0] or 0
    is_frequent = F.col(count_col) * FREQUENT_KEYS > total
    frequent = F.broadcast(held.where(is_frequent).drop(count_col))
    rare = held.where(~is_frequent).drop(count_col)
    first = rows.join(frequent.withColumn("__hit", F.lit(True)), key, "left")
    added = [c for c in held.columns if c not in (key, count_col)]
    # Settled rows have no key in the second join; a number of their own spreads them.
    open_key = F.when(F.col("__hit").isNull(), F.col(key))
    place = F.when(F.col("__open").isNull(), F.monotonically_increasing_id()).otherwise(F.lit(0))
    second = first.withColumn("__open", open_key).withColumn("__place", place).join(
        rare.select(
            F.col(key).alias("__open"),
            F.pmod(F.xxhash64(key), F.lit(1)).alias("__place"),
            *(F.col(c).alias(f"__{c}_rare") for c in added),
        ),
        ["__open", "__place"],
        "left",
    )
    return second.select(*rows.columns, *(F.coalesce(c, f"__{c}_rare").alias(c) for c in added))
