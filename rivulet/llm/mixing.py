"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the total size in proportion to its weight, but at most
``max_repeats`` times its own size; what a source cannot take goes to the others. Every
document of a source then has the same expected number of copies. Within a source the
expected copies are summed up document by document, one random offset is added, and a
document is emitted once for each whole number that the sum passes at it. So a document
has the expected number of copies rounded up or down, and the source comes out right to
one document.

Documents are taken in order of size, which spreads large and small ones evenly over the
copies. Their places in that order come from one range sort of all sources together, so a
source of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored


def share_out(sizes: Sequence[int], weights: Sequence[float], max_repeats: float) -> list[float]:
    """Targets that add up to the total size, in proportion to ``weights``, capped at the repeats.

    All sources are capped only if the total can't be reached otherwise.
    """
    targets = [0.0] * len(sizes)
    left, open_sources = float(sum(sizes)), [i for i, n in enumerate(sizes) if n > 0]
    while open_sources:
        per_weight = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if weights[i] * per_weight > max_repeats * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else weights[i] * per_weight
            left -= targets[i]
        open_sources = [i for i in open_sources if i not in full] if full else []
    return targets


def mix_sources(
    docs: DataFrame,
    size_col: str,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: float = 3,
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``copies``, ``source_size`` and ``target``; documents left out have 0 copies.

    Sources are ordered by code point, null last as a source of its own, and get
    ``weights`` in turn. Sizes are whole numbers; a source whose sizes are all 0 has target
    0 and no copies. Equal rows may get different numbers of copies, but the same ones in
    every run. ``docs`` is written once below the checkpoint folder, in order of source
    and size. One row per source reaches the driver. Earlier columns named like the new
    ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("copies", "source_size", "target")
    order = [F.col(source_col).asc_nulls_last(), F.desc(size_col), F.col(id_col)]
    sized = docs.select("*", F.xxhash64(*docs.columns).alias("__tie"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(
        sized.repartitionByRange(parts, *order, "__tie")
        .sortWithinPartitions(*order, "__tie")
        .withColumn("__row", F.monotonically_increasing_id()),
        "mix",
    )
    # Rows of a partition are numbered without gaps, and a source holds one run of them.
    runs = ordered.groupBy(source_col, F.shiftright("__row", 33).alias("__part")).agg(
        F.min("__row").alias("__first"), F.count("*").alias("__rows"), F.sum(size_col).alias("__size")
    )
    before = Window.partitionBy(source_col).orderBy("__part")
    runs = runs.withColumn("__before", F.sum("__rows").over(before) - F.col("__rows"))
    sources = sorted(
        runs.groupBy(source_col).agg(F.sum("__size").alias("size")).collect(), key=lambda r: (r[0] is None, r[0] or "")
    )
    sizes = [r["size"] or 0 for r in sources]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sources))], max_repeats)
    plan = spark.createDataFrame(
        [(r[0], n, t) for r, n, t in zip(sources, sizes, targets)],
        f"__source {docs.schema[source_col].dataType.simpleString()}, source_size long, target double",
    )
    placed = runs.join(plan, F.col(source_col).eqNullSafe(F.col("__source"))).select(
        "__source", "__part", "__first", "__before", "source_size", "target"
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), source_col), F.lit(1 << 30)) / F.lit(1 << 30)
    place = F.col("__before") + F.col("__row") - F.col("__first")
    return (
        ordered.join(
            placed, F.col(source_col).eqNullSafe(F.col("__source")) & (F.shiftright("__row", 33) == F.col("__part"))
        )
        .withColumn("copies", F.floor(offset + rate * (place + 1)) - F.floor(offset + rate * place))
        .select(*docs.columns, "copies", "source_size", "target")
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """One row per copy, with the columns that ``mix_sources`` was given."""
    copied = mixed.where("copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return copied.drop("__copy", "copies", "source_size", "target")
