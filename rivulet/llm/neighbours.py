"""Approximate nearest neighbours by counting hash collisions.

Each hash is a single random projection, kept as a sorted array. A query looks at a window
around its own value in every array; a vector that falls into the windows of many arrays
is likely near. While too few vectors reach the collision threshold, all windows are
widened by the same factor, which acts like hashing again with wider buckets but needs no
new arrays. Vectors that reach the threshold are verified with exact inner products on
the original vectors.

Nearness is the largest inner product. Vectors are extended by one component that gives
all of them the same length, which makes the nearest one by angle also the one with the
largest inner product.

Vectors are dealt into blocks of similar length and bounded size, each with its own arrays
and scaled by its own longest vector, so that a few long vectors don't make all others look
alike. Queries are dealt into blocks of their own. Every pair of blocks is one group of work in bounded memory; the best
answers of all blocks are merged by query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 96
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 8_192
# Lengths in one block differ at most by this factor.
BAND = 1.25
# Half the first window, in standard deviations of the projected values, and its growth.
FIRST_WINDOW = 1.75
WIDER = 1.05
# Part of the arrays in which a vector must collide, and the candidates at which a search stops.
THRESHOLD = 0.93
CANDIDATES_PER_ANSWER = 90


class CollisionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, longest: float, projections: int = PROJECTIONS, seed: int = 11):
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        self._directions = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, projections))
        values = np.hstack([vectors, rest[:, None]]) @ self._directions
        self._order = np.argsort(values, axis=0, kind="stable").T.copy()
        self._sorted = np.sort(values, axis=0).T.copy()
        self._scale = longest
        self.size = len(vectors)

    def _windows(self, own: np.ndarray, level: int) -> np.ndarray:
        """First and last places of every query's window in every array, at a level of widening."""
        half = FIRST_WINDOW * WIDER**level * self._scale
        return np.stack([
            np.stack([np.searchsorted(s, v - half), np.searchsorted(s, v + half, "right")], axis=1)
            for s, v in zip(self._sorted, own)
        ], axis=1)

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, positions of at least ``least`` vectors (or all) that collide often with it."""
        if least >= self.size:
            yield from (np.arange(self.size) for _ in queries)
            return
        lengths = np.sqrt((queries**2).sum(axis=1))
        own = ((queries @ self._directions[:-1]) * (self._scale / lengths)[:, None]).T
        # Windows hold most of an array, so the arrays in which a vector is missed are counted.
        allowed = len(own) - math.ceil(THRESHOLD * len(own))
        levels = [self._windows(own, 0)]
        for i in range(len(queries)):
            lows, highs = levels[0][i].T.tolist()
            outside = [o[:a] for o, a in zip(self._order, lows)] + [o[b:] for o, b in zip(self._order, highs)]
            missed = np.bincount(np.concatenate(outside), minlength=self.size)
            level = 0
            while len(found := np.flatnonzero(missed <= allowed)) < least:
                level += 1
                if level == len(levels):
                    levels.append(self._windows(own, level))
                wider_lows, wider_highs = levels[level][i].T.tolist()
                # What the wider windows add is missed no longer.
                added = [o[a:b] for o, a, b in zip(self._order, wider_lows, lows)]
                added += [o[a:b] for o, a, b in zip(self._order, highs, wider_highs)]
                missed -= np.bincount(np.concatenate(added), minlength=self.size)
                lows, highs = wider_lows, wider_highs
            yield found


def usable(vector_col: str) -> F.Column:
    """Whether a vector has only finite components and is not zero; not null."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: F.Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest vectors found for each query row: ``query_id, rank, vec_id, score``.

    Every row but the query's own is a candidate. Ranks start at 1; equal scores go by
    smaller id. Vectors that are null, zero or hold null or non-finite components, and
    rows without an id, take no part. Vectors of another number of components than the
    query's are never its neighbours. Rows that repeat an id count as that one vector's
    copies: they are not each other's neighbours. An empty table gives no rows.
    """
    good = vectors.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks"), F.size(vector_col).alias("dims")
    )
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    # Rounded, so that vectors scaled to length 1 share a band; lengths too small to square are in the lowest.
    band = F.round(F.log(F.greatest(length, F.lit(1e-300))) / math.log(BAND)).cast("int")
    # Dealt out by row and not by content, so that repeated vectors don't share a block.
    dealt = good.withColumn("band", band).withColumn("row", F.monotonically_increasing_id())
    counts = good.groupBy("dims", band.alias("band")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("asking")).collect()
    query_blocks = -(-sum(r.asking for r in counts) // BLOCK_QUERIES) or 1
    bands = F.broadcast(vectors.sparkSession.createDataFrame(
        [(r.dims, r.band, -(-r.rows // BLOCK_VECTORS)) for r in counts], "dims int, band int, blocks int"
    ))
    held = dealt.join(bands, ["dims", "band"]).select(
        "id", "v", "dims", "band", F.pmod(F.hash("row"), F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("asked"),
    )
    asked = dealt.where("asks").drop("band").join(bands, "dims").select(
        F.col("id").alias("query_id"), F.col("v").alias("query"), F.col("dims").alias("query_dims"), "band",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.hash("row"), F.lit(query_blocks)).alias("asked"),
    )

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            # In the order of ids, so that equal scores go by smaller id.
            rows = rows.sort_values("id", kind="stable")
            ids, table = rows["id"].to_numpy(), np.stack(rows["v"].to_list())
            index = CollisionIndex(table, float(np.linalg.norm(table, axis=1).max()))
            asked = np.stack(queries["query"].to_list())
            for query_id, query, near in zip(queries["query_id"], asked, index.candidates(asked, (k + 1) * CANDIDATES_PER_ANSWER)):
                near = near[ids[near] != query_id]
                # Summed row by row, so that equal vectors have equal scores.
                scores = (table[near] * query).sum(axis=1)
                best = np.argsort(-scores, kind="stable")[:k]
                found += [(query_id, ids[near[i]], scores[i]) for i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    answers = (
        held.groupBy("dims", "band", "block", "asked")
        .cogroup(asked.groupBy("query_dims", "band", "block", "asked"))
        .applyInPandas(search, f"query_id {id_type}, vec_id {id_type}, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
