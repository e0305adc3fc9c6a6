"""Quality of texts by an isolation forest over rule statistics.

Each text is reduced to a few shares that quality rules look at: symbols, capitals,
repeated words, and the like. Trees cut random samples of these rows at random
values of random statistics; a text that is cut off after few steps is unlike the rest.
How unlike a text may be is calibrated on all labelled rows.

Each tree is built from ``TREE_ROWS`` random rows, as the method asks; every text is
scored. The texts themselves are read once, and only their statistics go on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import hash_sample, stored

TREES = 200
TREE_ROWS = 256
# Texts fail without the forest below so many words, or above this share of repeated ones.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbols", "capitals", "marks", "repeated_words", "distinct_words")
_symbols = re.compile(r"[#*$%&|<>]").findall
_capitals = re.compile(r"[A-ZÀ-ÖØ-Þ]").findall
_marks = re.compile(r"[^\w\s.,]").findall


def _repeated_in_windows(words: np.ndarray, distinct: int, width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found at least twice."""
    if len(words) < width:
        return 0
    keys = words[: len(words) - width + 1].copy()
    for i in range(1, width):
        # Renumbered after each step, so that keys never overflow.
        keys = np.unique(keys * distinct + words[i : len(words) - width + 1 + i], return_inverse=True)[1]
    again = np.bincount(keys)[keys] > 1
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i : i + len(again)] |= again
    return int(covered.sum())


def rule_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in ``COUNTS`` and the shares named in ``SHARES``; all 0 for no words."""
    text = text or ""
    # Cut at ASCII blanks only: other blanks are part of a word.
    words = text.encode("utf-8", "surrogatepass").split()
    if not words:
        return [0, 0, len(_symbols(text)), 0, 0], [0.0] * len(SHARES)
    numbers: dict[bytes, int] = {}
    fresh = count()
    ids = np.array([numbers.setdefault(w, next(fresh)) for w in words])
    ids = np.unique(ids, return_inverse=True)[1]
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    symbols, dup_lines = len(_symbols(text)), len(lines) - len(set(lines))
    repeated = _repeated_in_windows(ids, len(numbers))
    n = len(words)
    shares = [
        symbols / chars, len(_capitals(text)) / chars, len(_marks(text)) / chars, repeated / n,
        len(numbers) / n**0.9,
    ]
    return [n, chars, symbols, dup_lines, repeated], shares


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``COUNTS`` as longs and ``shares``, an array of doubles."""

    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [rule_statistics(None if pd.isna(t) else t) for t in texts.array]
            rows = pd.DataFrame([c for c, _ in found], columns=list(COUNTS), dtype="int64")
            yield rows.assign(shares=pd.Series([s for _, s in found], dtype=object))

    fields = ", ".join(f"{c} long" for c in COUNTS)
    measured = F.pandas_udf(measure, f"{fields}, shares array<double>")(F.col(text_col))
    kept = [c for c in docs.columns if c not in (text_col, *COUNTS, "shares")]
    return docs.select(*kept, measured.alias("__found")).select(*kept, "__found.*")


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays: the statistic and value of each cut, or -1 and the path length at a leaf."""

    trees: list[tuple[np.ndarray, np.ndarray]]
    usual: float

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; rows that are cut off early come near 1."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for which, value in self.trees:
            at = np.zeros(len(rows), int)
            while (inner := which[at] >= 0).any():
                right = rows[every, np.maximum(which[at], 0)] >= value[at]
                at = np.where(inner, 2 * at + 1 + right, at)
            total += value[at]
        return 2 ** (-total / max(len(self.trees), 1) / self.usual)


def _usual_path(n: int) -> float:
    """Average steps to a row among ``n`` in a random search tree."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(sample: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 3) -> IsolationForest:
    """A forest over rows of statistics; each tree gets its own random rows."""
    rng = np.random.default_rng(seed)
    rows_each = min(tree_rows, len(sample))
    height = max(1, int(np.ceil(np.log2(max(rows_each, 2)))))
    grown = []
    for _ in range(trees if len(sample) else 0):
        which, value = np.full(2 ** (height + 1) - 1, -1), np.zeros(2 ** (height + 1) - 1)
        todo = [(0, 0, sample[rng.choice(len(sample), rows_each, replace=False)])]
        while todo:
            node, depth, rows = todo.pop()
            low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
            varied = np.flatnonzero(high > low)
            if depth == height or not len(varied):
                value[node] = depth + _usual_path(len(rows))
                continue
            which[node] = rng.choice(varied)
            value[node] = rng.uniform(low[which[node]], high[which[node]])
            right = rows[:, which[node]] >= value[node]
            todo += [(2 * node + 1, depth + 1, rows[~right]), (2 * node + 2, depth + 1, rows[right])]
        grown.append((which, value))
    return IsolationForest(grown, max(_usual_path(rows_each), 1.0))


def best_threshold(told: DataFrame, clean_weight: float = 3.0) -> float:
    """The score above which rejecting does best on labelled rows ``(anomaly, good)``.

    Shares of good and bad rows are compared, and losing a good one costs ``clean_weight``
    times as much. Without both kinds of rows nothing is rejected. Every row counts; scores
    are sorted in ranges, so that no task holds them all.
    """
    counts = told.groupBy("anomaly").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    ranges = stored(counts.repartitionByRange(F.desc("anomaly")).withColumn("part", F.spark_partition_id()), "labelled-scores")
    sums = ranges.groupBy("part").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    good, bad = sums.agg(F.sum("good"), F.sum("bad")).first()
    if not good or not bad:
        return 1.0
    # One row per range: the rows with higher scores than all of it.
    higher = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    above = sums.select("part", *(F.coalesce(F.sum(c).over(higher), F.lit(0)).alias(f"{c}_above") for c in ("good", "bad")))
    down = Window.partitionBy("part").orderBy(F.desc("anomaly"))
    lost, found = (F.col(f"{c}_above") + F.sum(c).over(down) for c in ("good", "bad"))
    gains = ranges.join(F.broadcast(above), "part").select("anomaly", (found / bad - clean_weight * (lost / good)).alias("gain"))
    best = gains.where("gain > 0").orderBy(F.desc("gain"), F.desc("anomaly")).first()
    if best is None:
        return 1.0
    below = ranges.where(F.col("anomaly") < best.anomaly).agg(F.max("anomaly")).first()[0]
    return (best.anomaly + (below or 0.0)) / 2


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """One row per document: id, ``COUNTS``, ``base_failed``, ``anomaly`` and ``kept``.

    ``labels`` has ids and 1 for good, 0 for bad texts; rows without a label are passed
    over, and all others set the threshold. Null and wordless texts fail. Repeated and null
    ids keep their rows. Other columns are left behind.
    """
    measured = stored(with_statistics(docs.select(id_col, text_col), text_col), "rule-statistics").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    )
    rest = measured.where("NOT base_failed")
    sample = hash_sample(rest.select(id_col, "shares"), [id_col], TREES * TREE_ROWS).limit(TREES * TREE_ROWS)
    forest = grow_forest(np.array([r.shares for r in sample.select("shares").collect()]).reshape(-1, len(SHARES)))
    sent = docs.sparkSession.sparkContext.broadcast(forest)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for shares in batches:
            yield pd.Series(sent.value.anomaly(np.stack(shares.to_list())) if len(shares) else [], dtype="float64")

    judged = stored(measured.withColumn("anomaly", F.pandas_udf(score, "double")("shares")).drop("shares"), "scored")
    told = labels.where(F.col(label_col).isNotNull()).select(id_col, (F.col(label_col) > 0).alias("good"))
    threshold = best_threshold(judged.where("NOT base_failed").select(id_col, "anomaly").join(told, id_col))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= threshold))
