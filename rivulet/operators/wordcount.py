"""Word counting and frequency ranking over a text column.

All counts are built-in aggregates, so Spark combines partial counts on the map
side before the shuffle: a very frequent word such as ``the`` costs one row per
task in the exchange, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import STOP_WORDS, lowercase, parse_count_line, words


def explode_words(df: DataFrame, text_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per word of ``text_col``, with the ``keep`` columns carried along."""
    return df.select(*keep, F.explode(words(text_col)).alias("word"))


def drop_stopwords(df: DataFrame, col: str = "word", stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Drop null, empty and stop words (exact, case-sensitive comparison)."""
    c = F.col(col)
    return df.where(c.isNotNull() & (c != "") & ~c.isin(list(stop_words)))


def count_by(df: DataFrame, keys: Sequence[str], cnt: str = "cnt") -> DataFrame:
    """Number of rows per key, as a 64-bit count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(cnt))


def word_count(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Case-sensitive word frequencies: ``(word, cnt)``."""
    return count_by(explode_words(df, text_col), ["word"])


def word_count_normalized(
    df: DataFrame, text_col: str = "body", stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Lower-cased word frequencies without the stop words: ``(word, cnt)``.

    Lower-casing happens before the stop-word filter, so ``The`` is dropped too.
    """
    lowered = explode_words(df, text_col).select(lowercase("word").alias("word"))
    return count_by(drop_stopwords(lowered, "word", stop_words), ["word"])


def word_count_by_file(df: DataFrame, id_col: str = "file_id", text_col: str = "body") -> DataFrame:
    """Case-sensitive word frequencies per file: ``(file_id, word, cnt)``."""
    return count_by(explode_words(df, text_col, keep=[id_col]), [id_col, "word"])


def word_lines(lines: DataFrame, id_col: str = "file_id") -> DataFrame:
    """The offsets of the lines that hold each word, per file: ``(word, id_col, offsets)``.

    ``lines`` has ``(id_col, offset, line)``. A word that a line repeats counts there once.

    The result is partitioned by ranges of ``(word, id_col)``. Grouping uses these ranges, so the
    rows are shuffled once, and sorting within partitions puts them all in order. A word that
    many files hold may span partitions.
    """
    held = lines.select(id_col, "offset", F.explode(F.array_distinct(words("line"))).alias("word"))
    ranged = held.repartitionByRange("word", id_col)
    return ranged.groupBy("word", id_col).agg(F.sort_array(F.collect_list("offset")).alias("offsets"))


# Distinct integer values per rank bucket: the most one task ever orders.
RANK_BUCKET_WIDTH = 1_000_000


def dense_rank_by(df: DataFrame, value_col: str = "cnt", rank_col: str = "rnk",
                  bucket_width: int = RANK_BUCKET_WIDTH) -> DataFrame:
    """Dense rank from 1 by ascending integer ``value_col``, prepended as ``rank_col``.

    Only the distinct values are ranked, then joined back on the value, so the
    rows themselves never gather in one task. The distinct values are cut into
    buckets of ``bucket_width`` consecutive integers (``value div width`` rises
    with the value), so a bucket holds at most that many values; each bucket is
    ordered on its own and offset by the number of values in the buckets below
    it. N counted items give fewer than sqrt(2N) distinct counts, so word counts
    usually fill one bucket. Adaptive execution broadcasts the ranks when their
    measured size allows.
    """
    values = df.select(value_col).distinct().withColumn(
        "__bucket", F.expr(f"`{value_col}` div {int(bucket_width)}")
    )
    local = values.withColumn("__local", F.row_number().over(Window.partitionBy("__bucket").orderBy(value_col)))
    sizes = values.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    below = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__size").over(below), F.lit(0)).alias("__offset"))
    ranks = local.join(offsets, "__bucket").select(
        value_col, (F.col("__offset") + F.col("__local")).cast("long").alias(rank_col)
    )
    return df.join(ranks, value_col).select(rank_col, *df.columns)


def word_rank(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Count words case-sensitively, then rank them: ``(rnk, word, cnt)``."""
    return dense_rank_by(word_count(df, text_col))


def word_rank_normalized(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Dense frequency rank of lower-cased words without stop words."""
    return dense_rank_by(word_count_normalized(df, text_col))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words: ``(pos, word, cnt)``.

    Ordered by count descending, then word by code point. ``orderBy().limit()``
    runs as a distributed top-k (each task keeps ``n`` rows), so only ``n`` rows
    per task reach the final merge.
    """
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(n)
    pos = F.row_number().over(Window.orderBy(F.col("cnt").desc(), F.col("word").asc()))
    return top.select(pos.cast("int").alias("pos"), "word", "cnt")


def parse_count_lines(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``word<TAB>count`` lines: ``(keep..., word, cnt, valid)``."""
    parsed = parse_count_line(line_col)
    return df.select(*keep, parsed["word"].alias("word"), parsed["cnt"].alias("cnt"), parsed["valid"].alias("valid"))


def valid_count_lines(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """The well-formed count lines: ``(keep..., word, cnt, line)`` with the input line unchanged."""
    parsed = parse_count_line(line_col)
    return df.select(
        *keep,
        parsed["word"].alias("word"),
        parsed["cnt"].cast("long").alias("cnt"),
        F.col(line_col).alias("line"),
        parsed["valid"].alias("valid"),
    ).where("valid").drop("valid")


def rank_lines(valid: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rank the result of :func:`valid_count_lines` by ascending count: ``(keep..., rnk, word, cnt, line)``.

    It is read several times, so write it first.
    """
    return dense_rank_by(valid).select(*keep, "rnk", "word", "cnt", "line")


def count_sort(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Rank valid count lines by ascending count in one plan; malformed lines are dropped."""
    return rank_lines(valid_count_lines(df, line_col, keep), keep)


def distinct_words(df: DataFrame, id_col: str = "file_id", text_col: str = "body", rsd: float = 0.01) -> DataFrame:
    """Vocabulary size per file and for the whole corpus: ``(file_id, est_words, tokens)``.

    Per file the number of distinct words is exact (a file's words are grouped
    once by ``(file, word)``); the corpus row, with null ``file_id``, merges
    HyperLogLog sketches of those grouped rows instead of shuffling every word
    once more.
    """
    per_word = count_by(explode_words(df, text_col, keep=[id_col]), [id_col, "word"], cnt="n")
    per_file = per_word.groupBy(id_col).agg(
        F.count(F.lit(1)).cast("double").alias("est_words"), F.sum("n").alias("tokens")
    )
    corpus = per_word.agg(
        F.lit(None).cast("long").alias(id_col),
        F.approx_count_distinct("word", rsd).cast("double").alias("est_words"),
        F.sum("n").alias("tokens"),
    )
    return per_file.unionByName(corpus.where(F.col("tokens").isNotNull()))


def as_kv_lines(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """Render ``key<TAB>value`` lines; a null field becomes the empty string."""
    k = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit(""))
    v = F.coalesce((F.col(value) if isinstance(value, str) else value).cast("string"), F.lit(""))
    return df.select(F.concat(k, F.lit("\t"), v).alias("line"))
