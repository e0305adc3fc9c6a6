"""Phrases whose words stand together more often than chance, counted by sorting suffixes.

Texts are cut into pieces at punctuation and line ends, and pieces into words. Every word
starts a suffix: itself and the words after it in its piece, up to the longest phrase.
Suffixes that begin with the same two words are routed to one place, from all documents,
and sorted there by multikey three-way quicksort: pointers to suffixes are divided by one
word into less, equal and greater; the equal part goes on with the next word, and its size
is the number of times that its words occur together. Parts smaller than the least count
can't hold a frequent phrase and are abandoned.

Before routing, every task merges equal suffixes, so a word pair that fills the corpus
costs each task one entry per phrase.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored

# Ends a piece. No text in UTF-8 holds this byte.
END = b"\xff"
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_CUT = bytes.maketrans(_PIECE_ENDS, END * len(_PIECE_ENDS))
# Words that a task merges before it sends them on.
MERGED_WORDS = 4_000_000
# Characters of text for each route, about two million suffixes.
ROUTE_CHARS = 12_000_000


def numbering() -> dict[bytes, int]:
    """Numbers words in the order in which they are first looked up; the end of a piece is 0."""
    numbers = defaultdict(count(1).__next__)
    numbers[END] = 0
    return numbers


def numbered(words: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def words_and_ends(text: str) -> list[bytes]:
    """Lower-cased words (only A-Z are), with ``END`` after every piece."""
    cut = text.encode("utf-8", "surrogatepass").lower().translate(_CUT)
    return (cut + END).replace(END, b" " + END + b" ").split()


def suffixes(numbers: np.ndarray, longest: int) -> np.ndarray:
    """One row of ``longest`` numbers for each word, 0 from the end of its piece on."""
    padded = np.concatenate([numbers, np.zeros(longest, np.int32)])
    rows = np.stack([padded[i : i + len(numbers)] for i in range(longest)], axis=1)
    for i in range(1, longest):
        rows[rows[:, i - 1] == 0, i] = 0
    return rows[rows[:, 0] > 0]


def merge_equal(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows, and how often each occurs."""
    code = rows[:, 0].astype(np.int64)
    for column in rows.T[1:]:
        # Numbering the beginnings seen so far leaves room for the next word.
        code = np.unique(code, return_inverse=True)[1] << 32 | column
    _, first, counts = np.unique(code, return_index=True, return_counts=True)
    return rows[first], counts


def equal_parts(rows: np.ndarray, counts: np.ndarray, least: int, seed: int = 5) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort: for each depth, a row of every equal part, and the parts' sizes.

    ``counts`` says how often each row stands in the corpus. All parts of the same round are
    divided at once, each by its own pivot. Parts of a size below ``least`` are abandoned.
    """
    draw = np.random.default_rng(seed)
    columns = np.ascontiguousarray(rows.T)
    pointers = np.arange(len(rows))
    sizes, depths = np.array([len(rows)]), np.array([0])
    while len(pointers):
        part = np.repeat(np.arange(len(sizes)), sizes)
        starts = np.cumsum(sizes) - sizes
        pivots = columns[depths, pointers[starts + draw.integers(0, sizes)]]
        keys, pivot = columns[depths[part], pointers], pivots[part]
        divided = []
        for side, deeper in ((keys < pivot, 0), (keys == pivot, 1), (keys > pivot, 0)):
            inside, members = part[side], pointers[side]
            weights = np.bincount(inside, counts[members], len(sizes)).astype(np.int64)
            held = np.bincount(inside, minlength=len(sizes))
            kept = (weights >= least) & (held > 0)
            members, held, depth = members[kept[inside]], held[kept], depths[kept] + deeper
            if deeper and len(held):
                heads = members[np.cumsum(held) - held]
                for d in np.unique(depth):
                    yield int(d), rows[heads[depth == d]], weights[kept][depth == d]
                # What ends here has nothing left to compare.
                open_ = (depth < len(columns)) & (columns[depth - 1, heads] > 0)
                members, held, depth = members[np.repeat(open_, held)], held[open_], depth[open_]
            divided.append((members, held, depth))
        pointers, sizes, depths = (np.concatenate(x) for x in zip(*divided))


def _merged(longest: int, routes: int):
    """Task that merges the suffixes of its texts and sends them to their routes."""

    def send(held: dict[str, list[np.ndarray]], numbers: dict[bytes, int]) -> Iterator[pd.DataFrame]:
        words = list(numbers)
        hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
        for group, texts in held.items():
            rows = suffixes(np.concatenate(texts), longest)
            # Every word by itself, and the phrases that it begins.
            single, times = np.unique(rows[:, 0], return_counts=True)
            alone = np.zeros((len(single), longest), np.int32)
            alone[:, 0] = single
            phrases, counts = merge_equal(rows[rows[:, 1] > 0])
            rows, counts = np.concatenate([alone, phrases]), np.concatenate([times, counts])
            route = (hashes[rows[:, 0]] * np.uint64(0x9E3779B1) + hashes[rows[:, 1]]) % np.uint64(routes)
            order = np.argsort(route, kind="stable")
            rows, counts, route = rows[order], counts[order], route[order]
            cuts = [0, *(np.flatnonzero(np.diff(route)) + 1).tolist(), len(route)]
            for start, stop in zip(cuts, cuts[1:]):
                if start < stop:
                    spelled = b" ".join(map(words.__getitem__, rows[start:stop].ravel().tolist()))
                    sent = (group, int(route[start]), spelled, counts[start:stop].astype("<i8").tobytes())
                    yield pd.DataFrame([sent], columns=["lang", "route", "words", "counts"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, numbers, waiting = defaultdict(list), numbering(), 0
        for batch in batches:
            for group, text in zip(batch["lang"].array, batch["text"].array):
                held[group].append(numbered(words_and_ends(text), numbers))
                waiting += len(held[group][-1])
                if waiting >= MERGED_WORDS:
                    yield from send(held, numbers)
                    held, numbers, waiting = defaultdict(list), numbering(), 0
        yield from send(held, numbers)

    return merge


def _counted(longest: int, least: int):
    """Task that sorts all suffixes of a route and keeps the frequent phrases."""

    def sort(sent: pd.DataFrame) -> pd.DataFrame:
        numbers = numbering()
        rows = np.concatenate([numbered(w.split(), numbers) for w in sent["words"]]).reshape(-1, longest)
        counts = np.concatenate([np.frombuffer(c, "<i8") for c in sent["counts"]])
        words = list(numbers)
        found = [(0, "", int(counts[rows[:, 1] == 0].sum()))]
        for depth, heads, sizes in equal_parts(rows, counts, least):
            for head, size in zip(heads.tolist(), sizes.tolist()):
                # A single word has its count where nothing follows; its other suffixes went many ways.
                length = depth if head[depth - 1] else depth - 1
                if depth > 1 and (length == depth or length == 1):
                    found.append((length, b" ".join(words[i] for i in head[:length]).decode("utf-8", "surrogatepass"), size))
        return pd.DataFrame(found, columns=["words", "phrase", "f"]).assign(lang=sent["lang"].iloc[0])

    return sort


def phrase_counts(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 3, least: int = 10
) -> DataFrame:
    """How often every phrase of up to ``longest`` words occurs in a language: ``lang, words, phrase, f``.

    Only phrases that occur ``least`` times or more have a row. Rows with 0 words hold, added up,
    the number of all words of their language.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    chars = texts.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    sent = texts.mapInPandas(_merged(longest, chars // ROUTE_CHARS + 1), "lang string, route long, words binary, counts binary")
    return sent.groupBy("lang", "route").applyInPandas(
        _counted(longest, least), "lang string, words int, phrase string, f long"
    )


def collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    longest: int = 3,
    least: int = 10,
    covered: int = 50,
    top: int = 2000,
) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words that occurs ``a`` times is cut in two where that gives
    the lowest score ``a * a / (l * r)`` in millionths; ``l`` and ``r`` are the counts of the
    parts, ``n`` those of all words. Phrases within a longer one that occurs at least
    ``covered`` percent as often are left out. Ranks go by score, count and phrase.

    A null language is ``und``; null and empty texts and texts of punctuation only have no words. Repeated
    rows count again, and an empty table gives no rows. Other columns are left behind.
    """
    found = stored(phrase_counts(docs, lang_col, text_col, longest, least), "phrases")
    phrases = found.where("words > 0")
    totals = found.where("words = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    candidates = phrases.where("words > 1").withColumnRenamed("f", "a")

    def part(name: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("f").alias(name))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).withColumns({
        "l_part": F.expr("substring_index(phrase, ' ', k)"), "r_part": F.expr("substring_index(phrase, ' ', k - words)"),
    })
    # Decimals, as the products pass 64 bits.
    score = F.expr("(1000000 * CAST(a AS DECIMAL(15, 0)) * CAST(a AS DECIMAL(15, 0))) div (CAST(l AS DECIMAL(15, 0)) * CAST(r AS DECIMAL(15, 0)))")
    scored = (
        cuts.join(part("l"), ["lang", "l_part"]).join(part("r"), ["lang", "r_part"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.expr("""
        flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1),
            i -> array_join(slice(split(phrase, ' '), i, n), ' '))))""")
    longer = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("f"))
    kept = scored.join(longer.groupBy("lang", "phrase").agg(F.max("f").alias("f")), ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("f") < covered * F.col("a"), F.lit(True))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
