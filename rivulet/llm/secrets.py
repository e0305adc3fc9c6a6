"""Secrets in texts: known formats, and strings that look random to a pair of Markov models.

One model is trained on random strings and one on ordinary ones (words, numbers, names in
code), each as the chance of a character after another. A long token is a secret when the
random model makes it far likelier than the ordinary one: the sum of the log-likelihood
ratios over its character pairs exceeds a margin.

Everything is DataFrame and SQL expressions; scanning is one pass without a shuffle.
Positions count code points from 0, and ends are exclusive.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import WORD, hash_sample

# Known formats by kind: the pattern, the group whose length counts, and its least length.
FORMATS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
KINDS = (*FORMATS, RANDOM)
# Tokens that the models look at, and the code points of their characters.
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
FIRST_CHAR, LAST_CHAR = ord("+"), ord("z")
WIDTH = LAST_CHAR - FIRST_CHAR + 1
# Log-likelihood ratio, in nats, from which a token counts as random.
MARGIN = 12.0
# Documents whose words may serve as ordinary strings.
SAMPLE_DOCS = 2_000
SAMPLE_STRINGS = 20_000

# Texts are cut after this many characters, where no span can cross: after a character that is in none, or
# after a single space without a colon or an equals sign beside it.
BLOCK_CHARS = 2_000
_BLOCK = rf"""(?s).{{1,{BLOCK_CHARS}}}+.*?(?:[^A-Za-z0-9+/_.=\x20:"'-]|(?<=[^\x20:=])\x20(?=[^\x20:=])|\z)"""

_FOUND = "array<struct<start:int,rank:int,end:int>>"


def random_strings(spark: SparkSession, n: int = SAMPLE_STRINGS) -> DataFrame:
    """Random strings in the usual spellings (hex, base64, capitals with digits), as ``token``."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    spelled = F.array(digest, base64, F.regexp_replace(F.upper(base64), "[+/]", ""))
    return spark.range(n).select(F.element_at(spelled, (F.col("id") % 3 + 1).cast("int")).alias("token"))


def ordinary_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = SAMPLE_DOCS) -> DataFrame:
    """Words of at most ``n`` documents, joined words and numbers, as ``token``.

    Documents are chosen by a hash of their id; words in a known secret format are left out.
    """
    texts = hash_sample(docs.select(id_col, text_col), [id_col], n)
    words = texts.select(F.explode(F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))).alias("token"))
    for pattern, _, _ in FORMATS.values():
        words = words.where(~F.col("token").rlike(pattern))
    numbers = docs.sparkSession.range(SAMPLE_STRINGS).select(
        F.conv(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 14), 16, 10).alias("token")
    )
    names = words.select(F.concat_ws("_", F.lower("token"), F.initcap("token"), F.upper("token")).alias("token"))
    return words.unionByName(names).unionByName(numbers)


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios by character pair from rows (``token``, ``is_random``).

    The value for characters a, b is at ``(a - FIRST_CHAR) * WIDTH + b - FIRST_CHAR``. Pairs
    are counted on the executors; the driver gets one row per pair that occurs. Pairs
    never seen have a small count in both models, so that no samples give ratios of 0.
    """
    cut = F.expr("transform(sequence(1, greatest(length(token) - 1, 1)), i -> substring(token, i, 2))")
    pairs = samples.select("is_random", F.explode(cut).alias("pair"))
    counted = pairs.groupBy("is_random", "pair").count()
    counts = {True: {}, False: {}}
    for r in counted.where(F.col("pair").rlike(r"^[+-z]{2}$")).collect():
        counts[bool(r.is_random)][r.pair] = r["count"]
    chance = {}
    for kind, seen in counts.items():
        rows = [0.0] * WIDTH
        for pair, n in seen.items():
            rows[ord(pair[0]) - FIRST_CHAR] += n
        chance[kind] = [
            math.log((seen.get(chr(a) + chr(b), 0) + 0.5) / (rows[a - FIRST_CHAR] + 0.5 * WIDTH))
            for a in range(FIRST_CHAR, LAST_CHAR + 1)
            for b in range(FIRST_CHAR, LAST_CHAR + 1)
        ]
    return [r - o for r, o in zip(chance[True], chance[False])]


def _matches(pattern: str, group: int) -> Column:
    """By block, the lengths of the texts between matches, the matches, and their groups; null where nothing matches."""
    return F.transform("__blocks", lambda block: F.when(
        block.rlike(pattern),
        F.struct(
            F.transform(F.split(block, pattern, -1), F.length).alias("gaps"),
            *(F.regexp_extract_all(block, F.lit(pattern), F.lit(g)).alias(f"g{g}") for g in sorted({0, group})),
        ),
    ))


def _positions(kind: str, rank: int, group: int, kept: str) -> Column:
    """By block, the spans of the matches whose group ``v`` fulfils the condition ``kept``."""
    return F.expr(f"""
        transform(__{kind}, m -> if(m IS NULL, CAST(array() AS {_FOUND}), aggregate(
            zip_with(zip_with(slice(m.gaps, 1, size(m.g0)), m.g0, (gap, hit) -> named_struct('gap', gap, 'size', length(hit))),
                m.g{group}, (p, v) -> named_struct('gap', p.gap, 'size', p.size, 'kept', {kept})),
            named_struct('at', 0, 'found', CAST(array() AS {_FOUND})),
            (acc, p) -> named_struct(
                'at', acc.at + p.gap + p.size,
                'found', if(p.kept, array_append(acc.found, named_struct(
                    'start', acc.at + p.gap, 'rank', {rank}, 'end', acc.at + p.gap + p.size)), acc.found)),
            acc -> acc.found)))""")


def with_secrets(
    docs: DataFrame,
    ratios: list[float],
    text_col: str = "text",
    margin: float = MARGIN,
    masked_col: str | None = None,
    mask: str = "[SECRET]",
) -> DataFrame:
    """``docs`` with a column ``secrets``: array of (start, rank, end), in that order.

    ``rank`` is the place of the span's kind in ``KINDS``. Spans of known formats are
    leftmost and don't overlap within a kind; random tokens are left out where spans of
    known formats cover them whole. A null or empty text has an empty array. An earlier column of the
    name ``secrets`` is replaced.

    ``masked_col`` names a column for the text with each secret, or run of overlapping ones,
    replaced by ``mask``; it may be the text's own, and null stays null.

    Texts are scanned in blocks that no span crosses, so a long text with many secrets takes
    as long as many short ones.
    """
    own = docs.drop("secrets")
    text = F.coalesce(text_col, F.lit(""))
    patterns = {**FORMATS, RANDOM: (TOKEN, 0, 0)}
    some = reduce(operator.or_, (text.rlike(pattern) for pattern, _, _ in patterns.values()))
    df = own.withColumn("__blocks", F.when(some, F.regexp_extract_all(text, F.lit(_BLOCK), F.lit(0))).otherwise(F.expr("CAST(array() AS array<string>)")))
    df = df.withColumns({f"__{kind}": _matches(pattern, group) for kind, (pattern, group, _) in patterns.items()})
    # A constant array, parsed once when the plan is optimised.
    table = f"CAST(split('{','.join(f'{r:.3f}' for r in ratios)}', ',') AS array<float>)"
    kept = {kind: f"length(v) >= {least}" for kind, (_, _, least) in FORMATS.items()}
    kept[RANDOM] = f"""aggregate(
        transform(split(v, ''), c -> ascii(c) - {FIRST_CHAR}),
        named_struct('sum', 0D, 'last', -1),
        (acc, c) -> named_struct('sum', if(acc.last < 0, 0D, acc.sum + {table}[acc.last * {WIDTH} + c]), 'last', c),
        acc -> acc.sum >= {margin})"""
    df = df.withColumns({f"__{k}": _positions(k, i, patterns[k][1], kept[k]) for i, k in enumerate(KINDS)})
    known = F.transform(F.arrays_zip(*(f"__{k}" for k in FORMATS)), lambda z: F.array_sort(F.concat(*(z[f"__{k}"] for k in FORMATS))))
    df = df.withColumn("__known", known)
    # How far known spans reach without a gap from the start of a random token.
    reach = "aggregate(known, r.start, (at, k) -> if(k.start <= at, greatest(at, k.end), at))"
    df = df.withColumns({
        "__spans": F.expr(f"zip_with(__known, __{RANDOM}, (known, random) -> array_sort(concat(known, filter(random, r -> {reach} < r.end))))"),
        "__starts": F.expr("aggregate(__blocks, array(0), (starts, b) -> array_append(starts, element_at(starts, -1) + length(b)))"),
    })
    placed = F.expr("""flatten(zip_with(__spans, slice(__starts, 1, size(__spans)), (spans, at) -> transform(spans,
        s -> named_struct('start', s.start + at, 'rank', s.rank, 'end', s.end + at))))""")
    added = {"secrets": placed}
    if masked_col:
        masked = F.array_join(F.zip_with("__blocks", "__spans", lambda block, spans: _masked(block, spans, mask)), "")
        added[masked_col] = F.when(F.size("__blocks") > 0, masked).otherwise(F.col(text_col))
    return df.withColumns(added).select(*dict.fromkeys([*own.columns, *added]))


def _masked(text: Column, spans: Column, mask: str) -> Column:
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["out"])
            .otherwise(F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
            .alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) == 0, text).otherwise(done)


def span_list(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    spelled = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"]))
    return F.concat_ws(",", spelled)
