"""Phrase counts and scores against a plain count over the same texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from rivulet.llm import collocations as co


def plain(rows, longest=3, least=10, covered=50, top=2000):
    f, n = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        found = []
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        for phrase, a in frequent.items():
            if any(
                len(p) > len(phrase) and 100 * b >= covered * a
                and any(p[i : i + len(phrase)] == phrase for i in range(len(p)))
                for p, b in frequent.items()
            ):
                continue
            score, _, left, right = min(
                (1000000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            )
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def made_up_texts(n=300, seed=3):
    draw = random.Random(seed)
    words = ["the", "The", "new", "york", "times", "é", "is", "über", "a b", "x", " ", "0"]
    marks = [" ", "  ", "\t", ". ", ",", "\n", "\r\n", " - ", "\x0b", "; "]
    texts = []
    for _ in range(n):
        text = "".join(draw.choice(words) + draw.choice(marks[:3] if draw.random() < 0.8 else marks) for _ in range(draw.randrange(40)))
        texts.append((draw.choice(["en", "de", None, "und"]), text + (" new york times" if draw.random() < 0.3 else "")))
    return texts + [("en", None), ("en", ""), ("fr", " .,; "), *[("en", "copied text of some words")] * 40]


def test_matches_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(co, "ROUTE_CHARS", 500)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    for longest, top in ((3, 2000), (4, 7)):
        got = co.collocations(docs, longest=longest, top=top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == plain(rows, longest, top=top)


def test_very_long_text(spark):
    text = "one two three four. " * 50_000
    got = co.collocations(spark.createDataFrame([("en", text)], "lang string, text string")).collect()
    assert {(r.phrase, r.a, r.score) for r in got} == {("one two three", 50_000, 1_000_000), ("two three four", 50_000, 1_000_000)}


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_abandoned_parts_hold_no_frequent_phrase():
    rows = np.random.default_rng(1).zipf(1.3, (20_000, 3)).clip(max=500).astype(np.int32)
    counts = np.ones(len(rows), np.int64)
    got = {(d, *row[:d]): n for d, heads, sizes in co.equal_parts(rows, counts, 10) for row, n in zip(heads.tolist(), sizes.tolist())}
    want = Counter((d, *row[:d]) for row in rows.tolist() for d in (1, 2, 3))
    assert got == {k: n for k, n in want.items() if n >= 10}
