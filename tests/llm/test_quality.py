"""Rule counts against plain Python, and the forest on texts made for the test."""

import random
import re
from collections import Counter

from rivulet.llm import quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_counts():
    rng = random.Random(2)
    texts = ["", "  \n", "a b", "a\xa0b c\x1cd \U0001f600", "x y z x y z x", "l 1\nl 1\n \n\nl 1 \n"]
    texts += [" ".join(rng.choice("abcd|*") + rng.choice(["", "\n"]) for _ in range(80)) for _ in range(30)]
    for text in texts:
        assert quality.rule_statistics(text)[0] == plain_counts(text), text
    assert quality.rule_statistics(None)[0] == [0] * 5


def test_threshold_counts_every_labelled_row(spark):
    rows = spark.range(120_000).selectExpr("pmod(hash(id), 5003) / 5003 AS anomaly", "id").selectExpr(
        "anomaly", "pmod(hash(id, 7), 100) / 100 > pow(anomaly, 9) AS good")
    told = sorted(((r.anomaly, r.good) for r in rows.collect()), reverse=True)
    all_good = sum(good for _, good in told)
    lost = found = 0
    gains = {}
    for score, good in told:
        lost, found = lost + good, found + (not good)
        gains[score] = found / (len(told) - all_good) - 3 * (lost / all_good)
    best = max(gains, key=gains.get)
    assert gains[best] > 0
    assert quality.best_threshold(rows) == (best + max(s for s in gains if s < best)) / 2
    assert quality.best_threshold(rows.where("good")) == quality.best_threshold(rows.limit(0)) == 1.0


def test_verdicts(spark):
    rng = random.Random(4)

    def text(bad, n=120):
        """Prose-like words with capitals and commas; bad texts have junk behind many words."""
        junk, share = rng.choice(["$$$", "&&", " |", "#*"]), rng.uniform(0.3, 1) if bad else 0
        words = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 9))) for _ in range(n)]
        words = [w.title() if rng.random() < 0.1 else w + "," if rng.random() < 0.1 else w for w in words]
        return " ".join(w + junk if rng.random() < share else w for w in words)

    bad = {i: i % 13 == 0 for i in range(800)}
    rows = [(i, text(b), i) for i, b in bad.items()] + [(900, None, 0), (901, "", 0), (902, "short", 0), (903, "same " * 99, 0), (None, text(False), 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept long")
    labels = spark.createDataFrame([(i, int(not b)) for i, b in bad.items() if i % 2 == 0] + [(1, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    assert len(got) == len(rows)
    held_out = [i for i in bad if i % 2 == 1]
    assert sum(got[i].kept == (not bad[i]) for i in held_out) >= 0.97 * len(held_out)
    assert all(got[i].base_failed and not got[i].kept for i in (900, 901, 902, 903))
    assert quality.judge_quality(docs.limit(0), labels.limit(0)).count() == 0
    assert all(r.kept for r in quality.judge_quality(docs.where("doc_id < 9"), labels.limit(0)).collect())
