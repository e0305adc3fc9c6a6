"""SimHash groups against a comparison of all pairs."""

import numpy as np
import pytest
import xxhash

from rivulet.llm import simhash


def brute_groups(prints):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= simhash.MAX_DISTANCE:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()]
    if not words:
        return 0
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_every_pair_within_four_bits_shares_a_key():
    rng = np.random.default_rng(5)
    for errors in range(5):
        for _ in range(150):
            a = int(rng.integers(0, 1 << 63)) * 2 + int(rng.integers(2))
            b = a
            for bit in rng.choice(64, errors, replace=False):
                b ^= 1 << int(bit)
            rows, keys, roles = simhash.search_keys(np.array([a, b], "u8"))
            seen = [{(k, r) for k, r in zip(keys[rows == i], roles[rows == i])} for i in (0, 1)]
            partner = {simhash.EITHER: simhash.EITHER, simhash.SEEKER: simhash.TARGET, simhash.TARGET: simhash.SEEKER}
            assert any((k, partner[r]) in seen[1] for k, r in seen[0])


def test_fingerprint_counts_repeats_and_short_texts():
    for text in ["", " \n\t", "One", "a b c", "A b c D e f g", "x " * 50, "Ünï Über\x0bz\x0cq r s", "a b c d e f"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)
    assert simhash.fingerprint(None) == 0


@pytest.mark.parametrize("frequent_prints", [10_000, 10])
def test_groups_match_all_pairs(spark, monkeypatch, frequent_prints):
    monkeypatch.setattr(simhash, "FREQUENT_PRINTS", frequent_prints)
    rng = np.random.default_rng(9)
    texts = [None, "", "  ", "one two", "One TWO"]
    for n in (5, 60, 400):
        for _ in range(6):
            words = [f"w{rng.integers(10**6)}" for _ in range(n)]
            texts.append(" ".join(words))
            for _ in range(4):
                words = list(words)
                words[int(rng.integers(n))] = "changed"
                texts.append(" ".join(words))
    texts += [texts[-1]] * 40
    ids = [None if i == 7 else i * 3 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids, texts)], "doc_id long, text string, print int, component string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(texts)
    prints = [plain_fingerprint(t or "") for t in texts]
    roots = brute_groups(prints)
    smallest = {}
    for i, r in zip(ids, roots):
        if i is not None:
            smallest[r] = min(smallest.get(r, i), i)
    want = sorted(((i, f"{p:016x}", smallest.get(r)) for i, p, r in zip(ids, prints, roots)), key=str)
    assert sorted((tuple(r) for r in got), key=str) == want


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", [3, 500])
def test_chains_become_one_component(spark, size):
    from rivulet.llm.common import connected_components

    links = spark.createDataFrame([(i, i + 1) for i in range(size)] + [(-5, -9)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(size + 1)} | {-5: -9, -9: -9}
