"""Near-duplicate documents by SimHash fingerprints, found through Golay codewords.

Fingerprint: every run of four words is hashed to 64 bits; a bit of the fingerprint is set
where more than half of the hashes have it. Two documents are linked where their
fingerprints differ in at most four bits, and groups are the connected documents.

Candidates: the fingerprint is cut into three segments of 22, 21 and 21 bits. Four errors
can fall on the segments in two ways only:

* a segment has no error, and then one of the other two has at most two;
* every segment has an error, and then at least two have exactly one.

The binary Golay code has a codeword within three bits of any 23 bits. Taking all
codewords within four bits gives one or six per segment, and two segments that differ in
at most two bits always share one of them. So the first case is found under (the exact
segment, a codeword of another one), and the second under a pair of codewords. In the
second case one fingerprint can be looked up by its nearest codewords alone among the
codewords of the other, and the two differ in the parity of both segments, which keeps
the lists short. Every candidate is then verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, permutations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import connected_components, stored, with_values

SEGMENTS = (22, 21, 21)
CODE_BITS = 23
MAX_DISTANCE = 4
HASH_SEED = 42
# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
CHECK_BITS = 11
# Roles of a key's rows: found by any other row, or only by rows of the opposite role.
EITHER, SEEKER, TARGET = 0, 1, 2
PAIR_BLOCK = 1 << 20
# A fingerprint is frequent if more than one in so many documents has it, so fewer than that are.
FREQUENT_PRINTS = 10_000


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's lower-cased word runs; 0 without words.

    Only A-Z are lower-cased. Repeated runs count each time. A text of fewer words than a
    run is one run.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for block in np.array_split(hashes, len(hashes) // PAIR_BLOCK + 1):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator; 0 for codewords."""
    words = words.copy()
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return words


@lru_cache(maxsize=1)
def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: the errors of up to four bits that lead to it (nearest first), and how many."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(CODE_BITS), n)])
    syndromes = _syndrome(errors)
    order = np.argsort(syndromes, kind="stable")
    counts = np.bincount(syndromes, minlength=1 << CHECK_BITS)
    place = np.arange(len(errors)) - np.repeat(np.cumsum(counts) - counts, counts)
    table = np.zeros((1 << CHECK_BITS, counts.max()), np.int64)
    table[syndromes[order], place] = errors[order]
    return table, counts


def codewords_near(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """12-bit indices of the codewords within four bits of each segment, nearest first, and how many."""
    table, counts = _error_patterns()
    syndromes = _syndrome(segment)
    return (segment[:, None] ^ table[syndromes]) >> CHECK_BITS, counts[syndromes]


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (position in ``prints``, key, role) under which near fingerprints meet."""
    starts = np.cumsum((0, *SEGMENTS[:-1]))
    parts = [(prints >> np.uint64(s) & np.uint64((1 << w) - 1)).astype(np.int64) for s, w in zip(starts, SEGMENTS)]
    near = [codewords_near(p) for p in parts]
    odd = [np.bitwise_count(p).astype(np.int64) & 1 for p in parts]
    every = np.arange(len(prints))
    found: list[tuple[np.ndarray, np.ndarray, int]] = []
    tables = iter(range(9))
    for i, j in permutations(range(3), 2):
        (words, n), tag = near[j], next(tables) << 40
        for k in range(words.shape[1]):
            has = n > k
            found.append((every[has], (tag | parts[i] << 12 | words[:, k])[has], EITHER))
    for i, j in combinations(range(3), 2):
        (left, n_left), (right, n_right), tag = near[i], near[j], next(tables) << 40
        seeks = odd[i] == 0
        found.append((every[seeks], (tag | left[:, 0] << 13 | right[:, 0] << 1 | odd[j])[seeks], SEEKER))
        for k in range(left.shape[1]):
            for m in range(right.shape[1]):
                has = ~seeks & (n_left > k) & (n_right > m)
                found.append((every[has], (tag | left[:, k] << 13 | right[:, m] << 1 | 1 - odd[j])[has], TARGET))
    rows, keys, _ = (zip(*found))
    roles = np.repeat(np.array([role for _, _, role in found], np.int8), [len(r) for r in rows])
    return np.concatenate(rows), np.concatenate(keys), roles


def near_pairs(keys: np.ndarray, roles: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of fingerprints within the distance that share a key; rows are sorted by key and role.

    Works through blocks of about a million candidates, however many rows share a key.
    """
    here = np.arange(len(keys))
    stop = np.searchsorted(keys, keys, "right")
    by_role = keys << 2 | roles
    first_target = np.searchsorted(by_role, keys << 2 | TARGET)
    start = np.select([roles == EITHER, roles == SEEKER], [here + 1, first_target], stop)
    partners = stop - start
    upto = np.cumsum(partners)
    row = 0
    while row < len(keys):
        done = upto[row - 1] if row else 0
        last = max(row + 1, int(np.searchsorted(upto, done + PAIR_BLOCK, "right")))
        n = partners[row:last]
        a = np.repeat(here[row:last], n)
        b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[row:last], n)
        near = np.bitwise_count(prints[a] ^ prints[b]) <= MAX_DISTANCE
        yield prints[a[near]], prints[b[near]]
        row = last


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the pairs with the smallest node it is connected to: as few links as nodes."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        low = np.minimum(root[left], root[right])
        for side in (root[left], root[right]):
            np.minimum.at(root, side, low)
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _find_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links among the fingerprints of one partition, whose rows come sorted by key and role."""
    rest = None
    pairs: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return spanning_links(*(np.concatenate(side) for side in zip(*pairs)))

    def search(rows: pd.DataFrame) -> None:
        for a, b in near_pairs(rows["key"].to_numpy(), rows["role"].to_numpy(), rows["print"].to_numpy().view("u8")):
            if len(a):
                pairs.append((a, b))
            if sum(len(a) for a, _ in pairs) > PAIR_BLOCK:
                pairs[:] = [merged()]

    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        # The last key may go on in the next batch.
        cut = int(np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1])) if len(rows) else 0
        if cut:
            search(rows.iloc[:cut])
        rest = rows.iloc[cut:]
    if rest is not None and len(rest):
        search(rest)
    if pairs:
        nodes, roots = merged()
        linked = nodes != roots
        yield pd.DataFrame({"a": nodes[linked].view("i8"), "b": roots[linked].view("i8")})


def _with_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy()
        rows, keys, roles = search_keys(prints.view("u8"))
        yield pd.DataFrame({"key": keys, "role": roles, "print": prints[rows]})


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within four bits of each other.

    ``prints`` has one column ``print`` of distinct longs. Returned links run inside the
    connected groups and are about as many as their members, not as their pairs.
    """
    # Each fingerprint gives about 75 rows; dealing them out keeps those spread over all tasks.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = prints.repartition(parts).mapInPandas(_with_keys, "key long, role byte, print long")
    return keyed.repartition("key").sortWithinPartitions("key", "role").mapInPandas(_find_links, "a long, b long")


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``docs`` without the text, with its fingerprint in a long column ``print``."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            prints = [fingerprint(None if pd.isna(t) else t, shingle_words) for t in texts.array]
            yield pd.Series(np.array(prints, "u8").view("i8"))

    return docs.withColumn("print", F.pandas_udf(score, "long")(F.col(text_col))).drop(text_col)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among all documents that links lead to, the
    document itself included. Null and wordless texts have fingerprint zero and are linked
    like any other. A null id keeps its row and never names a group, unless the whole
    group has none. Repeated rows stay. Other columns are left behind.

    Exact copies collapse to one fingerprint before the search, so a group of copies of
    any size costs as much as one document there. Frequent fingerprints and large groups get
    their smallest id by broadcast, so their members are never gathered in one task.
    """
    printed = stored(fingerprints(docs.select(id_col, text_col), text_col, shingle_words), "fingerprints")
    first = printed.groupBy("print").agg(F.min(id_col).alias("first_id"), F.count("*").alias("rows"))
    groups = connected_components(link_fingerprints(first.select("print")))
    members = first.join(groups, first["print"] == groups["node"])
    least = members.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members"))
    named = with_values(groups, least, "component", "members").select(F.col("node").alias("print"), "component_id")
    smallest = stored(
        first.join(named, "print", "left").select(
            "print", "rows", F.coalesce("component_id", "first_id").alias("component_id")
        ),
        "fingerprint-groups",
    )
    is_frequent = F.col("rows") * FREQUENT_PRINTS > printed.count()
    frequent = F.broadcast(smallest.where(is_frequent).drop("rows"))
    others = printed.join(frequent, "print", "left_anti").join(smallest.where(~is_frequent).drop("rows"), "print")
    return printed.join(frequent, "print").unionByName(others).select(
        id_col, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
