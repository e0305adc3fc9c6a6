"""Packing documents into fixed-length token sequences by best fit, longest first.

Documents longer than a sequence are first cut into full sequences and a rest, so no token
is lost. Pieces are then placed from the longest to the shortest, each into the sequence
with the least room that still holds it. A segment tree over the amounts of room finds
that sequence in a few steps.

Every task packs its own documents, in windows of ``WINDOW_TOKENS`` tokens that bound its
memory; a window loses at most its last few sequences' padding. There is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tokens import ID_BYTES, read_vocabulary, token_encoder

WINDOW_TOKENS = 4_000_000


class RoomTree:
    """Sequences by the room they have left; finds the least room of at least a given size."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._held = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, sequence: int) -> None:
        self._sequences[room].append(sequence)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the best fit, or None."""
        node = self._leaves + size
        if not self._held[node]:
            # Up to the first subtree to the right that holds anything, then down its left edge.
            while node > 1 and (node & 1 or not self._held[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._held[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._count(room, -1)
        return room, self._sequences[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._held[node] += change
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of the pieces in each sequence; lengths are between 1 and ``capacity``."""
    sequences: list[list[int]] = []
    tree = RoomTree(capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, sequence = tree.take(lengths[i]) or (capacity, len(sequences))
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], sequence)
    return sequences


def pack_best_fit(
    docs: DataFrame,
    vocabulary_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """One row per sequence of exactly ``length`` ids, padded at its end.

    ``input_ids`` and ``position_ids`` are packed little-endian 32-bit integers; positions
    start again at 0 with every piece and in the padding. ``cu_seqlens`` are the running
    sums of the piece lengths, from 0 on and without the padding. ``doc_ids`` and
    ``doc_starts`` say whose ids each piece holds, and from which of them on. Every
    document ends with ``end_id``; null and empty texts have nothing else. Null and
    repeated ids are packed like any other; other columns are left behind.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = end_id.to_bytes(ID_BYTES, "little")
    pad = pad_id.to_bytes(ID_BYTES, "little")
    counting = np.arange(length, dtype="<u4")
    columns = ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"]

    def sequences_of(pieces: list[tuple[object, int, bytes]]) -> pd.DataFrame:
        rows = []
        for members in best_fit([len(ids) // ID_BYTES for _, _, ids in pieces], length):
            held = [pieces[i] for i in members]
            ends = np.cumsum([0] + [len(ids) // ID_BYTES for _, _, ids in held])
            ids = b"".join(ids for _, _, ids in held)
            sizes = np.diff(np.append(ends, length))
            positions = b"".join(counting[:n].tobytes() for n in sizes)
            rows.append((ids + pad * int(sizes[-1]), positions, ends.tolist(), [d for d, _, _ in held], [s for _, s, _ in held]))
        return pd.DataFrame(rows, columns=columns, dtype=object)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = token_encoder(vocabulary.value)
        waiting: list[tuple[object, int, bytes]] = []
        tokens = 0
        for batch in batches:
            for doc, text in zip(batch["doc"].array, batch["text"].array):
                ids = encoder.encode(None if pd.isna(text) else text) + end
                doc = None if pd.isna(doc) else doc
                for at in range(0, len(ids), length * ID_BYTES):
                    waiting.append((doc, at // ID_BYTES, ids[at : at + length * ID_BYTES]))
                tokens += len(ids) // ID_BYTES
                if tokens >= WINDOW_TOKENS:
                    yield sequences_of(waiting)
                    waiting, tokens = [], 0
        if waiting:
            yield sequences_of(waiting)

    # Ids travel as text: pandas would round large numbers beside a null.
    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).cast("string").alias("doc"), F.col(text_col).alias("text"))
        .mapInPandas(
            pack,
            "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<string>, doc_starts array<long>",
        )
        .withColumn("doc_ids", F.col("doc_ids").cast(f"array<{id_type}>"))
        .select(F.monotonically_increasing_id().alias("sequence_id"), "*")
    )
