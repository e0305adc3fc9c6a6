"""Packing documents into sequences of power-of-two length that never cross documents.

A document of n tokens is cut into full sequences of the longest length and then into the
powers of two that add up to the rest, longest first: 2,597 tokens with a longest length
of 1,024 give 1024, 1024, 512, 32, 4 and 1. Every sequence is exactly filled, so nothing
is padded, and training can draw its batches from one length at a time.

A document's cuts depend on that document alone. The work is one pass without a shuffle,
and a hot source or a very long document changes nothing for the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tokens import ID_BYTES, read_vocabulary, token_encoder


def binary_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths, longest first, of the powers of two up to ``longest`` that add up to ``tokens``."""
    full, rest = divmod(tokens, longest)
    return [longest] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_by_length(
    docs: DataFrame,
    vocabulary_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    longest: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """One row per sequence: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.

    ``ids`` holds the token ids as packed little-endian 32-bit integers; ``start`` counts
    the document's ids before the sequence; ``doc_tokens`` counts all its ids, the closing
    ``end_id`` included. ``length`` is the bucket to batch by.

    A null text is an empty one and gives a single sequence with ``end_id``. Rows with a
    null or repeated id are packed like any other; an empty table gives no rows. Other
    columns are left behind.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = token_encoder(vocabulary.value)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"].array, batch["text"].array):
                ids = encoder.encode(None if pd.isna(text) else text) + end
                total, start = len(ids) // ID_BYTES, 0
                for length in binary_lengths(total, longest):
                    stop = start + length
                    rows.append((doc, start, length, total, ids[start * ID_BYTES : stop * ID_BYTES]))
                    start = stop
            yield pd.DataFrame(rows, columns=["doc", "start", "length", "doc_tokens", "ids"], dtype=object)

    # Ids travel as text: pandas would round large numbers beside a null.
    pieces = docs.select(F.col(id_col).cast("string").alias("doc"), F.col(text_col).alias("text")).mapInPandas(
        pack, "doc string, start long, length long, doc_tokens long, ids binary"
    )
    return pieces.select(
        F.col("doc").cast(docs.schema[id_col].dataType).alias(id_col), "start", "length", "doc_tokens", "ids",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )


def write_by_length(sequences: DataFrame, path: str) -> None:
    """Write sequences into one subfolder per length, ``length=1024`` and so on.

    Each task adds its own file to each length, so even a length that most sequences have
    is written by all tasks.
    """
    sequences.write.partitionBy("length").parquet(path)
