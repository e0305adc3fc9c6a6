"""Decoding binary payloads as UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed_utf8(value: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (no stray, overlong, surrogate or truncated sequences)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def decode_utf8(value: Column | str) -> Column:
    """Decode bytes as UTF-8; each maximal ill-formed subsequence becomes one U+FFFD.

    Spark's ``decode`` raises on bad bytes instead, so the bytes are reinterpreted
    as a string and repaired.
    """
    return F.make_valid_utf8(_col(value).cast("string"))
