"""Text to token ids, as packed little-endian unsigned 32-bit integers.

The vocabulary is a ``tokenizers`` JSON file. Its text travels to the executors in a
broadcast (a few megabytes, whatever the corpus), so only the driver needs the file.

Byte-level BPE vocabularies encode each word on its own, and corpora repeat their words;
ids of words already seen therefore come from a bounded cache, and new words are merged
by ``tiktoken`` with the same ranks. Any other vocabulary, and texts that contain one of
the vocabulary's special strings, go through ``tokenizers`` itself. Both ways give the
same ids.
"""

from __future__ import annotations

import functools
import json
import re
import struct

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_BYTES = 4
# A cache holds at most so many words, each of at most so many characters: some 150 MB.
CACHED_WORDS = 500_000
CACHED_CHARS = 24
# How byte-level vocabularies cut text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Coarser cuts at the same places: a run of non-blanks with the one space before it, or
# blanks. No word reaches over such a cut, so each chunk can be encoded on its own.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK_PATTERN = rf" ?[^{BLANKS}]+|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"


def _pack(ids: list[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Ranks of a plain byte-level BPE vocabulary whose ids follow its merge order, else None."""
    model, cut = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type", "BPE") == "BPE"
        and not spec.get("normalizer")
        and cut.get("type") == "ByteLevel"
        and not cut.get("add_prefix_space")
        and cut.get("use_regex", True)
        and not model.get("ignore_merges")
    )
    if not plain:
        return None
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merged = [model["vocab"]["".join(p)] for p in pairs]
    if merged != sorted(merged):
        return None
    special = {t["content"] for t in spec.get("added_tokens", [])}
    to_byte = _byte_of_symbol()
    return {bytes(to_byte[c] for c in word): i for word, i in model["vocab"].items() if word not in special}


class _WordIds(dict):
    """Packed ids by word; keeps the first ``CACHED_WORDS`` short words, among them all frequent ones.

    Text without blanks comes in pieces as long as paragraphs, which hardly repeat and aren't kept.
    """

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHED_CHARS and len(self) < CACHED_WORDS:
            self[word] = packed
        return packed


class TokenEncoder:
    """Encodes texts with one vocabulary; adds no special tokens."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self._vocabulary = vocabulary
        self._special = [t["content"] for t in spec.get("added_tokens", [])]
        ranks = _merge_ranks(spec)
        self._words = None
        if ranks:
            bpe = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
            self._words = _WordIds(bpe.encode_ordinary)
            self._cut = re.compile(CHUNK_PATTERN).findall

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._vocabulary)

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; a null text is empty."""
        if not text:
            return b""
        if self._words is None or any(s in text for s in self._special):
            return _pack(self._tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self._words.__getitem__, self._cut(text)))


@functools.lru_cache(maxsize=2)
def token_encoder(vocabulary: str) -> TokenEncoder:
    """The encoder of a vocabulary's JSON text, built once per Python worker."""
    return TokenEncoder(vocabulary)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
