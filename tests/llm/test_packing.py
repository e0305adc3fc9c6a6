"""Sequences of power-of-two length against the tokenizer's own output."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rivulet.llm.packing import binary_lengths, pack_by_length, write_by_length
from rivulet.llm.tokens import CACHED_CHARS, TokenEncoder, read_vocabulary

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_lengths_add_up():
    for n in [1, 2, 1023, 1024, 1025, 2597]:
        parts = binary_lengths(n, 1024)
        assert sum(parts) == n and parts == sorted(parts, reverse=True)
        assert all(p & (p - 1) == 0 for p in parts)
        assert len(set(parts) - {1024}) == len([p for p in parts if p < 1024])


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_round_trip(spark, tmp_out, vocabulary):
    path = os.path.join(os.path.dirname(PATH), vocabulary)
    # The largest id has no exact floating-point number, and stands beside a null one.
    texts = {2**53 + 1: "big id", 1: "Hello  world\n\n don't 12345!!", 2: None, 3: "", 4: "<|endoftext|> é̀ ½ \x1c x\x85y", 5: "long text, " * 3000, 6: "\U0001f600 ok"}
    docs = spark.createDataFrame([(i, t, 7, "clash") for i, t in texts.items()] + [(None, "a b", 7, "clash")], "doc_id long, text string, start int, length string").coalesce(1)
    packed = pack_by_length(docs, path)
    write_by_length(packed, f"{tmp_out}/packed")
    rows = spark.read.parquet(f"{tmp_out}/packed").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    pieces = defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(bytes(r.ids), "<u4")
        assert len(ids) == r.length <= 1024 and r.length & (r.length - 1) == 0 and r.offset == 0
        pieces[r.doc_id][r.start] = list(ids)
    tokenizer = Tokenizer.from_file(path)
    for i, text in [*texts.items(), (None, "a b")]:
        got = [x for s in sorted(pieces[i]) for x in pieces[i][s]]
        assert got == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_cache_is_bounded():
    encoder = TokenEncoder(read_vocabulary(PATH))
    for i in range(2000):
        encoder.encode(chr(0x4E00 + i) * 500 + f" word{i}")
    assert len(encoder._words) == 2000 and max(map(len, encoder._words)) <= CACHED_CHARS


def test_empty_table_and_bad_length(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_by_length(docs, PATH).count() == 0
    with pytest.raises(ValueError):
        pack_by_length(docs, PATH, longest=1000)
