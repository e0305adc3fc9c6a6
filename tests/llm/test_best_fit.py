"""Best-fit packing against a plain search, and a round trip of the ids."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from rivulet.llm.best_fit import best_fit, pack_best_fit

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_least_room_that_fits():
    rng = random.Random(1)
    for capacity in (7, 64, 100):
        lengths = [rng.randint(1, capacity) for _ in range(300)]
        rooms = []
        for n in sorted(lengths, reverse=True):
            fitting = [r for r in rooms if r >= n]
            room = min(fitting) if fitting else capacity
            if fitting:
                rooms.remove(room)
            rooms.append(room - n)
        got = best_fit(lengths, capacity)
        assert sorted(i for s in got for i in s) == list(range(300))
        assert sorted(capacity - sum(lengths[i] for i in s) for s in got) == sorted(rooms)


def test_round_trip(spark):
    texts = {2**53 + 1: "big id", 1: "a few words", 2: None, 3: "", 4: "much longer " * 900, 5: "Ünï \U0001f600"}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in [*texts.items(), (None, "no id")]], "doc_id long, text string, doc_ids string").coalesce(1)
    pieces = {}
    for r in pack_best_fit(docs, PATH, length=256, pad_id=9).collect():
        ids, positions = (np.frombuffer(bytes(x), "<u4") for x in (r.input_ids, r.position_ids))
        assert len(ids) == len(positions) == 256 and r.cu_seqlens[0] == 0
        assert (ids[r.cu_seqlens[-1] :] == 9).all()
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            pieces.setdefault(doc, {})[start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    tokenizer = Tokenizer.from_file(PATH)
    for doc, text in [*texts.items(), (None, "no id")]:
        assert [i for s in sorted(pieces[doc]) for i in pieces[doc][s]] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert pack_best_fit(docs.limit(0), PATH).count() == 0
