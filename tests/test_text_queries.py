"""Batch text jobs against their reference SQL on the generated tables."""

from __future__ import annotations

import re

import pytest
from rivulet.plans import text_queries as tq
from tests.helpers import assert_same_rows, duck

CASES = [
    ("word_count", tq.word_count, tq.WORD_COUNT_SQL),
    ("word_count_normalized", tq.word_count_normalized, tq.WORD_COUNT_NORMALIZED_SQL),
    ("word_rank", tq.word_rank, tq.WORD_RANK_SQL),
    ("word_rank_normalized", tq.word_rank_normalized, tq.WORD_RANK_NORMALIZED_SQL),
    ("word_count_by_file", tq.word_count_by_file, tq.WORD_COUNT_BY_FILE_SQL),
    ("top_words", tq.top_words, tq.TOP_WORDS_SQL),
    ("kv_text_export", tq.kv_text_export, tq.KV_TEXT_EXPORT_SQL),
    ("count_line_parse", tq.count_line_parse, tq.COUNT_LINE_PARSE_SQL),
    ("count_sort", tq.count_sort, tq.COUNT_SORT_SQL),
    ("corpus_ingest", tq.corpus_ingest, tq.CORPUS_INGEST_SQL),
    ("file_inventory", tq.file_inventory, tq.FILE_INVENTORY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, query, sql):
    con = duck(sf_mid, ["text_files", "count_lines"])
    assert_same_rows(query(spark, sf_mid), con, sql)


def test_rank_laws(spark, sf_mid):
    ranked = tq.word_rank(spark, sf_mid)
    rows = ranked.collect()
    ranks = sorted({r.rnk for r in rows})
    assert ranks == list(range(1, len(ranks) + 1))
    assert len(ranks) == len({r.cnt for r in rows})
    by_cnt = {}
    for r in rows:
        by_cnt.setdefault(r.cnt, set()).add(r.rnk)
    assert all(len(v) == 1 for v in by_cnt.values())


def test_distinct_words_close_to_exact(spark, sf_mid):
    con = duck(sf_mid, ["text_files"])
    exact = dict(
        con.sql(
            f"WITH w AS ({tq._WORDS_SQL}) SELECT file_id, count(DISTINCT word) FROM w GROUP BY ROLLUP(file_id)"
        ).fetchall()
    )
    got = {r.file_id: r.est_words for r in tq.approx_distinct_words(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.02 * v


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_copy_with_offsets_like_plain_split(spark, data_root, sf):
    tables = f"{data_root}/{sf}"
    con = duck(tables, ["text_files"])
    want = []
    for file_id, body in con.sql("SELECT file_id, body FROM text_files").fetchall():
        offset = 0
        # bytes.splitlines breaks at LF, CR and CR LF only, the same terminators
        for piece in body.encode("utf-8").splitlines(keepends=True):
            want.append((file_id, offset, piece.rstrip(b"\r\n").decode("utf-8")))
            offset += len(piece)
    got = [(r.file_id, r.offset, r.line) for r in tq.copy_with_offsets(spark, tables).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_word_line_index_lists_exactly_the_lines_with_a_word(spark, data_root, sf):
    tables = f"{data_root}/{sf}"
    want = {}
    for r in tq.copy_with_offsets(spark, tables).collect():
        for token in re.split(r"[ \t\n\r\f]+", r.line):
            if word := token.translate(str.maketrans("", "", ",.\"()!*/'")):
                want.setdefault((word, r.file_id), set()).add(r.offset)
    got = {(r.word, r.file_id): r.offsets for r in tq.word_line_index(spark, tables).collect()}
    assert got == {k: sorted(v) for k, v in want.items()}
