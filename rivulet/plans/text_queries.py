"""Batch text jobs over a corpus table ``text_files(file_id, path, modified_at, body)``.

Each function takes a session and the folder holding the tables, and returns
its result as a DataFrame. Jobs that the command line also offers run through
the command, so they write their text export too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import wordcount as wc
from rivulet.plans import commands
from rivulet.plans.outputs import materialize, run_folder
from rivulet.sources import text as text_src
from rivulet.sources.tables import read_table, spread


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_files")


def _bodies(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """The corpus columns a text job needs, spread over all cores for tokenising."""
    return spread(_corpus(spark, tables_dir).select(*cols))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive word frequencies of the corpus: ``(word, cnt)``."""
    run = commands.simple_word_count(_bodies(spark, tables_dir, "body"), run_folder(spark, "word_count"))
    return run.result


def word_count_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word frequencies without ``the``: ``(word, cnt)``."""
    run = commands.simple_word_count_chain_mapper(
        _bodies(spark, tables_dir, "body"), run_folder(spark, "word_count_normalized")
    )
    return run.result


def word_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words, then dense-rank them by ascending count: ``(rnk, word, cnt)``."""
    run = commands.simple_count_sort_chain(_bodies(spark, tables_dir, "body"), run_folder(spark, "word_rank"))
    return run.result


def word_rank_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-rank plan on its own, without writing anything."""
    return wc.word_rank(_bodies(spark, tables_dir, "body"))


def word_rank_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ascending rank of lower-cased words without ``the``: ``(rnk, word, cnt)``."""
    return wc.word_rank_normalized(_bodies(spark, tables_dir, "body"))


def count_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank earlier count lines by count: ``(path, line_no, rnk, word, cnt, line)``."""
    lines = read_table(spark, tables_dir, "count_lines")
    run = commands.simple_count_sort(lines, run_folder(spark, "count_sort"), keep=("path", "line_no"))
    return run.result


def count_line_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse count lines; invalid ones are kept apart in a quarantine folder.

    Returns ``(path, line_no, word, cnt, valid)`` for every input line.
    """
    lines = read_table(spark, tables_dir, "count_lines")
    folder = run_folder(spark, "count_line_parse")
    parsed = materialize(wc.parse_count_lines(lines, "line", keep=["path", "line_no", "line"]), f"{folder}/parsed")
    parsed.where("not valid").select("path", "line_no", "line").write.parquet(f"{folder}/quarantine")
    return parsed.select("path", "line_no", "word", "cnt", "valid")


def copy_with_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every file with its byte offset: ``(file_id, offset, line)``."""
    files = _bodies(spark, tables_dir, "file_id", "body")
    return commands.simple_file_copy(files, run_folder(spark, "copy_with_offsets")).result


def corpus_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard ``.txt`` files loaded into a corpus table: ``(file_id, file_name, path, text)``."""
    corpus = text_src.text_ingest(_corpus(spark, tables_dir))
    return materialize(corpus, f"{run_folder(spark, 'corpus_ingest')}/corpus")


def word_line_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write an index of the corpus, sorted by word: ``(word, file_id, offsets)``.

    Sorted files let a search for a word skip all row groups but a few.
    """
    files = spread(read_table(spark, tables_dir, "text_files").select("file_id", "body"))
    index = wc.word_lines(text_src.lines_with_offsets(files)).sortWithinPartitions("word", "file_id")
    return materialize(index, f"{run_folder(spark, 'word_line_index')}/index")


def file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty, non-hidden data files: ``(file_id, path, length, modified_at)``."""
    return text_src.file_inventory(_corpus(spark, tables_dir))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies per file: ``(file_id, word, cnt)``."""
    return wc.word_count_by_file(_bodies(spark, tables_dir, "file_id", "body"))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent words: ``(pos, word, cnt)``."""
    return wc.top_words(wc.word_count(_bodies(spark, tables_dir, "body")), 100)


def kv_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written as ``word<TAB>count`` text; returns the written lines."""
    folder = run_folder(spark, "kv_text_export")
    counts = wc.word_count(_bodies(spark, tables_dir, "body"))
    text_src.kv_text_sink(counts, f"{folder}/text", "word", "cnt")
    return text_src.kv_text_read(spark, f"{folder}/text")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size per file and of the corpus: ``(file_id, est_words, tokens)``."""
    return wc.distinct_words(_bodies(spark, tables_dir, "file_id", "body"))


# Reference SQL (DuckDB) for the text jobs, over views named like the tables.

_WORDS_SQL = r"""
WITH t AS (SELECT file_id, unnest(regexp_split_to_array(body, '[ \t\n\r\f]+')) AS raw FROM text_files),
     w AS (SELECT file_id, regexp_replace(raw, '[,."()!*/'']', '', 'g') AS word FROM t)
SELECT file_id, word FROM w WHERE word <> ''
"""

WORD_COUNT_SQL = f"""
WITH words AS ({_WORDS_SQL})
SELECT word, count(*) AS cnt FROM words GROUP BY word
"""

WORD_COUNT_NORMALIZED_SQL = f"""
WITH words AS ({_WORDS_SQL}),
     -- full Unicode lower-casing maps U+0130 to i plus combining dot above
     low AS (SELECT lower(replace(word, chr(304), 'i' || chr(775))) AS word FROM words)
SELECT word, count(*) AS cnt FROM low WHERE word <> 'the' GROUP BY word
"""

WORD_RANK_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT CAST(dense_rank() OVER (ORDER BY cnt) AS BIGINT) AS rnk, word, cnt FROM c
"""

WORD_RANK_NORMALIZED_SQL = f"""
WITH c AS ({WORD_COUNT_NORMALIZED_SQL})
SELECT CAST(dense_rank() OVER (ORDER BY cnt) AS BIGINT) AS rnk, word, cnt FROM c
"""

WORD_COUNT_BY_FILE_SQL = f"""
WITH words AS ({_WORDS_SQL})
SELECT file_id, word, count(*) AS cnt FROM words GROUP BY file_id, word
"""

TOP_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS pos, word, cnt
FROM c ORDER BY cnt DESC, word LIMIT 100
"""

KV_TEXT_EXPORT_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM c
"""

_PARSED_LINES_SQL = r"""
WITH p AS (
  SELECT path, line_no, line,
         list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '') AS parts
  FROM count_lines),
v AS (
  SELECT *, CASE WHEN len(parts) = 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+')
                 THEN TRY_CAST(parts[2] AS INTEGER) END AS value
  FROM p)
SELECT path, line_no, line, value IS NOT NULL AS valid,
       CASE WHEN value IS NOT NULL THEN parts[1] END AS word, value AS cnt
FROM v
"""

COUNT_LINE_PARSE_SQL = f"""
WITH q AS ({_PARSED_LINES_SQL})
SELECT path, line_no, word, cnt, valid FROM q
"""

COUNT_SORT_SQL = f"""
WITH q AS ({_PARSED_LINES_SQL})
SELECT path, line_no, CAST(dense_rank() OVER (ORDER BY cnt) AS BIGINT) AS rnk, word,
       CAST(cnt AS BIGINT) AS cnt, line
FROM q WHERE valid
"""

CORPUS_INGEST_SQL = r"""
SELECT file_id, regexp_extract(path, '[^/]*$') AS file_name, path, body AS text
FROM text_files
WHERE regexp_full_match(path, '/corpus/[^/]+/[^/_.][^/]*\.txt')
"""

FILE_INVENTORY_SQL = r"""
SELECT file_id, path, CAST(octet_length(encode(body)) AS BIGINT) AS length, modified_at
FROM text_files
WHERE octet_length(encode(body)) > 0 AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]')
"""
