"""The five batch text commands.

Each command reads a text corpus, runs one plan, writes its result once and
exports ``TAB``-separated text lines next to it:

==================================  =====================================================
``simple-word-count``               case-sensitive word counts, ``word<TAB>count``
``simple-word-count-chain-mapper``  lower-cased counts without ``the``, ``word<TAB>count``
``simple-count-sort``               ranks earlier count lines, ``rank<TAB>line``
``simple-count-sort-chain``         counts then ranks in one job, ``rank<TAB>word<TAB>count``
``simple-file-copy``                map-only copy, ``offset<TAB>line`` per file
==================================  =====================================================

Every run writes into a new folder ``<output>/run-<id>/``: ``result/`` (parquet)
and ``text/`` (the exported lines). Once complete, it replaces earlier runs for everyone who
reads the output through :func:`latest_result`. Earlier folders are never deleted by the job.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import wordcount as wc
from rivulet.plans.outputs import finish_run, materialize, newest_run
from rivulet.sources.text import keyed_text_sink, kv_text_sink, lines_with_offsets


@dataclass(frozen=True)
class CommandResult:
    """Where a command run wrote, and its result read back from parquet."""

    folder: str
    result: DataFrame

    @property
    def text_path(self) -> str:
        return f"{self.folder}/text"


def _new_run(output_root: str) -> str:
    return f"{output_root.rstrip('/')}/run-{uuid.uuid4().hex}"


def _finished(folder: str, result: DataFrame) -> CommandResult:
    finish_run(result.sparkSession, folder.rpartition("/")[0], folder)
    return CommandResult(folder, result)


def latest_result(spark: SparkSession, output_root: str) -> CommandResult:
    """The newest complete run of a command that wrote to ``output_root``."""
    folder = newest_run(spark, output_root)
    return CommandResult(folder, spark.read.parquet(f"{folder}/result"))


def simple_word_count(corpus: DataFrame, output_root: str, text_col: str = "body") -> CommandResult:
    """Case-sensitive word counts, exported as ``word<TAB>count``."""
    folder = _new_run(output_root)
    result = materialize(wc.word_count(corpus, text_col), f"{folder}/result")
    kv_text_sink(result, f"{folder}/text", "word", "cnt")
    return _finished(folder, result)


def simple_word_count_chain_mapper(corpus: DataFrame, output_root: str, text_col: str = "body") -> CommandResult:
    """Lower-cased word counts without the stop word, exported as ``word<TAB>count``."""
    folder = _new_run(output_root)
    result = materialize(wc.word_count_normalized(corpus, text_col), f"{folder}/result")
    kv_text_sink(result, f"{folder}/text", "word", "cnt")
    return _finished(folder, result)


def simple_count_sort(count_lines: DataFrame, output_root: str, line_col: str = "line",
                      keep: tuple[str, ...] = ()) -> CommandResult:
    """Rank count lines by ascending count, exported as ``rank<TAB>line`` in rank order."""
    folder = _new_run(output_root)
    # Written once, as ranking reads the counts several times.
    valid = materialize(wc.valid_count_lines(count_lines, line_col, keep), f"{folder}/valid")
    result = materialize(wc.rank_lines(valid, keep), f"{folder}/result")
    kv_text_sink(result.orderBy("rnk", "word", *keep), f"{folder}/text", "rnk", "line")
    return _finished(folder, result)


def simple_count_sort_chain(corpus: DataFrame, output_root: str, text_col: str = "body") -> CommandResult:
    """Count words, then rank them, exported as ``rank<TAB>word<TAB>count`` in rank order."""
    folder = _new_run(output_root)
    result = materialize(wc.word_rank(corpus, text_col), f"{folder}/result")
    kv_text_sink(result.orderBy("rnk", "word"), f"{folder}/text", "rnk", "word", "cnt")
    return _finished(folder, result)


def simple_file_copy(files: DataFrame, output_root: str, id_col: str = "file_id",
                     body_col: str = "body") -> CommandResult:
    """Copy each file as ``offset<TAB>line`` lines, one output folder per file.

    Map-only: lines are split inside each task and written partitioned by file,
    with no shuffle.
    """
    folder = _new_run(output_root)
    result = materialize(lines_with_offsets(files, id_col, body_col), f"{folder}/result")
    lines = result.select(
        id_col, "offset", F.concat(F.col("offset").cast("string"), F.lit("\t"), F.col("line")).alias("value")
    )
    keyed_text_sink(lines, f"{folder}/text", id_col, "offset")
    return _finished(folder, result)


COMMANDS = {
    "simple-word-count": simple_word_count,
    "simple-word-count-chain-mapper": simple_word_count_chain_mapper,
    "simple-count-sort": simple_count_sort,
    "simple-count-sort-chain": simple_count_sort_chain,
    "simple-file-copy": simple_file_copy,
}
