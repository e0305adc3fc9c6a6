"""Stream jobs over stored tables: land the table as batches of files, then run the job over them.

Each function takes ``(spark, tables_dir)``, runs the streaming job to the end of
its input (in several stops where the job must resume), and returns what the
job committed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.messages import MessageType, define, encode_message
from rivulet.operators import lookup
from rivulet.plans import lookup_queries, text_queries
from rivulet.plans.outputs import materialize
from rivulet.session import job_dir
from rivulet.sources import backfill as landing
from rivulet.sources.schemas import DELIVERIES, FETCH_CALLS, INT_TUPLES, LOG, OEM_EVENTS, WORD_TUPLES
from rivulet.sources.streams import landing_stream, log_stream, text_file_stream
from rivulet.sources.tables import read_table
from rivulet.streaming import fetches, jobs, positions

# One day of hourly batches per micro-batch, unless a job needs single batches.
DAY = 24
# A micro-batch of a single hour is small, and each state partition saves its own file after it.
HOUR_PARTITIONS = 3
# Text that one micro-batch takes from a corpus.
TEXT_BYTES = 64 << 20


def _staged_in_stops(spark: SparkSession, tables_dir: str, table: str, stops: list[int]) -> tuple[str, list]:
    """A fresh landing folder for ``table`` and a list of functions that each land the next range of batches."""
    dest = landing.new_landing(spark, table)
    rows = read_table(spark, tables_dir, table)
    return dest, landing.in_stops(spark, rows, F.col("batch_no"), dest, landing.batch_millis, stops)


def _word_counts_with_restarts(spark: SparkSession, tables_dir: str, job: str, files_per_trigger: int) -> str:
    folder = job_dir(spark, job)
    dest, steps = _staged_in_stops(spark, tables_dir, "word_tuples", [60, 120])
    for land_next in steps:
        land_next()
        stream = landing_stream(spark, dest, WORD_TUPLES, files_per_trigger)
        jobs.word_stream_counts(stream, f"{folder}/checkpoint")
    return folder


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "running_word_count")
    stream = landing_stream(spark, landing.batched_table(spark, tables_dir, "word_tuples"), WORD_TUPLES, DAY)
    jobs.word_stream_counts(stream, f"{folder}/checkpoint")
    return jobs.counts_in_state(spark, f"{folder}/checkpoint", "word")


def running_word_count_with_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running word count stopped and restarted twice while batches keep landing."""
    folder = _word_counts_with_restarts(spark, tables_dir, "running_word_count", DAY)
    return jobs.counts_in_state(spark, f"{folder}/checkpoint", "word")


def bounded_intake_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "bounded_intake_word_count")
    stream = landing_stream(spark, landing.batched_table(spark, tables_dir, "word_tuples"), WORD_TUPLES, 1)
    jobs.word_stream_counts(stream, f"{folder}/checkpoint", state_partitions=HOUR_PARTITIONS)
    return jobs.counts_in_state(spark, f"{folder}/checkpoint", "word")


def running_word_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "running_word_count_changes")
    stream = landing_stream(spark, landing.batched_table(spark, tables_dir, "word_tuples"), WORD_TUPLES, 1)
    jobs.word_stream_counts(stream, f"{folder}/checkpoint", f"{folder}/changes", HOUR_PARTITIONS)
    return jobs.changes_by_batch(spark, f"{folder}/changes", "word").select("batch_no", "word", "cnt")


def word_state_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "word_state_query")
    stream = landing_stream(spark, landing.batched_table(spark, tables_dir, "word_tuples"), WORD_TUPLES, DAY)
    jobs.word_stream_counts(stream, f"{folder}/checkpoint")
    state = jobs.counts_in_state(spark, f"{folder}/checkpoint", "word")
    requests = read_table(spark, tables_dir, "rpc_requests").where((F.col("func") == "words") & F.col("args").isNotNull())
    return lookup.query_counts(requests, state)


def word_state_query_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer word queries from the committed state while the counting stream keeps running."""
    folder = job_dir(spark, "word_state_query_live")
    stream = landing_stream(spark, landing.batched_table(spark, tables_dir, "word_tuples"), WORD_TUPLES, DAY)
    query = jobs.start_word_stream_counts(stream, f"{folder}/checkpoint")
    deadline = time.monotonic() + 600
    try:
        while query.lastProgress is None or query.lastProgress.get("batchId", -1) < 1:
            if query.exception():
                raise query.exception()
            if time.monotonic() > deadline:
                raise TimeoutError("the counting stream committed no batch within 10 minutes")
            time.sleep(0.5)
        state = jobs.counts_in_state(spark, f"{folder}/checkpoint", "word")
        requests = read_table(spark, tables_dir, "rpc_requests").where(
            (F.col("func") == "words") & F.col("args").isNotNull())
        lookup.query_counts(requests, state).write.parquet(f"{folder}/answers")
    finally:
        query.stop()
    return spark.read.parquet(f"{folder}/answers")


def stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "stream_merge")
    rows = read_table(spark, tables_dir, "word_tuples")
    feeds = []
    for name in ("sentence-feed-a", "sentence-feed-b", "month-feed"):
        dest = landing.new_landing(spark, name)
        landing.stage(spark, rows.where(F.col("source") == name), F.col("batch_no"), dest, landing.batch_millis)
        feeds.append(landing_stream(spark, dest, WORD_TUPLES, DAY))
    merged = jobs.merge_streams(*feeds).select("tuple_id", "source", "batch_no", "word")
    jobs.to_table(merged, f"{folder}/checkpoint", f"{folder}/merged")
    return spark.read.parquet(f"{folder}/merged")


def stream_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "stream_batch_audit")
    stream = landing_stream(spark, landing.batched_table(spark, tables_dir, "word_tuples"), WORD_TUPLES, DAY)
    jobs.audited(stream, f"{folder}/checkpoint", f"{folder}/passed", f"{folder}/audit")
    return jobs.read_audit(spark, f"{folder}/audit")


def batch_word_counts_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "batch_word_counts_sink")
    dest, steps = _staged_in_stops(spark, tables_dir, "word_tuples", [84])
    for land_next in steps:
        land_next()
        stream = landing_stream(spark, dest, WORD_TUPLES, DAY)
        jobs.batch_word_counts(stream, f"{folder}/checkpoint", f"{folder}/batches")
    return jobs.read_batch_word_counts(spark, f"{folder}/batches")


def approx_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "approx_word_frequency")
    stream = landing_stream(spark, landing.batched_table(spark, tables_dir, "word_tuples"), WORD_TUPLES, DAY)
    jobs.word_sketches(stream, f"{folder}/checkpoint", f"{folder}/sketches")
    return jobs.frequent_words(spark, f"{folder}/sketches")


def batch_max_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "batch_max_by_key")
    stream = landing_stream(spark, landing.batched_table(spark, tables_dir, "int_tuples"), INT_TUPLES, DAY)
    jobs.batch_maxima(stream, f"{folder}/checkpoint", f"{folder}/batches")
    return jobs.read_batch_maxima(spark, f"{folder}/batches")


def new_peaks_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "new_peaks_by_key")
    dest, steps = _staged_in_stops(spark, tables_dir, "int_tuples", [84])
    for land_next in steps:
        land_next()
        jobs.new_peaks(landing_stream(spark, dest, INT_TUPLES, DAY), f"{folder}/checkpoint", f"{folder}/out")
    return jobs.read_new_peaks(spark, f"{folder}/out")


def hourly_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "hourly_top_words")
    dest, steps = _staged_in_stops(spark, tables_dir, "word_tuples", [84])
    for land_next in steps:
        land_next()
        jobs.hourly_word_counts(landing_stream(spark, dest, WORD_TUPLES, DAY), f"{folder}/checkpoint")
    return jobs.top_words_by_hour(spark, f"{folder}/checkpoint")


def batch_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "batch_sum")
    stream = landing_stream(spark, landing.batched_table(spark, tables_dir, "int_tuples"), INT_TUPLES, DAY)
    jobs.batch_sums(stream, f"{folder}/checkpoint", f"{folder}/batches")
    return jobs.read_batch_sums(spark, f"{folder}/batches")


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "running_total")
    dest, steps = _staged_in_stops(spark, tables_dir, "int_tuples", [84])
    for land_next in steps:
        land_next()
        stream = landing_stream(spark, dest, INT_TUPLES, DAY)
        jobs.running_totals(stream, f"{folder}/checkpoint", f"{folder}/totals")
    return jobs.read_running_totals(spark, f"{folder}/totals").select("batch_no", "total")


def oem_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "oem_enrichment")
    snapshot = lookup_queries.load_snapshot(spark, tables_dir, f"{folder}/snapshot")
    stream = landing_stream(spark, landing.batched_table(spark, tables_dir, "oem_events"), OEM_EVENTS, DAY)
    jobs.enriched_events(stream, snapshot, f"{folder}/checkpoint", f"{folder}/enriched")
    return spark.read.parquet(f"{folder}/enriched")


def word_count_files_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "word_count_files_stream")
    files = spark.read.parquet(f"{tables_dir}/text_files.parquet")
    cut = files.agg(F.percentile_approx("modified_at", 0.5)).first()[0]
    dest = landing.new_landing(spark, "text_files")
    for part in (files.where(F.col("modified_at") < cut), files.where(F.col("modified_at") >= cut)):
        landing.text_files(spark, tables_dir, part, dest)
        jobs.text_word_counts(text_file_stream(spark, dest, bytes_per_trigger=TEXT_BYTES), f"{folder}/checkpoint")
    return committed_word_counts(spark, f"{folder}/checkpoint")


def committed_word_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    return jobs.counts_in_state(spark, checkpoint, "word", with_batch=False)


def _hours_in_stops(spark: SparkSession, tables_dir: str, table: str, ts: str, stops_at_hours: list[int]) -> tuple[str, list]:
    """As :func:`_staged_in_stops`, with one file for each hour of ``ts``."""
    dest = landing.new_landing(spark, table)
    first = landing.STREAM_START_SECONDS // 3600
    stops = [first + h for h in stops_at_hours]
    return dest, landing.in_stops(spark, read_table(spark, tables_dir, table), landing.log_hour(ts), dest, landing.hour_millis, stops)


def _log_in_stops(spark: SparkSession, tables_dir: str, stops_at_hours: list[int]) -> tuple[str, list]:
    return _hours_in_stops(spark, tables_dir, "log_messages", "timestamp", stops_at_hours)


def fetch_stats_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch metrics per minute while calls arrive; those that come over ten minutes late are apart."""
    folder = job_dir(spark, "fetch_stats_live")
    dest, steps = _hours_in_stops(spark, tables_dir, "fetch_calls", "fetched_at", [84])
    for land_next in steps:
        land_next()
        fetches.follow_fetches(landing_stream(spark, dest, FETCH_CALLS, DAY), f"{folder}/checkpoint", f"{folder}/out")
    return fetches.read_fetch_windows(spark, f"{folder}/out")


def position_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partition's resume offset whenever it changed: ``(consumer, topic, partition, committed_at, offset)``.

    The stream of reports is stopped and resumed twice.
    """
    folder = job_dir(spark, "position_commits")
    dest, steps = _hours_in_stops(spark, tables_dir, "deliveries", "reported_at", [50, 110])
    for land_next in steps:
        land_next()
        positions.save_positions(landing_stream(spark, dest, DELIVERIES, 2 * DAY), f"{folder}/checkpoint", f"{folder}/saved")
    return positions.read_saved_positions(spark, f"{folder}/saved")


def provider_usage_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per hour and provider, late ones apart: ``(hour_start, spid, late, events)``."""
    folder = job_dir(spark, "provider_usage_hourly")
    snapshot = lookup_queries.load_snapshot(spark, tables_dir, f"{folder}/snapshot")
    dest, steps = _staged_in_stops(spark, tables_dir, "oem_events", [84])
    for land_next in steps:
        land_next()
        events = landing_stream(spark, dest, OEM_EVENTS, 2 * DAY)
        jobs.provider_usage(events, snapshot, f"{folder}/checkpoint", landing.STREAM_START_SECONDS)
    return jobs.read_provider_usage(spark, f"{folder}/checkpoint")


REPLY = MessageType(define(
    Reply=[("required", "int64", "request_id", 1), ("repeated", "Answer", "answers", 2)],
    Answer=[("required", "string", "word", 1), ("optional", "int64", "count", 2)],
), "Reply")


def word_query_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word query's answers as one encoded reply: ``(request_id, value)``."""
    answer = F.struct("pos", "word", F.col("cnt").alias("count"))
    grouped = word_state_query(spark, tables_dir).groupBy("request_id").agg(F.sort_array(F.collect_list(answer)).alias("answers"))
    reply = F.struct("request_id", F.transform("answers", lambda a: F.struct(a["word"].alias("word"), a["count"].alias("count"))).alias("answers"))
    sent = grouped.select("request_id", encode_message(reply, REPLY).alias("value"))
    return materialize(sent, f"{job_dir(spark, 'word_query_replies')}/replies")


def log_read_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "log_read_sentences")
    stream = log_stream(spark, landing.log_table(spark, tables_dir), DAY)
    jobs.to_table(jobs.decoded_log_text(stream), f"{folder}/checkpoint", f"{folder}/sentences")
    return spark.read.parquet(f"{folder}/sentences")


def log_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "log_word_count")
    jobs.log_word_counts(log_stream(spark, landing.log_table(spark, tables_dir), DAY), f"{folder}/checkpoint")
    return committed_word_counts(spark, f"{folder}/checkpoint")


def log_word_count_with_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log word count stopped and restarted twice while hours of log keep landing."""
    folder = job_dir(spark, "log_word_count")
    dest, steps = _log_in_stops(spark, tables_dir, [60, 120])
    for land_next in steps:
        land_next()
        jobs.log_word_counts(log_stream(spark, dest, DAY), f"{folder}/checkpoint")
    return committed_word_counts(spark, f"{folder}/checkpoint")


def resume_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "resume_log_archive")
    dest, steps = _log_in_stops(spark, tables_dir, [40, 100, 150])
    for land_next in steps:
        land_next()
        jobs.to_table(log_stream(spark, dest, DAY), f"{folder}/checkpoint", f"{folder}/archive")
    return spark.read.schema(LOG).parquet(f"{folder}/archive")


def growing_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_dir(spark, "growing_log_stream")
    dest, steps = _log_in_stops(spark, tables_dir, [60])
    for land_next in steps:
        land_next()
        jobs.partition_progress(log_stream(spark, dest, DAY), f"{folder}/checkpoint")
    return jobs.read_partition_progress(spark, f"{folder}/checkpoint")


# Reference SQL (DuckDB) for the stream queries: each equals the same computation over the whole table.

RUNNING_WORD_COUNT_SQL = """
SELECT word, count(DISTINCT tuple_id) AS cnt FROM word_tuples WHERE word IS NOT NULL GROUP BY word
"""

BOUNDED_INTAKE_WORD_COUNT_SQL = RUNNING_WORD_COUNT_SQL

RUNNING_WORD_COUNT_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT tuple_id, batch_no, word FROM word_tuples WHERE word IS NOT NULL),
b AS (SELECT batch_no, word, count(*) AS n FROM d GROUP BY 1, 2)
SELECT batch_no, word, CAST(sum(n) OVER (PARTITION BY word ORDER BY batch_no) AS BIGINT) AS cnt FROM b
"""

WORD_STATE_QUERY_SQL = r"""
WITH state AS (SELECT word, count(DISTINCT tuple_id) AS cnt FROM word_tuples WHERE word IS NOT NULL GROUP BY word),
r AS (SELECT request_id, regexp_replace(args, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a
      FROM rpc_requests WHERE func = 'words' AND args IS NOT NULL),
items AS (SELECT request_id, unnest(string_split(a, ' ')) AS word,
                 unnest(generate_series(0, len(string_split(a, ' ')) - 1)) AS pos FROM r)
SELECT request_id, CAST(pos AS INTEGER) AS pos, items.word, state.cnt
FROM items LEFT JOIN state ON items.word = state.word
"""

STREAM_MERGE_SQL = "SELECT tuple_id, source, batch_no, word FROM word_tuples"

STREAM_BATCH_AUDIT_SQL = """
SELECT batch_no, source, count(*) AS "rows", count(*) FILTER (WHERE word IS NULL) AS null_words
FROM word_tuples GROUP BY 1, 2
"""

BATCH_WORD_COUNTS_SINK_SQL = """
SELECT batch_no, word, count(DISTINCT tuple_id) AS cnt FROM word_tuples WHERE word IS NOT NULL GROUP BY 1, 2
"""

BATCH_MAX_BY_KEY_SQL = "SELECT batch_no, k, max(v) AS max_v FROM int_tuples WHERE k IS NOT NULL GROUP BY 1, 2"

NEW_PEAKS_BY_KEY_SQL = """
WITH m AS (SELECT batch_no, k, max(v) AS v FROM int_tuples WHERE k IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, greatest(0, max(v) OVER (PARTITION BY k ORDER BY batch_no
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS old_peak FROM m)
SELECT batch_no, k, CAST(old_peak AS INTEGER) AS old_peak, v AS new_peak FROM p WHERE v > old_peak
"""

HOURLY_TOP_WORDS_SQL = """
WITH c AS (
  SELECT date_trunc('hour', emitted_at) AS hour_start, word, count(DISTINCT tuple_id) AS cnt
  FROM word_tuples WHERE word IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY cnt DESC, word) AS pos FROM c)
SELECT hour_start, CAST(pos AS INTEGER) AS pos, word, cnt FROM r WHERE pos <= 10
"""

BATCH_SUM_SQL = """
WITH d AS (SELECT DISTINCT tuple_id, batch_no, v FROM int_tuples)
SELECT batch_no, CAST(coalesce(sum(v), 0) AS BIGINT) AS total FROM d GROUP BY 1
"""

RUNNING_TOTAL_SQL = """
WITH d AS (SELECT DISTINCT tuple_id, batch_no, v FROM int_tuples),
b AS (SELECT batch_no, coalesce(sum(v), 0) AS t FROM d GROUP BY 1)
SELECT batch_no, CAST(sum(t) OVER (ORDER BY batch_no) AS BIGINT) AS total FROM b
"""

WORD_COUNT_FILES_STREAM_SQL = text_queries.WORD_COUNT_SQL

RESUME_LOG_ARCHIVE_SQL = 'SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM log_messages'

GROWING_LOG_STREAM_SQL = """
SELECT topic, "partition", count(*) AS "rows", min("offset") AS first_offset FROM log_messages GROUP BY 1, 2
"""

OEM_ENRICHMENT_SQL = lookup_queries.OEM_ENRICHMENT_SQL

PROVIDER_USAGE_HOURLY_SQL = f"""
WITH snap AS ({lookup_queries.OEM_LOOKUP_SNAPSHOT_SQL}),
ev AS (SELECT DISTINCT event_id, TIMESTAMP '2026-03-02' + to_hours(CAST(batch_no AS INTEGER)) AS arrived,
              date_trunc('hour', emitted_at) AS hour_start, oemid FROM oem_events)
SELECT hour_start, spid, arrived >= CAST(hour_start AS TIMESTAMP) + INTERVAL 7 HOUR AS late, count(*) AS events
FROM ev LEFT JOIN snap ON ev.oemid = snap.oemid AND ev.oemid <> '' GROUP BY 1, 2, 3
"""
