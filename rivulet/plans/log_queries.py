"""Batch jobs over the message log, the readers' saved positions and their delivery reports.

Tables: ``log_messages`` (topic, partition, offset, timestamp, key, value),
``consumer_progress`` (write_id, node_path, written_at, doc), ``deliveries`` and
``fetch_calls``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.text import words
from rivulet.functions.utf8 import is_well_formed_utf8
from rivulet.operators import deliveries as dl
from rivulet.operators import lag, logs
from rivulet.operators import metrics
from rivulet.plans.outputs import materialize, run_folder
from rivulet.sources.tables import read_table

# The time a forced reader starts from, and the time offsets are looked up for.
SEEK_TIME = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
TEXT_TOPIC = "sentences"
LAG_GROUPS = ["wordcount", "archiver"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_messages")


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.current_positions(read_table(spark, tables_dir, "consumer_progress"))


def consumer_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current saved position of each node: ``(node_path, consumer_group, partition, written_at, topic, offset, next_offset, instance_id)``."""
    return _positions(spark, tables_dir).drop("broker")


def progress_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current saved positions rendered as reader JSON documents: ``(node_path, json)``."""
    return logs.positions_as_json(_positions(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of the text readers per partition, with totals: ``(consumer_group, partition, head, emitted, lag)``."""
    return logs.consumer_lag(_log(spark, tables_dir), _positions(spark, tables_dir), TEXT_TOPIC, LAG_GROUPS)


def log_seek(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text topic rows from where the word-count reader left off (not forced)."""
    log = _log(spark, tables_dir)
    starts = logs.seek_starts(log, _positions(spark, tables_dir), TEXT_TOPIC, "wordcount")
    return logs.read_from(log, materialize(starts, f"{run_folder(spark, 'log_seek')}/starts"), TEXT_TOPIC)


def log_seek_forced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text topic rows from a forced start time, overriding other instances' positions."""
    log = _log(spark, tables_dir)
    starts = logs.seek_starts(log, _positions(spark, tables_dir), TEXT_TOPIC, "wordcount", force=SEEK_TIME)
    return logs.read_from(log, materialize(starts, f"{run_folder(spark, 'log_seek')}/starts"), TEXT_TOPIC)


def log_offsets_for_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First offset at or after the lookup time per partition: ``(topic, partition, offset)``."""
    return logs.offsets_for_time(_log(spark, tables_dir), SEEK_TIME)


def log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-read every recorded batch range exactly: ``(write_id, topic, partition, offset, value)``.

    Ranges that end past the log are written apart as errors and replay nothing.
    """
    log = _log(spark, tables_dir)
    folder = run_folder(spark, "log_replay")
    checked = materialize(
        logs.check_ranges(log, logs.replay_ranges(read_table(spark, tables_dir, "consumer_progress"))),
        f"{folder}/ranges",
    )
    checked.where("past_end").drop("past_end").write.parquet(f"{folder}/errors")
    return logs.replay(log, checked.where("not past_end").drop("past_end"))


def opaque_log_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each batch of the recorded reader took: ``(read_batch, topic, partition, offset, next_offset, messages)``.

    ``messages`` counts the log rows in the range. Partitions that a batch could not reach
    are skipped without advancing.
    """
    log = _log(spark, tables_dir)
    ranges = materialize(
        logs.opaque_batches(log, read_table(spark, tables_dir, "read_attempts")),
        f"{run_folder(spark, 'opaque_log_batches')}/ranges",
    )
    taken = logs.replay(log, ranges.withColumnRenamed("read_batch", "write_id"))
    counts = taken.groupBy(F.col("write_id").alias("read_batch"), *logs.PART).agg(F.count("*").alias("messages"))
    return ranges.join(counts, ["read_batch", *logs.PART], "left").select(
        *ranges.columns, F.coalesce("messages", F.lit(0)).alias("messages")
    )


def consumer_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words that the word-count reader has not read yet, then save its new positions: ``(word, cnt)``.

    The positions are written after the counts, so a run that fails before is simply repeated.
    """
    progress = read_table(spark, tables_dir, "consumer_progress")
    return catch_up(_log(spark, tables_dir), progress, run_folder(spark, "consumer_catch_up"))


def catch_up(log: DataFrame, progress: DataFrame, folder: str) -> DataFrame:
    """The job of :func:`consumer_catch_up`, writing to ``folder``: ``counts`` and ``positions``."""
    starts = materialize(
        logs.seek_starts(log, logs.current_positions(progress), TEXT_TOPIC, "wordcount"), f"{folder}/starts"
    )
    unread = logs.decoded_text(logs.read_from(log, starts, TEXT_TOPIC), TEXT_TOPIC)
    counts = unread.select(F.explode(words("text")).alias("word")).groupBy("word").agg(F.count("*").alias("cnt"))
    counts = materialize(counts, f"{folder}/counts")
    logs.saved_positions(starts, progress, TEXT_TOPIC, "wordcount", "catch-up").write.parquet(f"{folder}/positions")
    return counts


def key_message_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fair random sample of 20 messages per message key: ``(topic, key, messages, sample)``."""
    return logs.key_samples(_log(spark, tables_dir))


# The week that the lag history covers.
HISTORY = dt.datetime(2026, 3, 2, 0, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the text readers were behind at every minute of the week: ``(consumer_group, minute, partition, head, emitted, lag)``."""
    progress = read_table(spark, tables_dir, "consumer_progress")
    return lag.lag_history(_log(spark, tables_dir), progress, TEXT_TOPIC, LAG_GROUPS, *HISTORY)


def log_partition_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset and time bounds of every partition."""
    return logs.partition_bounds(_log(spark, tables_dir))


def top_message_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest keys of each topic: ``(topic, pos, key, rows, share)``."""
    return logs.top_keys(_log(spark, tables_dir), 10)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct keys per partition: ``(topic, partition, est_keys, rows)``."""
    return logs.distinct_keys(_log(spark, tables_dir))


def utf8_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text messages whose payload is not well-formed UTF-8, written apart as a quarantine."""
    log = _log(spark, tables_dir)
    bad = log.where(
        (F.col("topic") == TEXT_TOPIC) & F.col("value").isNotNull() & ~is_well_formed_utf8("value")
    ).select("topic", "partition", "offset", "value")
    return materialize(bad, f"{run_folder(spark, 'utf8_decode_failures')}/quarantine")


def commit_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe resume offset per partition: ``(consumer, topic, partition, frontier, all_acked)``."""
    return dl.commit_frontier(read_table(spark, tables_dir, "deliveries"))


def redelivery_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages to reprocess from each partition's first failure on."""
    latest = dl.latest_status(read_table(spark, tables_dir, "deliveries"))
    return dl.redelivery_set(materialize(latest, f"{run_folder(spark, 'redelivery_set')}/latest"))


def undelivered_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of messages that a consumer never reported on, to be replayed."""
    marked = dl.mark_reported(_log(spark, tables_dir), read_table(spark, tables_dir, "deliveries"))
    return dl.undelivered_ranges(materialize(marked, f"{run_folder(spark, 'undelivered_ranges')}/marked"))


def delivery_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition, delivered messages by latest status."""
    return dl.status_summary(read_table(spark, tables_dir, "deliveries"))


def fetch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute fetch latency and volume per consumer and partition."""
    return metrics.fetch_stats(read_table(spark, tables_dir, "fetch_calls"))


def fetch_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 fetch latency per consumer and partition."""
    return metrics.latency_percentiles(read_table(spark, tables_dir, "fetch_calls"))


# Reference SQL (DuckDB) for the log jobs, over views named like the tables.

_POSITIONS_SQL = r"""
WITH cur AS (
  SELECT node_path, arg_max(struct_pack(written_at := written_at, doc := doc),
                            struct_pack(written_at := written_at, write_id := write_id)) AS w
  FROM consumer_progress GROUP BY node_path),
p AS (
  SELECT node_path, w.written_at AS written_at,
         CASE WHEN json_valid(w.doc) AND json_type(w.doc::JSON) = 'OBJECT' THEN w.doc::JSON END AS j
  FROM cur),
f AS (
  SELECT node_path, written_at,
         regexp_extract(node_path, '^/consumers/([^/]+)/partition_([0-9]+)$', 1) AS consumer_group,
         CAST(regexp_extract(node_path, '^/consumers/([^/]+)/partition_([0-9]+)$', 2) AS INTEGER) AS "partition",
         CASE WHEN json_type(j, '$.offset') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.offset' AS BIGINT) END AS "offset",
         coalesce(j->>'$.topology.id', j->>'$.instanceId') AS instance_id,
         j->>'$.topic' AS topic,
         CASE WHEN json_type(j, '$.nextOffset') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.nextOffset' AS BIGINT) END AS next_offset
  FROM p),
v AS (SELECT *, "offset" IS NOT NULL AND instance_id IS NOT NULL AS ok FROM f)
SELECT node_path, consumer_group, "partition", written_at,
       CASE WHEN ok THEN topic END AS topic, CASE WHEN ok THEN "offset" END AS "offset",
       CASE WHEN ok THEN next_offset END AS next_offset, CASE WHEN ok THEN instance_id END AS instance_id
FROM v
"""

CONSUMER_POSITIONS_SQL = _POSITIONS_SQL

CONSUMER_LAG_SQL = f"""
WITH pos AS ({_POSITIONS_SQL}),
heads AS (SELECT "partition", max("offset") + 1 AS head FROM log_messages WHERE topic = 'sentences' GROUP BY 1),
g AS (SELECT unnest(['wordcount', 'archiver']) AS consumer_group),
r AS (
  SELECT g.consumer_group, h."partition", h.head, p."offset" AS emitted, h.head - p."offset" AS lag
  FROM g, heads h LEFT JOIN pos p ON p.consumer_group = g.consumer_group AND p."partition" = h."partition")
SELECT consumer_group, "partition", head, emitted, lag FROM r
UNION ALL
SELECT consumer_group, NULL, CAST(sum(head) AS BIGINT),
       CASE WHEN count(emitted) = count(*) THEN CAST(sum(emitted) AS BIGINT) END,
       CASE WHEN count(emitted) = count(*) THEN CAST(sum(lag) AS BIGINT) END
FROM r GROUP BY consumer_group
"""

LOG_SEEK_SQL = f"""
WITH pos AS ({_POSITIONS_SQL}),
b AS (SELECT "partition", max("offset") + 1 AS head FROM log_messages WHERE topic = 'sentences' GROUP BY 1),
s AS (
  SELECT b."partition", coalesce(p."offset", b.head) AS start
  FROM b LEFT JOIN pos p ON p.consumer_group = 'wordcount' AND p."partition" = b."partition")
SELECT l.topic, l."partition", l."offset", l."timestamp", l."key", l."value"
FROM log_messages l JOIN s ON l."partition" = s."partition"
WHERE l.topic = 'sentences' AND l."offset" >= s.start
"""

_FORCED_START = "TIMESTAMPTZ '2026-03-05 00:00:00+00'"

LOG_SEEK_FORCED_SQL = f"""
WITH b AS (
  SELECT "partition", coalesce(min("offset") FILTER (WHERE "timestamp" >= {_FORCED_START}), max("offset") + 1) AS start
  FROM log_messages WHERE topic = 'sentences' GROUP BY 1)
SELECT l.topic, l."partition", l."offset", l."timestamp", l."key", l."value"
FROM log_messages l JOIN b ON l."partition" = b."partition"
WHERE l.topic = 'sentences' AND l."offset" >= b.start
"""

LOG_OFFSETS_FOR_TIME_SQL = f"""
SELECT topic, "partition", min("offset") FILTER (WHERE "timestamp" >= {_FORCED_START}) AS "offset"
FROM log_messages GROUP BY 1, 2
"""

LOG_REPLAY_SQL = r"""
WITH d AS (
  SELECT write_id, CASE WHEN json_valid(doc) AND json_type(doc::JSON) = 'OBJECT' THEN doc::JSON END AS j
  FROM consumer_progress),
r AS (
  SELECT write_id, j->>'$.topic' AS topic, CAST(j->>'$.partition' AS INTEGER) AS "partition",
         CASE WHEN json_type(j, '$.offset') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.offset' AS BIGINT) END AS lo,
         CASE WHEN json_type(j, '$.nextOffset') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'$.nextOffset' AS BIGINT) END AS hi
  FROM d),
heads AS (SELECT topic, "partition", max("offset") + 1 AS head FROM log_messages GROUP BY 1, 2),
ok AS (
  SELECT r.* FROM r JOIN heads h USING (topic, "partition")
  WHERE r.topic IS NOT NULL AND r."partition" IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL
    AND lo <= hi AND hi <= h.head)
SELECT ok.write_id, l.topic, l."partition", l."offset", l."value"
FROM ok JOIN log_messages l ON l.topic = ok.topic AND l."partition" = ok."partition"
 AND l."offset" >= ok.lo AND l."offset" < ok.hi
"""

LOG_PARTITION_BOUNDS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       count(*) AS "rows", count(*) FILTER (WHERE "value" IS NULL) AS tombstones,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM log_messages GROUP BY 1, 2
"""

TOP_MESSAGE_KEYS_SQL = """
WITH t AS (SELECT topic, count(*) AS n FROM log_messages GROUP BY 1),
k AS (SELECT topic, "key", count(*) AS "rows" FROM log_messages WHERE "key" IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY "rows" DESC, "key") AS pos FROM k)
SELECT r.topic, CAST(pos AS INTEGER) AS pos, "key", "rows", "rows" / t.n AS share
FROM r JOIN t USING (topic) WHERE pos <= 10
"""

UTF8_DECODE_FAILURES_SQL = """
SELECT topic, "partition", "offset", "value" FROM log_messages
WHERE topic = 'sentences' AND "value" IS NOT NULL AND TRY(decode("value")) IS NULL
"""

_LATEST_STATUS_SQL = """
SELECT consumer, topic, "partition", "offset",
       lower(arg_max([status], attempt)[1]) AS status,
       coalesce(lower(arg_max([status], attempt)[1]), 'pending') AS state,
       count(DISTINCT attempt) AS attempts
FROM deliveries GROUP BY ALL
"""

COMMIT_FRONTIER_SQL = f"""
WITH l AS ({_LATEST_STATUS_SQL})
SELECT consumer, topic, "partition",
       coalesce(min("offset") FILTER (WHERE state <> 'acked'), max("offset") + 1) AS frontier,
       count(*) FILTER (WHERE state <> 'acked') = 0 AS all_acked
FROM l GROUP BY 1, 2, 3
"""

REDELIVERY_SET_SQL = f"""
WITH l AS ({_LATEST_STATUS_SQL}),
f AS (SELECT consumer, topic, "partition", min("offset") FILTER (WHERE state = 'failed') AS ff FROM l GROUP BY 1, 2, 3)
SELECT l.consumer, l.topic, l."partition", l."offset", l.status
FROM l JOIN f USING (consumer, topic, "partition") WHERE l."offset" >= f.ff
"""

UNDELIVERED_RANGES_SQL = """
WITH m AS (
  SELECT c.consumer, l.topic, l."partition", l."offset", d."offset" IS NOT NULL AS reported
  FROM log_messages l JOIN (SELECT DISTINCT consumer, topic FROM deliveries) c USING (topic)
  LEFT JOIN (SELECT DISTINCT consumer, topic, "partition", "offset" FROM deliveries) d
    ON d.consumer = c.consumer AND d.topic = l.topic AND d."partition" = l."partition" AND d."offset" = l."offset"),
r AS (
  SELECT *, count(*) FILTER (WHERE reported) OVER (PARTITION BY consumer, topic, "partition" ORDER BY "offset") AS run FROM m)
SELECT consumer, topic, "partition", min("offset") AS "offset", max("offset") + 1 AS next_offset, count(*) AS messages
FROM r WHERE NOT reported GROUP BY consumer, topic, "partition", run
"""

OPAQUE_LOG_BATCHES_SQL = """
WITH f AS (SELECT read_batch, max(attempt) AS attempt FROM read_attempts GROUP BY 1),
e AS (SELECT a.* FROM read_attempts a JOIN f USING (read_batch, attempt) WHERE end_offset IS NOT NULL),
s AS (SELECT topic, "partition", min("offset") AS first_offset FROM log_messages GROUP BY 1, 2),
m AS (
  SELECT e.read_batch, e.topic, e."partition", e.end_offset AS next_offset,
         greatest(s.first_offset, max(e.end_offset) OVER (PARTITION BY e.topic, e."partition" ORDER BY e.read_batch
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS "offset"
  FROM e JOIN s USING (topic, "partition"))
SELECT m.read_batch, m.topic, m."partition", m."offset", m.next_offset, count(l."offset") AS messages
FROM m LEFT JOIN log_messages l ON l.topic = m.topic AND l."partition" = m."partition"
 AND l."offset" >= m."offset" AND l."offset" < m.next_offset
WHERE m.next_offset > m."offset" GROUP BY ALL
"""

DELIVERY_STATUS_SUMMARY_SQL = f"""
WITH l AS ({_LATEST_STATUS_SQL})
SELECT consumer, topic, "partition", count(*) AS offsets,
       count(*) FILTER (WHERE state = 'acked') AS acked,
       count(*) FILTER (WHERE state = 'failed') AS failed,
       count(*) FILTER (WHERE state NOT IN ('acked', 'failed')) AS pending,
       count(*) FILTER (WHERE attempts > 1) AS retried
FROM l GROUP BY 1, 2, 3
"""

FETCH_STATS_SQL = """
SELECT time_bucket(INTERVAL 60 SECOND, fetched_at) AS window_start, consumer, topic, "partition",
       max(latency_ms) AS max_ms, avg(latency_ms) AS mean_ms, count(*) AS calls,
       CAST(sum(messages) AS BIGINT) AS messages, CAST(sum(bytes) AS BIGINT) AS fetched_bytes
FROM fetch_calls GROUP BY ALL
"""

LAG_HISTORY_SQL = """
WITH h AS (
  SELECT DISTINCT "partition", CAST("timestamp" AS TIMESTAMP) AS ts, max("offset") OVER (PARTITION BY "partition" ORDER BY "timestamp") + 1 AS head
  FROM log_messages WHERE topic = 'sentences'),
grid AS (
  SELECT "partition", unnest(generate_series(TIMESTAMP '2026-03-02 00:01', TIMESTAMP '2026-03-09 00:00', INTERVAL 1 MINUTE)) AS minute
  FROM (SELECT DISTINCT "partition" FROM h)),
hm AS (SELECT grid.*, h.head FROM grid ASOF JOIN h ON grid."partition" = h."partition" AND grid.minute > h.ts),
docs AS (
  SELECT node_path, CAST(written_at AS TIMESTAMP) AS ts, write_id,
         CASE WHEN json_valid(doc) AND json_type(doc::JSON) = 'OBJECT' THEN doc::JSON END AS j
  FROM consumer_progress),
w AS (
  SELECT node_path, ts, arg_max([CASE WHEN json_type(j, '$.offset') IN ('UBIGINT', 'BIGINT')
                                       AND coalesce(j->>'$.topology.id', j->>'$.instanceId') IS NOT NULL
                                      THEN CAST(j->>'$.offset' AS BIGINT) END], write_id)[1] AS emitted
  FROM docs GROUP BY 1, 2),
asked AS (
  SELECT g AS consumer_group, hm.*, '/consumers/' || g || '/partition_' || hm."partition" AS node_path
  FROM hm, (SELECT unnest(['wordcount', 'archiver']) AS g)),
r AS (
  SELECT consumer_group, minute, "partition", head, emitted, head - emitted AS lag
  FROM asked ASOF LEFT JOIN w ON asked.node_path = w.node_path AND asked.minute > w.ts)
SELECT * FROM r
UNION ALL
SELECT consumer_group, minute, NULL, CAST(sum(head) AS BIGINT),
       CASE WHEN count(emitted) = count(*) THEN CAST(sum(emitted) AS BIGINT) END,
       CASE WHEN count(emitted) = count(*) THEN CAST(sum(lag) AS BIGINT) END
FROM r GROUP BY 1, 2
"""
