"""Operators over a partitioned message log and its readers' saved positions.

A log has the columns of Spark's Kafka source: ``topic, partition, offset,
timestamp, key, value``. Per-partition summaries (bounds, start positions,
saved offsets) have one row per partition, a count fixed by the topic's
configuration rather than by the data, so they are broadcast back to the
log rows instead of shuffling the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import progress as pg
from rivulet.functions.utf8 import decode_utf8, is_well_formed_utf8

PART = ["topic", "partition"]
# Offsets per block where partitions or ranges are cut into pieces that one task can hold.
BLOCK_OFFSETS = 100_000


def _block(offset: str) -> Column:
    return F.expr(f"{offset} div {BLOCK_OFFSETS}")


def _ts(value: dt.datetime | Column) -> Column:
    if isinstance(value, Column):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))


def decoded_text(log: DataFrame, topic: str) -> DataFrame:
    """Text messages of ``topic`` decoded as UTF-8; tombstones are skipped.

    ``(topic, partition, offset, timestamp, key, text, valid_utf8)``; bad bytes
    become U+FFFD and ``valid_utf8`` tells whether any were found.
    """
    return log.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "key",
        decode_utf8("value").alias("text"), is_well_formed_utf8("value").alias("valid_utf8"),
    )


def partition_bounds(log: DataFrame) -> DataFrame:
    """Offset and time bounds per partition.

    ``(topic, partition, first_offset, next_offset, rows, tombstones, first_ts, last_ts)``
    """
    return log.groupBy(*PART).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("next_offset"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def offsets_for_time(log: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """First offset at or after time ``at`` per partition (null when none): ``(topic, partition, offset)``.

    Timestamps need not rise with offsets; the smallest qualifying offset wins.
    """
    t = _ts(at)
    return log.groupBy(*PART).agg(F.min(F.when(F.col("timestamp") >= t, F.col("offset"))).alias("offset"))


def current_positions(progress: DataFrame) -> DataFrame:
    """Each position node's current saved position.

    The current write of a node is the one with the latest ``written_at``, ties
    to the larger ``write_id``. An invalid current document (malformed, no
    integer offset, no instance id) means no saved position, even if an older
    write was valid. ``max_by`` picks the current write with a partial
    aggregate, so no node's history is ever sorted in one task.

    Returns ``(node_path, consumer_group, partition, written_at, topic, offset,
    next_offset, instance_id, broker)``.
    """
    latest = progress.groupBy("node_path").agg(
        F.max_by(F.struct("written_at", "doc"), F.struct("written_at", "write_id")).alias("w")
    )
    doc = pg.parse_progress(F.col("w.doc"))
    ok = pg.is_saved_position(doc)
    return latest.select(
        "node_path",
        pg.node_group("node_path").alias("consumer_group"),
        pg.node_partition("node_path").alias("partition"),
        F.col("w.written_at").alias("written_at"),
        F.when(ok, doc["topic"]).alias("topic"),
        F.when(ok, doc["offset"]).alias("offset"),
        F.when(ok, doc["nextOffset"]).alias("next_offset"),
        F.when(ok, pg.instance_id(doc)).alias("instance_id"),
        F.when(ok, doc["broker"]).alias("broker"),
    )


def positions_as_json(positions: DataFrame) -> DataFrame:
    """Render saved positions as reader JSON documents: ``(node_path, json)``."""
    saved = positions.where(F.col("offset").isNotNull())
    return saved.select(
        "node_path",
        pg.progress_json(
            F.col("instance_id"), F.col("consumer_group"), F.col("offset"), F.col("partition"),
            F.col("broker"), F.col("topic"),
        ).alias("json"),
    )


def consumer_lag(log: DataFrame, positions: DataFrame, topic: str, groups: list[str]) -> DataFrame:
    """Lag of each consumer group behind the head of every partition of ``topic``.

    ``head`` is the partition's largest offset plus 1 and ``emitted`` the group's
    saved offset; ``lag = head - emitted`` is null without a saved position. One
    total row per group (null partition) sums the partitions; its emitted and lag
    are null if any partition lacks a position.
    """
    heads = log.where(F.col("topic") == topic).groupBy("partition").agg((F.max("offset") + 1).alias("head"))
    per_group = heads.select(F.explode(F.array(*[F.lit(g) for g in groups])).alias("consumer_group"), "partition", "head")
    asked = positions.where(F.col("consumer_group").isin(groups))
    saved = asked.select("consumer_group", "partition", F.col("offset").alias("emitted"))
    rows = per_group.join(F.broadcast(saved), ["consumer_group", "partition"], "left").select(
        "consumer_group", "partition", "head", "emitted", (F.col("head") - F.col("emitted")).alias("lag")
    )
    complete = F.count("emitted") == F.count(F.lit(1))
    totals = rows.groupBy("consumer_group").agg(
        F.lit(None).cast("int").alias("partition"),
        F.sum("head").alias("head"),
        F.when(complete, F.sum("emitted")).alias("emitted"),
        F.when(complete, F.sum("lag")).alias("lag"),
    )
    return rows.unionByName(totals)


def seek_starts(log: DataFrame, positions: DataFrame, topic: str, group: str,
                force: str | dt.datetime | None = None, instance: str | None = None) -> DataFrame:
    """Start offset per partition of ``topic`` for a reader of ``group``: ``(partition, start, head)``.

    ``head`` is the partition's end, its largest offset plus 1.

    Precedence: a forced start (``"earliest"``, ``"latest"`` or a time) applies
    unless the saved position was written by this same ``instance``; otherwise
    the saved offset; otherwise the partition's end, so a new reader reads
    nothing old. A time start is the first offset at or after that time.
    """
    topic_log = log.where(F.col("topic") == topic)
    if isinstance(force, dt.datetime):
        forced = F.min(F.when(F.col("timestamp") >= _ts(force), F.col("offset")))
    elif force == "earliest":
        forced = F.min("offset")
    else:
        forced = F.lit(None).cast("long")
    bounds = topic_log.groupBy("partition").agg(
        F.min("offset").alias("first"), (F.max("offset") + 1).alias("head"), forced.alias("forced")
    )
    saved = positions.where(F.col("consumer_group") == group).select(
        "partition", F.col("offset").alias("saved"), F.col("instance_id").alias("saved_by")
    )
    b = bounds.join(F.broadcast(saved), "partition", "left")
    forced_start = F.coalesce(F.col("forced"), F.col("head"))
    own = F.col("saved").isNotNull() & (F.col("saved_by") == F.lit(instance)) if instance is not None else F.lit(False)
    if force is None:
        start = F.coalesce(F.col("saved"), F.col("head"))
    else:
        start = F.when(own, F.col("saved")).otherwise(forced_start)
    return b.select("partition", start.alias("start"), "head")


def read_from(log: DataFrame, starts: DataFrame, topic: str) -> DataFrame:
    """The log rows of ``topic`` from each partition's start up to its head.

    The starts have one row per partition and are read twice, so write them first; they are broadcast. The smallest start and the largest
    head of all partitions become constants of the filter, so the scan itself skips files
    outside them, however many partitions there are. Messages that arrive after the heads were
    taken are left to the next reader.
    """
    unread = starts.where("start < head").select("partition", "start", "head")
    bounds = unread.agg(F.min("start").alias("first"), F.max("head").alias("end")).first()
    offset = F.col("offset")
    # No partition has unread messages if there are no bounds, and the comparison drops all rows.
    candidates = log.where((F.col("topic") == topic) & (offset >= F.lit(bounds['first'])) & (offset < F.lit(bounds['end'])))
    return (
        candidates.join(F.broadcast(unread), "partition")
        .where((offset >= F.col("start")) & (offset < F.col("head")))
        .select(*log.columns)
    )


def saved_positions(starts: DataFrame, progress: DataFrame, topic: str, group: str, instance: str) -> DataFrame:
    """Position documents that move ``group`` to each partition's head, as rows like ``progress``.

    They are later than every earlier write, so they are the current ones once appended.
    """
    last = progress.agg(F.max("write_id").alias("id"), F.max("written_at").alias("at")).first()
    doc = pg.progress_json(F.lit(instance), F.lit(group), F.col("head"), F.col("partition"), F.lit(None).cast("string"), F.lit(topic))
    return starts.select(
        (F.lit((last.id or 0) + 1) + F.col("partition")).cast("long").alias("write_id"),
        F.format_string(f"/consumers/{group}/partition_%d", "partition").alias("node_path"),
        F.greatest(F.current_timestamp(), F.lit(last.at).cast("timestamp")).alias("written_at"),
        doc.alias("doc"),
    )


def replay_ranges(progress: DataFrame) -> DataFrame:
    """Half-open offset ranges recorded by batch readers: ``(write_id, topic, partition, offset, next_offset)``.

    Every write counts, not only the current one; documents without integer
    ``offset`` and ``nextOffset``, topic and partition, or with ``offset >
    nextOffset``, are no range.
    """
    doc = pg.parse_progress("doc")
    r = progress.select(
        "write_id",
        doc["topic"].alias("topic"),
        doc["partition"].alias("partition"),
        doc["offset"].alias("offset"),
        doc["nextOffset"].alias("next_offset"),
    )
    return r.where(
        F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
        & F.col("next_offset").isNotNull() & (F.col("offset") <= F.col("next_offset"))
    )


def check_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Ranges with a ``past_end`` flag: true when ``next_offset`` lies beyond the log's end."""
    heads = log.groupBy(*PART).agg((F.max("offset") + 1).alias("head"))
    r = ranges.join(F.broadcast(heads), PART, "left")
    past_end = F.col("head").isNull() | (F.col("next_offset") > F.col("head"))
    return r.select(*ranges.columns, past_end.alias("past_end"))


def replay(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Re-read exactly ``[offset, next_offset)`` of each range: ``(write_id, topic, partition, offset, value)``.

    Ranges are cut at fixed blocks of offsets and meet the log by block, so a very long
    range is a few rows and no task holds more of a partition than a block. Overlapping
    ranges repeat rows.
    """
    last = F.expr(f"(next_offset - 1) div {BLOCK_OFFSETS}")
    wanted = ranges.where("offset < next_offset").select(
        "write_id", *PART, F.col("offset").alias("from_offset"), "next_offset",
        F.explode(F.sequence(_block("offset"), last)).alias("block"),
    )
    return (
        log.select(*PART, "offset", "value", _block("offset").alias("block"))
        .join(wanted, [*PART, "block"])
        .where("offset >= from_offset AND offset < next_offset")
        .select("write_id", *PART, "offset", "value")
    )


def top_keys(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest non-null keys per topic: ``(topic, pos, key, rows, share)``.

    Ordered by row count descending, then key bytes ascending. Counts are
    combined map-side, and the per-topic limit runs on each task before rows are
    gathered by topic, so a topic with many keys never lands whole in one task.
    """
    totals = log.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_rows"))
    per_key = log.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("rows"))
    pos = F.row_number().over(Window.partitionBy("topic").orderBy(F.col("rows").desc(), F.col("key").asc()))
    top = per_key.withColumn("pos", pos).where(F.col("pos") <= n)
    return top.join(F.broadcast(totals), "topic").select(
        "topic", F.col("pos").cast("int").alias("pos"), "key", "rows",
        (F.col("rows") / F.col("topic_rows")).alias("share"),
    )


def key_samples(log: DataFrame, size: int = 20) -> DataFrame:
    """A random sample of each key's messages: ``(topic, key, messages, sample)``.

    A message's place in the draw is a hash of where it lies, so all are equally likely, and the
    sample is the same however the log is split. Every task passes on at most ``size`` messages per key.
    ``sample`` holds ``(partition, offset, value)`` in that order. Messages without a key are left out.
    """
    keyed = log.where(F.col("key").isNotNull())
    draw = Window.partitionBy("topic", "key").orderBy(F.xxhash64(*PART, "offset"), "partition", "offset")
    drawn = keyed.withColumn("place", F.row_number().over(draw)).where(F.col("place") <= size)
    samples = drawn.groupBy("topic", "key").agg(F.sort_array(F.collect_list(F.struct("partition", "offset", "value"))).alias("sample"))
    counts = keyed.groupBy("topic", "key").agg(F.count("*").alias("messages"))
    return counts.join(samples, ["topic", "key"]).select("topic", "key", "messages", "sample")


def distinct_keys(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null keys per partition: ``(topic, partition, est_keys, rows)``."""
    return log.groupBy(*PART).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("est_keys"),
        F.count(F.lit(1)).alias("rows"),
    )


def opaque_batches(log: DataFrame, attempts: DataFrame) -> DataFrame:
    """What each batch of a reader took from every partition, when retries may differ.

    Only a batch's last attempt counts. It takes a partition from where the last batch that
    moved it ended, or from its first retained offset, up to the end that the attempt saw.
    A partition that it could not reach, or whose end fell back, is skipped and stays where
    it was. ``attempts`` has ``topic, partition, read_batch, attempt, end_offset``.

    Returns ``(read_batch, topic, partition, offset, next_offset)`` for the partitions that
    moved. The window runs over a partition's batches, never over its messages.
    """
    final = attempts.groupBy("read_batch").agg(F.max("attempt").alias("attempt"))
    ends = attempts.join(final, ["read_batch", "attempt"]).where("end_offset IS NOT NULL")
    first = log.groupBy(*PART).agg(F.min("offset").alias("first_offset"))
    earlier = Window.partitionBy(*PART).orderBy("read_batch").rowsBetween(Window.unboundedPreceding, -1)
    moved = ends.join(F.broadcast(first), PART).withColumn(
        "offset", F.greatest("first_offset", F.max("end_offset").over(earlier))
    )
    return moved.where("end_offset > offset").select(
        "read_batch", *PART, "offset", F.col("end_offset").alias("next_offset")
    )
