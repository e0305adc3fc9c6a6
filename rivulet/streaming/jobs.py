"""Streaming jobs over batched tuple streams, landing files and message logs.

Every job reads a streaming DataFrame, checkpoints its progress (and state)
in ``checkpoint`` after each micro-batch, and writes its output below folders
it is given. Running a job again with the same checkpoint continues where the
last run stopped: files already taken are not read again, and committed state
is neither lost nor counted twice.

Replayed copies of a tuple share its id. Every id seen is kept in the state store, so a
tuple counts once however late its batch or a copy of it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.messages import MessageType, decode_message
from rivulet.functions.text import words
from rivulet.operators import logs, lookup
from rivulet.streaming.runner import (
    batch_writer,
    committed_state,
    epoch_writer,
    latest_epoch,
    read_batches,
    run_available,
    start_query,
)


# Words that a sketch tells apart. The error of a count is at most 3.5 parts in 2 million of
# all tuples, under 1% for any word with a two-thousandth of them.
SKETCH_WORDS = 1_000_000


def drop_replays(stream: DataFrame, id_col: str) -> DataFrame:
    """Keep the first copy of each tuple id, whenever it arrives.

    There is no watermark: one would drop tuples of batches that arrive late. The ids are
    kept on the executors' disks by the state store (see ``runner.start_query``).
    """
    return stream.dropDuplicates([id_col])


def running_count(stream: DataFrame, key: str, checkpoint: str, changes_dir: str | None,
                  batch_col: str | None = "batch_no", state_partitions: int | None = None) -> None:
    """Count rows per ``key`` over the whole stream, with no expiry.

    The counts live in the checkpointed state store, where other jobs read them.
    With ``changes_dir`` each micro-batch also writes the keys whose count
    changed, with the new count (and the latest batch number they appeared in).
    """
    aggs = [F.count(F.lit(1)).alias("cnt")]
    if batch_col:
        aggs.append(F.max(batch_col).alias(batch_col))
    counted = stream.groupBy(key).agg(*aggs)
    writer = counted.writeStream.outputMode("update")
    if changes_dir:
        writer = writer.foreachBatch(epoch_writer(changes_dir))
    else:
        writer = writer.format("noop")
    run_available(writer, checkpoint, state_partitions)


def counts_in_state(spark: SparkSession, checkpoint: str, key: str, with_batch: bool = True) -> DataFrame:
    """The committed counts of :func:`running_count`: ``(key, cnt)``."""
    names = [key, "cnt", "batch_no"] if with_batch else [key, "cnt"]
    return committed_state(spark, checkpoint, names).select(key, "cnt")


def changes_by_batch(spark: SparkSession, changes_dir: str, key: str) -> DataFrame:
    """The change feed of :func:`running_count` per input batch: ``(batch_no, key, cnt)``.

    With one input batch per micro-batch every row is final; should a batch
    span micro-batches, its last write wins.
    """
    df = spark.read.parquet(changes_dir)
    return df.groupBy("batch_no", key).agg(F.max_by("cnt", "epoch").alias("cnt"))


def word_stream_counts(stream: DataFrame, checkpoint: str, changes_dir: str | None = None,
                       state_partitions: int | None = None) -> None:
    """Running count per word of a word stream; replays count once, null words are dropped."""
    kept = drop_replays(stream, "tuple_id").where(F.col("word").isNotNull()).select("word", "batch_no")
    running_count(kept, "word", checkpoint, changes_dir, state_partitions=state_partitions)


def start_word_stream_counts(stream: DataFrame, checkpoint: str, every: str = "2 seconds"):
    """Start the running word count as a continuously triggered query and return it.

    While it runs, :func:`counts_in_state` answers from the latest committed
    micro-batch; stop the query with ``query.stop()``.
    """
    kept = drop_replays(stream, "tuple_id").where(F.col("word").isNotNull()).select("word", "batch_no")
    counted = kept.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"), F.max("batch_no").alias("batch_no"))
    return start_query(counted.writeStream.outputMode("update").format("noop"), checkpoint, processingTime=every)


def batch_word_counts(stream: DataFrame, checkpoint: str, out_dir: str) -> None:
    """Word counts of each batch in its own ``batch_no=N`` folder; nothing carries over."""
    kept = drop_replays(stream, "tuple_id").where(F.col("word").isNotNull())

    def per_batch(df: DataFrame) -> DataFrame:
        return df.groupBy("batch_no", "word").agg(F.count(F.lit(1)).alias("cnt"))

    run_available(kept.writeStream.foreachBatch(batch_writer(out_dir, "batch_no", per_batch, checkpoint)), checkpoint)


def batch_sums(stream: DataFrame, checkpoint: str, out_dir: str) -> None:
    """One 64-bit sum of ``v`` per batch over its distinct tuples; 0 when no value is present."""
    kept = drop_replays(stream, "tuple_id")

    def per_batch(df: DataFrame) -> DataFrame:
        return df.groupBy("batch_no").agg(F.coalesce(F.sum(F.col("v").cast("long")), F.lit(0)).alias("total"))

    run_available(kept.writeStream.foreachBatch(batch_writer(out_dir, "batch_no", per_batch, checkpoint)), checkpoint)


def batch_maxima(stream: DataFrame, checkpoint: str, out_dir: str) -> None:
    """Maximum ``v`` per key within each batch (null keys dropped); replays cannot change a maximum."""

    def per_batch(df: DataFrame) -> DataFrame:
        return df.where(F.col("k").isNotNull()).groupBy("batch_no", "k").agg(F.max("v").alias("max_v"))

    run_available(stream.writeStream.foreachBatch(batch_writer(out_dir, "batch_no", per_batch, checkpoint)), checkpoint)


def running_totals(stream: DataFrame, checkpoint: str, out_dir: str) -> None:
    """Running 64-bit total of ``v`` after each batch.

    The state holds one partial sum per batch (a few thousand rows a year for
    hourly batches); each micro-batch writes the running totals over them.
    """
    kept = drop_replays(stream, "tuple_id")
    sums = kept.groupBy("batch_no").agg(F.sum(F.col("v").cast("long")).alias("batch_total"))
    write_epoch = epoch_writer(out_dir)

    def cumulate(df: DataFrame, epoch_id: int) -> None:
        upto = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        totals = df.select("batch_no", F.sum(F.coalesce("batch_total", F.lit(0))).over(upto).alias("total"))
        write_epoch(totals, epoch_id)

    run_available(sums.writeStream.outputMode("complete").foreachBatch(cumulate), checkpoint)


def new_peaks(stream: DataFrame, checkpoint: str, out_dir: str) -> None:
    """Batches in which a key exceeds its highest value so far; peaks start at 0.

    Each micro-batch first reduces its rows to one maximum per batch and key, so a frequent
    key is combined on every task. It then compares them with the peaks that the micro-batch
    before left, and writes both the new peaks and all keys' peaks for the next one. A
    retried micro-batch replaces its own output.
    """
    write_rises = epoch_writer(f"{out_dir}/rises")
    write_peaks = epoch_writer(f"{out_dir}/peaks")
    earlier = Window.partitionBy("k").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)

    def compare(df: DataFrame, epoch_id: int) -> None:
        maxima = df.where("k IS NOT NULL AND v IS NOT NULL").groupBy("batch_no", "k").agg(F.max("v").alias("v"))
        spark = df.sparkSession
        peaks = (
            spark.read.schema("k string, peak int").parquet(f"{out_dir}/peaks/epoch={epoch_id - 1}")
            if epoch_id else spark.createDataFrame([], "k string, peak int")
        )
        old = F.greatest(F.coalesce("peak", F.lit(0)), F.max("v").over(earlier))
        rises = maxima.join(peaks, "k", "left").withColumn("old_peak", old).where("v > old_peak")
        write_rises(rises.select("batch_no", "k", "old_peak", F.col("v").alias("new_peak")), epoch_id)
        risen = spark.read.schema("k string, new_peak int").parquet(f"{out_dir}/rises/epoch={epoch_id}")
        write_peaks(peaks.unionByName(risen.toDF("k", "peak")).groupBy("k").agg(F.max("peak").alias("peak")), epoch_id)

    run_available(stream.writeStream.foreachBatch(compare), checkpoint)


def read_new_peaks(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_no, k, old_peak, new_peak)``; a batch that spans micro-batches is one row."""
    return spark.read.parquet(f"{out_dir}/rises").groupBy("batch_no", "k").agg(
        F.min("old_peak").alias("old_peak"), F.max("new_peak").alias("new_peak")
    )


def word_sketches(stream: DataFrame, checkpoint: str, out_dir: str) -> None:
    """Summarise each micro-batch's words in a sketch of bounded size, with the number of tuples."""
    kept = drop_replays(stream, "tuple_id").where(F.col("word").isNotNull())
    write = epoch_writer(out_dir)

    def summarise(df: DataFrame, epoch_id: int) -> None:
        # Grouped by a constant, so that a micro-batch without words has no sketch.
        write(df.groupBy(F.lit(0).alias("all")).agg(
            F.count("*").alias("tuples"), F.expr(f"approx_top_k_accumulate(word, {SKETCH_WORDS})").alias("sketch")
        ), epoch_id)

    run_available(kept.writeStream.foreachBatch(summarise), checkpoint)


def frequent_words(spark: SparkSession, out_dir: str, least_share: float = 0.001) -> DataFrame:
    """Words with at least ``least_share`` of all tuples: ``(word, est_cnt, share)``.

    Counts are estimates, so words down to three quarters of the share come along.
    """
    merged = spark.read.parquet(out_dir).groupBy("all").agg(
        F.sum("tuples").alias("n"), F.expr(f"approx_top_k_combine(sketch, {SKETCH_WORDS})").alias("sketch")
    )
    top = merged.select("n", F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(2 / least_share)})")))
    share = F.col("count") / F.col("n")
    return top.where(share >= 0.75 * least_share).select(
        F.col("item").alias("word"), F.col("count").cast("double").alias("est_cnt"), share.alias("share")
    )


def hourly_word_counts(stream: DataFrame, checkpoint: str) -> None:
    """Count each hour's words by the time the tuples were made, however late they arrive."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("emitted_at") / 3600) * 3600)
    kept = drop_replays(stream, "tuple_id").where(F.col("word").isNotNull())
    counted = kept.groupBy(hour.alias("hour_start"), "word").agg(F.count("*").alias("cnt"))
    run_available(counted.writeStream.outputMode("update").format("noop"), checkpoint)


def top_words_by_hour(spark: SparkSession, checkpoint: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent words of each hour counted so far: ``(hour_start, pos, word, cnt)``."""
    counts = committed_state(spark, checkpoint, ["hour_start", "word", "cnt"])
    pos = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("cnt"), "word"))
    return counts.withColumn("pos", pos).where(F.col("pos") <= n).select("hour_start", "pos", "word", "cnt")


def read_batch_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_no, word, cnt)`` written by :func:`batch_word_counts`."""
    return read_batches(spark, out_dir, "batch_no", ["word"], {"cnt": F.sum})


def read_batch_sums(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_no, total)`` written by :func:`batch_sums`."""
    return read_batches(spark, out_dir, "batch_no", [], {"total": F.sum})


def read_batch_maxima(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_no, k, max_v)`` written by :func:`batch_maxima`."""
    return read_batches(spark, out_dir, "batch_no", ["k"], {"max_v": F.max})


def read_running_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_epoch(spark, out_dir)


def merge_streams(*streams: DataFrame) -> DataFrame:
    """Bag union of streams with the same columns; duplicates stay."""
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s)
    return merged


def to_table(stream: DataFrame, checkpoint: str, out_dir: str, partition_by: list[str] | None = None) -> None:
    """Append a stream to a parquet table; the sink's own log makes every row land once."""
    writer = stream.writeStream.format("parquet").option("path", out_dir)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available(writer, checkpoint)


def audited(stream: DataFrame, checkpoint: str, pass_dir: str, audit_dir: str) -> None:
    """Pass a stream on unchanged while counting rows per (batch, feed).

    Each micro-batch writes its rows to ``pass_dir`` and its counts
    ``(batch_no, source, rows, null_words)`` to ``audit_dir``, both per
    micro-batch so a retry replaces its own output.
    """
    write_rows = epoch_writer(pass_dir)
    write_counts = epoch_writer(audit_dir)

    def tap(df: DataFrame, epoch_id: int) -> None:
        df.persist()
        try:
            write_rows(df, epoch_id)
            counts = df.groupBy("batch_no", "source").agg(
                F.count(F.lit(1)).alias("rows"), F.count_if(F.col("word").isNull()).alias("null_words")
            )
            write_counts(counts, epoch_id)
        finally:
            df.unpersist()

    run_available(stream.writeStream.foreachBatch(tap), checkpoint)


def read_audit(spark: SparkSession, audit_dir: str) -> DataFrame:
    return spark.read.parquet(audit_dir).groupBy("batch_no", "source").agg(
        F.sum("rows").alias("rows"), F.sum("null_words").alias("null_words")
    )


def text_word_counts(files: DataFrame, checkpoint: str, changes_dir: str | None = None) -> None:
    """Running word count over whole text files as they land; each file counts once."""
    tokens = files.select(F.explode(words("text")).alias("word"))
    running_count(tokens, "word", checkpoint, changes_dir, batch_col=None)


def enriched_events(stream: DataFrame, snapshot: DataFrame, checkpoint: str, out_dir: str) -> None:
    """Append the provider id to every distinct event: ``(event_id, batch_no, oemid, spid, found)``.

    ``snapshot`` is a materialised table, loaded once for the run; it is
    broadcast when its checked size allows.
    """
    events = drop_replays(stream, "event_id").select("event_id", "batch_no", "oemid")
    out = lookup.enrich(events, snapshot, "oemid", "spid")
    to_table(out, checkpoint, out_dir)


def decoded_log_text(stream: DataFrame, topic: str = "sentences") -> DataFrame:
    """Text messages of ``topic`` decoded as UTF-8: ``(topic, partition, offset, timestamp, key, text, valid_utf8)``."""
    return logs.decoded_text(stream, topic)


def log_word_counts(stream: DataFrame, checkpoint: str, changes_dir: str | None = None,
                    topic: str = "sentences") -> None:
    """Running word count over the text messages of ``topic``.

    Each (partition, offset) is one message; the source's checkpoint makes
    each count once across restarts.
    """
    tokens = decoded_log_text(stream, topic).select(F.explode(words("text")).alias("word"))
    running_count(tokens, "word", checkpoint, changes_dir, batch_col=None)


def partition_progress(stream: DataFrame, checkpoint: str) -> None:
    """Rows read and first offset per (topic, partition), including partitions that appear later.

    The figures live in the checkpointed state; see :func:`read_partition_progress`.
    """
    counted = stream.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"), F.min("offset").alias("first_offset")
    )
    run_available(counted.writeStream.outputMode("update").format("noop"), checkpoint)


def read_partition_progress(spark: SparkSession, checkpoint: str) -> DataFrame:
    return committed_state(spark, checkpoint, ["topic", "partition", "rows", "first_offset"])


def decode_by_type(stream: DataFrame, kinds: list[MessageType], checkpoint: str, out_dir: str) -> None:
    """Read a mixed stream of messages ``(type, id, value)`` back into one table for each type.

    Each table has the columns ``id``, ``record`` and ``error`` (see ``decode_message``).
    """
    writers = {kind: epoch_writer(f"{out_dir}/{kind.name}") for kind in kinds}

    def split(df: DataFrame, epoch_id: int) -> None:
        for kind, write in writers.items():
            mine = df.where(F.col("type") == kind.name).withColumn("m", decode_message("value", kind))
            write(mine.select("id", "m.record", "m.error"), epoch_id)

    run_available(stream.writeStream.foreachBatch(split), checkpoint)


def provider_usage(events: DataFrame, snapshot: DataFrame, checkpoint: str, first_batch: int, open_hours: int = 6) -> None:
    """Count each provider's distinct events per hour in which they were made.

    Batch n arrives ``n`` hours after ``first_batch`` (epoch seconds). An hour closes
    ``open_hours`` after its end; what arrives later is counted apart, so the other figures of a
    closed hour never change.
    """
    hour = F.floor(F.unix_seconds("emitted_at") / 3600) * 3600
    arrives = F.lit(first_batch) + F.col("batch_no") * 3600
    found = lookup.enrich(drop_replays(events, "event_id"), snapshot, "oemid", "spid")
    # Named first: the state store tells its key columns apart by name.
    keyed = found.select(
        F.timestamp_seconds(hour).alias("hour_start"), "spid", (arrives >= hour + 3600 * (1 + open_hours)).alias("late")
    )
    counted = keyed.groupBy("hour_start", "spid", "late").agg(F.count("*").alias("events"))
    run_available(counted.writeStream.outputMode("update").format("noop"), checkpoint)


def read_provider_usage(spark: SparkSession, checkpoint: str) -> DataFrame:
    return committed_state(spark, checkpoint, ["hour_start", "spid", "late", "events"])
