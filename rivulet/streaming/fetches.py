"""Fetch metrics of log readers, kept per minute while the calls arrive.

A minute closes when calls a given delay younger than its end have been seen, by the micro-batches
before. Spark's own watermark would drop calls that come later; here they are counted
apart, so nothing is lost and a closed minute's figures stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.metrics import FETCH_GROUP
from rivulet.streaming.runner import epoch_writer, run_available

KEYS = ["window_start", *FETCH_GROUP, "late"]
_SEEN = "newest timestamp"


def follow_fetches(calls: DataFrame, checkpoint: str, out_dir: str, period: str = "60 seconds", delay: str = "10 minutes") -> None:
    """Summarise each micro-batch per period and partition, and remember the newest call seen.

    Partial sums are written, so a period that spans micro-batches is merged on reading. A retried
    micro-batch replaces its own output. Read the result with :func:`read_fetch_windows`.
    """
    write_parts, write_seen = epoch_writer(f"{out_dir}/parts"), epoch_writer(f"{out_dir}/seen")

    def summarise(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        seen = spark.read.schema(_SEEN).parquet(f"{out_dir}/seen/epoch={epoch_id - 1}").first()[0] if epoch_id else None
        window = F.window("fetched_at", period)
        closed = window.end <= F.lit(seen).cast("timestamp") - F.expr(f"INTERVAL {delay}")
        parts = df.select("*", window.start.alias("window_start"), F.coalesce(closed, F.lit(False)).alias("late")).groupBy(*KEYS).agg(
            F.max("latency_ms").alias("max_ms"), F.sum("latency_ms").alias("sum_ms"), F.count("latency_ms").alias("measured"),
            F.count("*").alias("calls"), F.sum("messages").alias("messages"), F.sum("bytes").alias("fetched_bytes"),
            F.max("fetched_at").alias("newest"),
        )
        write_parts(parts, epoch_id)
        written = spark.read.schema(parts.schema).parquet(f"{out_dir}/parts/epoch={epoch_id}")
        write_seen(written.agg(F.greatest(F.max("newest"), F.lit(seen).cast("timestamp")).alias("newest")), epoch_id)

    run_available(calls.writeStream.foreachBatch(summarise), checkpoint)


def read_fetch_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(window_start, consumer, topic, partition, late, max_ms, mean_ms, calls, messages, fetched_bytes)``."""
    return spark.read.parquet(f"{out_dir}/parts").groupBy(*KEYS).agg(
        F.max("max_ms").alias("max_ms"), F.try_divide(F.sum("sum_ms"), F.sum("measured")).alias("mean_ms"),
        F.sum("calls").alias("calls"), F.sum("messages").alias("messages"), F.sum("fetched_bytes").alias("fetched_bytes"),
    )
