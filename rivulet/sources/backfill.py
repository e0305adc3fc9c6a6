"""Replay stored tables as streams: land them in folders, the way files arrive in a live system.

Each slot (an hourly batch, an hour of log traffic, or one corpus file) becomes
its own file, and the file's modification time is set to the slot's time, so
Spark's file stream source takes them in arrival order. Staging can happen in
steps (a range of slots at a time) to exercise stopping and restarting a stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import shared_root
from rivulet.sources.text import keyed_text_sink

# Batch 0 of the batched streams starts at 2026-03-02 00:00 UTC.
STREAM_START_SECONDS = 1_772_409_600
_STAGED: dict[tuple, str] = {}


def new_landing(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/landing/{name}-{uuid.uuid4().hex}"


def _set_times(spark: SparkSession, dest: str, millis_of_slot) -> None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(dest)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Plain listings: one with block locations looks up the rights of every single file.
    slots = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(root))
    for path in jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(slots)):
        parent, name = path.toString().split("/")[-2:]
        if parent.startswith("slot=") and not name.startswith(("_", ".")):
            fs.setTimes(path, millis_of_slot(parent[5:]), -1)


def stage(spark: SparkSession, df: DataFrame, slot: Column, dest: str, millis_of_slot,
          fmt: str = "parquet") -> None:
    """Append ``df`` to ``dest``, one file per slot, timed by ``millis_of_slot``."""
    staged = df.withColumn("slot", slot).repartition("slot")
    staged.write.mode("append").partitionBy("slot").format(fmt).save(dest)
    _set_times(spark, dest, millis_of_slot)


def batch_millis(slot: str) -> int:
    return (STREAM_START_SECONDS + int(slot) * 3600) * 1000


def hour_millis(slot: str) -> int:
    return int(slot) * 3600 * 1000


def batched_table(spark: SparkSession, tables_dir: str, table: str) -> str:
    """A landing folder of ``table`` with one file per ``batch_no`` (staged once per process)."""
    key = (tables_dir, table, "batch")
    if key not in _STAGED:
        dest = new_landing(spark, table)
        stage(spark, spark.read.parquet(f"{tables_dir}/{table}.parquet"), F.col("batch_no"), dest, batch_millis)
        _STAGED[key] = dest
    return _STAGED[key]


def log_hour(ts: str = "timestamp") -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / 3600).cast("long")


def log_table(spark: SparkSession, tables_dir: str) -> str:
    """A landing folder of the message log with one file per hour of message time."""
    key = (tables_dir, "log_messages", "hour")
    if key not in _STAGED:
        dest = new_landing(spark, "log_messages")
        stage(spark, spark.read.parquet(f"{tables_dir}/log_messages.parquet"), log_hour(), dest, hour_millis)
        _STAGED[key] = dest
    return _STAGED[key]


def in_stops(spark: SparkSession, df: DataFrame, slot: Column, dest: str, millis_of_slot, stops: list[int]) -> list:
    """Functions that each land the next range of slots in ``dest``; ``stops`` are the slots between."""
    bounds = [None, *stops, None]
    steps = []
    for low, high in zip(bounds, bounds[1:]):
        inside = (slot >= low if low is not None else F.lit(True)) & (slot < high if high is not None else F.lit(True))
        steps.append(lambda rows=df.where(inside): stage(spark, rows, slot, dest, millis_of_slot))
    return steps


def text_files(spark: SparkSession, tables_dir: str, df: DataFrame | None = None, dest: str | None = None) -> str:
    """Write each corpus file's body as its own text file, timed by ``modified_at``.

    The slot folder name carries the modification time in milliseconds and the file id.
    """
    files = df if df is not None else spark.read.parquet(f"{tables_dir}/text_files.parquet")
    dest = dest or new_landing(spark, "text_files")
    ms = (F.unix_micros("modified_at") / 1000).cast("long").cast("string")
    staged = files.select(F.concat(ms, F.lit("-"), F.col("file_id").cast("string")).alias("slot"),
                          F.col("body").alias("value"))
    keyed_text_sink(staged.repartition("slot"), dest, "slot")
    _set_times(spark, dest, lambda slot: int(slot.split("-")[0]))
    return dest
