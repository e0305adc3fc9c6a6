"""Streaming sources: landing folders of batch files, and partitioned message logs.

A landing folder receives files over time; Spark's file stream source picks up
new files on every trigger in modification-time order and records the files
it has taken in the checkpoint, so a restarted query neither skips nor
re-reads a file. ``files_per_trigger`` caps how much input one micro-batch
takes without changing the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.sources.schemas import LOG

# Files stay eligible however old their modification time is.
_ANY_AGE = "36500d"


def landing_stream(spark: SparkSession, path: str, schema: StructType,
                   files_per_trigger: int | None = None, bytes_per_trigger: str | None = None) -> DataFrame:
    """Stream the parquet files landing under ``path`` with a fixed schema.

    Columns that come only from the folder layout are dropped, so the stream
    has exactly the columns of ``schema``.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _ANY_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.parquet(path).select(*schema.fieldNames())


def log_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream log rows ``(topic, partition, offset, timestamp, key, value)`` from a landing folder.

    Every trigger lists the folder again, so partitions whose files first appear
    mid-stream are read from their first retained offset. Where a Kafka cluster
    is deployed, ``spark.readStream.format("kafka")`` gives the same columns.
    """
    return landing_stream(spark, path, LOG, files_per_trigger)


def text_file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None,
                     bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream whole text files as they land: ``(path, text)``.

    A cap in bytes suits files of any size: many small ones share a micro-batch.
    """
    reader = spark.readStream.option("maxFileAge", _ANY_AGE).option("wholetext", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    df = reader.text(path)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))
