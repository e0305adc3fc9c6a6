"""Fixed schemas of the tables and streams the jobs read.

Streams are always read with an explicit schema: file streams cannot infer one
safely, and a fixed schema keeps restarts from changing column types.
"""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

WORD_TUPLES = StructType(
    [
        StructField("tuple_id", LongType()),
        StructField("source", StringType()),
        StructField("batch_no", LongType()),
        StructField("emitted_at", TimestampType()),
        StructField("word", StringType()),
    ]
)

INT_TUPLES = StructType(
    [
        StructField("tuple_id", LongType()),
        StructField("batch_no", LongType()),
        StructField("emitted_at", TimestampType()),
        StructField("k", StringType()),
        StructField("v", IntegerType()),
    ]
)

OEM_EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("batch_no", LongType()),
        StructField("emitted_at", TimestampType()),
        StructField("oemid", StringType()),
    ]
)

# Reports of a log reader on what became of each message.
DELIVERIES = StructType(
    [
        StructField("consumer", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("attempt", IntegerType()),
        StructField("status", StringType()),
        StructField("reported_at", TimestampType()),
    ]
)

FETCH_CALLS = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("consumer", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("latency_ms", LongType()),
        StructField("messages", IntegerType()),
        StructField("bytes", LongType()),
    ]
)

# Columns of a partitioned message log, named as in Spark's Kafka source.
LOG = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

LOG_COLUMNS = [f.name for f in LOG.fields]
