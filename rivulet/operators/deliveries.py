"""Delivery outcomes of a log reader: acknowledgements, failures and resume points.

Each report row is ``(consumer, topic, partition, offset, attempt, status,
reported_at)``. The latest status of a message is the one of its highest
attempt; statuses compare case-insensitively and a missing status counts as
pending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.logs import BLOCK_OFFSETS

GROUP = ["consumer", "topic", "partition"]
MESSAGE = [*GROUP, "offset"]
STATUSES = ["acked", "failed", "pending"]


def latest_status(deliveries: DataFrame) -> DataFrame:
    """One row per delivered message with its latest status.

    Returns ``(consumer, topic, partition, offset, status, state, retried)``:
    ``status`` is the lower-cased latest status (null stays null, and any text but those in
    ``STATUSES`` is ``other``), ``state`` the same with null read as ``pending``, and
    ``retried`` tells whether the message has more than one attempt.
    """
    # Attempt and status in one number: Spark aggregates numbers by hash, but texts by sorting.
    names = [None, *STATUSES, "other"]
    status = F.lower("status")
    code = F.when(status.isNull(), 0)
    for number, name in enumerate(STATUSES, 1):
        code = code.when(status == name, number)
    packed = F.col("attempt").cast("long") * len(names) + code.otherwise(len(names) - 1)
    per_message = deliveries.groupBy(*MESSAGE).agg(
        F.max(packed).alias("last"), (F.min("attempt") < F.max("attempt")).alias("retried")
    )
    latest = F.element_at(F.array(*map(F.lit, names)), (F.pmod("last", F.lit(len(names))) + 1).cast("int"))
    return per_message.withColumn("status", latest).select(
        *MESSAGE, "status", F.coalesce("status", F.lit("pending")).alias("state"), "retried"
    )


def commit_frontier(deliveries: DataFrame) -> DataFrame:
    """Safe resume offset per partition: ``(consumer, topic, partition, frontier, all_acked)``.

    The frontier is the smallest offset not yet acknowledged, else the largest
    offset plus 1.
    """
    latest = latest_status(deliveries)
    open_offset = F.min(F.when(F.col("state") != "acked", F.col("offset")))
    return latest.groupBy(*GROUP).agg(
        F.coalesce(open_offset, F.max("offset") + 1).alias("frontier"),
        open_offset.isNull().alias("all_acked"),
    )


def redelivery_set(latest: DataFrame) -> DataFrame:
    """Messages to reprocess: every delivered offset from a partition's first failure on.

    ``latest`` is the result of :func:`latest_status`; it is read twice, so write it first.
    Returns ``(consumer, topic, partition, offset, status)``. The first failure
    per partition is a one-row-per-partition aggregate, broadcast back to the
    messages, so no partition's messages are ever gathered in one task.
    """
    first_failed = latest.groupBy(*GROUP).agg(
        F.min(F.when(F.col("state") == "failed", F.col("offset"))).alias("first_failed")
    ).where(F.col("first_failed").isNotNull())
    return (
        latest.join(F.broadcast(first_failed), GROUP)
        .where(F.col("offset") >= F.col("first_failed"))
        .select(*MESSAGE, "status")
    )


def status_summary(deliveries: DataFrame) -> DataFrame:
    """Message counts per partition by latest status.

    ``(consumer, topic, partition, offsets, acked, failed, pending, retried)``;
    anything other than acked or failed counts as pending.
    """
    latest = latest_status(deliveries)
    state = F.col("state")
    return latest.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("offsets"),
        F.count_if(state == "acked").alias("acked"),
        F.count_if(state == "failed").alias("failed"),
        F.count_if(~state.isin("acked", "failed")).alias("pending"),
        F.count_if("retried").alias("retried"),
    )


def mark_reported(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every message of the topics a consumer reads: ``(consumer, topic, partition, offset, reported)``."""
    readers = deliveries.select("consumer", "topic").distinct()
    reports = deliveries.select(*MESSAGE).distinct().withColumn("reported", F.lit(True))
    messages = log.select("topic", "partition", "offset").join(F.broadcast(readers), "topic")
    return messages.join(reports, MESSAGE, "left").select(*MESSAGE, F.coalesce("reported", F.lit(False)).alias("reported"))


def undelivered_ranges(marked: DataFrame) -> DataFrame:
    """Runs of unreported messages: ``(consumer, topic, partition, offset, next_offset, messages)``.

    ``marked`` is the result of :func:`mark_reported`; it is read twice, so write it first.
    A run is named by the reported message before it. That message is looked for within
    blocks of offsets, and where a block begins with unreported ones, in the last reports
    of the blocks before; so no task orders more of a partition than a block.
    """
    blocked = marked.withColumn("block", F.expr(f"offset div {BLOCK_OFFSETS}"))
    report = F.when(F.col("reported"), F.col("offset"))
    within = Window.partitionBy(*GROUP, "block").orderBy("offset")
    before = Window.partitionBy(*GROUP).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocked.groupBy(*GROUP, "block").agg(F.max(report).alias("last")).select(
        *GROUP, "block", F.max("last").over(before).alias("carried")
    )
    runs = blocked.withColumn("after", F.max(report).over(within)).where("NOT reported").join(carried, [*GROUP, "block"])
    return (
        runs.groupBy(*GROUP, F.coalesce("after", "carried").alias("after"))
        .agg(F.min("offset").alias("offset"), (F.max("offset") + 1).alias("next_offset"), F.count("*").alias("messages"))
        .drop("after")
    )
