"""Reader metrics: per-period fetch latency and volume, and latency percentiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_GROUP = ["consumer", "topic", "partition"]


def fetch_stats(fetches: DataFrame, period: str = "60 seconds", ts_col: str = "fetched_at") -> DataFrame:
    """Latency and volume per period and partition.

    Periods are aligned to the epoch, ``[start, start + period)``. Returns
    ``(window_start, consumer, topic, partition, max_ms, mean_ms, calls,
    messages, fetched_bytes)``; maximum and mean skip missing latencies.
    """
    return fetches.groupBy(F.window(ts_col, period).start.alias("window_start"), *FETCH_GROUP).agg(
        F.max("latency_ms").alias("max_ms"),
        F.avg("latency_ms").alias("mean_ms"),
        F.count(F.lit(1)).alias("calls"),
        F.sum("messages").cast("long").alias("messages"),
        F.sum("bytes").cast("long").alias("fetched_bytes"),
    )


def latency_percentiles(fetches: DataFrame, percentages: Sequence[float] = (0.5, 0.95, 0.99),
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate latency percentiles per partition, each a latency present in the group.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    ``1 / accuracy`` of the group size) that merges across tasks. Returns
    ``(consumer, topic, partition, calls, p50, p95, p99)``.
    """
    measured = fetches.where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", list(percentages), accuracy)
    agg = measured.groupBy(*FETCH_GROUP).agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
    names = [f"p{round(p * 100)}" for p in percentages]
    return agg.select(*FETCH_GROUP, "calls", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
