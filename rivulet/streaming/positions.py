"""Resume positions of a log reader, kept live from the stream of its delivery reports.

Each partition's state is a set of intervals of acknowledged offsets and the offsets that are
still open. It grows with gaps, retries and open messages, not with messages: a partition
that is acknowledged without a gap is one interval.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.operators.deliveries import GROUP
from rivulet.streaming.runner import epoch_writer, run_available

SAVED = "consumer string, topic string, partition int, committed_at long, offset long"
_STATE = "starts array<long>, ends array<long>, attempts array<int>, open array<long>, open_attempts array<int>, saved long"


class Acknowledgements:
    """What is known of a partition's messages: acknowledged intervals and open offsets, with their attempts."""

    def __init__(self, starts=(), ends=(), attempts=(), open_=(), open_attempts=()):
        # Intervals are sorted and don't overlap; ends are exclusive.
        self.intervals = list(zip(map(int, starts), map(int, ends), map(int, attempts)))
        self.open = dict(zip(map(int, open_), map(int, open_attempts)))
        self._lowest = sorted(self.open)

    def _holding(self, offset: int) -> int | None:
        at = bisect_right(self.intervals, offset, key=lambda i: i[0]) - 1
        return at if at >= 0 and offset < self.intervals[at][1] else None

    def report(self, offset: int, attempt: int, acked: bool) -> None:
        """Take a report in; one of an earlier or the same attempt changes nothing."""
        at = self._holding(offset)
        known = self.open.get(offset) if at is None else self.intervals[at][2]
        if known is not None and known >= attempt:
            return
        if at is not None:
            start, end, before = self.intervals.pop(at)
            for piece in ((start, offset, before), (offset + 1, end, before)):
                if piece[0] < piece[1]:
                    insort(self.intervals, piece)
        self.open.pop(offset, None)
        if acked:
            self._add(offset, attempt)
        else:
            self.open[offset] = attempt
            heapq.heappush(self._lowest, offset)

    def _add(self, offset: int, attempt: int) -> None:
        start, end = offset, offset + 1
        at = bisect_left(self.intervals, start, key=lambda i: i[0])
        if at < len(self.intervals) and self.intervals[at][0] == end and self.intervals[at][2] == attempt:
            end = self.intervals.pop(at)[1]
        if at and self.intervals[at - 1][1] == start and self.intervals[at - 1][2] == attempt:
            start = self.intervals.pop(at - 1)[0]
        insort(self.intervals, (start, end, attempt))

    def resume_offset(self) -> int:
        """The lowest open offset, else the one after the highest acknowledged one."""
        while self._lowest and self._lowest[0] not in self.open:
            heapq.heappop(self._lowest)
        return self._lowest[0] if self._lowest else self.intervals[-1][1]

    def columns(self) -> tuple[list[int], ...]:
        starts, ends, attempts = map(list, zip(*self.intervals)) if self.intervals else ([], [], [])
        return starts, ends, attempts, list(self.open), list(self.open.values())


def save_positions(reports: DataFrame, checkpoint: str, out_dir: str, period_seconds: int = 2) -> None:
    """Save every partition's resume offset at each whole period in which it changed.

    ``reports`` is a stream of delivery reports in order of ``reported_at``. A position counts the
    reports before its time. Read the result with :func:`read_saved_positions`.
    """
    second = F.floor(F.unix_micros("reported_at") / (1_000_000 * period_seconds)) + 1
    ticked = reports.select(
        *GROUP, "offset", "attempt", (second * period_seconds).cast("long").alias("tick"),
        F.coalesce(F.lower("status") == "acked", F.lit(False)).alias("acked"),
    )

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        *columns, saved = state.get if state.exists else ((), (), (), (), (), None)
        known = Acknowledgements(*columns)
        rows = pd.concat(batches).sort_values("tick", kind="stable")
        out, before = [], None
        for offset, attempt, tick, acked in zip(*(rows[c].tolist() for c in ("offset", "attempt", "tick", "acked"))):
            if before is not None and tick != before and known.resume_offset() != saved:
                saved = known.resume_offset()
                out.append((*key, before, saved))
            known.report(offset, attempt, acked)
            before = tick
        # The next files may hold more reports of the last period; they then replace this row.
        if known.resume_offset() != saved:
            saved = known.resume_offset()
            out.append((*key, before, saved))
        state.update((*known.columns(), saved))
        yield pd.DataFrame(out, columns=[*GROUP, "committed_at", "offset"])

    positions = ticked.groupBy(*GROUP).applyInPandasWithState(follow, SAVED, _STATE, "update", GroupStateTimeout.NoTimeout)
    run_available(positions.writeStream.outputMode("update").foreachBatch(epoch_writer(out_dir)), checkpoint)


def read_saved_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(consumer, topic, partition, committed_at, offset)`` of every save, each a change from the one before.

    Where micro-batches cut a period in two, its last position holds.
    """
    latest = spark.read.schema(SAVED + ", epoch long").parquet(out_dir).groupBy(*GROUP, "committed_at").agg(
        F.max_by("offset", "epoch").alias("offset")
    )
    before = F.lag("offset").over(Window.partitionBy(*GROUP).orderBy("committed_at"))
    return latest.withColumn("before", before).where("before IS NULL OR before <> offset").select(
        *GROUP, F.timestamp_seconds("committed_at").alias("committed_at"), "offset"
    )
