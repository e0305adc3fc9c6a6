"""Running streaming queries to the end of their available input, and reading what they committed."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def start_query(writer: DataStreamWriter, checkpoint: str, state_partitions: int | None = None,
                **trigger) -> StreamingQuery:
    """Start a streaming query whose stateful operators use ``state_partitions`` partitions.

    A stateful query fixes its number of state partitions at its first start and
    keeps it in the checkpoint; every micro-batch then runs that many tasks per
    stateful operator. It defaults to the cluster's core count rather than the
    session's shuffle setting, which is tuned for batch shuffles. State is kept in
    RocksDB, outside the heap, as keys without an expiry only grow. A micro-batch saves
    the keys it changed, not the whole state; full copies are made now and then beside it.
    The session settings are changed only while the query starts (the query takes its own
    copy of the session configuration) and restored at once.
    """
    session = writer._spark
    partitions = state_partitions or session.sparkContext.defaultParallelism
    settings = {_SHUFFLE_PARTITIONS: str(partitions), _STATE_STORE: _ROCKSDB, _CHANGELOG: "true"}
    before = {name: session.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        session.conf.set(name, value)
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    finally:
        for name, value in before.items():
            if value is None:
                session.conf.unset(name)
            else:
                session.conf.set(name, value)


def run_available(writer: DataStreamWriter, checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source caps allow.

    Progress and state are checkpointed after every micro-batch, so running the
    same writer again later continues where this run stopped.
    """
    query = start_query(writer, checkpoint, state_partitions, availableNow=True)
    query.awaitTermination()
    return query


def epoch_writer(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<path>/epoch=<id>``.

    A retried micro-batch has the same id and replaces its own folder, so each
    micro-batch takes effect exactly once.
    """

    def write(df: DataFrame, epoch_id: int) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/epoch={epoch_id}")

    return write


def batch_writer(path: str, batch_col: str, compute: Callable[[DataFrame], DataFrame],
                 checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``compute(micro-batch)`` into one folder per input batch.

    Output goes to ``<path>/<batch_col>=<n>/run=<run>/epoch=<id>``, where the run stands
    for the checkpoint. A retried micro-batch replaces its own part. An input batch whose
    files span several micro-batches has one part for each. Runs with a new checkpoint
    write beside earlier ones; :func:`read_batches` merges the parts of each batch's
    latest run and passes over the others.
    """
    run = "r" + hashlib.md5(checkpoint.encode()).hexdigest()

    def write(df: DataFrame, epoch_id: int) -> None:
        out = compute(df).withColumns(
            {"written_at": F.current_timestamp(), "run": F.lit(run), "epoch": F.lit(epoch_id)}
        )
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            batch_col, "run", "epoch"
        ).parquet(path)

    return write


def read_batches(spark: SparkSession, path: str, batch_col: str, keys: list[str],
                 merge: dict[str, Callable[[str], F.Column]]) -> DataFrame:
    """Read :func:`batch_writer` output: of each input batch the latest run, its parts merged.

    ``merge`` maps each value column to the aggregate that combines its parts
    (``F.sum`` for counts and sums, ``F.max`` for maxima).
    """
    df = spark.read.parquet(path).withColumn(batch_col, F.col(batch_col).cast("long"))
    latest = df.groupBy(batch_col).agg(F.max(F.struct("written_at", "run"))["run"].alias("run"))
    return df.join(latest, [batch_col, "run"]).groupBy(batch_col, *keys).agg(*[fn(c).alias(c) for c, fn in merge.items()])


def latest_epoch(spark: SparkSession, path: str) -> DataFrame:
    """The rows written by the newest micro-batch under ``path`` (as :func:`epoch_writer` lays it out)."""
    df = spark.read.parquet(path)
    newest = df.agg(F.max("epoch").alias("newest"))
    return df.join(F.broadcast(newest), F.col("epoch") == F.col("newest")).drop("epoch", "newest")


def committed_state(spark: SparkSession, checkpoint: str, names: list[str],
                    operator: str = "stateStoreSave") -> DataFrame:
    """Read the committed state of a streaming aggregation as a table.

    The key columns and the aggregate buffer columns are renamed to ``names``,
    in order. Only committed micro-batches are visible.
    """
    meta = spark.read.format("state-metadata").load(checkpoint)
    ids = [r.operatorId for r in meta.where(F.col("operatorName") == operator).select("operatorId").collect()]
    if len(ids) != 1:
        raise ValueError(f"expected one {operator} operator in {checkpoint}, found {len(ids)}")
    state = spark.read.format("statestore").option("operatorId", ids[0]).load(checkpoint)
    flat = state.select("key.*", "value.*")
    return flat.toDF(*names)
