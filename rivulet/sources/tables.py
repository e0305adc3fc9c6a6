"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Parquet keeps filters and column selections of later steps at the scan
    (``PushedFilters`` and a pruned ``ReadSchema`` in the plan).
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when a scan yields fewer partitions than that.

    Large inputs are split into many scan tasks already and pass through
    unchanged; a small input stored in one block would otherwise leave all
    per-row work (tokenising, decoding) to a single task. Rows are dealt out
    round-robin, so no key can skew the result.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
