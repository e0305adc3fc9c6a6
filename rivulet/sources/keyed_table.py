"""A table that lasts from run to run, with one row per key.

Rows lie in buckets by a hash of their key. A run rewrites only the buckets that hold changed
keys, in a folder of its own, and then commits the list of folders that make up the table. Until
that commit readers see the table as it was, so a failed run is simply repeated; a run that was
committed already changes nothing. One run writes at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "version long, run string, bucket int, folder string"


@dataclass(frozen=True)
class KeyedTable:
    """The table at ``path`` with the columns of ``schema`` (DDL), of which ``key`` is unique.

    ``buckets`` is fixed when the table is made. It bounds what a run with few changes rewrites.
    """

    path: str
    schema: str
    key: str
    buckets: int = 64

    def _commits(self, spark: SparkSession) -> DataFrame:
        spark.createDataFrame([], _COMMITS).write.mode("ignore").parquet(f"{self.path}/commits")
        return spark.read.schema(_COMMITS).parquet(f"{self.path}/commits")

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*folders)

    def _folders(self, spark: SparkSession) -> tuple[int, dict[int, str]]:
        """The newest version and its folder for each bucket."""
        commits = self._commits(spark)
        newest = commits.agg(F.max("version")).first()[0] or 0
        return newest, {r.bucket: r.folder for r in commits.where((F.col("version") == newest) & (F.col("bucket") >= 0)).collect()}

    def rows(self, spark: SparkSession) -> DataFrame:
        """The table as the last committed run left it."""
        return self._read(spark, list(self._folders(spark)[1].values()))

    def update(self, run: str, updates: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Merge ``updates`` into the table, and return the rewritten rows, all columns of ``merge`` included.

        ``merge(old, updates)`` gets the table's rows in the buckets that the updates touch and
        returns those buckets' new rows. ``run`` names the run: if it was committed before, the
        table stays and the rows that it wrote then are returned. ``updates`` is read twice, so
        write it first.
        """
        spark = updates.sparkSession
        result = merge(self._read(spark, []), updates).schema
        done = self._commits(spark).where((F.col("run") == run) & (F.col("bucket") == -1)).first()
        if done:
            return spark.read.schema(result).parquet(done.folder)
        version, folders = self._folders(spark)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = [r.bucket for r in updates.select(bucket.alias("bucket")).distinct().collect()]
        old = self._read(spark, [folders[b] for b in touched if b in folders])
        written = f"{self.path}/rows/{uuid.uuid4().hex}"
        new = merge(old, updates)
        new.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(written)
        folders |= {b: f"{written}/bucket={b}" for b in touched}
        entries = [(version + 1, run, b, f) for b, f in [*folders.items(), (-1, written)]]
        spark.createDataFrame(entries, _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return spark.read.schema(result).parquet(written)
