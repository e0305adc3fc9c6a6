"""Reading a lookup table from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: list[str], properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 1) -> DataFrame:
    """Read ``columns`` of ``table`` as strings.

    Column pruning reaches the database, so only the named columns are read. For
    large tables give a numeric ``partition_column`` with bounds, and the read is
    split into ``partitions`` range queries running in parallel.
    """
    props = dict(properties or {})
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                             numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])
