"""Writing job results once and handing them on.

A job computes its plan a single time: the result is written as parquet into
the run's own folder, and every further output (text exports, the returned
DataFrame) reads that copy. This also cuts the lineage, so a lost executor
never forces the whole job to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import job_dir


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet to ``path`` (a folder of this run) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_folder(df_or_spark, job: str) -> str:
    """A new folder for one run of ``job`` below the shared checkpoint folder."""
    spark = df_or_spark.sparkSession if isinstance(df_or_spark, DataFrame) else df_or_spark
    return job_dir(spark, job)


_RUNS = "folder string, finished_at timestamp"


def finish_run(spark: SparkSession, root: str, folder: str) -> None:
    """Make the run that wrote ``folder`` the newest one below ``root``; call it when all is written."""
    finished = spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("finished_at"))
    finished.write.mode("append").parquet(f"{root.rstrip('/')}/finished-runs")


def newest_run(spark: SparkSession, root: str) -> str:
    """The folder of the newest finished run below ``root``. Runs that failed or still write don't count."""
    runs = spark.read.schema(_RUNS).parquet(f"{root.rstrip('/')}/finished-runs")
    return runs.agg(F.max_by("folder", "finished_at")).first()[0]
