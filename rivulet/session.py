"""Session helpers: where jobs keep their checkpoints and intermediate tables.

Every job that materialises data (stream checkpoints, sinks, lineage cuts) writes
below the shared folder that the cluster names in ``spark.checkpoint.dir``. A job
never picks a machine-local folder on its own: on a cluster, executors lost
mid-job must find the data on shared storage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is the shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage "
        "(for example an HDFS or object-store folder) before running jobs"
    )


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"
