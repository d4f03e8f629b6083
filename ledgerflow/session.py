"""Where a job keeps its tables, and the Spark settings the jobs are tuned for."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans are written for.  Adaptive execution re-plans joins and
# splits skewed partitions at run time; every hot key in the data (one restaurant
# or courier with a tenth of the rows) is handled by partial aggregation or by
# the skew-join split rather than by salting by hand.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be configured, because all executors share it.
    Where it is unset in a local session, as in tests, a fresh local folder is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ledgerflow-")
    sc.setCheckpointDir(local)
    return local


def new_run_root(spark: SparkSession, job_name: str) -> str:
    """A folder no other run uses, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerflow/{job_name}-{uuid.uuid4().hex[:12]}"
