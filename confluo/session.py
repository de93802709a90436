"""Session settings the jobs rely on, and where jobs keep their own files.

* Times are UTC: naive source times are UTC wall time and months and days are
  UTC calendar units, so every job pins ``spark.sql.session.timeZone``.
* Jobs that write (landing, staging, warehouse loads, cursors) need a folder
  every executor can reach.  That is the cluster's ``spark.checkpoint.dir``;
  each run takes a fresh sub-folder of it.  Only a local-mode session without
  that setting gets a checkpoint folder created for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Session settings for large runs: adaptive execution coalesces small
# partitions, splits skewed join partitions and turns joins into broadcasts
# when a side proves small at run time; reads and shuffle partitions aim at
# a few hundred megabytes each.
CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session to UTC and write Parquet timestamps as microseconds.

    Microsecond timestamps (rather than the legacy 96-bit encoding) keep
    filters on written time columns pushed down into later scans.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local-mode session without one gets a new folder of its own; on a
    cluster a missing ``spark.checkpoint.dir`` is an error, since a folder on
    one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="confluo-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of a writing job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
