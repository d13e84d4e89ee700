"""Where jobs keep the tables and intermediate results they write.

Shared storage is taken from the session's ``spark.checkpoint.dir``, which a
cluster points at a folder every executor can reach.  Only a local session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session lacks one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run's tables, under the shared folder."""
    base = shared_dir(spark)
    return os.path.join(base, "ledgerline", f"{label}-{uuid.uuid4().hex[:12]}")


# Session settings suited to large loads, applied by ``tune`` where unset:
# adaptive execution sizes shuffle partitions from measured data, merges
# small ones, splits skewed join partitions and rebalanced writes.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def tune(spark: SparkSession, shuffle_partitions: int | None = None) -> dict:
    """Apply ``RECOMMENDED`` settings the session does not set yet.

    ``shuffle_partitions`` sets the initial shuffle width (adaptive execution
    coalesces it down); size it to a few thousand for tens of terabytes.
    Returns the settings that were applied.
    """
    applied = {}
    wanted = dict(RECOMMENDED)
    if shuffle_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in wanted.items():
        if key == "spark.sql.shuffle.partitions" or spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
