"""Locations the jobs need from the running Spark session.

Jobs never invent machine-local folders on a cluster.  Scratch data
(checkpoints, stand-in extracts, staging copies) lives under the session's
checkpoint directory, which a cluster points at shared storage via
``spark.checkpoint.dir``.  Only a local-mode session without one gets a
private temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "starhouse.warehouse.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ...) so that checkpoints survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starhouse-ckpt-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint directory for one run."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/starhouse/{purpose}-{uuid.uuid4().hex}"


def free_unused_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle and checkpoint files of results that nothing refers to any more.

    Spark deletes them when the driver's JVM collects the objects that stand for them.  A loop
    of many small steps makes little garbage, so without a call their files would pile up on the
    executors' disks until the periodic collection, every half hour.
    """
    spark.sparkContext._jvm.System.gc()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of published warehouse tables.

    ``starhouse.warehouse.dir`` if set, else ``<spark.sql.warehouse.dir>/starhouse``.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not _is_local(spark) and base.startswith(("file:", "/")) and not spark.conf.get("spark.checkpoint.dir", None):
        raise RuntimeError(f"{base} may be local to one machine; set {WAREHOUSE_CONF} to shared storage")
    return f"{base}/starhouse"
