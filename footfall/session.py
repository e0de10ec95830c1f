"""Session settings and the shared work folder for checkpoints, streams and staged writes."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "footfall") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, set ``shuffle_partitions`` to the upper bound a job's largest shuffle needs
    (input bytes / ~128 MB); adaptive execution coalesces small partitions back to the advisory
    size, splits skewed join partitions, and switches a join to broadcast only when a side's
    measured size is under the threshold.
    """
    return (SparkSession.builder.master(master).appName(app_name)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
            .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "64m")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.files.maxPartitionBytes", "256m")
            .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without one gets a fresh temporary folder; a cluster session without a
    shared folder is an error, because executor-local folders do not survive a lost executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="footfall-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
