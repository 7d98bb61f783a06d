"""Session helpers shared by jobs, the command line and tests."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "contrail", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way every job here expects.

    Times are UTC instants, so the session zone is pinned to UTC.  Adaptive
    execution stays on so joins can switch to broadcast once a side's real
    size is known, and skewed shuffle partitions get split.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, saved models and streaming state go below it, because every
    executor can reach it and it outlives a lost executor.  The setting is
    read from the session.  Only a session that runs in one process on one
    machine gets a temporary folder where nothing is set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="contrail-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/lineage")
