"""Session helpers: the shared folder for written tables, and a local session for tests."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def is_local(master: str) -> bool:
    """Whether the session's driver and executors are one process."""
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only when a local session (as in tests) has none is a fresh
    temporary folder chosen and set, so that later calls agree; on a cluster that is an error.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    master = spark.sparkContext.master
    if not is_local(master):
        raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that all machines of {master} share")
    path = tempfile.mkdtemp(prefix="outreach-")
    log.warning("%s is unset; using local folder %s", CHECKPOINT_DIR_CONF, path)
    spark.conf.set(CHECKPOINT_DIR_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the shared folder for one run's written tables."""
    return os.path.join(shared_dir(spark), "outreach", *parts, uuid.uuid4().hex)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder under the shared folder and reads it back.

    Cuts the lineage (a lost executor recomputes from the written files) and gives the planner
    the real size of the result, so a small intermediate is broadcast and a large one is not.
    """
    path = run_dir(df.sparkSession, "work", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster: AQE on, UI off, UTC session clock."""
    return (SparkSession.builder.master(f"local[{cores}]")
            .appName("outreach")
            .config("spark.ui.enabled", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.showConsoleProgress", "false")
            .getOrCreate())
