"""Spark session defaults and the shared working folder.

Jobs that write tables (instance tables, quarantines, stream sinks, upserted
feature tables) write beneath the folder the cluster names in
``spark.checkpoint.dir``. On a cluster that setting points at shared storage;
only when it is unset (a laptop or a test) does :func:`work_root` fall back to
a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "offerlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a new
    local folder is created and registered as the checkpoint folder, which is
    only suitable for single-machine runs.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="offerlens-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, beneath :func:`work_root`."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df, name: str):
    """Write ``df`` to a new shared folder and return the table read back, for results used more than once."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Cut the lineage of ``df`` by a reliable checkpoint in the shared folder, then cache it.

    Used before iterative steps (model fits, k-means refinement), so that a
    lost executor re-reads checkpoint files instead of recomputing the inputs.
    """
    from pyspark import StorageLevel

    work_root(df.sparkSession)
    saved = df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    saved.count()
    return saved
