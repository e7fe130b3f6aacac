"""Spark session settings the jobs rely on, and the shared folder for their state."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC for epoch-millisecond windows, adaptive
# execution for skew and partition sizing, Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "streamlab", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` plus ``conf``; ``master`` is left to spark-submit when None."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables: ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor sees.  Only when
    it is unset (a local run) does this create a private temporary folder and
    set it, so later calls in the session reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="streamlab-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, empty folder under :func:`state_root` for one run of a job."""
    root = state_root(spark)
    if root.startswith("file:") or "://" not in root:
        local = root[len("file:"):] if root.startswith("file:") else root
        os.makedirs(local, exist_ok=True)
        return tempfile.mkdtemp(prefix=f"{name}-", dir=local)
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}-{jvm.java.util.UUID.randomUUID().toString()}")
    path.getFileSystem(hadoop_conf).mkdirs(path)
    return path.toString()
