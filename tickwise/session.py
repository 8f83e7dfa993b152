"""Session settings the jobs rely on, and access to the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew
# splitting, and ANSI semantics (bad casts go through ``try_cast``).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages with reliable checkpoints there. The folder is owned
    by the cluster configuration; jobs never choose one themselves.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        return path
    conf_path = spark.conf.get("spark.checkpoint.dir", None)
    if conf_path:
        sc.setCheckpointDir(conf_path)
        return sc.getCheckpointDir() or conf_path
    if sc.master.startswith("local"):
        # A single-machine session has no shared folder; a scratch folder on
        # this machine is then as durable as the session itself.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; configure a shared folder for reliable checkpoints"
    )
