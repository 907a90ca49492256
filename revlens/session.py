"""Spark session defaults and the shared checkpoint folder.

Jobs cut long lineages (iterative solvers, order-dependent numbering) with a
reliable ``DataFrame.checkpoint()``, which writes to the folder the cluster
names in ``spark.checkpoint.dir``.  That folder must be shared storage on a
cluster; the library never invents a machine-local one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution picks broadcast joins from
# measured (not estimated) sizes, splits skewed partitions and coalesces tiny
# ones; UTC keeps timestamps stable across hosts.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "revlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; applies ``spark.checkpoint.dir`` if needed.

    Raises when neither the context nor the configuration names a folder:
    a job that cuts lineage must not silently fall back to local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
