"""Session settings and the shared work folder.

Jobs that write intermediate or output tables need a folder every executor
can reach.  On a cluster that is the folder the session names in
``spark.checkpoint.dir`` (HDFS, S3, ...), which is also where ``checkpoint()``
writes.  Only a local-mode session without that setting gets a private
temporary folder, which is then also set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# measured sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state (restaurant-day counts, word totals, seen ids) lives in
    # RocksDB off the JVM heap, so large state does not pressure executors.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "coldbrew", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate tables.

    Raises on a cluster session without ``spark.checkpoint.dir``: a
    machine-local folder would not be visible to other executors.
    """
    root = _checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="coldbrew-")
    spark.sparkContext.setCheckpointDir(root)
    return _checkpoint_root(spark).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique, not yet existing folder under :func:`work_root`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
