"""Session helpers: recommended settings and the shared scratch folder.

Jobs that cut lineage (checkpoints, per-round tables, streaming state, saved
models) write below the folder named by ``spark.checkpoint.dir``. On a cluster
that setting must point at shared storage. A session without it uses a folder
below ``spark.sql.warehouse.dir``, so what one session saves the next one finds.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming de-duplication keeps every request id seen; RocksDB keeps that state on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "versus", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    This is ``spark.checkpoint.dir``; a session without that setting uses the
    folder it was given by ``setCheckpointDir``, or else ``_scratch`` below
    ``spark.sql.warehouse.dir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session has no local context; its server reads the setting
        sc = None
    if not root and sc is not None and sc.getCheckpointDir():
        root = os.path.dirname(sc.getCheckpointDir().rstrip("/"))  # Spark adds a folder of its own for each session
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch"
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def parallelism(spark: SparkSession) -> int:
    """Number of task slots to spread CPU-heavy work over."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the scratch root for one run of one job."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
