"""Spark session settings and the shared work folder.

Jobs that write tables put them under the folder named by the cluster's
``spark.checkpoint.dir`` setting, which every executor can reach.  A local
session without that setting gets a fresh folder of its own, so tests and
notebooks work out of the box; a cluster session without it is an error,
because a machine-local folder would not survive an executor loss.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution with
# skew-join splitting, and RocksDB for streaming state that grows with keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

_LOCAL_ROOT_KEY = "cumulus.shared.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cumulus", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for written tables, read from ``spark.checkpoint.dir``.

    Only a local session may fall back to a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(_LOCAL_ROOT_KEY, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cumulus-")
    spark.conf.set(_LOCAL_ROOT_KEY, root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "cumulus-runs", f"{job}-{uuid.uuid4().hex[:12]}")
