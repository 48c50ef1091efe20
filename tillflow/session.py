"""Session construction and the shared working folder.

Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That setting is read from the
session; only a local session without it gets a private folder, so tests and
notebooks work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def build_session(app_name: str = "tillflow", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC clock, AQE on, UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Commit state changes as changelogs; full snapshots are written in the background.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a private temporary folder,
    which is also registered as its checkpoint folder.  A cluster session
    without it is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="tillflow-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a named stored table under the shared folder."""
    return f"{shared_root(spark)}/tillflow/tables/{name}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (checkpoints, sinks, staging)."""
    return f"{shared_root(spark)}/tillflow/runs/{job}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def local_os_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can inspect a local folder."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
