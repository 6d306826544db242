"""Session defaults and the shared work folder.

Jobs that write tables (lake landings, warehouse copies, model tables,
stream checkpoints) need a folder every executor can reach.  The cluster
names one in ``spark.checkpoint.dir``; we read it from the session.  Only a
local master may do without: it gets a fresh temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings every job assumes: UTC wall clock for the few
#: zone-dependent conversions, adaptive execution for partition coalescing
#: and skew splitting, and Arrow for the pandas boundary.  Partition counts
#: and sizes are the cluster's business.  Stream state lives in RocksDB so
#: large keyed state (users x products, open sessions) spills to local disk
#: instead of the executor heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeshore",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults.

    The master and the number of shuffle partitions stay as the cluster or
    ``spark-submit`` sets them unless they are given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir);
    with neither set, a local master gets a new temporary folder and any
    other is refused, as its executors would write to disks of their own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeshore-ckpt-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared root, unique to this call."""
    return f"{checkpoint_root(spark)}/lakeshore-work/{label}-{uuid.uuid4().hex[:12]}"


def table_name(label: str) -> str:
    """A catalog table name unique to this call."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
