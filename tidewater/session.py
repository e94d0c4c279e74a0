"""Session settings and shared scratch locations.

Jobs that write intermediate or output folders place them under the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system that every
executor and a restarted driver can reach.  A machine-local temporary folder
would be lost with the executor that wrote it.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, whatever the session default was."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


_LOCAL_ROOT: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the folder already set on the
    context).  On a cluster it must be set: a machine-local fallback would
    lose job state with the machine.  Only a ``local[...]`` session, where
    driver and executors share one machine, falls back to a fresh temporary
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        if not _LOCAL_ROOT:
            _LOCAL_ROOT.append(tempfile.mkdtemp(prefix="tidewater-"))
        root = _LOCAL_ROOT[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running this job"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run.

    The folder is not created here; writers and streaming queries create it.
    """
    return posixpath.join(checkpoint_root(spark), "tidewater", f"{purpose}-{uuid.uuid4().hex}")


def default_parallelism(spark: SparkSession) -> int:
    """Number of task slots, used to size chunked scans."""
    try:
        return max(1, int(spark.sparkContext.defaultParallelism))
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: it spills to local disk instead of the JVM heap,
    which keyed list and map state needs, and the stateful processors require."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
