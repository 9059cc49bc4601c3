"""Spark session settings and the shared state folder used by jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on.  Check times have no zone, so the session zone
# is pinned to UTC so that no record moves to another date or week.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (latest export per punch record) grows with the record
    # count; RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "payweek",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def state_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    It is the cluster's ``spark.checkpoint.dir`` (or the directory given to
    ``SparkContext.setCheckpointDir``).  Only a local-mode session with
    neither set gets a fresh folder of its own; on a cluster every executor
    must see the same files, so a missing setting is an error there."""
    directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        directory = jdir.get() if jdir.isDefined() else None
    if not directory and spark.sparkContext.master.startswith("local"):
        directory = tempfile.mkdtemp(prefix="payweek-state-")
        spark.conf.set("spark.checkpoint.dir", directory)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that keep state or cut "
            "lineage need a folder shared by all executors")
    return directory.rstrip("/")


def job_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """The folder of one job's tables and state for one input folder, under
    the shared state folder.  Separate inputs get separate folders, so
    partitions written for one input never show up in another's table."""
    return os.path.join(state_dir(spark), job, source_tag(base_dir))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def source_tag(base_dir: str) -> str:
    """A short stable tag of an input folder, so jobs keep separate state
    for separate inputs."""
    import hashlib
    return hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
