"""Session and shared-storage helpers.

Jobs that materialise tables (snapshots, sinks, stream checkpoints, model
stores) write below the session's checkpoint directory, which on a cluster
must name shared storage (``spark.checkpoint.dir``). Only a local session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[*]", app: str = "millwright", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE and no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a new private folder, which is
    then registered as its checkpoint directory. A cluster session without it
    is an error: machine-local folders do not survive executor loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    path = tempfile.mkdtemp(prefix="millwright-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of one job, below the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a table that a job goes on with from run to run, below
    the shared folder: the same one for every run over the same ``source``."""
    return f"{shared_dir(spark)}/{job}/{hashlib.md5(source.encode()).hexdigest()}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python code can open the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def to_utc(value: datetime) -> datetime:
    """A timezone-aware UTC datetime; naive values are read as local time,
    which is how PySpark returns collected timestamps."""
    if value.tzinfo is None:
        value = value.astimezone()
    return value.astimezone(timezone.utc)


def latest_timestamp(df: DataFrame, column: str = "timestamp") -> datetime | None:
    """The latest value of a timestamp column, used as the default ``as_of``."""
    value = df.agg(F.max(column)).first()[0]
    return None if value is None else to_utc(value)


def _hadoop_path(path: str):
    """The Hadoop file system and path object for ``path``, so that checks
    work on every store Spark writes to (HDFS, object stores, local disk)."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        return None, None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(path: str) -> bool:
    """Whether a file or folder exists, asked through Hadoop's file system
    of the active session (plain local check without a session)."""
    fs, p = _hadoop_path(path)
    if fs is None:
        return os.path.exists(local_path(path))
    return bool(fs.exists(p))


def is_file(path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    fs, p = _hadoop_path(path)
    if fs is None:
        return os.path.isfile(local_path(path))
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())
