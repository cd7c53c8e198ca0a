"""Where jobs keep their outputs, and small file-system checks.

Outputs, stream checkpoints and versioned tables live under a folder every
executor can reach. By default that is a `keyfold` folder inside the session's
`spark.checkpoint.dir`; callers can pass any other shared folder. File-system
calls go through Hadoop's FileSystem of the session, so the same code works
on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/"), *[p.strip("/") for p in rest]])


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; it must be set on a cluster."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return configured


def output_root(spark: SparkSession) -> str:
    return join(shared_root(spark), "keyfold")


def fresh_folder(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unused folder for one run of a job."""
    return join(root or output_root(spark), name, uuid.uuid4().hex)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty if it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting an existing one)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()
