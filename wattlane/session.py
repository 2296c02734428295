"""Session settings and the shared workspace folder.

Stored intermediate tables (raw tables, feature matrix, splits, models, run
history, stream checkpoints) live under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, so any executor can read them and lineage is cut by
writing rather than by keeping long plans alive.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: jobs must not fall back to a
    machine-local temporary folder on a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def workspace(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Folder for tables derived from the inputs under ``source_dir``.

    The folder name carries a digest of the source path so two data sets never
    share derived tables.
    """
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    name = os.path.basename(os.path.normpath(source_dir)) or "data"
    return "/".join([checkpoint_dir(spark), "wattlane", f"{name}-{digest}", *parts])


def fresh_folder(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A new, unique folder below :func:`workspace` for one run of a job."""
    return workspace(spark, source_dir, *parts, uuid.uuid4().hex[:12])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that the caller has just written."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def fingerprint(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """A digest of the files at ``paths`` (name, length, modification time) and of ``settings``.

    Stored results are kept under it, so they are built anew once an input or a setting changes.
    """
    jvm, found = spark.sparkContext._jvm, [repr(settings)]
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath):
            found += sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(hpath))
    return hashlib.sha1("\n".join(found).encode()).hexdigest()[:12]
