"""Session settings and shared storage locations.

All market times are UTC.  ``use_utc`` pins the session time zone so that
parsing text times and turning instants into dates never depends on the
machine the job runs on.

Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
Only a local-mode session without that setting gets a private folder of its
own, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  When it is unset, a local-mode
    session gets a fresh folder of its own; any other session is refused,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write tables need a "
                "folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="marketloom-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    root = shared_root(spark)
    return _join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob ``pattern``, in whatever store it names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(where)
    return [m.getPath().toString() for m in matches or []]
