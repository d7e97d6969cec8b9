"""Session helpers: where jobs write, and how worker code reaches executors.

Jobs never invent storage locations on a cluster.  Every folder a job writes
(exports, stream checkpoints, materialized intermediates) lives under the
shared folder named by ``spark.checkpoint.dir``.  Only a local-mode session
without that setting gets a fresh temporary folder, so tests and notebooks
work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

#: Most bytes that Spark hands to a Python worker at once, unless the session sets its own bound.
#: Spark's default allows 64 MB, which a worker's arrays multiply.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_LOCK = threading.Lock()
_SHIPPED: set[int] = set()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if a local session lacks one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs write checkpoints and outputs there"
        )
    root = tempfile.mkdtemp(prefix="jobsift-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/jobsift-runs/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Cut lineage: write the frame once as Parquet under the checkpoint folder and read it back.

    Unlike an uncached ``checkpoint()``, this computes the plan once, and
    later readers get column pruning and filter pushdown on the table.  The
    written table survives lost executors, so readers never recompute it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def scratch_table(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Like ``materialize``, but also return the folder so the caller can drop it when done."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path), path


def grouped_table(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``materialize``, but stored in buckets of ``key``, so that joins on it never shuffle the table again.

    Worth it for wide rows that several joins need.  The session's catalog knows
    the table only until the returned frame holds its layout.
    """
    spark = df.sparkSession
    path, table = new_output_dir(spark, name), f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    grouped = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return grouped


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_table`` made in this run (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Pandas UDFs and ``mapInArrow`` functions refer to this package by module
    name.  On a cluster the package is shipped with ``--py-files`` (see the
    README); a local session gets a zip of the installed package once.  Also
    bounds the batches that the workers get.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    key = id(sc._jsc)
    with _LOCK:
        if key in _SHIPPED or not _is_local(spark):
            _SHIPPED.add(key)
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        base = os.path.dirname(pkg_dir)
        zdir = tempfile.mkdtemp(prefix="jobsift-pkg-")
        zpath = os.path.join(zdir, "jobsift.zip")
        with zipfile.ZipFile(zpath, "w") as zf:
            for folder, _dirs, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, base))
        sc.addPyFile(zpath)
        _SHIPPED.add(key)
