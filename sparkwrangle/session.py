"""Session helpers: the shared work folder and shipping this package to Python workers."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path set by the operator of the
    cluster. Only a local session without the setting gets a fresh folder of its own,
    which is then registered as the checkpoint folder too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="sparkwrangle-work-")
    spark.sparkContext.setCheckpointDir(local)  # read back by getCheckpointDir() above
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared work folder."""
    base = work_dir(spark)
    return f"{base}/{job}/{uuid.uuid4().hex}"


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file to any file system that Spark can reach."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target, False)
    out.write(bytearray(content))
    out.close()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    The package is zipped in memory, written into the shared work folder through the
    cluster's file system and added with ``addPyFile``; nothing goes to a folder that
    only one machine sees.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{run_dir(spark, 'pyfiles')}/sparkwrangle.zip"
    write_file(spark, target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))
