"""Where jobs write: the shared checkpoint folder and fresh output folders.

Intermediate results that must be read twice (or whose lineage must be cut,
such as each round of an iterative job) are written as Parquet under the
folder the cluster names in ``spark.checkpoint.dir`` and read back.  Output
tables go to a fresh folder per run, so a job never overwrites or deletes
anything it did not create in the same run.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster it must be set (``spark.checkpoint.dir``); a single-machine
    ``local`` session without one gets a fresh temporary folder, since there
    every task runs on the same machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dirkit-ckpt-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return root


def fresh_folder(spark: SparkSession, label: str, base: str | None = None) -> str:
    """A new, unused folder path named after ``label`` under ``base`` (default:
    the checkpoint folder).  Nothing is created until a job writes there."""
    parent = base if base is not None else os.path.join(checkpoint_root(spark), "dirkit")
    return os.path.join(parent, f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint folder and
    read it back: the result has no lineage to recompute and every reader sees
    the same rows, even for expressions such as partition ids."""
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


class ScratchFolders:
    """Intermediate folders written by one iterative job.

    Each round of an iterative job writes its state under the checkpoint
    folder to cut lineage; once the job's result is written, the round
    folders are read by nothing and :meth:`remove_all` deletes them, so the
    space a job leaves behind does not grow with its number of rounds.  Only
    folders written through :meth:`write` in this run are ever removed.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def write(self, df: DataFrame, label: str) -> DataFrame:
        """Like :func:`materialize`, remembering the folder for removal."""
        path = fresh_folder(self.spark, label)
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def remove_all(self, keep: DataFrame | None = None) -> None:
        """Delete every remembered folder except those ``keep`` reads from."""
        kept = [_path_part(f) for f in keep.inputFiles()] if keep is not None else []
        for path in self.paths:
            prefix = _path_part(path) + "/"
            # Paths are compared without scheme and authority, so a doubtful
            # match keeps a folder rather than deleting one still read.
            if not any(f.startswith(prefix) for f in kept):
                remove_folder(self.spark, path)
        self.paths = []


def _path_part(path: str) -> str:
    return urlparse(path).path.rstrip("/") if "://" in path or path.startswith("file:") \
        else path.rstrip("/")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively through the cluster's Hadoop file system
    (HDFS, object stores or local disk alike)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def write_table(df: DataFrame, folder: str, name: str, split_by: str | None = None) -> str:
    """Write table ``name`` as ``<folder>/<name>.parquet`` (a new folder; fails
    rather than overwrite), with a subfolder per value of ``split_by`` if given,
    and return its path."""
    path = os.path.join(folder, f"{name}.parquet")
    df.write.mode("errorifexists").parquet(path, partitionBy=split_by)
    return path
