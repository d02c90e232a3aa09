"""Intermediate tables of jobs that shuffle a multiple of their input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dirkit.sources.storage import fresh_folder, materialize, remove_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the checkpoint folder and read back.  Its shuffle files go as soon as it is written,
    since nothing reads them again; otherwise they would fill the executors' disks until the job ends."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_CLEANUP, before)


class Steps:
    """Intermediate tables of one job that it deletes once later ones are written, so they do not add up on disk."""

    def __init__(self):
        self._folders: dict[int, str] = {}

    def write(self, df: DataFrame, label: str) -> DataFrame:
        """Like :func:`written`."""
        spark = df.sparkSession
        folder = fresh_folder(spark, label)
        before = spark.conf.get(_CLEANUP, "false")
        spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(folder)
        finally:
            spark.conf.set(_CLEANUP, before)
        table = spark.read.parquet(folder)
        self._folders[id(table)] = folder
        return table

    def delete(self, *tables: DataFrame) -> None:
        """Delete tables that :meth:`write` returned and that nothing reads any more."""
        for table in tables:
            remove_folder(table.sparkSession, self._folders.pop(id(table)))
