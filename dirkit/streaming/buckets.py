"""Versioned tables of which a micro-batch rewrites only the parts it touches.

Tables are split into buckets by a hash of one key.  A version names the folder that holds the newest rows of each
bucket, so a batch writes the buckets of its own keys and takes over the other folders from the version before.  Like
any version (:mod:`dirkit.sources.versions`) it counts only once it is committed, and nothing is overwritten.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.sources.storage import write_table
from dirkit.sources.versions import commit_version, latest_version, read_version_table

_LISTING = "name string, bucket int, path string, buckets int"


@dataclass
class BucketedVersion:
    """Where the rows of each (table, bucket) lie; the tables share ``key`` and the number of ``buckets``."""

    key: str
    buckets: int
    paths: dict[tuple[str, int], str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, state_dir: str, key: str, buckets: int = 64,
             before: int | None = None) -> BucketedVersion:
        """The newest committed version (with batch id < ``before``), or an empty one.  An existing version keeps its
        own number of buckets."""
        folder = latest_version(spark, state_dir, before=before)
        rows = read_version_table(spark, folder, "buckets").collect() if folder else []  # one per table and bucket
        return cls(key, rows[0]["buckets"] if rows else buckets, {(r["name"], r["bucket"]): r["path"] for r in rows})

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that hold ``keys``."""
        return [r[0] for r in keys.select(self._bucket()).distinct().collect()]

    def holds(self, name: str) -> bool:
        return any(table == name for table, _ in self.paths)

    def read(self, spark: SparkSession, name: str, buckets: list[int] | None = None) -> DataFrame | None:
        """Rows of a table, of some buckets only if given; None where nothing was written yet."""
        paths = [path for (table, bucket), path in sorted(self.paths.items())
                 if table == name and (buckets is None or bucket in buckets)]
        return spark.read.parquet(*paths) if paths else None

    def write(self, rows: DataFrame, folder: str, name: str, label: str | None = None) -> None:
        """Write whole buckets of a table to a new folder called ``label`` (default: the table's name).  A bucket with
        a hot key is written by several tasks."""
        path = write_table(rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket"), folder,
                           label or name, split_by="bucket")
        for (bucket,) in rows.sparkSession.read.parquet(path).select("bucket").distinct().collect():
            self.paths[name, bucket] = os.path.join(path, f"bucket={bucket}")

    def commit(self, spark: SparkSession, state_dir: str, batch_id: int, folder: str) -> None:
        """Make this the version of ``batch_id``."""
        listing = [(name, bucket, path, self.buckets) for (name, bucket), path in sorted(self.paths.items())]
        write_table(spark.createDataFrame(listing, _LISTING).coalesce(1), folder, "buckets")
        commit_version(spark, state_dir, batch_id, folder)
