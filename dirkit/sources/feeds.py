"""Reading raw business-list CSV files into feed records.

Each file becomes records of ``(source, row_no, cells)``: ``source`` is the
file name without its extension, ``row_no`` is the record's position in the
file (0 for the header record) and ``cells`` are its fields, unchanged.  Quoted
fields may span lines.  Empty fields inside a record are ''.  Spark's CSV
reader cannot tell an empty last field from a missing one, so trailing empty
fields are dropped; the import treats a missing cell and an empty one alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dirkit.sources.storage import materialize

def _cells(arr):
    """Fields up to the last non-empty one, with empty fields as ''."""
    last = F.array_max(F.transform(arr, lambda x, i: F.when(x.isNotNull(), i + 1).otherwise(F.lit(0))))
    return F.transform(F.slice(arr, F.lit(1), last), lambda x: F.coalesce(x, F.lit("")))


def _scan(spark: SparkSession, folder: str, width: int):
    """The records of the files, numbered in file order, and whether they have more than ``width`` fields."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width + 1)])
    raw = (spark.read.schema(schema).option("header", False).option("multiLine", True)
           .option("escape", '"').option("mode", "PERMISSIVE").option("maxColumns", max(20480, 2 * width))
           .option("pathGlobFilter", "*.csv").csv(folder))
    return materialize(raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_mono"),
        F.col(f"_c{width}").isNotNull().alias("_overflow"),
        _cells(F.array(*(F.col(f"_c{i}") for i in range(width)))).alias("cells")), "feed-scan")


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records of every ``*.csv`` file under ``folder``.

    A file is parsed as one unit (quoted fields may hold newlines), and record
    numbers are fixed right after the scan, before any shuffle.  Files are read
    as wide as their widest line; a record spread over several lines may be
    wider still, and then the files are read again with twice the width.
    """
    lines = spark.read.option("pathGlobFilter", "*.csv").text(folder)
    width = (lines.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1)
    scanned = _scan(spark, folder, width)
    while not scanned.where("_overflow").isEmpty():
        width *= 2
        scanned = _scan(spark, folder, width)
    first = scanned.groupBy("_file").agg(F.min("_mono").alias("_first"))
    name = F.url_decode(F.regexp_extract(F.col("_file"), r"([^/]+)$", 1))
    return (scanned.join(first, "_file")
            .select(F.regexp_replace(name, r"\.[^.]*$", "").alias("source"),
                    (F.col("_mono") - F.col("_first")).alias("row_no"), "cells"))
