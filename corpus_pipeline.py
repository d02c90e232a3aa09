"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps, with the same
columns; the last returns packed pieces.  :func:`run` writes every stage's result under the
session's checkpoint folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.llm import decontamination, language_id, line_duplicates, near_duplicates, packing
from dirkit.sources.storage import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled documents are written in."""
    return language_id.keep_known_languages(docs, language_id.train(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of each repeated line.  Documents of which only white space is left go; those that had no
    repeated line stay, null and empty texts among them."""
    counted = "lines_removed"
    while counted in docs.columns:
        counted += "_"
    cleaned = line_duplicates.remove_repeated_lines(docs, counted=counted)
    left = cleaned.where((F.col(counted) == 0) | F.col("text").rlike(r"\S"))
    sized = left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left
    return sized.select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_per_group(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
