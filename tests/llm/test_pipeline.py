"""The whole pipeline on small made-up documents."""

import os

import pytest
from corpus import documents, words

import corpus_pipeline as P


@pytest.fixture
def folder(spark, tmp_path):
    item = " ".join(words(30, 77))
    line, copy = " ".join(words(15, 5)), " ".join(words(60, 6))
    extra = [(20, f"{line}\nown words " + " ".join(words(40, 7))), (21, f"{line}\nmore words " + " ".join(words(40, 8))),
             (22, line), (23, copy), (24, copy + " end"), (25, " ".join(words(50, 9)) + " " + item), (26, line + "\n \t")]
    documents(spark, extra).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, kept = docs.columns, {}
    for name, stage in P.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    lines = kept["line_dedup"]
    assert lines[21]["text"].startswith("more words") and lines[21]["n_removed"] == "x"
    assert lines[21]["n_chars"] == len(lines[21]["text"])
    assert 22 not in lines and 26 not in lines
    assert 24 not in kept["near_dedup"] and 25 in kept["near_dedup"] and 25 not in kept["decontamination"]
    packed = P.pack(spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} <= set(kept["decontamination"]) and len({r["doc_id"] for r in packed}) > 5


def test_empty_table(spark, folder, tmp_path):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in P.STAGES:
        docs = stage(spark, docs, folder)
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert docs.isEmpty()
