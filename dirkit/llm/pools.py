"""Groups of documents with similar word sets, from buckets in which linked documents are sure to meet.

Documents with equal sets form one class, and one document stands for each class from there on, so thousands of copies
cost as much as one.  Every bucket names its most central document (the one with the most company over all its buckets)
as its pivot, and buckets with the same pivot form one pool: a group of near copies gathers in few pools although it
fills many buckets.  Pools are solved on the full sets in chunks of bounded size, each holding the pivot too.  In a pool
of several chunks, the documents not linked with the pivot's group are then compared with the other chunks as well, so
no link is lost by chunking.

No pair is emitted for documents already known to be connected: a chunk returns one row per document, its group within
the chunk.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirkit.llm.tables import written
from dirkit.operators.matching import connected_groups

#: Shingles gathered in one chunk of a pool (8 bytes each).
CHUNK_SHINGLES = 1_500_000

#: Makes the set of each text.
Sets = Callable[[list], list[np.ndarray]]
#: Takes sets and numbers of groups they are known to be in, and gives each set the position of its group's first one.
Linker = Callable[[list[np.ndarray], np.ndarray], np.ndarray]


class Groups:
    """Union-find over positions; a root is the smallest position of its group."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)


def _solve(members: DataFrame, texts: DataFrame, sets: Sets, link: Linker) -> DataFrame:
    """(id, linked): for the members (pool, part, id, first, known) of each chunk, the id
    of the first member of their group in the chunk.

    Texts travel to the chunks, as they are smaller than their shingle hashes.  Both sides
    of the join grow with the corpus, so neither is broadcast."""

    def solve(chunk: pd.DataFrame) -> pd.DataFrame:
        chunk = chunk.drop_duplicates(["id", "text"]).sort_values(["first", "id"], ascending=[False, True])
        chunk = chunk.assign(shingles=sets(chunk["text"].tolist()))
        chunk = chunk[chunk["shingles"].map(len) > 0]
        ids = chunk["id"].to_numpy()
        groups = link(chunk["shingles"].tolist(), chunk["known"].to_numpy())
        return pd.DataFrame({"id": ids, "linked": ids[groups]})

    return (members.join(texts.hint("merge"), "id").groupBy("pool", "part")
            .applyInPandas(solve, "id long, linked long").where("id != linked").distinct())


def common_buckets(classes: DataFrame) -> DataFrame:
    """(id, n_shingles, bucket, size) of the buckets that several classes share."""
    buckets = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    return buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket")


def similar_groups(profiled: DataFrame, documents: DataFrame, sets: Sets, link: Linker,
                   meetings: Callable[[DataFrame], DataFrame] = common_buckets) -> DataFrame:
    """Per row of ``profiled`` (doc_id, n_shingles, set_a, set_b, bands): doc_id, n_shingles, component_id, kept.
    set_a and set_b are a fingerprint of the document's set, bands the buckets in which it meets all documents it may
    be linked with; ``meetings`` picks those where classes of equal sets may have a partner."""
    set_key = ["n_shingles", "set_a", "set_b"]
    classes = written(
        profiled.where("n_shingles > 0 and doc_id is not null").groupBy(*set_key)
        .agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")), "near-classes")
    crowded = written(meetings(classes), "near-buckets")
    central = crowded.groupBy("id").agg(F.sum("size").alias("central"))
    pivots = (crowded.join(central, "id").groupBy("bucket")
              .agg(F.max(F.struct("central", (-F.col("id")).alias("back"))).alias("top"))
              .select("bucket", (-F.col("top.back")).alias("pool")))
    pools = written(crowded.join(pivots, "bucket").select("pool", "id", "n_shingles").distinct(), "near-pools")
    sizes = pools.groupBy("pool").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).cast("int").alias("parts"))
    placed = pools.join(sizes, "pool").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    pivot_rows = (sizes.select("pool", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
                  .select("pool", "part", F.col("pool").alias("id"), F.lit(True).alias("first"),
                          F.col("pool").alias("known")))
    chunks = placed.where("id != pool").select("pool", "part", "id", F.lit(False).alias("first"),
                                               F.col("id").alias("known")).unionByName(pivot_rows)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    links = written(_solve(chunks, texts, sets, link), "near-links")
    split = placed.where("parts > 1")
    if not split.isEmpty():
        links = links.unionByName(_across_chunks(split, links, texts, sets, link))
    groups = _components(links)
    members = classes.select(*set_key, "id").join(groups, "id", "left").select(
        *set_key, F.coalesce("group_id", "id").alias("component_id"))
    # A document id that occurs with several texts belongs to the smallest of their components.
    return (profiled.select("doc_id", *set_key).join(members, set_key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _components(links: DataFrame) -> DataFrame:
    """(id, group_id) of all linked documents."""
    both = links.select(F.explode(F.array("id", "linked")).alias("id"), F.struct("id", "linked").alias("link"))
    return connected_groups(both, "id", "link")


def _across_chunks(split: DataFrame, links: DataFrame, texts: DataFrame, sets: Sets, link: Linker) -> DataFrame:
    """Links between chunks of one pool: the documents outside the pivot's group go, in
    chunks of their own, to every chunk of the pool."""
    known = _components(links)
    labelled = split.join(known, "id", "left").withColumn("known", F.coalesce("group_id", "id")).drop("group_id")
    centre = known.select(F.col("id").alias("pool"), F.col("group_id").alias("centre"))
    outside = (labelled.join(centre, "pool", "left")
               .where(F.col("known") != F.coalesce("centre", "pool")).drop("centre"))
    batches = outside.groupBy("pool").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).cast("int").alias("batches"))
    base = labelled.join(batches, "pool")
    at = F.col("part") * F.col("batches") + F.col("batch")
    here = base.withColumn("batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1)))
    there = (outside.join(batches, "pool")
             .withColumn("batch", F.pmod(F.xxhash64("id", F.lit(1)), F.col("batches")).cast("int"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    members = [df.select("pool", at.alias("part"), "id", F.lit(False).alias("first"), "known") for df in (here, there)]
    return _solve(members[0].unionByName(members[1]).distinct(), texts, sets, link)
