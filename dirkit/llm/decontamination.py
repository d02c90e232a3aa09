"""Find documents that contain benchmark items: size-partitioned MinHash containment search.

An item is short and may lie inside a very long document, so the similarity of the two as wholes says
nothing.  Items are partitioned by size into powers of two, and for each size the documents are cut into
windows of two blocks, each block as long as the largest item of that size: any passage of an item lies
within one window and makes up a fixed share of it.  Under each of ``PERMUTATIONS`` permutations a window
whose smallest shingle is also the smallest of an item makes the two a candidate.  Candidates are verified
by the exact share of the item's shingles that the whole document contains.

The benchmark is the stated query set.  It is searched in blocks of bounded size, each against all
documents in one pass, and documents are never shuffled.

Defined cases: a null or empty text contains nothing, and an empty item is in no document.  An item or
document of fewer than ``k`` words has its whole sequence as the only shingle.  Rows of documents are searched on
their own; items that repeat an ``item_id`` or have a null one are searched each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.llm.words import buffers, hash_words, mix, multipliers, shingles

#: Chances to find a candidate; at the least similarity a window may have, one in 50,000 is missed.
PERMUTATIONS = 96
#: Characters of benchmark text searched in one pass.
BLOCK_CHARACTERS = 32_000_000
_U = np.uint64


class _Items:
    """A block of benchmark items, by size."""

    def __init__(self, ids: list, texts: list, k: int):
        self.ids, self.sets, self.k = [], [], k
        sizes = []
        first = 0
        for first, raw in buffers(texts):
            hashes, bounds = hash_words(raw)
            for i in range(len(raw)):
                words = hashes[bounds[i]:bounds[i + 1]]
                if len(words):
                    self.ids.append(ids[first + i])
                    self.sets.append(shingles(words, k))
                    sizes.append(max(8, 1 << int(1.25 * max(1, len(words) - k + 1)).bit_length()))
        self.by_size = {}
        self.factors = multipliers(PERMUTATIONS, 17)
        for size in sorted(set(sizes)):
            members = np.flatnonzero(np.array(sizes) == size)
            joined = np.concatenate([self.sets[i] for i in members])
            starts = np.cumsum([0] + [len(self.sets[i]) for i in members])[:-1]
            least = [np.minimum.reduceat(self.permuted(joined, p), starts) for p in range(PERMUTATIONS)]
            orders = [np.argsort(x, kind="stable") for x in least]
            self.by_size[size] = [(x[o], members[o]) for x, o in zip(least, orders)]

    def permuted(self, values: np.ndarray, p: int) -> np.ndarray:
        return (values ^ (self.factors[p] >> _U(9))) * self.factors[p]

    def candidates(self, values: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) pairs to verify, for the shingles of texts in order."""
        found: set[tuple[int, int]] = set()
        counts = np.diff(bounds)
        blocks = {}
        for size in self.by_size:
            n = -(-counts // size)
            text = np.repeat(np.arange(len(counts)), n)
            ends = np.cumsum(n)
            starts = bounds[text] + (np.arange(len(text)) - (ends - n)[text]) * size
            blocks[size] = text, starts, np.flatnonzero(text[1:] == text[:-1])
        for p in range(PERMUTATIONS):
            permuted = self.permuted(values, p)
            for size, tables in self.by_size.items():
                text, starts, pairs = blocks[size]
                least = np.minimum.reduceat(permuted, starts)
                windows = least.copy()
                windows[pairs] = np.minimum(least[pairs], least[pairs + 1])
                mins, members = tables[p]
                left = np.searchsorted(mins, windows, "left")
                hit = np.flatnonzero(mins[np.minimum(left, len(mins) - 1)] == windows)
                for i in hit.tolist():
                    at = left[i]
                    while at < len(mins) and mins[at] == windows[i]:
                        found.add((int(text[i]), int(members[at])))
                        at += 1
        return found

    def contained(self, raw: list[bytes], percent: int):
        """(text, item, share of the item's shingles in the text) for shares of ``percent`` or more."""
        hashes, bounds = hash_words(raw)
        parts = []
        for i in range(len(raw)):
            words = hashes[bounds[i]:bounds[i + 1]]
            parts.append(shingles(words, self.k) if len(words) < self.k else None)
        # Shingles of all texts in order; those that reach into the next text are left out.
        rows, m = [], multipliers(self.k, 7)
        every = np.full(max(0, len(hashes) - self.k + 1), self.k, _U)
        for j in range(self.k):
            every += hashes[j:len(every) + j] * m[j]
        every = mix(every)
        rows = [part if part is not None else every[bounds[i]:bounds[i + 1] - self.k + 1] for i, part in enumerate(parts)]
        values = np.concatenate(rows)
        if not len(values) or not self.sets:
            return
        ends = np.cumsum([0] + [len(r) for r in rows])
        held: dict[int, np.ndarray] = {}
        for text, item in sorted(self.candidates(values, ends)):
            if text not in held:
                held = {text: np.unique(rows[text])}
            own, wanted = held[text], self.sets[item]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            shared = int((own[at] == wanted).sum())
            if 100 * shared >= percent * len(wanted):
                yield text, item, shared / len(wanted)


def _blocks(benchmark: DataFrame):
    """The benchmark as (ids, texts) in blocks of bounded size, shared with all tasks."""
    benchmark = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_CHARACTERS + 1
    for number in range(n_blocks):
        block = benchmark.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(n_blocks)) == number).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(tuple(zip(*sorted(map(tuple, block), key=repr))) or ((), ()))


def find_contamination(documents: DataFrame, benchmark: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, containment) for every document that holds at least ``percent`` of the ``k``-word shingles
    of a benchmark item."""
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def search_for(block):
        def search(frames):
            items = _Items(*block.value, k)
            for frame in frames:
                docs, rows = frame["doc_id"].tolist(), []
                for first, raw in buffers(frame["text"].tolist()):
                    rows += [(docs[first + text], items.ids[item], share)
                             for text, item, share in items.contained(raw, percent)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "containment"]).astype(
                    {"doc_id": "Int64", "item_id": "Int64", "containment": "float64"})

        return documents.mapInPandas(search, "doc_id long, item_id long, containment double")

    return reduce(DataFrame.unionByName, map(search_for, _blocks(benchmark)))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The documents that contain no benchmark item."""

    def clean_of(block):
        @F.pandas_udf("boolean")
        def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            items = _Items(*block.value, k)
            for texts in batches:
                kept = np.ones(len(texts), bool)
                for first, raw in buffers(texts.tolist()):
                    for text, _, _ in items.contained(raw, percent):
                        kept[first + text] = False
                yield pd.Series(kept)

        return clean(F.col("text").cast("string"))

    for block in _blocks(benchmark):
        documents = documents.where(clean_of(block))
    return documents


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
