"""Near-duplicate documents: min-max hashing, then exact confirmation on full sets.

A document is the set of its distinct ``k``-word shingles.  Under each of a set of
random permutations both the smallest and the largest value are kept, so every
permutation gives two signature values and half the hash evaluations suffice.
Bands of the signature are the candidate buckets.

Documents that meet in a bucket are compared on their full shingle sets by :mod:`dirkit.llm.pools`.

Defined cases: a null text counts as empty; a document without words has an empty
set, links with nothing and keeps its own id; with fewer than ``k`` words the
whole sequence is the only shingle.  Rows sharing a ``doc_id`` count as copies of
one document when their sets are equal, and all carry its component.  A null
``doc_id`` is linked with nothing.  Other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.llm.pools import Groups, similar_groups
from dirkit.llm.tables import written
from dirkit.llm.words import buffers, hash_words, mix, multipliers, shingles

#: Signature values per band.
BAND_ROWS = 6
#: Chance that a pair exactly at the threshold shares no band.
MISS = 1e-6

_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def band_count(percent: int, rows: int = BAND_ROWS) -> int:
    """Bands needed for pairs of ``percent`` similarity to be missed with chance MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** rows))


def min_max_bands(words: np.ndarray, bounds: np.ndarray, bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """Band keys, one row per text, of the concatenated non-empty shingle sets that
    begin at ``bounds``.  Each permutation gives its minimum and its maximum."""
    values = bands * rows
    signature = np.empty((len(bounds), values), np.uint64)
    for p, m in enumerate(multipliers((values + 1) // 2, 11)):
        permuted = (words ^ (m >> np.uint64(7))) * m
        signature[:, 2 * p] = np.minimum.reduceat(permuted, bounds)
        if 2 * p + 1 < values:
            signature[:, 2 * p + 1] = np.maximum.reduceat(permuted, bounds)
    # The two ends of one permutation go to different bands.
    spread = np.concatenate([signature[:, 0::2], np.roll(signature[:, 1::2], 1, axis=1)], axis=1)
    keys = np.zeros((len(bounds), bands), np.uint64)
    for r, m in enumerate(multipliers(rows, 13)):
        keys = mix(keys ^ (spread[:, r * bands:(r + 1) * bands] * m))
    return mix(keys + np.arange(1, bands + 1, dtype=np.uint64))


def _sets(texts, k: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for first, raw in buffers(texts):
        hashes, bounds = hash_words(raw)
        yield first, [shingles(hashes[bounds[i]:bounds[i + 1]], k) for i in range(len(raw))]


def profiles(documents: DataFrame, k: int, percent: int) -> DataFrame:
    """Per document: size and 128-bit fingerprint of its shingle set, and its band keys."""
    bands = band_count(percent)

    def profile(frames):
        for frame in frames:
            ids = frame["doc_id"]
            for first, sets in _sets(frame["text"].tolist(), k):
                n = np.array([len(s) for s in sets])
                full = np.flatnonzero(n)
                a, b = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
                keys: list = [[]] * len(sets)
                if len(full):
                    joined = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(n[full])[:-1]])
                    a[full] = np.add.reduceat(mix(joined), starts)
                    b[full] = np.add.reduceat(mix(~joined), starts)
                    for i, row in zip(full, min_max_bands(joined, starts, bands).view(np.int64)):
                        keys[i] = row
                yield pd.DataFrame({"doc_id": ids.iloc[first:first + len(sets)].to_numpy(), "n_shingles": n,
                                    "set_a": a.view(np.int64), "set_b": b.view(np.int64), "bands": keys})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(profile, _PROFILE)


def link_sets(sets: list[np.ndarray], known: np.ndarray, percent: int) -> np.ndarray:
    """The group of each set (the position of its first member), where sets of at
    least ``percent`` similarity are linked and those of equal ``known`` are in one
    group from the start.  Exact: a set is counted against all others unless its
    group already holds all of them."""
    n = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), n)
    joined = np.concatenate(sets)
    order = np.argsort(joined, kind="stable")
    ranked, owner = joined[order], owner[order]
    groups = Groups(len(sets))
    for same in pd.Series(np.arange(len(sets))).groupby(known).groups.values():
        for i in same[1:]:
            groups.join(same[0], i)
    labels = np.array([groups.find(i) for i in range(len(sets))])
    # The first set is a pool's pivot.  After it, members of the largest group need
    # no search of their own: whoever is outside looks for them.
    main = None
    for i in range(len(sets)):
        if i and main is None:
            found, counts = np.unique(labels, return_counts=True)
            main = found[np.argmax(counts)]
        if i and groups.find(i) == groups.find(main):
            continue
        left = np.searchsorted(ranked, sets[i], "left")
        size = np.searchsorted(ranked, sets[i], "right") - left
        ends = np.cumsum(size)
        shared = np.bincount(owner[np.repeat(left - ends + size, size) + np.arange(ends[-1])], minlength=len(sets))
        for j in np.flatnonzero(100 * shared >= percent * (n[i] + n - shared)):
            groups.join(i, int(j))
        if not i:
            labels = np.array([groups.find(j) for j in range(len(sets))])
    return np.array([groups.find(i) for i in range(len(sets))])


def near_duplicate_groups(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Per document (doc_id, n_shingles, component_id, kept): documents whose shingle
    sets share at least ``percent`` of their union are linked, and ``component_id`` is
    the smallest ``doc_id`` reachable over links."""
    profiled = written(profiles(documents, k, percent), "near-profiles")
    return similar_groups(profiled, documents, lambda texts: [s for _, sets in _sets(texts, k) for s in sets],
                          lambda sets, known: link_sets(sets, known, percent))


def keep_one_per_group(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near duplicates: one row of each group stays, the one
    with the smallest ``doc_id``.  If that id occurs with several texts, each of them stays
    once.  Rows with a null ``doc_id`` stay."""
    kept = near_duplicate_groups(documents, k, percent).where("kept").select("doc_id").distinct()
    first = documents.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return first.select(*documents.columns).unionByName(documents.where("doc_id is null"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(documents, k=3, percent=85)
