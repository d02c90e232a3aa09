"""Exact similarity join of documents by their word n-grams, through prefix trees.

A document is the set of its distinct ``k``-word n-grams, and two documents link when their sets share at least
``percent`` of their union.  All sets are sorted by one global order, rare n-grams first.  Linked sets must then have an
n-gram in common among their first few (the prefix), so prefixes decide who meets; common phrases lie outside the
prefixes of most documents and bring nobody together.

Documents that meet are put into a prefix tree over their sorted sets.  A document looks for partners by walking down
the tree: sets with a common beginning are compared with it once, and a branch is left as soon as too few n-grams
remain on either side to reach the needed overlap, or when all of it is connected with the document already.  No link is
lost: unlike hashing schemes, this join has no chance of a miss.

Defined cases: a null text counts as empty; a document without words has an empty set, links with nothing and keeps its
own id; with fewer than ``k`` words the whole sequence is the only n-gram.  Rows sharing a ``doc_id`` count as copies of
one document when their sets are equal, and all carry its component.  A null ``doc_id`` is linked with nothing.  Other
columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.llm.pools import Groups, similar_groups
from dirkit.llm.tables import written
from dirkit.llm.words import buffers, hash_words, mix, shingles

#: The first bits of an n-gram's hash name its bin.  The bins are ordered by how often they occur.
BIN_BITS = 18

#: One more n-gram must be shared within the prefix for every so many of a set, so chance meetings of long texts end
#: before any texts are compared.
STEP = 25

_U = np.uint64
_REST = _U(64 - BIN_BITS)
_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _sets(texts, k: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for first, raw in buffers(texts):
        hashes, bounds = hash_words(raw)
        yield first, [shingles(hashes[bounds[i]:bounds[i + 1]], k) for i in range(len(raw))]


def bin_ranks(documents: DataFrame, k: int) -> np.ndarray:
    """The place of each bin in the global order.  Its size is fixed by BIN_BITS, whatever the corpus."""

    def count(frames):
        total = np.zeros(1 << BIN_BITS, np.int64)
        for frame in frames:
            for _, sets in _sets(frame["text"].tolist(), k):
                total += np.bincount((np.concatenate(sets) >> _REST).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bin": used, "n": total[used]})

    counts = (documents.select(F.col("text").cast("string")).mapInPandas(count, "bin int, n long")
              .groupBy("bin").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(1 << BIN_BITS, np.int64)
    total[counts["bin"].to_numpy(int)] = counts["n"].to_numpy(np.int64)
    ranks = np.empty(len(total), _U)
    ranks[np.argsort(total, kind="stable")] = np.arange(len(total), dtype=_U)
    return ranks


def in_global_order(grams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The n-grams renumbered so that their numbers follow the global order, and sorted.  No two become equal."""
    return np.sort((ranks[(grams >> _REST).astype(np.int64)] << _REST) | (grams & _U((1 << int(_REST)) - 1)))


def prefix_length(n: int, percent: int) -> int:
    """How many first n-grams of a set of ``n`` hold at least ``1 + n // STEP`` that each linked set shares."""
    return n - -(-percent * n // 100) + 1 + n // STEP


def profiles(documents: DataFrame, ranks: np.ndarray, k: int, percent: int) -> DataFrame:
    """Per document: size, fingerprint and prefix of its set."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def profile(frames):
        for frame in frames:
            for first, sets in _sets(frame["text"].tolist(), k):
                sets = [in_global_order(s, shared.value) for s in sets]
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].iloc[first:first + len(sets)].to_numpy(), "n_shingles": [len(s) for s in sets],
                    "set_a": np.array([mix(s).sum(dtype=_U) for s in sets], _U).view(np.int64),
                    "set_b": np.array([mix(~s).sum(dtype=_U) for s in sets], _U).view(np.int64),
                    "bands": [s[:prefix_length(len(s), percent)].view(np.int64) if len(s) else [] for s in sets]})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(profile, _PROFILE)


class _Node:
    """A run of n-grams that the sets ``low`` to ``high`` have in common after ``depth`` others.  Sets that leave it for
    good are its twigs: their remaining n-grams lie end to end in ``rests``, shorter sets first."""

    def __init__(self, run: np.ndarray, depth: int, low: int, high: int):
        self.run, self.depth, self.low, self.high = run, depth, low, high
        self.children: list[_Node] = []
        self.group = -1

    def add_twigs(self, places: list[int], sets: list[np.ndarray]) -> None:
        self.twigs = np.array(sorted(places, key=lambda i: len(sets[i])), np.int64)
        self.sizes = np.array([len(sets[i]) for i in self.twigs], np.int64)
        depth = self.depth + len(self.run)
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes - depth)]).astype(np.int64)
        self.rests = np.concatenate([*(sets[i][depth:] for i in self.twigs), sets[0][:0]]).astype(np.int64)


class PrefixTree:
    """The sets, which are sorted arrays of small numbers, by their common beginnings."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = np.array(sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes()), np.int64)
        self.sets = [sets[i] for i in self.order]
        sizes = np.array([len(s) for s in self.sets])
        self.nodes = [_Node(self.sets[0][:0], 0, 0, len(sets))]
        for node in self.nodes:
            node.shortest, node.longest = int(sizes[node.low:node.high].min()), int(sizes[node.low:node.high].max())
            at, depth, twigs = node.low, node.depth + len(node.run), []
            while at < node.high:
                end = self._same_until(at, node.high, depth) if len(self.sets[at]) > depth else at + 1
                if end == at + 1:
                    twigs.append(at)
                else:
                    first, last = self.sets[at][depth:], self.sets[end - 1][depth:]
                    shared = min(len(first), len(last))
                    unlike = np.flatnonzero(first[:shared] != last[:shared])
                    node.children.append(_Node(first[:unlike[0] if len(unlike) else shared], depth, at, end))
                at = end
            node.add_twigs(twigs, self.sets)
            self.nodes += node.children

    def _same_until(self, low: int, high: int, depth: int) -> int:
        """The end of the sets from ``low`` on that have the same n-gram at ``depth``."""
        gram, known = self.sets[low][depth], low
        while known + 1 < high:
            middle = (known + high) // 2
            if self.sets[middle][depth] == gram:
                known = middle
            else:
                high = middle
        return known + 1

    def label(self, group_of) -> None:
        """Note for each node the group that all its sets are in, if it is one."""
        for node in reversed(self.nodes):
            groups = {c.group for c in node.children} | {group_of(int(i)) for i in self.order[node.twigs]}
            node.group = groups.pop() if len(groups) == 1 else -1

    def partners(self, query: np.ndarray, has: np.ndarray, percent: int, connected) -> Iterator[int]:
        """The sets that share at least ``percent`` of their union with ``query``, whose members ``has`` marks.  Branches
        of a group that ``connected`` accepts are skipped."""
        n = len(query)
        least, most = -(-percent * n // 100), 100 * n // percent
        todo = [(self.nodes[0], 0)]
        while todo:
            node, overlap = todo.pop()
            if node.longest < least or node.shortest > most or (node.group >= 0 and connected(node.group)):
                continue
            needed = -(-percent * (n + max(node.shortest, least)) // (100 + percent))
            left = n
            if len(node.run):
                if overlap + n - int(np.searchsorted(query, node.run[0])) < needed:
                    continue
                overlap += int(np.count_nonzero(has[node.run]))
                left = n - int(np.searchsorted(query, node.run[-1], "right"))
            if overlap + min(left, min(node.longest, most) - node.depth - len(node.run)) < needed:
                continue
            low, high = np.searchsorted(node.sizes, [least, most + 1])
            if low < high:
                at = node.bounds[low:high + 1]
                marks = np.append(has[node.rests[at[0]:at[-1]]], False)
                shared = np.where(at[:-1] < at[1:], np.add.reduceat(marks, at[:-1] - at[0], dtype=np.int64), 0) + overlap
                sizes = node.sizes[low:high]
                yield from self.order[node.twigs[low:high][100 * shared >= percent * (n + sizes - shared)]].tolist()
            todo += [(child, overlap) for child in node.children]


def join_sets(sets: list[np.ndarray], known: np.ndarray, percent: int) -> np.ndarray:
    """The group of each set (the position of its first member), where sets that share at least ``percent`` of their
    union are linked and those of equal ``known`` are in one group from the start.  The sets are in global order."""
    _, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(numbered.astype(np.int64), np.cumsum([len(s) for s in sets])[:-1])
    groups = Groups(len(sets))
    first: dict = {}
    for i, group in enumerate(known.tolist()):
        groups.join(first.setdefault(group, i), i)
    tree = PrefixTree(sets)
    has = np.zeros(int(numbered.max()) + 1, bool)

    def search(i: int) -> None:
        has[sets[i]] = True
        for j in tree.partners(sets[i], has, percent, lambda group: groups.find(group) == groups.find(i)):
            groups.join(i, j)
        has[sets[i]] = False

    # The first set has most in common with the others.  Once it has found its partners, the largest group needs no
    # search of its own: whoever is outside looks for it.
    search(0)
    tree.label(groups.find)
    found, counts = np.unique([groups.find(i) for i in range(len(sets))], return_counts=True)
    main = int(found[np.argmax(counts)])
    for i in range(1, len(sets)):
        if groups.find(i) != groups.find(main):
            search(i)
    return np.array([groups.find(i) for i in range(len(sets))])


def meetings(classes: DataFrame, percent: int) -> DataFrame:
    """(id, n_shingles, bucket) of the sets that share enough n-grams of their prefixes with others to have a link.

    If a common n-gram of two sets has the places i and j, at most min(m - i, n - j) more are shared from there on.  Of
    those that must lie in both prefixes, at most n // STEP come before it."""
    n = F.col("n_shingles")
    placed = (classes.select("id", "n_shingles", F.posexplode("bands").alias("place", "bucket"))
              .select("id", "n_shingles", "bucket", (n - F.col("place")).alias("left")))
    others = placed.groupBy("bucket").agg(F.count("*").alias("size"), F.max("left").alias("most_left"),
                                          F.min("n_shingles").alias("shortest")).where("size > 1")
    smallest = F.ceil(n * percent / 100)
    needed = (n + F.greatest("shortest", smallest)) * percent / (100 + percent)
    possible = F.least("left", "most_left") + F.floor(n / STEP) >= needed
    met = written(placed.join(others, "bucket").where(possible).select("id", "n_shingles", "bucket"), "join-meetings")
    enough = met.groupBy("id", "n_shingles").agg(F.count("*").alias("shared")).where(F.col("shared") > F.floor(smallest / STEP))
    left = met.join(enough.select("id"), "id", "left_semi")
    return left.join(left.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket")


def joined_groups(documents: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles (the size of its set), component_id (the smallest ``doc_id`` reachable over
    links, its own included)."""
    if k < 1 or not 1 <= percent <= 100:
        raise ValueError("k must be at least 1 and percent from 1 to 100")
    ranks = bin_ranks(documents, k)
    profiled = written(profiles(documents, ranks, k, percent), "join-profiles")
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    return similar_groups(
        profiled, documents, lambda texts: [in_global_order(s, shared.value) for _, sets in _sets(texts, k) for s in sets],
        lambda sets, known: join_sets(sets, known, percent), lambda classes: meetings(classes, percent)).drop("kept")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by sharing 85% of their four-word n-grams."""
    return joined_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), k=4, percent=85)
