"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

Every anchor is compared with every row.  Anchors and rows are dealt into groups of bounded size, and each pair of
groups is one task's tile: its scores are the product of two integer matrices, multiplied by Strassen's recursion with
odd edges padded by zeros.  A tile keeps only the best few rows of each anchor, and those of all tiles are merged
afterwards.  A first pass finds the positives, multiplying rows of equal labels only; a second finds, for each positive,
the best negatives inside its window of scores.

Rows with the same label and vector differ in nothing but their id, so a tile compares only the first few of them,
however many copies there are.

Defined cases: rows with a null ``vec_id`` or label, a null vector or a component that is null, infinite or NaN take no
part.  Of rows that share a ``vec_id``, the one with the least label and vector counts.  Shorter vectors count as if filled up with zeros.  Components are scaled and rounded
down to integers; sums beyond 64 bits wrap around.  Equal scores are ordered by ``vec_id``.  Other columns are not read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dirkit.llm.tables import written

#: Most anchors and most rows of a tile, and rows that are worth a task of their own.
ANCHORS, ROWS, TASK_ROWS = 1 << 15, 1 << 18, 1 << 13
#: Anchors and rows multiplied at a time.
BLOCK = 1 << 11
#: Matrices of no more than so many rows or columns are multiplied directly.
LEAF = 32

_I = np.int64


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product; by floating-point hardware where every sum stays below 2**53."""
    top = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0))
    if top * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(_I)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two int64 matrices by Strassen's seven products of quarters."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return _direct(a, b)
    if m % 2 or k % 2 or n % 2:
        return multiply(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))), leaf)[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.zeros((2 * m, 2 * n), _I)
    c11, c12, c21, c22 = out[:m, :n], out[:m, n:], out[m:, :n], out[m:, n:]
    for left, right, added, taken in (
            (a11 + a22, b11 + b22, (c11, c22), ()), (a21 + a22, b11, (c21,), (c22,)), (a11, b12 - b22, (c12, c22), ()),
            (a22, b21 - b11, (c11, c21), ()), (a11 + a12, b22, (c12,), (c11,)), (a21 - a11, b11 + b12, (c22,), ()),
            (a12 - a22, b21 + b22, (c11,), ())):
        product = multiply(left, right, leaf)
        for quarter in added:
            quarter += product
        for quarter in taken:
            quarter -= product
    return out


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The best ``k`` of each owner among ``found``, columns (owner, score, id): high scores first, then low ids.  What
    it returns can be merged with other finds and cut again."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    owner = found[:, 0]
    place = np.arange(len(found)) - np.searchsorted(owner, owner)
    return found[place < k]


class _Tile:
    """One side of a tile: ids, labels and vectors, in order of ids."""

    def __init__(self, table: pa.Table, width: int, copies: int | None = None):
        ids, labels = (table[c].to_numpy() for c in ("vec_id", "label"))
        vectors = table["vector"].combine_chunks()
        sizes = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, _I)
        filled = np.zeros((len(ids), width), _I)
        filled[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
        order = np.argsort(ids, kind="stable")
        repeated = np.flatnonzero(np.diff(ids[order], append=np.nan) == 0)
        if len(repeated):
            again = np.isin(ids, ids[order[repeated]])
            least: dict = {}
            for i in np.flatnonzero(again).tolist():
                row = labels[i], filled[i].tolist(), i
                least[ids[i]] = min(least.get(ids[i], row), row)
            order = order[np.isin(order, [i for *_, i in least.values()]) | ~again[order]]
        if copies and len(ids):
            keys = np.column_stack([labels, filled])[order]
            _, same = np.unique(np.ascontiguousarray(keys).view(f"V{8 * keys.shape[1]}"), return_inverse=True)
            by_class = np.argsort(same.ravel(), kind="stable")
            ranked = same.ravel()[by_class]
            order = order[np.sort(by_class[np.arange(len(ranked)) - np.searchsorted(ranked, ranked) < copies])]
        self.ids, self.labels, self.vectors = ids[order], labels[order], filled[order]


def _width(*tables: pa.Table) -> int:
    return max((int(np.diff(c.offsets.to_numpy()).max(initial=0)) for t in tables for c in t["vector"].chunks), default=0)


def _blocks(n: int):
    return (slice(at, at + BLOCK) for at in range(0, n, BLOCK))


def _tile_positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """(anchor_id, id, score): the best ``k`` rows of each anchor's own label."""
    width = _width(anchors, rows)
    left, right = _Tile(anchors, width), _Tile(rows, width, k + 1)
    best = np.zeros((0, 3), _I)
    for label in np.unique(left.labels):
        mine, theirs = np.flatnonzero(left.labels == label), np.flatnonzero(right.labels == label)
        for i in _blocks(len(mine)):
            heap = np.zeros((0, 3), _I)
            for j in _blocks(len(theirs)):
                a, b = mine[i], theirs[j]
                scores = multiply(left.vectors[a], right.vectors[b].T)
                other = left.ids[a][:, None] != right.ids[b]
                if len(b) > k + 1:
                    # With the anchor itself left out, the best k are among the best k + 1.
                    other &= scores >= np.partition(scores, len(b) - k - 1, axis=1)[:, len(b) - k - 1, None]
                at, to = np.nonzero(other)
                heap = _best(np.concatenate([heap, np.column_stack([left.ids[a][at], scores[at, to], right.ids[b][to]])]), k)
            best = np.concatenate([best, heap])
    return pa.table({"anchor_id": best[:, 0], "id": best[:, 2], "score": best[:, 1]})


def _tile_negatives(anchors: pa.Table, rows: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """(anchor_id, place, id, score): for each positive, named by its place, the best ``k`` rows of other labels in its
    window of scores."""
    width = _width(anchors, rows)
    left, right = _Tile(anchors, width), _Tile(rows, width, k)
    positives = dict(zip(anchors["vec_id"].to_pylist(), anchors["scores"].to_pylist()))
    most = max(map(len, positives.values()), default=0)
    # An empty window stands for a missing positive.
    floor, ceiling = np.full((len(left.ids), most), 1, _I), np.zeros((len(left.ids), most), _I)
    for i, anchor in enumerate(left.ids.tolist()):
        for place, score in enumerate(positives[anchor]):
            floor[i, place], ceiling[i, place] = -(-low * score // 100), high * score // 100
    found = np.zeros((0, 3), _I)
    for i in _blocks(len(left.ids)):
        heap = np.zeros((0, 3), _I)
        for j in _blocks(len(right.ids)):
            scores = multiply(left.vectors[i], right.vectors[j].T)
            near = (scores >= floor[i].min(axis=1)[:, None]) & (scores <= ceiling[i].max(axis=1)[:, None])
            at, to = np.nonzero(near & (left.labels[i][:, None] != right.labels[j]))
            hits = scores[at, to]
            for place in range(most):
                inside = (hits >= floor[i][at, place]) & (hits <= ceiling[i][at, place])
                owner = (at[inside] + i.start) * most + place
                heap = _best(np.concatenate([heap, np.column_stack([owner, hits[inside], right.ids[j][to[inside]]])]), k)
        found = np.concatenate([found, heap])
    owner, place = np.divmod(found[:, 0], max(most, 1))
    return pa.table({"anchor_id": left.ids[owner], "place": place, "id": found[:, 2], "score": found[:, 1]})


def _ranked(found: DataFrame, owner: list[str], k: int) -> DataFrame:
    """The best ``k`` finds of all tiles per owner, with their rank."""
    order = Window.partitionBy(*owner).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _usable(rows: DataFrame, scale: int) -> DataFrame:
    x = F.col("embedding").cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(math.inf)))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    F.transform(x, lambda v: F.floor(v * scale)).alias("vector")))


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100, scale: int = 256) -> DataFrame:
    """For every row of ``rows`` (vec_id, label, embedding) that the condition ``anchors`` picks: its best ``positives``
    rows of the same label, each with the best ``negatives`` rows of other labels that score ``low`` to ``high`` percent
    of that positive's score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score."""
    if positives < 1 or negatives < 1:
        raise ValueError("positives and negatives must be at least 1")
    usable = _usable(rows, scale)
    picked = written(_usable(rows.where(anchors), scale).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r"))
                     .select("vec_id", "r.label", "r.vector"), "negatives-anchors")
    total = rows.count()
    across = math.ceil(max(picked.count(), 1) / ANCHORS)
    spread = min(math.ceil(total / TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    down = max(math.ceil(total / ROWS), spread, 1)

    def dealt(df: DataFrame, mine: str, groups: int, other: str, copies: int) -> DataFrame:
        """``df`` in ``groups`` groups, each sent to all ``copies`` groups of the other side."""
        return (df.withColumn(mine, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def tiles(of: DataFrame, solve, schema: str) -> DataFrame:
        return (dealt(of, "across", across, "down", down).groupBy("across", "down")
                .cogroup(dealt(usable, "down", down, "across", across).groupBy("across", "down"))
                .applyInArrow(solve, schema))

    near = _ranked(tiles(picked, lambda a, r: _tile_positives(a, r, positives), "anchor_id long, id long, score long"),
                   ["anchor_id"], positives)
    near = written(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                               (F.col("rank") - 1).alias("place")), "negatives-positives")
    scores = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("s"))
    windows = picked.join(scores.select(F.col("anchor_id").alias("vec_id"), F.col("s.positive_score").alias("scores")), "vec_id")
    hard = _ranked(tiles(windows, lambda a, r: _tile_negatives(a, r, negatives, low, high),
                         "anchor_id long, place long, id long, score long"), ["anchor_id", "place"], negatives)
    return hard.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
