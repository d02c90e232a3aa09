"""Remove long strings that already occur earlier in the corpus, byte by byte.

A string of ``length`` bytes (100) that also starts earlier, in a document with a smaller id
or earlier in the same one, is removed wherever it recurs; overlapping strings remove the
union of their bytes.  This is prefix doubling over the positions of all texts: Spark sorts
positions by pairs of ranks, where a rank stands for the bytes that follow, the ranks of the
next round cover longer strings, and positions whose rank is unique leave.

Ranking every position of a large corpus would shuffle many times its size, so the first
round ranks a sample that no repeated string escapes: of each 100-byte string, the position
whose 32-byte rank is smallest.  Equal strings choose equal positions, and neighbouring
strings mostly share theirs; such a run of strings is one row.  The row's pair of ranks covers
32 bytes at the sampled position and the whole run.  Sorting by them settles

* runs that occur as a whole before: all their bytes go;
* runs whose sampled 32 bytes occur nowhere else: nothing in them repeats.

What is left, at the edges of repeated passages, is cut into pieces of eight strings, counted from the
sampled position so that equal strings fall into corresponding pieces, and sorted again: by the rank of the
93 bytes that all strings of a piece share, and of the whole piece.  The last round ranks the 100 bytes of
single strings.  Ranks are 64-bit fingerprints, compared in pairs (128 bits).

Defined cases: a null or empty text has no bytes and loses none.  A null ``doc_id`` counts as
larger than any other.  Rows that repeat a ``doc_id`` count as the same document: equal
strings at equal places are not earlier than each other.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
import zlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dirkit.llm.tables import written
from dirkit.llm.words import buffers, byte_codes, mix, powers

#: Bytes covered by the rank at a sampled position.
FIRST_RANK = 32
#: Strings in a piece, round by round.
PIECES = (8, 1)

_NO_ID = (1 << 63) - 1
_CODES = byte_codes(False)
_U = np.uint64


class _Ranks:
    """Fingerprints of any substring of some texts, laid end to end."""

    def __init__(self, raw: list[bytes]):
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        power, self.inverse = powers(len(self.data))
        self.total = np.zeros(len(self.data) + 1, _U)
        np.cumsum(_CODES[self.data] * power[:len(self.data)], out=self.total[1:])
        self.starts = np.concatenate([[0], np.cumsum([len(r) for r in raw])])

    def of(self, start, end):
        return mix((self.total[end] - self.total[start]) * self.inverse[start])

    def all_of(self, size: int) -> np.ndarray:
        """The rank of ``size`` bytes from every position."""
        count = len(self.data) - size + 1
        return mix((self.total[size:] - self.total[:count]) * self.inverse[:count])


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from ``starts[i]`` on, for all i."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def sampled_runs(ranks: _Ranks, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings that share their sampled position: (text, first start, number of
    starts, distance to the sampled position, rank there, rank of the whole run)."""
    sizes = np.diff(ranks.starts)
    count = np.maximum(sizes - length + 1, 0)
    if not count.any():
        return tuple(np.zeros(0, t) for t in (*[np.int64] * 4, _U, _U))
    at = _spread(ranks.starts[:-1], count)
    first = ranks.all_of(FIRST_RANK)
    bits = _U(len(first).bit_length())
    lowest = ((first >> bits) << bits) | np.arange(len(first), dtype=_U)
    window, width = length - FIRST_RANK + 1, 1
    while 2 * width <= window:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    chosen = (np.minimum(lowest[at], lowest[at + window - width]) & ((_U(1) << bits) - _U(1))).astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), count)
    new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])]))
    start, n = at[new], np.diff(np.concatenate([new, [len(at)]]))
    shape = (n << 32) + chosen[new] - start
    return text[new], start - ranks.starts[text[new]], n, chosen[new] - start, first[chosen[new]], mix(
        ranks.of(start, start + n + length - 1) ^ (shape.astype(_U) * _U(0x9E3779B97F4A7C15)))


def cut_runs(ranks: _Ranks, length: int, size: int, text, lo, n, ahead) -> tuple[np.ndarray, ...]:
    """The same for pieces of up to ``size`` starts of the given runs, whose sampled position is ``ahead`` of
    their first start.  The first rank covers the bytes that all strings of a full piece share."""
    least, most = (ahead - n + 1) // size, ahead // size
    count = most - least + 1
    number = _spread(-most, count)  # pieces in the order of their starts
    text, lo, n, ahead = (np.repeat(x, count) for x in (text, lo, n, ahead))
    sample = lo + ahead
    last_start = sample + number * size
    first, last = np.maximum(lo, last_start - size + 1), np.minimum(lo + n - 1, last_start)
    at = ranks.starts[text]
    shared = ranks.of(at + last_start, at + last_start - size + 1 + length)
    half = (length + size) // 2
    whole = mix(ranks.of(at + first, at + first + half) * _U(3) ^ ranks.of(at + last + length - half, at + last + length))
    shape = ((last - first) * (1 << 20) + sample - first).astype(_U)
    return text, first, last - first + 1, sample - first, shared, mix(whole ^ shape * _U(0x9E3779B97F4A7C15))


def _rows(frame: pd.DataFrame, found) -> pd.DataFrame:
    """The rows that ``found`` yields for the frame's texts, those that repeat an earlier row
    of the same frame marked as known already.  They need no comparison any more, so the
    copies of a very common string are settled where they are read."""
    ids, parts = frame["doc"].to_numpy(np.int64), []
    texts = frame["text"].tolist()
    for first, raw in buffers(texts):
        tags = np.array([zlib.crc32(r) for r in raw], np.int64)
        text, lo, n, ahead, rank, pair = found(_Ranks(raw), first)
        parts.append((ids[first + text], tags[text], lo, n, ahead, rank.view(np.int64), pair.view(np.int64)))
    doc, tag, lo, n, ahead, rank, pair = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((lo, doc, pair, rank))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (rank[order][1:] != rank[order][:-1]) | (pair[order][1:] != pair[order][:-1])
    leader = order[np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))]
    known = np.zeros(len(order), bool)
    known[order] = (doc[order] != doc[leader]) | (lo[order] != lo[leader])
    rank = np.where(known, mix(np.arange(len(rank), dtype=_U) + doc.view(_U) * _U(3)).view(np.int64), rank)
    return pd.DataFrame({"doc": doc, "tag": tag, "lo": lo, "n": n, "ahead": ahead, "rank": rank, "pair": pair, "known": known})


_ROW = "doc long, tag long, lo int, n int, ahead int, rank long, pair long, known boolean"


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """(doc, tag, lo, n): in the text with CRC-32 ``tag`` of document ``doc``, the strings that
    start at ``lo`` and the next ``n - 1`` bytes occur earlier."""
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
                             F.col("text").cast("string").alias("text"))

    def sample(frames):
        for frame in frames:
            if len(frame):
                yield _rows(frame, lambda ranks, first: sampled_runs(ranks, length))

    def pieces_of(size):
        def cut(frames):
            for frame in frames:
                opened = frame["open"].tolist()

                def pieces(ranks, first):
                    runs = [(i, r["lo"], r["n"], r["ahead"]) for i in range(len(ranks.starts) - 1) for r in opened[first + i]]
                    return cut_runs(ranks, length, size, *np.array(runs, np.int64).reshape(-1, 4).T)

                if len(frame):
                    yield _rows(frame, pieces)

        return cut

    rounds = [_settled(texts.mapInPandas(sample, _ROW), "repeated-runs")]
    tagged = texts.withColumn("tag", F.crc32(F.encode("text", "UTF-8")))
    for size in PIECES:
        opened = (rounds[-1].where("not earlier").groupBy("doc", "tag")
                  .agg(F.collect_list(F.struct("lo", "n", "ahead")).alias("open")))
        rounds.append(_settled(tagged.join(opened, ["doc", "tag"]).mapInPandas(pieces_of(size), _ROW), "repeated-pieces"))
    return reduce(DataFrame.unionByName, rounds).where("earlier").select("doc", "tag", "lo", "n")


def _settled(rows: DataFrame, label: str) -> DataFrame:
    """The rows that occur earlier as a whole (``earlier``) and those that may in part: their first rank occurs
    with another second one.  Rows are sorted once, by both ranks and position."""
    same_pair = Window.partitionBy("rank", "pair").orderBy("doc", "lo")
    same_rank = (Window.partitionBy("rank").orderBy("pair", "doc", "lo")
                 .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    place = F.struct("doc", "lo")
    return written(
        rows.withColumn("earlier", F.col("known") | (place > F.first(place).over(same_pair)))
        .withColumn("open", ~F.col("earlier") & (F.first("pair").over(same_rank) != F.last("pair").over(same_rank)))
        .where("earlier or open").select("doc", "tag", "lo", "n", "ahead", "earlier"), label)


def remove_repeated_strings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and the SHA-256 of
    the bytes that remain (kept_sha256), with those bytes as ``kept``."""

    def remove(frames):
        for frame in frames:
            rows = []
            for doc_id, text, spans in zip(frame["doc_id"].tolist(), frame["text"].tolist(), frame["spans"].tolist()):
                raw = (text or "").encode("utf-8", "surrogatepass")
                kept, end, n_spans, removed = [], 0, 0, 0
                if spans is not None and len(spans):
                    lo, n = np.array([(s["lo"], s["n"]) for s in spans], np.int64).T
                    order = np.argsort(lo, kind="stable")
                    lo, ends = lo[order], np.maximum.accumulate((lo + n + length - 1)[order])
                    new = np.flatnonzero(np.concatenate([[True], lo[1:] > ends[:-1]]))
                    for start, stop in zip(lo[new].tolist(), ends[np.append(new[1:], len(lo)) - 1].tolist()):
                        kept.append(raw[end:start])
                        removed += stop - start
                        n_spans, end = n_spans + 1, stop
                kept = b"".join([*kept, raw[end:]])
                rows.append((doc_id, len(raw), removed, n_spans, hashlib.sha256(kept).hexdigest(), kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                               ).astype({"doc_id": "Int64"})

    spans = (repeated_spans(documents, length).groupBy("doc", "tag")
             .agg(F.collect_list(F.struct("lo", "n")).alias("spans")))
    keyed = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                             F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
                             F.crc32(F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")).alias("tag"))
    return keyed.join(spans, ["doc", "tag"], "left").select("doc_id", "text", "spans").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_strings(documents).drop("kept")
