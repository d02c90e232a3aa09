"""Pack tokenised documents into few training sequences of bounded length.

Longer documents are cut into pieces of the full length, the first piece being the
remainder.  Pieces are then packed by linear grouping:

1. large lengths are ranked, cut into groups of equal cardinality and rounded up to
   the longest length of their group, which leaves few distinct sizes;
2. the best mix of configurations (multisets of those sizes that fit one sequence) is
   found by linear programming with column generation;
3. actual pieces take the places of the rounded sizes, unless rounding wastes too much there;
4. small pieces, and large ones left over by rounding the mix to whole sequences, go
   best-fit into the fullest sequence that still holds them.

All this needs only how many pieces there are of each length, at most one number per
length up to the capacity, whatever the size of the corpus.  The plan comes out as runs
("pieces 500 to 900 of length 310 start at 700 in sequences 1200 to 1600"), and a piece
finds its place by its rank within its length, which Spark counts in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dirkit.llm.tables import written

#: Groups that large lengths are rounded into.
SIZE_GROUPS = 32
#: Pieces longer than this share of a sequence are large.
LARGE_SHARE = 0.34
#: A configuration's places are taken by actual pieces only if they leave at most TIGHT_ROOM
#: tokens, or at least SMALL_ROOM of a sequence, which small pieces can fill.
TIGHT_ROOM = 1
SMALL_ROOM = 0.1
#: The split pattern and the end-of-document id of the byte-level vocabulary.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_ID = 2
#: White-space characters in a row from which the split pattern may exhaust tiktoken's stack.
LONG_SPACE = 10_000
#: Pieces of one length are ranked in this many independent shares, so that no length
#: gathers in one task.
RANK_SHARES = 512


@lru_cache(maxsize=2)
def _encoder(vocabulary: str):
    """A function from a text to its ids by the byte-level vocabulary file (tokenizers JSON).  The merges are run by
    tiktoken, which gives the same ids several times faster.  Texts with an added token of the file, which has an id
    of its own, or with a very long run of white space go to tokenizers."""
    import json

    import tiktoken
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    with open(vocabulary, encoding="utf-8") as f:
        content = json.load(f)
    entries = content["model"]["vocab"]
    # The file spells bytes as printable characters: themselves, or from U+0100 on in byte order.
    plain = {ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
    spelled = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - plain))}
    ranks = {bytes(spelled[c] for c in token): i for token, i in entries.items() if all(c in spelled for c in token)}
    special = [t for t, i in ranks.items() if t.startswith(b"<|") and t.endswith(b"|>")]
    for token in special:
        del ranks[token]
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    whole = Tokenizer.from_file(vocabulary)
    added = [t["content"] for t in content.get("added_tokens") or []]
    long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        if any(t in text for t in added) or len(text) >= LONG_SPACE and long_space.search(text):
            return whole.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def cut_pieces(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones, after the remainder."""
    first = length % capacity or min(length, capacity)
    return [(0, first)] + [(s, capacity) for s in range(first, length, capacity)]


def tokenised_pieces(documents: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Per piece: doc_id, piece, start, length and the CRC-32 of its ids as little-endian
    unsigned 32-bit numbers."""

    def encode(frames):
        ids_of = _encoder(vocabulary)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"].tolist(), frame["text"].tolist()):
                ids = np.array([*ids_of(text or ""), END_ID], "<u4")
                rows += [(doc_id, i, start, n, zlib.crc32(ids[start:start + n].tobytes()))
                         for i, (start, n) in enumerate(cut_pieces(len(ids), capacity))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_configurations(sizes: list[int], demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """(how often each size occurs, how many sequences) of an optimal fractional packing:
    the cutting-stock linear program, solved by column generation."""
    m = len(sizes)
    columns = np.diag([float(capacity // s) for s in sizes])
    amounts = demand / np.diag(columns)
    for _ in range(60 * m):
        inverse = np.linalg.inv(columns)
        prices = inverse.sum(axis=0)
        # The most valuable filling of one sequence, by dynamic programming over its length.
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(min(sizes), capacity + 1):
            value[room], last[room] = value[room - 1], -1
            options = [(value[room - s] + p, i) for i, (s, p) in enumerate(zip(sizes, prices)) if s <= room]
            top, i = max(options)
            if top > value[room] + 1e-12:
                value[room], last[room] = top, i
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(m), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                column[last[room]] += 1
                room -= sizes[last[room]]
        step = inverse @ column
        ratios = np.where(step > 1e-9, amounts / np.where(step > 1e-9, step, 1), np.inf)
        leaving = int(np.argmin(ratios))
        amounts = np.maximum(amounts - ratios[leaving] * step, 0)
        amounts[leaving] = ratios[leaving]
        columns[:, leaving] = column
    return [(columns[:, j].astype(int), amounts[j]) for j in range(m)]


class PackingPlan:
    """Where the pieces of each length go, as runs of equal treatment.

    A run says: pieces ``rank .. rank + count - 1`` of ``length`` lie at ``offset`` in
    sequences ``sequence .. sequence + count - 1``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.left = {n: c for n, c in counts.items() if c}
        self.used: dict[int, int] = defaultdict(int)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, count)
        self._pack_large()
        for length in sorted(self.left, reverse=True):
            self._best_fit(length, self.left[length])

    def _place(self, length: int, count: int, first: int, room: int) -> None:
        self.runs.append((length, self.used[length], count, first, self.capacity - room))
        self.used[length] += count

    def _new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def _pack_large(self) -> None:
        large = sorted((n for n in self.left if n > self.capacity * LARGE_SHARE), reverse=True)
        total = sum(self.left[n] for n in large)
        if not total:
            return
        # Equal cardinality: each group holds the next total / SIZE_GROUPS pieces, longest first.
        groups: list[list[list[int]]] = []
        room = 0
        share = -(-total // SIZE_GROUPS)
        for n in large:
            count = self.left[n]
            while count:
                if not room:
                    groups.append([])
                    room = share
                take = min(count, room)
                groups[-1].append([n, take])
                count, room = count - take, room - take
        merged: dict[int, list[list[int]]] = defaultdict(list)  # groups that round to the same size are one
        for group in groups:
            merged[group[0][0]] += group
        sizes = list(merged)
        demand = np.array([sum(c for _, c in merged[s]) for s in sizes], float)
        for column, amount in best_configurations(sizes, demand, self.capacity):
            self._fill([merged[s] for s, k in zip(sizes, column) for _ in range(k)], int(amount + 1e-6))

    def _fill(self, slots: list[list[list[int]]], count: int) -> None:
        """Put actual pieces into ``count`` sequences of one configuration."""
        while count and slots:
            heads = []
            for slot in slots:
                while slot and not slot[0][1]:
                    slot.pop(0)
                if not slot:
                    return
                heads.append(slot[0])
            step = min(count, *(h[1] // sum(h is g for g in heads) for h in heads))
            if not step:  # one piece of a length is left, wanted twice: it waits for the best-fit
                return
            count -= step
            for head in heads:
                head[1] -= step
            rest = self.capacity - sum(h[0] for h in heads)
            if TIGHT_ROOM < rest < self.capacity * SMALL_ROOM:
                continue  # too much lost to rounding: the best-fit will do better
            first, room = self._new(step), self.capacity
            for head in heads:
                self._place(head[0], step, first, room)
                room -= head[0]
                self.left[head[0]] -= step
            self.open[room].append((first, step))

    def _best_fit(self, length: int, count: int) -> None:
        while count:
            room = next((r for r in range(length, self.capacity + 1) if self.open.get(r)), None)
            if room is None:
                each = self.capacity // length
                full, rest = divmod(count, each)
                for n, times in ((full, each), (1, rest)):
                    if n and times:
                        first = self._new(n)
                        for i in range(times):
                            self._place(length, n, first, self.capacity - i * length)
                        self.open[self.capacity - times * length].append((first, n))
                return
            first, there = self.open[room].pop()
            take = min(count, there)
            self._place(length, take, first, room)
            self.open[room - length].append((first, take))
            if there > take:
                self.open[room].append((first + take, there - take))
            count -= take


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = 1024) -> DataFrame:
    """Per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``vocabulary`` is the path of the tokenizer file on every machine; by default the
    byte-level one in the folder that the environment names in TOKENIZER_DIR.  A null or
    empty text has the end-of-document id alone.  Rows with equal or null ``doc_id`` are
    packed each on its own, and other columns are not read.  No documents give no rows.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = written(tokenised_pieces(documents, vocabulary, capacity), "pieces")
    # A length may be very common: ranks are counted in shares of it, which follow one another.
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_SHARES)))
    sizes = shared.groupBy("length", "share").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = sizes.select("length", "share", (F.sum("n").over(
        Window.partitionBy("length").orderBy("share")) - F.col("n")).alias("before"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (shared.withColumn("rank", F.row_number().over(within) - 1).join(before, ["length", "share"])
              .select(*pieces.columns, (F.col("rank") + F.col("before")).alias("rank")))
    runs = np.array(sorted(PackingPlan(counts, capacity).runs), np.int64).reshape(-1, 5)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    def place(frames):
        for frame in frames:
            length, rank = frame["length"].to_numpy(), frame.pop("rank").to_numpy()
            run = runs[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            frame["sequence_id"] = run[:, 3] + rank - run[:, 1]
            frame["offset"] = run[:, 4]
            yield frame.astype({"doc_id": "Int64"})

    return ranked.mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
