import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from corpus import documents, empty, words

from dirkit.llm import near_duplicates, ngram_join, pools, repeated_strings


def shingles(text, k):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + k]) for i in range(max(1, len(found) - k + 1))} if found else set()


def brute_groups(rows, k, percent):
    sets = [(i, shingles(t, k)) for i, t in rows if i is not None]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return group


def groups_of(frame):
    return {r["doc_id"]: r["component_id"] for r in frame.collect() if r["doc_id"] is not None}


def edited_copies(n, seed=3):
    """Copies of one text with up to a fifth of the words changed."""
    rng, base = random.Random(seed), words(100, seed)
    for i in range(n):
        text = list(base)
        for _ in range(rng.randrange(8)):
            text[rng.randrange(100)] = f"edit{rng.randrange(50)}"
        yield 100 + i, " ".join(text)


def test_near_duplicates_equal_brute_force(spark):
    docs = documents(spark, edited_copies(30))
    got = groups_of(near_duplicates.near_duplicate_groups(docs, 3, 85))
    assert got == brute_groups([(r["doc_id"], r["text"]) for r in docs.collect()], 3, 85)


def test_pools_in_many_chunks_lose_no_link(spark, monkeypatch):
    docs = documents(spark, edited_copies(30, 5))
    want = groups_of(near_duplicates.near_duplicate_groups(docs, 3, 85))
    monkeypatch.setattr(pools, "CHUNK_SHINGLES", 600)
    assert groups_of(near_duplicates.near_duplicate_groups(docs, 3, 85)) == want


def test_prefix_tree_join_equals_brute_force(spark, monkeypatch):
    docs = documents(spark, [*edited_copies(40), *((300 + i, " ".join(words(3 + i % 4, i % 7))) for i in range(30))])
    want = brute_groups([(r["doc_id"], r["text"]) for r in docs.collect()], 4, 85)
    assert groups_of(ngram_join.joined_groups(docs, 4, 85)) == want
    monkeypatch.setattr(pools, "CHUNK_SHINGLES", 600)
    assert groups_of(ngram_join.joined_groups(docs, 4, 85)) == want
    assert ngram_join.joined_groups(empty(spark)).isEmpty()


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_prefix_tree_finds_all_partners(percent):
    rng = random.Random(percent)
    sets = []
    for _ in range(150):
        base = sets[rng.randrange(len(sets))].tolist() if sets and rng.random() < 0.8 else range(rng.randrange(40))
        changed = set(base) ^ {rng.randrange(60) for _ in range(rng.randrange(5))} or {1}
        sets.append(np.array(sorted(changed), np.int64))
    tree = ngram_join.PrefixTree(sets)
    for query in sets:
        has = np.isin(np.arange(60), query)
        found = sorted(tree.partners(query, has, percent, lambda group: False))
        assert found == [j for j, s in enumerate(sets)
                         if 100 * len(np.intersect1d(s, query)) >= percent * len(np.union1d(s, query))]


def test_different_texts_of_one_id_all_stay(spark):
    rows = [(1, " ".join(words(50, s))) for s in (1, 2, 3, 3)] + [(2, " ".join(words(50, 2)))]
    kept = near_duplicates.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted({r for r in rows if r[0] == 1})


def test_one_document_of_each_group_stays(spark):
    kept = near_duplicates.keep_one_per_group(documents(spark))
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 3, 6, 7, 8, 10]
    assert near_duplicates.keep_one_per_group(empty(spark)).isEmpty()


def brute_repeats(rows, length):
    seen, out = {}, {}
    for i, text in sorted({(i, t or "") for i, t in rows}):
        raw = text.encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - length + 1):
            if seen.setdefault(raw[p:p + length], (i, p)) != (i, p):
                gone[p:p + length] = b"\1" * length
        out[i] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                  hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest())
    return out


def test_repeated_strings_equal_brute_force(spark):
    shared = " ".join(words(60, 9))
    docs = documents(spark, [*edited_copies(12), (50, "é" * 150), (51, "ab" * 200), (52, "x" + "é" * 120),
                             (53, f"start {shared} end"), (54, f"other {shared[3:]}")]).where("doc_id is not null")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"])
           for r in repeated_strings.remove_repeated_strings(docs).collect()}
    assert got == brute_repeats([(r["doc_id"], r["text"]) for r in docs.collect()], 100)
    assert repeated_strings.remove_repeated_strings(empty(spark)).isEmpty()
