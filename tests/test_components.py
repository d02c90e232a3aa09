"""Connected groups over (node, key) links against a union-find on the driver,
and the NULL-spreading left join against a plain left join."""

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from dirkit.operators import ranking
from dirkit.operators.matching import connected_groups
from dirkit.operators.sizing import left_join_spreading_nulls
from dirkit.sources.storage import checkpoint_root


def union_find_groups(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_key = {}
    for node, key in links:
        find(node)
        if key in first_of_key:
            a, b = find(node), find(first_of_key[key])
            parent[max(a, b)] = min(a, b)
        else:
            first_of_key[key] = node
    return {n: find(n) for n in parent}


def spark_groups(spark, links):
    df = spark.createDataFrame(links, "node long, key string")
    return {r.node: r.group_id for r in connected_groups(df, "node", "key").collect()}


def test_long_chain_needs_few_rounds(spark):
    # Node i shares key k{i} with node i+1: one component of 200 nodes whose
    # smallest id sits at the far end.  Plain label propagation would need
    # about 200 rounds; with pointer jumping far fewer are enough.
    n = 200
    links = [(i, f"k{i}") for i in range(n - 1)] + [(i + 1, f"k{i}") for i in range(n - 1)]
    got = spark_groups(spark, links)
    assert got == {i: 0 for i in range(n)}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs_match_union_find(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(300), f"k{rng.randrange(250)}") for _ in range(400)]
    links += [(7, "solo")]   # a key with one node only
    assert spark_groups(spark, links) == union_find_groups(links)


def test_round_folders_are_removed(spark):
    root = os.path.join(checkpoint_root(spark).replace("file:", ""), "dirkit")
    before = set(glob.glob(os.path.join(root, "cc-*")))
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b")]
    got = spark_groups(spark, links)
    assert got == {1: 1, 2: 1, 3: 1}
    # Only the final labels stay: the result is read from them.
    assert len(set(glob.glob(os.path.join(root, "cc-*"))) - before) == 1


def test_null_keys_spread_and_match_nothing(spark):
    left = spark.createDataFrame([(i, None if i % 3 else i % 7) for i in range(300)], "id long, k long")
    right = spark.createDataFrame([(k, f"v{k}") for k in range(7)] + [(None, "null key")], "k long, v string")
    got = left_join_spreading_nulls(left, right, "k", spread_by="id")
    want = left.join(right, "k", "left")
    assert sorted(map(tuple, got.select("id", "k", "v").collect())) == \
        sorted(map(tuple, want.select("id", "k", "v").collect()))
    assert got.where(F.col("k").isNull() & F.col("v").isNotNull()).count() == 0


def test_late_pages_hold_the_same_rows_as_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TOP_ROWS", 100)
    rows = spark.range(1, 1004).withColumn("v", F.col("id") % 7)
    want = sorted(((i % 7, i) for i in range(1, 1004)))
    for page in (1, 10, 11, 101, 102):
        got = ranking.page_slice(rows, [F.col("v").asc(), F.col("id").asc()], page, 10).collect()
        start = (page - 1) * 10
        assert sorted((r["position"], r["v"], r["id"]) for r in got) == [
            (start + k + 1, *row) for k, row in enumerate(want[start:start + 10])]
