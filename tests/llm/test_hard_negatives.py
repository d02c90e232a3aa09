"""Hard negatives against a comparison of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dirkit.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string, place int"


def brute(rows, every, k=5):
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    firsts = {}
    for i, label, v in sorted(usable, key=lambda r: (r[0], r[1], r[2])):
        firsts.setdefault(i, (i, label, v))
    usable = firsts.values()
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, v in usable:
        if i % every:
            continue
        scored = sorted((-dot(v, w), j, m) for j, m, w in usable)
        for p, j, m in [s for s in scored if s[1] != i and s[2] == label][:k]:
            hard = [(n, x) for n, x, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p][:k]
            out += [(i, j, r, x, -p, -n) for r, (n, x) in enumerate(hard, 1)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_comparisons(spark, monkeypatch, seed):
    """With tiles small enough that anchors and rows are spread over several."""
    for name, size in (("ANCHORS", 9), ("ROWS", 50), ("TASK_ROWS", 40), ("BLOCK", 16)):
        monkeypatch.setattr(H, name, size)
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 12))
    rows = [(i, [float(np.float32(x)) for x in centres[rng.integers(6)] + rng.normal(size=12) * 0.6], int(rng.integers(4)))
            for i in range(200)]
    rows += [(200 + i, [1.0] * 12, i % 2) for i in range(60)]          # many copies of one vector
    rows += [(300, None, 1), (301, [math.nan] * 12, 1), (302, [math.inf] + [0.0] * 11, 1), (303, [None] + [0.5] * 11, 1),
             (304, [0.5] * 12, None), (None, [0.5] * 12, 1), (305, [], 1), (310, [2.0] * 5, 2), rows[10], rows[10],
             (20, [9.0] * 12, 8), (25, [1.0] * 12, -1)]            # ids that occur with another label
    found = H.hard_negatives(table(spark, rows), F.col("vec_id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == brute(rows, 5)


def test_empty_table(spark):
    assert H.hard_negatives(table(spark, [(1, [1.0], 1)]).limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 7, 3), (33, 64, 50), (0, 4, 4)])
@pytest.mark.parametrize("size", [100, 2**40])
def test_products_are_exact(shape, size):
    m, k, n = shape
    rng = random.Random(m)
    a = np.array([[rng.randint(-size, size) for _ in range(k)] for _ in range(m)], np.int64).reshape(m, k)
    b = np.array([[rng.randint(-size, size) for _ in range(n)] for _ in range(k)], np.int64).reshape(k, n)
    assert (H.multiply(a, b, leaf=2) == a @ b).all()
