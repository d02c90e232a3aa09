"""Small made-up documents with the oddities that operators must take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, n_removed string"


def words(n, seed):
    """``n`` invented words."""
    rng = random.Random(seed)
    return [rng.choice("ka mo ri tu se lan dor vik pel".split()) + rng.choice("ban tor mi sul ger".split())
            + rng.choice(["", "s", "en", "la"]) for _ in range(n)]


def documents(spark, extra=()):
    """Null and empty texts, copies, a near copy, a very long text, a repeated row and clashing column names."""
    base, long = " ".join(words(120, 1)), " ".join(words(30_000, 2))
    near = base.replace(base.split()[60], "changed", 1)
    rows = [(1, base), (2, None), (3, ""), (4, base), (5, near), (6, long), (7, " \t\n"), (8, "two words"),
            (9, "Two Words"), (10, "1234 !!"), (4, base), (None, "no id " + base[:300]), *extra]
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 0.5, "x") for i, t in rows], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
