"""Joins of a side in which many rows have no key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Number of tasks that rows with a NULL join key are spread over.
NULL_KEY_BUCKETS = 1024


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str, spread_by: str,
                              buckets: int = NULL_KEY_BUCKETS, how: str = "left") -> DataFrame:
    """``left.join(right, key, how)`` for a ``left`` in which many rows may
    have a NULL ``key`` (services without a location, requests without a
    token, feed records without an email).  ``how`` is ``"left"`` or
    ``"left_anti"``; both keep a row with a NULL key, unmatched.

    A NULL key matches nothing, but a shuffle join still sends all such rows
    to the one task that owns the hash of NULL.  Here the join also runs on a
    salt column: 0 for every row with a key (and for every ``right`` row), and
    a bucket from the hash of ``spread_by`` for rows without one, so those rows
    spread over ``buckets`` tasks.  The salt is deterministic, so a recomputed
    task sends every row where it went before.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"how must be 'left' or 'left_anti', got {how!r}")
    salt = "_null_salt"
    spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)) + 1)
    salted = left.withColumn(salt, F.coalesce(spread, F.lit(0)).cast("int"))
    # The right salt is written as an expression of the key rather than a
    # literal 0, so the optimizer cannot fold it out of the join keys.  Right
    # rows with a NULL key match nothing whatever their salt.
    right_salt = F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("int")
    return salted.join(right.withColumn(salt, right_salt), [key, salt], how).drop(salt)
