"""Directory audits: constraint checks over the stored tables, and groups of
providers that look like one business."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirkit.functions.text import trim_ws
from dirkit.operators.matching import connected_groups
from dirkit.sources.tables import STORED_TABLES, required_columns

UNIQUE_COLUMNS = (("categories", "name"), ("users", "username"), ("users", "email"),
                  ("providers", "user_id"), ("auth_sessions", "token_hash"))
FOREIGN_KEYS = (("services", "location_id", "locations"), ("services", "provider_id", "providers"),
                ("services", "category_id", "categories"), ("providers", "user_id", "users"),
                ("ratings", "user_id", "users"), ("ratings", "provider_id", "providers"),
                ("claim_requests", "user_id", "users"), ("claim_requests", "provider_id", "providers"),
                ("auth_sessions", "user_id", "users"))
CLAIM_STATUSES = ("pending", "approved", "rejected")


def _row(table: str, check: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                           F.col("n").cast("long").alias("violations"))


def _repeated_rows(df: DataFrame, col: str) -> DataFrame:
    """Number of rows whose non-NULL ``col`` value occurs more than once."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("c"))
            .where(F.col("c") > 1).agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n")))


def validate_directory(db) -> DataFrame:
    """One row per (table, check) with the number of offending rows: repeated
    ids, NULLs in required columns, repeated unique values, dangling foreign
    keys, scores outside 1..5 and unknown claim statuses."""
    parts = []
    for t in STORED_TABLES:
        df = getattr(db, t)
        parts.append(_row(t, "duplicate_id", _repeated_rows(df, "id")))
        req = required_columns(t)
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in req])
        parts.append(_row(t, "null_required", df.agg(F.count_if(any_null).alias("n"))))
    for t, c in UNIQUE_COLUMNS:
        parts.append(_row(t, f"duplicate_{c}", _repeated_rows(getattr(db, t), c)))
    for t, c, parent in FOREIGN_KEYS:
        ids = getattr(db, parent).select(F.col("id").alias(c)).distinct()
        dangling = getattr(db, t).where(F.col(c).isNotNull()).join(ids, c, "left_anti")
        parts.append(_row(t, f"dangling_{c}", dangling.agg(F.count(F.lit(1)).alias("n"))))
    parts.append(_row("ratings", "score_range", db.ratings.agg(
        F.count_if(F.col("score").isNull() | (F.col("score") < 1) | (F.col("score") > 5)).alias("n"))))
    parts.append(_row("claim_requests", "bad_status", db.claim_requests.agg(
        F.count_if(~F.coalesce(F.col("status").isin(*CLAIM_STATUSES), F.lit(False))).alias("n"))))
    return reduce(DataFrame.unionByName, parts)


def duplicate_provider_groups(providers: DataFrame) -> DataFrame:
    """Providers linked, directly or transitively, by equal trimmed lower-cased
    names or equal trimmed lower-cased non-empty emails: (provider_id,
    group_id = smallest id in the group, group_size) for groups of two or more."""
    names = providers.select(F.col("id").alias("node"),
                             F.concat(F.lit("n:"), F.lower(trim_ws("business_name"))).alias("key"))
    email = F.lower(trim_ws("email"))
    emails = providers.where(email.isNotNull() & (email != "")).select(
        F.col("id").alias("node"), F.concat(F.lit("e:"), email).alias("key"))
    links = names.where(F.col("key").isNotNull()).unionByName(emails)
    # Only keys shared by two or more providers can link anything.
    shared = links.groupBy("key").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).select("key")
    links = links.join(shared, "key", "left_semi")
    groups = connected_groups(links, "node", "key")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return (groups.join(sizes, "group_id").where(F.col("group_size") >= 2)
            .select(F.col("node").alias("provider_id"), "group_id", "group_size"))
