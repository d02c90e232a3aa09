"""Recommendations and suggestions: providers rated by the same users, and titles that complete a typed text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirkit.sources.storage import materialize

#: Users who rated more providers than this are not paired provider by provider.
BUSY_RATER = 500


def also_rated_providers(ratings: DataFrame, providers: DataFrame, k: int = 5, busy: int = BUSY_RATER) -> DataFrame:
    """For every provider the ``k`` others whose raters overlap most with its own (shared raters by all raters of the
    two; ties go to more shared raters, then to the lower id).

    Most raters rated few providers, and each of them gives all pairs of these.  A rater of more than ``busy`` providers
    would give the square of their number, so busy raters are handled apart: providers are put into classes by the busy
    raters they have.  Two providers that share busy raters only are the more similar the fewer raters they have, so
    just the first ``k`` + 1 of each class, fewest raters first, can be among the best of another provider."""
    if k < 1 or busy < 1:
        raise ValueError("k and busy must be at least 1")
    stored = providers.select(F.col("id").alias("provider_id"))
    rated = materialize(ratings.select("provider_id", "user_id").where("user_id is not null").distinct()
                        .join(stored, "provider_id", "left_semi"), "rated")
    raters = rated.groupBy("provider_id").agg(F.count("*").alias("raters"))
    active = materialize(rated.groupBy("user_id").agg(F.count("*").alias("n")).where("n > 1"), "raters")
    busy_ones = rated.join(active.where(F.col("n") > busy), "user_id").groupBy("provider_id").agg(
        F.sort_array(F.collect_list("user_id")).alias("busy"))
    known = materialize(raters.join(busy_ones, "provider_id", "left").withColumn(
        "busy", F.coalesce("busy", F.array().cast("array<long>"))), "providers-rated")

    side = lambda df, suffix: df.select(*(F.col(c).alias(f"{c}_{suffix}") if c != "user_id" else c for c in df.columns))
    usual = rated.join(active.where(F.col("n") <= busy).select("user_id"), "user_id")
    pairs = (side(usual, "a").join(side(usual, "b"), "user_id").where("provider_id_a < provider_id_b")
             .groupBy("provider_id_a", "provider_id_b").agg(F.count("*").alias("usual")))
    both_ways = pairs.select(F.explode(F.array(
        F.struct(F.col("provider_id_a").alias("provider_id"), F.col("provider_id_b").alias("other_id")),
        F.struct(F.col("provider_id_b").alias("provider_id"), F.col("provider_id_a").alias("other_id")))).alias("p"), "usual").select("p.*", "usual")

    others = known.select(F.col("provider_id").alias("other_id"), F.col("raters").alias("other_raters"),
                          F.col("busy").alias("other_busy"))
    candidates = both_ways.join(others, "other_id").join(known, "provider_id").select(
        "provider_id", "other_id", "raters", "other_raters",
        (F.col("usual") + F.size(F.array_intersect("busy", "other_busy"))).alias("common_raters"))
    if not active.where(F.col("n") > busy).isEmpty():
        candidates = candidates.unionByName(_through_busy_raters(known, k)).groupBy("provider_id", "other_id").agg(
            F.max("common_raters").alias("common_raters"), F.first("raters").alias("raters"),
            F.first("other_raters").alias("other_raters"))
    similarity = F.col("common_raters") / (F.col("raters") + F.col("other_raters") - F.col("common_raters"))
    order = Window.partitionBy("provider_id").orderBy(F.desc("similarity"), F.desc("common_raters"), "other_id")
    return (candidates.withColumn("similarity", similarity).withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= k)
            .select("provider_id", F.col("position").cast("long"), "other_id", "common_raters", "similarity"))


def _through_busy_raters(known: DataFrame, k: int) -> DataFrame:
    """Pairs that share busy raters, with the number of these as common_raters: every provider with the first ``k`` + 1
    of each class."""
    classed = known.where(F.size("busy") > 0).withColumn("class", F.xxhash64("busy"))
    order = Window.partitionBy("class").orderBy("raters", "provider_id")
    firsts = classed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    members = classed.groupBy("class").agg(F.first("busy").alias("busy")).select("class", F.explode("busy").alias("user_id"))
    classes = (members.join(members.withColumnRenamed("class", "other_class"), "user_id")
               .groupBy("class", "other_class").agg(F.count("*").alias("common_raters")))
    other = firsts.select(F.col("class").alias("other_class"), F.col("provider_id").alias("other_id"),
                          F.col("raters").alias("other_raters"))
    return (classed.join(classes, "class").join(other, "other_class").where("provider_id != other_id")
            .select("provider_id", "other_id", "raters", "other_raters", "common_raters"))


def typed_texts(suggestion: Column) -> Column:
    """Every text that starts at a word of ``suggestion`` and ends inside it, but not in a space."""
    starts = F.filter(F.sequence(F.lit(1), F.char_length(suggestion)), lambda i: (i == 1) | (F.substring(suggestion, i - 1, F.lit(1)) == " "))
    texts = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.char_length(suggestion) - i + 1), lambda n: F.substring(suggestion, i, n))))
    return F.array_distinct(F.filter(texts, lambda t: ~F.endswith(t, F.lit(" "))))


def search_suggestions(titles: DataFrame, providers: DataFrame, k: int = 5) -> DataFrame:
    """For every text that a visitor may have typed, the ``k`` titles of ``titles`` (provider_id, title) that most stored
    providers offer, ties in binary order.  Case does not count.

    A short text matches a large share of all titles, but each task passes on its own best ``k`` only."""
    offered = (titles.select("provider_id", F.lower("title").alias("suggestion")).where("suggestion != ''").distinct()
               .join(providers.select(F.col("id").alias("provider_id")), "provider_id", "left_semi")
               .groupBy("suggestion").agg(F.count("*").alias("provider_count")))
    order = Window.partitionBy("typed").orderBy(F.desc("provider_count"), "suggestion")
    return (offered.select(F.explode(typed_texts(F.col("suggestion"))).alias("typed"), "suggestion", "provider_count")
            .withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("typed", F.col("position").cast("long"), "suggestion", "provider_count"))
