"""Ratings in which raters who keep disagreeing with everyone else count less."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirkit.sources.storage import ScratchFolders, materialize


def trusted_ratings(ratings: DataFrame, providers: DataFrame, rounds: int = 10) -> DataFrame:
    """Per stored provider with a rating: trusted_rating, its mean score weighted by how far each rater can be trusted, and
    total_ratings.

    Every rater starts with weight 1.  In each round providers get their weighted means, then a rater whose scores are off
    by a mean square of d gets the weight 1 / (1 + d).  A rater's repeated ratings of one provider are summed up once, and
    each round passes on one number per provider and one per rater.  Ratings without a score or rater don't count."""
    if rounds < 1:
        raise ValueError(f"rounds must be at least 1, got {rounds}")
    score = F.col("score").cast("double")
    scratch = ScratchFolders(ratings.sparkSession)
    given = scratch.write(
        ratings.where("score is not null and user_id is not null").join(providers.select(F.col("id").alias("provider_id")), "provider_id", "left_semi")
        .groupBy("provider_id", "user_id").agg(F.count("*").alias("n"), F.sum(score).alias("total"), F.sum(score * score).alias("squares")),
        "trust-scores")
    weights = None
    for turn in range(rounds):
        weighted = given.withColumn("weight", F.lit(1.0)) if weights is None else given.join(weights, "user_id")
        values = weighted.groupBy("provider_id").agg((F.sum(F.col("weight") * F.col("total")) / F.sum(F.col("weight") * F.col("n"))).alias("value"),
                                                     F.sum("n").alias("total_ratings"))
        if turn == rounds - 1:
            result = materialize(values.select("provider_id", F.col("value").alias("trusted_rating"), "total_ratings"), "trusted-ratings")
            scratch.remove_all()
            return result
        value = F.col("value")
        off = F.sum(F.col("squares") - 2 * value * F.col("total") + F.col("n") * value * value) / F.sum("n")
        weights = scratch.write(given.join(values, "provider_id").groupBy("user_id").agg((1 / (1 + off)).alias("weight")), "trust-weights")
