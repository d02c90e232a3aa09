"""Activity and coverage reports for directory administrators.

These reports answer where the directory is thin and which listings have gone
quiet: listings, providers and rated providers per category and place; ratings
and claims per provider and month; and providers with no recent activity.
Each one is a pair of partial aggregations (map-side combine before the
shuffle, so a provider or category holding a large share of the rows sends one
row per task) followed by joins of the already small aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirkit.functions.numbers import rounded_average
from dirkit.operators import listings as L
from dirkit.operators.sizing import left_join_spreading_nulls


def category_coverage(db) -> DataFrame:
    """Per (category, city, state) of the directory's listings: how many
    listings, distinct providers and distinct rated providers (at least one
    rating) there are.  Listings without a location count under NULL city and
    state; listings of an unknown category keep their id with a NULL name."""
    canon = L.canonical_services(db.services).select("id", "category_id", "provider_id", "location_id")
    locs = db.locations.select(F.col("id").alias("location_id"), "city", "state")
    per_provider = (left_join_spreading_nulls(canon, locs, "location_id", spread_by="id")
                    .groupBy("category_id", "city", "state", "provider_id")
                    .agg(F.count(F.lit(1)).alias("_n")))
    rated = db.ratings.select("provider_id").distinct().withColumn("_rated", F.lit(True))
    per_place = (per_provider.join(rated, "provider_id", "left")
                 .groupBy("category_id", "city", "state")
                 .agg(F.sum("_n").cast("long").alias("listings"),
                      F.count("provider_id").cast("long").alias("providers"),
                      F.count(F.when(F.col("_rated") & F.col("provider_id").isNotNull(), 1))
                      .cast("long").alias("rated_providers")))
    cats = db.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return (per_place.join(cats, "category_id", "left")
            .select("category_id", "category_name", "city", "state", "listings", "providers",
                    "rated_providers"))


def provider_activity_report(db) -> DataFrame:
    """Per stored provider and calendar month (UTC, as the first day of the
    month): ratings received and their mean score (rounded half up to one
    decimal, NULL in a month without ratings), claims filed and how many of
    those claims are now approved.  Months with neither ratings nor claims are
    left out."""
    month = F.trunc("created_at", "month").alias("month")
    rates = db.ratings.groupBy("provider_id", month).agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("score").cast("long").alias("_score_sum"))
    claims = db.claim_requests.groupBy("provider_id", month).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count(F.when(F.col("status") == "approved", 1)).alias("approved_claims"))
    stored = db.providers.select(F.col("id").alias("provider_id"))
    both = (rates.join(claims, ["provider_id", "month"], "full")
            .join(stored, "provider_id", "left_semi"))
    n = F.coalesce("ratings", F.lit(0)).cast("long")
    return both.select(
        "provider_id", "month", n.alias("ratings"),
        F.when(n > 0, rounded_average("_score_sum", n)).alias("average_score"),
        F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
        F.coalesce("approved_claims", F.lit(0)).cast("long").alias("approved_claims"))


def latest_log_time(requests: DataFrame) -> dt.datetime | None:
    """The time of the newest logged request, the default reference time of
    :func:`stale_listings`."""
    return requests.agg(F.max("ts")).first()[0]


def stale_listings(db, as_of: dt.datetime | None = None, days: int = 180) -> DataFrame:
    """Stored providers with no activity in the ``days`` before ``as_of``
    (default: the newest logged request), as candidates for review.

    Activity is a stored rating or claim on the provider, a logged request
    naming the provider, or any logged request by the provider's owner.  A
    provider is stale when its latest activity is older than ``as_of - days``
    or it has none.  ``idle_days`` counts calendar days (UTC) from the latest
    activity to ``as_of`` and is NULL for a provider never active.
    """
    if days < 0:
        raise ValueError(f"days must not be negative, got {days}")
    if as_of is None:
        as_of = latest_log_time(db.directory_requests)
    if as_of is None:
        raise ValueError("the request log is empty; give as_of explicitly")
    # Repeated copies of a request do not change a latest time, so the log
    # is not deduplicated first.
    reqs = db.directory_requests
    events = (db.ratings.select("provider_id", F.col("created_at").alias("t"))
              .unionByName(db.claim_requests.select("provider_id", F.col("created_at").alias("t")))
              .unionByName(reqs.where(F.col("provider_id").isNotNull())
                           .select("provider_id", F.col("ts").alias("t"))))
    by_provider = events.groupBy("provider_id").agg(F.max("t").alias("_t_named"))
    by_owner = (reqs.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.max("ts").alias("_t_owner")))
    provs = db.providers.select(F.col("id").alias("provider_id"), "user_id", "business_name",
                                "verified")
    last = F.greatest("_t_named", "_t_owner")
    cutoff = F.lit(as_of - dt.timedelta(days=days))
    return (left_join_spreading_nulls(provs.join(by_provider, "provider_id", "left"), by_owner, "user_id",
                                      spread_by="provider_id")
            .withColumn("last_activity", last)
            .where(F.col("last_activity").isNull() | (F.col("last_activity") < cutoff))
            .select("provider_id", "business_name", "verified", "last_activity",
                    F.datediff(F.lit(as_of).cast("timestamp").cast("date"),
                               F.col("last_activity").cast("date")).cast("long").alias("idle_days")))
