"""Read-side reports of the directory: home-page categories, admin screens,
provider detail pages, owner pages and claim status.

All of them answer for every provider, user or category at once; an id
argument is only a filter.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dirkit.functions.numbers import price_value, rounded_average
from dirkit.functions.text import listing_name, trim_ws
from dirkit.operators import listings as L
from dirkit.operators.sizing import left_join_spreading_nulls
from dirkit.operators.ranking import page_slice, positions
from dirkit.sources.storage import materialize


def top_categories(db, k: int = 6) -> DataFrame:
    """The ``k`` categories with the most services (all services, not
    deduplicated), with a rating average in which a provider's ratings count
    once per service it has in the category, and the number of ratings.

    Services are first reduced to (category, provider) counts, so the rating
    join sees one row per pair instead of one per service.
    """
    stats = L.rating_stats(db.ratings).join(
        db.providers.select(F.col("id").alias("provider_id")), "provider_id", "left_semi")
    pairs = (db.services.where(F.col("category_id").isNotNull())
             .groupBy("category_id", "provider_id").agg(F.count(F.lit(1)).alias("n"))
             .join(stats, "provider_id", "left"))
    per_cat = pairs.groupBy("category_id").agg(
        F.sum("n").alias("service_count"),
        F.sum(F.col("n") * F.coalesce("score_sum", F.lit(0))).alias("ws"),
        F.sum(F.col("n") * F.coalesce("rating_count", F.lit(0))).alias("wc"),
        F.sum(F.coalesce("rating_count", F.lit(0))).alias("total_ratings"))
    cats = db.categories.select(F.col("id").alias("category_id"), "name", "image_url")
    rows = per_cat.join(cats, "category_id", "inner")
    order = [F.col("service_count").desc(), F.col("category_id").asc()]
    top = page_slice(rows, order, 1, k)
    return top.select("position", F.col("category_id").alias("id"), "name", "image_url",
                      F.col("service_count").cast("long").alias("service_count"),
                      rounded_average("ws", "wc").alias("average_rating"),
                      F.col("total_ratings").cast("long").alias("total_ratings"))


def dashboard_metrics(db) -> DataFrame:
    """One row of admin totals: users, providers, verified and unverified
    providers, and pending claims.  Each total is a separate aggregate."""
    provs = db.providers.agg(F.count(F.lit(1)).alias("total_providers"),
                             F.count_if(F.col("verified")).alias("verified_providers"))
    users = db.users.select(F.count(F.lit(1))).scalar()
    claims = db.claim_requests.select(F.count_if(F.col("status") == "pending")).scalar()
    return provs.select(
        users.cast("long").alias("total_users"),
        F.col("total_providers").cast("long").alias("total_providers"),
        F.col("verified_providers").cast("long").alias("verified_providers"),
        (F.col("total_providers") - F.col("verified_providers")).cast("long").alias("pending_providers"),
        claims.cast("long").alias("pending_claim_requests"))


def pending_claims(db) -> DataFrame:
    """Pending claims, newest first, with provider name and claimant."""
    provs = db.providers.select(F.col("id").alias("provider_id"),
                                F.col("business_name").alias("provider_name"))
    users = db.users.select(F.col("id").alias("user_id"), "username", "email")
    rows = (db.claim_requests.where(F.col("status") == "pending")
            .join(provs, "provider_id", "left").join(users, "user_id", "left"))
    ranked = positions(rows, [F.col("created_at").desc(), F.col("id").desc()])
    return ranked.select("id", "provider_id", "provider_name", "user_id", "username", "email",
                         "status", "created_at", "position")


def provider_reviews(db, provider_id: int | None = None) -> DataFrame:
    """Every rating with the rater's name ('Anonymous' for an unknown user),
    numbered newest first within its provider.  The numbering splits a
    provider with a huge share of the ratings across many tasks."""
    ratings = db.ratings
    if provider_id is not None:
        ratings = ratings.where(F.col("provider_id") == F.lit(provider_id))
    users = db.users.select(F.col("id").alias("user_id"), "username")
    rows = ratings.join(users, "user_id", "left").withColumn(
        "username", F.coalesce("username", F.lit("Anonymous")))
    ranked = positions(rows, [F.col("created_at").desc(), F.col("id").desc()],
                       group=["provider_id"])
    return ranked.select("provider_id", "id", "score", "comment", "username", "created_at",
                         "position")


def first_service(services: DataFrame) -> DataFrame:
    """Each provider's lowest-id service and that service's location (which may
    be NULL even if later services have one)."""
    return (services.where(F.col("provider_id").isNotNull())
            .groupBy("provider_id")
            .agg(F.min("id").alias("service_id"),
                 F.min_by("location_id", "id").alias("location_id")))


PROVIDER_EXTRA = ("email", "website", "linkedin_url", "is_imported", "imported_from")


def provider_services(db, provider_id: int | None = None) -> DataFrame:
    """Every service with a provider, not deduplicated, as the provider page
    shows it: display-cased names, the location's address and coordinates,
    contacts, import provenance, verification and rating."""
    services = db.services.where(F.col("provider_id").isNotNull())
    if provider_id is not None:
        services = services.where(F.col("provider_id") == F.lit(provider_id))
    rows = L.enrich_services(services, db.locations, db.providers, db.categories, db.ratings,
                             provider_extra=PROVIDER_EXTRA,
                             location_extra=("longitude", "latitude"))
    return rows.select(
        "id", "provider_id", listing_name("title").alias("title"),
        listing_name("provider_name").alias("provider_name"), "image_url", "description",
        "price", F.col("address").alias("location_name"), "latitude", "longitude",
        "provider_phone", F.col("email").alias("provider_email"),
        F.col("website").alias("provider_website"),
        F.col("linkedin_url").alias("provider_linkedin_url"), "provider_verified",
        F.coalesce("is_imported", F.lit(False)).alias("provider_is_imported"),
        F.when(F.col("provider_verified"), F.lit("verified")).otherwise(F.lit("unverified"))
        .alias("verification_status"),
        F.col("imported_from").alias("provider_imported_from"), "category_name",
        "average_rating", "total_ratings")


def provider_profiles(db, services_rows: DataFrame | None = None) -> DataFrame:
    """One detail-page header per provider with services.

    Built from bounded aggregates only: the first service's fields by
    ``min_by``, the first three distinct addresses from per-address first ids
    (a group limit of 3), and the first service with both coordinates; no
    provider's whole service list is ever collected.
    """
    rows = services_rows if services_rows is not None else provider_services(db)
    header = rows.groupBy("provider_id").agg(
        F.count(F.lit(1)).cast("long").alias("service_count"),
        F.min_by(F.struct("provider_name", "provider_phone", "provider_email",
                          "provider_website", "provider_verified", "average_rating",
                          "total_ratings"), "id").alias("h"))
    first_per_address = rows.groupBy("provider_id", "location_name").agg(F.min("id").alias("fid"))
    w = Window.partitionBy("provider_id").orderBy("fid")
    addresses = (first_per_address.withColumn("k", F.row_number().over(w)).where(F.col("k") <= 3)
                 .groupBy("provider_id")
                 .agg(F.sort_array(F.collect_list(F.struct("k", "location_name"))).alias("a")))
    point = (rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .groupBy("provider_id")
             .agg(F.min_by(F.struct("latitude", "longitude"), "id").alias("p")))
    out = header.join(addresses, "provider_id", "left").join(point, "provider_id", "left")
    first_addr = F.col("a")[0]["location_name"]
    return out.select(
        "provider_id", F.col("h.provider_name").alias("provider_name"),
        F.col("h.provider_phone").alias("provider_phone"),
        F.col("h.provider_email").alias("provider_email"),
        F.col("h.provider_website").alias("provider_website"),
        F.col("h.provider_verified").alias("provider_verified"),
        F.col("h.average_rating").alias("average_rating"),
        F.col("h.total_ratings").alias("total_ratings"), "service_count",
        F.coalesce(first_addr, F.lit("Provider location")).alias("main_address"),
        F.transform(F.slice(F.col("a"), 2, 2), lambda s: s["location_name"]).alias("other_locations"),
        F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude"))


def related_providers(db, page: int = 1, page_size: int = 3) -> DataFrame:
    """For every provider with a categorized service, one page of the other
    providers sharing a category with it, ordered by provider id, each shown
    through its lowest-id service in the shared categories.

    Exact without a quadratic self-join: a provider on page ``page`` of a
    target ranks at most ``page * page_size + 1`` in each category it shares
    (the extra one allows for the target itself), so each category only offers
    its lowest ``page * page_size + 1`` provider ids as candidates.
    """
    L.check_page(page, page_size, max_size=10)
    reach = page * page_size + 1
    pairs = (db.services.where(F.col("category_id").isNotNull() & F.col("provider_id").isNotNull())
             .groupBy("category_id", "provider_id").agg(F.min("id").alias("sid")))
    w = Window.partitionBy("category_id").orderBy("provider_id")
    offered = materialize(pairs.withColumn("r", F.row_number().over(w)).where(F.col("r") <= reach)
                          .select("category_id", F.col("provider_id").alias("id"), "sid"), "related-offered")
    targets = pairs.select("category_id", F.col("provider_id").alias("target_id"))
    # A candidate on the page is offered by every category it shares with the
    # target, so the lowest offered service is the lowest shared one.
    cand = (targets.join(offered, "category_id").where(F.col("id") != F.col("target_id"))
            .groupBy("target_id", "id").agg(F.min("sid").alias("sid")))
    wt = Window.partitionBy("target_id").orderBy("id")
    lo, hi = (page - 1) * page_size, page * page_size
    paged = (cand.withColumn("r", F.row_number().over(wt))
             .where((F.col("r") > lo) & (F.col("r") <= hi)).select("target_id", "id", "sid"))
    return paged.join(_candidate_cards(db, offered), ["id", "sid"]).select(
        "target_id", "id", "title", "image_url", "description", "price",
        "location_name", "provider_phone", "average_rating", "total_ratings")


def _candidate_cards(db, offered: DataFrame) -> DataFrame:
    """What is shown of each offered (provider ``id``, service ``sid``): at most
    as many rows as the categories offer, however many targets show them."""
    shown = offered.select("id", "sid").distinct()
    ids = shown.select("id").distinct()
    stored = db.providers.join(ids, "id", "left_semi")
    ratings = db.ratings.join(ids.withColumnRenamed("id", "provider_id"), "provider_id", "left_semi")
    svc = db.services.select(F.col("id").alias("sid"), "image_url", "description", "price",
                             "location_id")
    locs = db.locations.select(F.col("id").alias("location_id"),
                               F.col("address").alias("location_name"))
    summary = L.rating_summary(stored, ratings).withColumnRenamed("provider_id", "id")
    names = stored.select("id", F.col("business_name").alias("title"), F.col("phone").alias("provider_phone"))
    return (shown.join(names, "id").join(svc, "sid", "left")
            .join(locs, "location_id", "left").join(summary, "id", "left"))


SERVICE_STRUCT = ("id", "title", "description", "price", "image_url", "category_id",
                  "category_name", "location_id")


def owner_portfolio(db, user_id: int | None = None) -> DataFrame:
    """Every user with the provider they own (NULLs when none) and that
    provider's services, sorted by id, with category names."""
    users = db.users.select(F.col("id").alias("user_id"))
    if user_id is not None:
        users = users.where(F.col("user_id") == F.lit(user_id))
    provs = db.providers.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("id").alias("provider_id"), "business_name", "phone", "email", "verified")
    cats = db.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    svc = (db.services.where(F.col("provider_id").isNotNull())
           .join(provs.select("provider_id"), "provider_id", "left_semi")
           .join(cats, "category_id", "left")
           .groupBy("provider_id")
           .agg(F.sort_array(F.collect_list(F.struct(*SERVICE_STRUCT))).alias("services")))
    empty = F.array().cast("array<struct<id:bigint,title:string,description:string,price:string,"
                           "image_url:string,category_id:bigint,category_name:string,"
                           "location_id:bigint>>")
    owners = users.join(provs, "user_id", "left")
    return (left_join_spreading_nulls(owners, svc, "provider_id", spread_by="user_id")
            .select("user_id", "provider_id", "business_name", "phone", "email", "verified",
                    F.coalesce("services", empty).alias("services")))


def admin_provider_search(providers: DataFrame, search: str | None = None, page: int = 1,
                          page_size: int = 25) -> DataFrame:
    """Admin lookup: providers whose name contains the trimmed phrase (ignoring
    case; '%' and '_' are wildcards) or whose id equals an all-digit phrase,
    newest first, one page (size clamped to 1..100) with the match total."""
    size = max(1, min(100, int(page_size)))
    page = max(1, int(page))
    phrase = (search or "").strip()
    rows = providers
    if phrase:
        pattern = "%" + phrase.replace("\\", "\\\\") + "%"
        cond = F.like(F.lower("business_name"), F.lower(F.lit(pattern)))
        if re.fullmatch("[0-9]+", phrase):
            cond = cond | (F.col("id").cast("string") == F.lit(phrase.lstrip("0") or "0"))
        rows = providers.where(cond)
    total = rows.select(F.count(F.lit(1))).scalar()
    ranked = page_slice(rows, [F.col("created_at").desc(), F.col("id").desc()], page, size)
    return ranked.select(
        "position", "id", "business_name", "phone", "email", "verified",
        F.when(F.col("verified"), F.lit("verified")).otherwise(F.lit("unverified"))
        .alias("verification_status"), (~F.col("verified")).alias("is_pending"),
        "is_imported", "imported_from", "user_id", "created_at",
        total.cast("long").alias("total"))


def latest_claim_status(claims: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each distinct (user_id, provider_id) pair: the status, id and times
    of the pair's newest claim (by created_at, then id), or status 'none'."""
    newest = claims.groupBy("user_id", "provider_id").agg(
        F.max_by(F.struct(F.col("status"), F.col("id").alias("claim_id"), "created_at",
                          "updated_at"), F.struct("created_at", "id")).alias("c"))
    asked = pairs.select("user_id", "provider_id").where(
        F.col("user_id").isNotNull() & F.col("provider_id").isNotNull()).distinct()
    return asked.join(newest, ["user_id", "provider_id"], "left").select(
        "user_id", "provider_id", F.coalesce(F.col("c.status"), F.lit("none")).alias("status"),
        F.col("c.claim_id").alias("claim_id"), F.col("c.created_at").alias("created_at"),
        F.col("c.updated_at").alias("updated_at"))


def approx_category_reach(db, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct users who rated a provider offering
    services in each category.  One mergeable HLL sketch of raters per
    provider is unioned per category, so no (category, user) pairs are ever
    materialized; with ``lg_config_k=14`` the relative error is about 0.8%."""
    sketches = db.ratings.groupBy("provider_id").agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("sk"))
    offered = (db.services.where(F.col("category_id").isNotNull())
               .select("category_id", "provider_id").distinct())
    cats = db.services.where(F.col("category_id").isNotNull()).select("category_id").distinct()
    per_cat = (offered.join(sketches, "provider_id", "inner").groupBy("category_id")
               .agg(F.hll_sketch_estimate(F.hll_union_agg("sk", True)).alias("est")))
    return cats.join(per_cat, "category_id", "left").select(
        "category_id", F.coalesce(F.col("est"), F.lit(0)).cast("double").alias("raters_estimate"))


def approx_price_quantiles(listing_rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category (NULL as its own row): the number of listings with a numeric
    price and approximate median and 90th percentile (rank error about
    ``1/accuracy`` of the count), from mergeable quantile summaries."""
    priced = listing_rows.where(F.col("price").isNotNull() & (trim_ws("price") != "")) \
        .withColumn("v", price_value("price")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return priced.groupBy("category_id").agg(F.count(F.lit(1)).cast("long").alias("priced"),
                                              q.alias("q")).select(
        "category_id", "priced", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
