"""Listing search: deduplicated services joined with their dimensions,
filtered by category, keywords and place, ranked by rating.

A *listing* is a service row that survives :func:`canonical_services` (one per
category and exact title), joined with its location, provider, category and the
provider's rating.  Every search entry point works on whole tables; a category,
query or page is an optional filter, never a per-request loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirkit.functions.numbers import rounded_average
from dirkit.functions.text import joined_text, like_contains, listing_name, query_terms
from dirkit.operators.ranking import page_slice, positions
from dirkit.operators.sizing import left_join_spreading_nulls

#: Fields that keyword search looks in, in the order they are joined.
KEYWORD_FIELDS = ("title", "description", "provider_name", "category_name",
                  "area", "city", "state", "address")
#: Fields that place search looks in.
LOCATION_FIELDS = ("area", "city", "state", "address")


def canonical_services(services: DataFrame) -> DataFrame:
    """One service per (category_id, exact title): the one with the lowest id.

    The group minimum is a hash aggregate with a map-side partial step, so a
    (category, title) pair repeated millions of times costs one row per task
    before the shuffle; the winners are then kept with a semi-join on the
    unique id, which spreads evenly however skewed the titles are.
    """
    winners = services.groupBy("category_id", "title").agg(F.min("id").alias("id")).select("id")
    return services.join(winners, on="id", how="left_semi")


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Score sum and rating count per provider id (partial aggregation first)."""
    return ratings.groupBy("provider_id").agg(F.sum("score").cast("long").alias("score_sum"),
                                              F.count(F.lit(1)).alias("rating_count"))


def rating_summary(providers: DataFrame, ratings: DataFrame,
                   provider_id: int | None = None) -> DataFrame:
    """Per stored provider: ``average_rating`` (exact mean rounded half up to one
    decimal, 0.0 when unrated) and ``total_ratings`` (every rating row counts).
    Ratings of providers that are not stored are ignored."""
    provs = providers.select(F.col("id").alias("provider_id"))
    if provider_id is not None:
        provs = provs.where(F.col("provider_id") == F.lit(provider_id))
        ratings = ratings.where(F.col("provider_id") == F.lit(provider_id))
    stats = rating_stats(ratings)
    return (provs.join(stats, on="provider_id", how="left")
            .select("provider_id",
                    rounded_average("score_sum", "rating_count").alias("average_rating"),
                    F.coalesce("rating_count", F.lit(0)).cast("long").alias("total_ratings")))


def provider_dimension(providers: DataFrame, ratings: DataFrame,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """Provider columns that listings show, with the provider's rating, keyed by
    ``provider_id``.  Joining this once to services avoids a second join of the
    large services table with the rating summary."""
    cols = [F.col("id").alias("provider_id"), F.col("business_name").alias("provider_name"),
            F.col("phone").alias("provider_phone"), F.col("verified").alias("provider_verified")]
    cols += [F.col(c) for c in extra]
    stats = rating_stats(ratings)
    return (providers.select(*cols).join(stats, on="provider_id", how="left")
            .withColumn("average_rating", rounded_average("score_sum", "rating_count"))
            .withColumn("total_ratings", F.coalesce("rating_count", F.lit(0)).cast("long"))
            .drop("score_sum", "rating_count"))


def enrich_services(services: DataFrame, locations: DataFrame, providers: DataFrame,
                    categories: DataFrame, ratings: DataFrame,
                    provider_extra: tuple[str, ...] = (),
                    location_extra: tuple[str, ...] = ()) -> DataFrame:
    """Each service with its location, provider, category and provider rating.

    Left joins keep every service; a missing dimension gives NULL columns,
    except ``provider_verified`` (false) and the rating (0.0 and 0).  The
    categories table is a small catalogue and is broadcast after a row-count
    check; the other joins are left to adaptive execution, which splits a hot
    provider's partition (a chain with a tenth of all services) across tasks,
    and services without a location or provider are spread over many tasks
    instead of meeting in the one that owns the NULL key.
    """
    locs = locations.select(F.col("id").alias("location_id"), "area", "city", "state",
                            "address", *location_extra)
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    provs = provider_dimension(providers, ratings, provider_extra)
    svc = services.select("id", "title", "description", "price", "image_url",
                          "category_id", "provider_id", "location_id")
    # The second join moves what the first one added, so the four place texts come last.
    out = left_join_spreading_nulls(svc, provs, "provider_id", spread_by="id")
    out = left_join_spreading_nulls(out, locs, "location_id", spread_by="id")
    out = out.join(cats, on="category_id", how="left")
    return out.select(
        "id", "title", "description", "price", "image_url", "category_id", "provider_id",
        "location_id", "area", "city", "state", "address", "provider_name", "provider_phone",
        F.coalesce("provider_verified", F.lit(False)).alias("provider_verified"),
        "category_name",
        F.coalesce("average_rating", F.lit(0.0)).alias("average_rating"),
        F.coalesce("total_ratings", F.lit(0)).cast("long").alias("total_ratings"),
        *provider_extra, *location_extra)


def listings(db, category: str | int | None = "all") -> DataFrame:
    """Enriched canonical services of the directory ``db``, optionally of one
    category.  The category filter runs before deduplication, which is exact
    because the category is part of the deduplication key."""
    services = category_filter(db.services, category)
    return enrich_services(canonical_services(services), db.locations, db.providers,
                           db.categories, db.ratings)


def category_filter(df: DataFrame, category: str | int | None) -> DataFrame:
    """Rows of one category id; ``'all'`` (or None) keeps every row, including
    NULL and unknown categories."""
    if category is None or str(category).strip().lower() == "all":
        return df
    return df.where(F.col("category_id") == F.lit(int(category)))


def _all_terms(text: Column, query: str | None) -> Column | None:
    conds = [like_contains(text, t) for t in query_terms(query)]
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def keyword_search(listing_rows: DataFrame, query: str | None) -> DataFrame:
    """Listings whose joined text (title, description, provider and category
    names, area, city, state, address) contains every query term, ignoring
    case; ``%`` and ``_`` in a term are wildcards.  Blank keeps all rows."""
    cond = _all_terms(joined_text(*KEYWORD_FIELDS), query)
    return listing_rows if cond is None else listing_rows.where(cond)


def location_search(listing_rows: DataFrame, location: str | None) -> DataFrame:
    """Listings whose place fields contain every term of ``location``."""
    cond = _all_terms(joined_text(*LOCATION_FIELDS), location)
    return listing_rows if cond is None else listing_rows.where(cond)


def ranking_order() -> list[Column]:
    """Search order: rated first, higher rounded average, more ratings, then
    lower-cased raw title and id (a total order)."""
    return [(F.col("total_ratings") > 0).desc(), F.col("average_rating").desc(),
            F.col("total_ratings").desc(), F.lower(F.col("title")).asc_nulls_first(),
            F.col("id").asc()]


def check_page(page: int | None, page_size: int | None, max_size: int = 100) -> None:
    """Raise ``ValueError`` for a page below 1 or a size outside 1..max_size."""
    if page is None and page_size is None:
        return
    if page is None or page_size is None:
        raise ValueError("page and page_size must be given together")
    if int(page) < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if not 1 <= int(page_size) <= max_size:
        raise ValueError(f"page_size must be between 1 and {max_size}, got {page_size}")


SEARCH_COLUMNS = ("position", "id", "title", "image_url", "price", "description", "provider_id",
                  "location_name", "location_city", "location_state", "location_address",
                  "provider_phone", "provider_name", "provider_verified", "category_name",
                  "average_rating", "total_ratings")


def matching_listings(db, category="all", query=None, location=None) -> DataFrame:
    """Enriched listings passing the category, keyword and place filters."""
    rows = listings(db, category)
    return location_search(keyword_search(rows, query), location)


def search_listings(db, category="all", query: str | None = None, location: str | None = None,
                    page: int | None = None, page_size: int | None = None) -> DataFrame:
    """The directory's listing search, ranked by rating.

    Without paging every matching listing is returned with its global
    ``position``; with ``page`` and ``page_size`` only that page is computed,
    as a distributed top-k.  Names are display-cased after the cut, so the
    casing work runs on the returned rows only.
    """
    check_page(page, page_size)
    rows = matching_listings(db, category, query, location)
    if page is not None:
        ranked = page_slice(rows, ranking_order(), int(page), int(page_size))
    else:
        ranked = positions(rows, ranking_order())
    return shape_search_rows(ranked)


def shape_search_rows(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "position", "id", listing_name("title").alias("title"), "image_url", "price",
        "description", "provider_id", F.col("area").alias("location_name"),
        F.col("city").alias("location_city"), F.col("state").alias("location_state"),
        F.col("address").alias("location_address"), "provider_phone",
        listing_name("provider_name").alias("provider_name"), "provider_verified",
        "category_name", "average_rating", "total_ratings")


def listing_counts(db, category="all", query=None, location=None) -> DataFrame:
    """One row, ``total``: how many listings the same search returns.  Ratings
    never change the count, so the rating join is left out."""
    services = category_filter(db.services, category)
    canon = canonical_services(services)
    if query_terms(query) or query_terms(location):
        locs = db.locations.select(F.col("id").alias("location_id"), "area", "city", "state",
                                   "address")
        provs = db.providers.select(F.col("id").alias("provider_id"),
                                    F.col("business_name").alias("provider_name"))
        cats = db.categories.select(F.col("id").alias("category_id"),
                                    F.col("name").alias("category_name"))
        rows = left_join_spreading_nulls(canon, locs, "location_id", spread_by="id")
        rows = (left_join_spreading_nulls(rows, provs, "provider_id", spread_by="id")
                .join(cats, "category_id", "left"))
        rows = location_search(keyword_search(rows, query), location)
    else:
        rows = canon
    return rows.agg(F.count(F.lit(1)).cast("long").alias("total"))


def paginate_listings(db, page: int, page_size: int, category="all", query=None,
                      location=None) -> DataFrame:
    """One page of the ranked search with ``total`` and ``total_pages``
    (at least 1).  A page past the last is empty."""
    if page is None or page_size is None:
        raise ValueError("page and page_size are required")
    check_page(page, page_size)
    rows = matching_listings(db, category, query, location)
    total = rows.select(F.count(F.lit(1))).scalar()
    ranked = page_slice(rows, ranking_order(), int(page), int(page_size))
    total_pages = F.greatest(F.lit(1).cast("long"),
                             F.ceil(total / F.lit(float(page_size))).cast("long"))
    return ranked.select("position", "id", F.lit(int(page)).alias("page"),
                         total.cast("long").alias("total"), total_pages.alias("total_pages"))


def category_first_pages(db, page_size: int = 6) -> DataFrame:
    """For every stored category with listings, its first page of ranked
    listings and its listing count, in one pass.

    ``row_number() <= page_size`` per category becomes a group limit that Spark
    applies before the shuffle, so a huge category sends only ``page_size``
    rows per task.
    """
    check_page(1, page_size)
    cats = db.categories.select(F.col("id").alias("category_id"))
    rows = listings(db).join(cats, "category_id", "left_semi")
    w = Window.partitionBy("category_id").orderBy(*ranking_order())
    top = rows.withColumn("position", F.row_number().over(w).cast("long")) \
              .where(F.col("position") <= page_size)
    totals = canonical_services(db.services).join(cats, "category_id", "left_semi") \
        .groupBy("category_id").agg(F.count(F.lit(1)).cast("long").alias("total"))
    return top.join(totals, "category_id", "inner").select(
        "category_id", "position", "id", listing_name("title").alias("title"),
        "average_rating", "total_ratings", "total")
