"""Search jobs: read the directory under ``root`` and run one listing query.

Each function takes ``(spark, root, ...)``; ``root`` is a folder holding one
Parquet file per table.  Optional arguments are the search parameters; with
their defaults a job runs over the whole directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.operators import listings as L
from dirkit.sources.tables import load_directory


def canonical_services(spark: SparkSession, root: str) -> DataFrame:
    """The directory's listings: one service per category and exact title."""
    return L.canonical_services(load_directory(spark, root).services)


def rating_summary(spark: SparkSession, root: str, provider_id: int | None = None) -> DataFrame:
    """Average score (rounded half up) and rating count of every provider."""
    db = load_directory(spark, root)
    return L.rating_summary(db.providers, db.ratings, provider_id)


def enrich_services(spark: SparkSession, root: str) -> DataFrame:
    """Every service joined with its location, provider, category and rating."""
    db = load_directory(spark, root)
    return L.enrich_services(db.services, db.locations, db.providers, db.categories, db.ratings)


def keyword_search(spark: SparkSession, root: str, query: str | None = "repair") -> DataFrame:
    """Listings whose text contains every word of ``query``."""
    rows = L.keyword_search(L.listings(load_directory(spark, root)), query)
    return rows.select("id", "title", "category_id")


def location_search(spark: SparkSession, root: str, location: str | None = "ward") -> DataFrame:
    """Listings whose place fields contain every word of ``location``."""
    rows = L.location_search(L.listings(load_directory(spark, root)), location)
    return rows.select("id", "area", "city", "state", "address")


def category_filter(spark: SparkSession, root: str) -> DataFrame:
    """Listings kept by the category filter, for ``'all'`` and for every
    category id present among listings, tagged with the parameter as text."""
    canon = L.canonical_services(load_directory(spark, root).services)
    by_id = canon.where(F.col("category_id").isNotNull()).select(
        F.col("category_id").cast("string").alias("category_param"), "id", "category_id")
    everything = canon.select(F.lit("all").alias("category_param"), "id", "category_id")
    return everything.unionByName(by_id)


def search_listings(spark: SparkSession, root: str, category="all", query: str | None = None,
                    location: str | None = None, page: int | None = None,
                    page_size: int | None = None) -> DataFrame:
    """Ranked listing search over the whole directory (the flagship query)."""
    return L.search_listings(load_directory(spark, root), category, query, location,
                             page, page_size)


def listing_counts(spark: SparkSession, root: str, category="all", query: str | None = None,
                   location: str | None = None) -> DataFrame:
    """Number of listings a search returns."""
    return L.listing_counts(load_directory(spark, root), category, query, location)


def paginate_listings(spark: SparkSession, root: str, page: int = 2, page_size: int = 25,
                      category="all", query: str | None = None,
                      location: str | None = None) -> DataFrame:
    """One page of the ranked search with its totals."""
    return L.paginate_listings(load_directory(spark, root), page, page_size, category,
                               query, location)


def category_first_pages(spark: SparkSession, root: str, page_size: int = 6) -> DataFrame:
    """First page and listing count of every category at once."""
    return L.category_first_pages(load_directory(spark, root), page_size)
