"""Report and browse jobs over the directory stored under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.functions.text import import_title
from dirkit.operators import activity as A
from dirkit.operators import browse as B
from dirkit.operators import listings as L
from dirkit.operators import nearby as N
from dirkit.operators import recommend as RC
from dirkit.operators import reports as R
from dirkit.operators import trust as T
from dirkit.sources.tables import load_directory


def top_categories(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Home-page categories with the most services and their ratings."""
    return R.top_categories(load_directory(spark, root), k)


def category_catalog(spark: SparkSession, root: str, group: str | None = "home") -> DataFrame:
    """Categories of a named group (all categories for an unknown group)."""
    return B.category_catalog(load_directory(spark, root).categories, group)


def dashboard_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Admin dashboard totals."""
    return R.dashboard_metrics(load_directory(spark, root))


def pending_claims(spark: SparkSession, root: str) -> DataFrame:
    """Admin queue of pending claims, newest first."""
    return R.pending_claims(load_directory(spark, root))


def provider_reviews(spark: SparkSession, root: str, provider_id: int | None = None) -> DataFrame:
    """Every provider's reviews, newest first, with reviewer names."""
    return R.provider_reviews(load_directory(spark, root), provider_id)


def first_service(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's first service and its location."""
    return R.first_service(load_directory(spark, root).services)


def provider_services(spark: SparkSession, root: str, provider_id: int | None = None) -> DataFrame:
    """Every provider's services as the provider detail page shows them."""
    return R.provider_services(load_directory(spark, root), provider_id)


def provider_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One detail-page header per provider with services."""
    return R.provider_profiles(load_directory(spark, root))


def related_providers(spark: SparkSession, root: str, page: int = 1, page_size: int = 3) -> DataFrame:
    """A page of related providers for every provider."""
    return R.related_providers(load_directory(spark, root), page, page_size)


def owner_portfolio(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Every user's owned provider and its services."""
    return R.owner_portfolio(load_directory(spark, root), user_id)


def admin_provider_search(spark: SparkSession, root: str, search: str | None = "services",
                          page: int = 1, page_size: int = 25) -> DataFrame:
    """Admin provider lookup by name phrase or id, one page."""
    return R.admin_provider_search(load_directory(spark, root).providers, search, page, page_size)


def latest_claim_status(spark: SparkSession, root: str) -> DataFrame:
    """Newest claim status for every (user, provider) pair that asked to claim."""
    db = load_directory(spark, root)
    pairs = db.directory_requests.where(F.col("action") == "claim")
    return R.latest_claim_status(db.claim_requests, pairs)


def approx_category_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct raters reached per category."""
    return R.approx_category_reach(load_directory(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile listing price per category."""
    return R.approx_price_quantiles(L.canonical_services(load_directory(spark, root).services))


def build_search_text(spark: SparkSession, root: str) -> DataFrame:
    """Normalized search text of every service."""
    db = load_directory(spark, root)
    rows = L.enrich_services(db.services, db.locations, db.providers, db.categories, db.ratings)
    return B.build_search_text(rows).select("id", "search_text")


def _search_rows(spark: SparkSession, root: str) -> DataFrame:
    db = load_directory(spark, root)
    rows = L.enrich_services(db.services, db.locations, db.providers, db.categories, db.ratings)
    return B.build_search_text(rows)


def synonym_search(spark: SparkSession, root: str, query: str | None = "Plumber!") -> DataFrame:
    """Browser-style synonym search over every service."""
    return B.synonym_search(_search_rows(spark, root), query).select("id")


def lenient_search(spark: SparkSession, root: str, query: str | None = "electrician",
                   location: str | None = "ward 1") -> DataFrame:
    """Synonym search with a place phrase, falling back to everything."""
    return B.lenient_search(_search_rows(spark, root), query, location, columns=["id"])


def price_filter(spark: SparkSession, root: str, low: float = 0, high: float | None = 20000) -> DataFrame:
    """Listings priced within an inclusive range."""
    canon = L.canonical_services(load_directory(spark, root).services)
    return B.price_filter(canon, low, high).select("id", "price", "price_value")


def price_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Price slider upper bound per category."""
    return B.price_bounds(L.canonical_services(load_directory(spark, root).services))


def featured_listings(spark: SparkSession, root: str, group: str | None = "home",
                      query: str | None = "repair", k: int = 100) -> DataFrame:
    """Featured block of a category group for a query."""
    return B.featured_listings(load_directory(spark, root), group, query, k)


def listing_cards(spark: SparkSession, root: str) -> DataFrame:
    """Listing cards of every ranked listing."""
    ranked = L.search_listings(load_directory(spark, root))
    return B.listing_cards(ranked)


def category_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Listings, providers and rated providers per category and place."""
    return A.category_coverage(load_directory(spark, root))


def provider_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Ratings and claims per provider and month."""
    return A.provider_activity_report(load_directory(spark, root))


def stale_listings(spark: SparkSession, root: str, as_of=None, days: int = 180) -> DataFrame:
    """Providers without activity in the ``days`` before ``as_of`` (default:
    the newest logged request)."""
    return A.stale_listings(load_directory(spark, root), as_of, days)


def nearest_providers(spark: SparkSession, root: str) -> DataFrame:
    """The nearest provider of every category for every mapped location."""
    db = load_directory(spark, root)
    return N.nearest_providers(db.services, db.providers, db.categories, db.locations)


def also_rated_providers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For every provider, the others that its raters rated most."""
    db = load_directory(spark, root)
    return RC.also_rated_providers(db.ratings, db.providers, k)


def search_suggestions(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The service titles to suggest for every text typed so far."""
    db = load_directory(spark, root)
    names = db.providers.select(F.col("id").alias("provider_id"), "business_name")
    titles = db.services.join(names, "provider_id").select("provider_id", import_title("title", "business_name").alias("title"))
    return RC.search_suggestions(titles, db.providers, k)


def trusted_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Provider ratings in which raters who keep disagreeing with everyone else count less."""
    db = load_directory(spark, root)
    return T.trusted_ratings(db.ratings, db.providers)
