"""Catalogue, schema and audit jobs over the directory stored under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.operators import audit as A
from dirkit.operators import catalog as CT
from dirkit.operators import cleanup as CL
from dirkit.operators.feeds import normalize_feed
from dirkit.sources.conform import conform_schema
from dirkit.sources.storage import fresh_folder, write_table
from dirkit.sources.tables import load_directory, table_path


def insert_missing(spark: SparkSession, root: str) -> DataFrame:
    """Providers named by the catalogue that are not stored yet."""
    db = load_directory(spark, root)
    return CT.insert_missing(db.catalog_entries, db.providers)


def resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue entries resolved to category, provider and location ids."""
    db = load_directory(spark, root)
    return CT.resolve_keys(db.catalog_entries, db.categories, db.providers, db.locations).select(
        "seq", "category_id", "provider_id", "location_id")


def upsert_services(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge resolved catalogue entries into services; write the services
    table and return the targeted stored services after the merge."""
    db = load_directory(spark, root)
    resolved = CT.resolve_keys(db.catalog_entries, db.categories, db.providers, db.locations)
    up = CT.upsert_services(resolved, db.services)
    folder = out_dir or fresh_folder(spark, "upsert_services")
    write_table(up.services, folder, "services")
    return spark.read.parquet(write_table(up.targeted, folder, "targeted"))


def seed_directory(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the catalogue into the directory; one outcome per entry."""
    db = load_directory(spark, root)
    raw_providers = spark.read.parquet(table_path(root, "providers"))
    s = CT.seed_directory(db.catalog_entries, db.categories, raw_providers, db.locations, db.services)
    folder = out_dir or fresh_folder(spark, "seed_directory")
    write_table(s.providers, folder, "providers")
    write_table(s.services, folder, "services")
    return spark.read.parquet(write_table(s.outcomes, folder, "outcomes"))


def conform_provider_schema(spark: SparkSession, root: str) -> DataFrame:
    """The stored providers table upgraded to the current column set."""
    return conform_schema(spark.read.parquet(table_path(root, "providers")), "providers")


def expand_templates(spark: SparkSession, root: str) -> DataFrame:
    """Starter services from each category's templates, spread round-robin over
    the stored areas."""
    db = load_directory(spark, root)
    return CT.expand_templates(db.service_templates, db.category_lookups, db.categories, db.locations)


def validate_directory(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations of the stored tables, per check."""
    return A.validate_directory(load_directory(spark, root))


def duplicate_provider_groups(spark: SparkSession, root: str) -> DataFrame:
    """Stored providers that appear to be one business, grouped."""
    return A.duplicate_provider_groups(load_directory(spark, root).providers)


def merge_duplicate_providers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge providers that are one business; write the four changed tables and return one row per remaining provider."""
    db = load_directory(spark, root)
    merged = CL.merge_duplicate_providers(db.providers, db.services, db.locations, db.ratings, db.claim_requests)
    folder = out_dir or fresh_folder(spark, "merge_duplicate_providers")
    for name, table in merged.tables.items():
        write_table(table, folder, name)
    return spark.read.parquet(write_table(merged.report, folder, "merged"))


def enrich_providers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing contact details from the business lists; write providers and return the changed ones."""
    db = load_directory(spark, root)
    changed, providers = CL.enrich_providers(db.providers, normalize_feed(db.feed_rows))
    folder = out_dir or fresh_folder(spark, "enrich_providers")
    write_table(providers, folder, "providers")
    return spark.read.parquet(write_table(changed, folder, "enriched"))


def categorize_services(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Find categories for services without one; write services and return the categories found."""
    db = load_directory(spark, root)
    folder = out_dir or fresh_folder(spark, "categorize_services")
    learned = spark.read.parquet(write_table(CL.categorize_services(db.services, db.categories), folder, "learned"))
    write_table(CL.with_learned_categories(db.services, learned), folder, "services")
    return learned


def seed_categories_locations(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Add the categories and locations that the starter data names but the directory lacks; return the added ones."""
    db = load_directory(spark, root)
    folder = out_dir or fresh_folder(spark, "seed_categories_locations")
    added = spark.read.parquet(write_table(CT.missing_categories_locations(
        db.catalog_entries, normalize_feed(db.feed_rows), db.categories, db.locations), folder, "added"))
    write_table(CT.with_added(db.categories, added.where("kind = 'category'").select("name"), ["name"]), folder, "categories")
    places = added.where("kind = 'location'").drop("kind", "name")
    write_table(CT.with_added(db.locations, places, ["state", "city", "area"]), folder, "locations")
    return added
