"""Starter-catalogue loading: add missing providers, resolve names to ids,
update services matched by title or insert new ones, and expand per-category
templates into service rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirkit.functions.text import DEFAULT_LISTING_IMAGE, trim_ws
from dirkit.operators.ranking import positions
from dirkit.sources.conform import conform_schema


def insert_missing(catalog: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct catalogue business names that no stored provider has exactly
    (case and spaces matter), as the provider rows to add."""
    names = catalog.select("business_name").where(F.col("business_name").isNotNull()).distinct()
    missing = names.join(providers.select("business_name").distinct(), "business_name", "left_anti")
    return missing.select("business_name", F.lit(True).alias("is_imported"),
                          F.lit("seed").alias("imported_from"), F.lit(False).alias("verified"),
                          F.lit("").alias("phone"))


def missing_categories_locations(catalog: DataFrame, records: DataFrame, categories: DataFrame,
                                 locations: DataFrame) -> DataFrame:
    """The categories named by catalogue entries and the locations named by valid business-list ``records`` with a city
    and state that are not stored yet, each once: kind, name, area, city, state, address, longitude, latitude.

    Case and spaces matter, and a NULL area equals only NULL.  A location takes its address and coordinates from its
    first record by source and row_no."""
    names = catalog.select(F.col("category").alias("name")).where("name is not null").distinct()
    new_categories = names.join(categories.select("name"), "name", "left_anti")
    place = [F.col("area").isNull().alias("no_area"), F.coalesce("area", F.lit("")).alias("_area"), "city", "state"]
    keys = ["no_area", "_area", "city", "state"]
    named = (records.where("valid and city is not null and state is not null").groupBy(*place)
             .agg(F.min_by(F.struct("address", "longitude", "latitude"), F.struct("source", "row_no")).alias("first")))
    new_locations = named.join(locations.select(*place).distinct(), keys, "left_anti")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("area", "string"), ("city", "string"), ("state", "string"),
                                                         ("address", "string"), ("longitude", "double"), ("latitude", "double"))]
    return new_categories.select(F.lit("category").alias("kind"), "name", *nothing).unionByName(new_locations.select(
        F.lit("location").alias("kind"), F.lit(None).cast("string").alias("name"),
        F.when(~F.col("no_area"), F.col("_area")).alias("area"), "city", "state", "first.*"))


def with_added(stored: DataFrame, added: DataFrame, order: list[str]) -> DataFrame:
    """``stored`` and the rows of ``added`` with new ids, numbered in ``order``; columns that these lack are NULL."""
    last = stored.select(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = positions(added, [F.col(c).asc_nulls_first() for c in order], name="_at")
    rows = numbered.withColumn("id", F.lit(last) + F.col("_at")).select(*(c for c in stored.columns if c in ("id", *added.columns)))
    return stored.unionByName(rows, allowMissingColumns=True)


def resolve_keys(catalog: DataFrame, categories: DataFrame, providers: DataFrame,
                 locations: DataFrame) -> DataFrame:
    """Catalogue entries with category, provider and location ids, by exact
    name: the category of that name, the highest-id provider of that business
    name, the highest-id location of that area (a NULL area matches the
    highest-id location without one).  Entries with any name unresolved drop."""
    cats = categories.groupBy(F.col("name").alias("category")).agg(F.max("id").alias("category_id"))
    provs = providers.groupBy("business_name").agg(F.max("id").alias("provider_id"))
    areas = locations.groupBy(F.col("area").alias("_area")).agg(F.max("id").alias("location_id"))
    return (catalog.join(cats, "category", "inner")
            .join(provs, "business_name", "inner")
            .join(areas, catalog["area"].eqNullSafe(areas["_area"]), "inner").drop("_area"))


@dataclass
class Upsert:
    targeted: DataFrame     # stored services after the merge that an entry targeted
    inserted: DataFrame     # new service rows
    services: DataFrame     # whole services table after the merge
    outcomes: DataFrame     # seq, outcome ('updated' / 'inserted'), service_id


def upsert_services(resolved: DataFrame, services: DataFrame) -> Upsert:
    """Merge resolved entries into services by exact title.  An entry whose
    title some stored service has targets the lowest-id such service, and the
    highest-seq entry per target sets its fields; every other entry becomes a
    new service, even when titles repeat among the entries."""
    firsts = services.groupBy("title").agg(F.min("id").alias("target"))
    entries = resolved.withColumn("image_url", F.coalesce("image_url", F.lit(DEFAULT_LISTING_IMAGE)))
    matched = entries.join(firsts, "title", "left")
    winners = (matched.where(F.col("target").isNotNull()).groupBy("target")
               .agg(F.max_by(F.struct("description", "price", "image_url", "category_id",
                                      "provider_id", "location_id"), "seq").alias("w")))
    merged = services.join(winners.withColumnRenamed("target", "id"), "id", "left")
    cols = []
    for c in services.columns:
        if c in ("description", "price", "image_url", "category_id", "provider_id", "location_id"):
            cols.append(F.when(F.col("w").isNotNull(), F.col(f"w.{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    updated = merged.select(*cols, F.col("w").isNotNull().alias("_hit"))
    targeted = updated.where("_hit").drop("_hit")
    fresh = positions(matched.where(F.col("target").isNull()), [F.col("seq").asc()], name="_r")
    max_id = services.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    inserted = fresh.select((max_id + F.col("_r")).cast("long").alias("id"), "title", "image_url",
                            "description", "price", "location_id", "provider_id", "category_id", "seq")
    whole = updated.drop("_hit").unionByName(inserted.select(*services.columns))
    outcomes = matched.select("seq", F.when(F.col("target").isNotNull(), F.lit("updated"))
                              .otherwise(F.lit("inserted")).alias("outcome"),
                              F.col("target").alias("service_id"))
    return Upsert(targeted, inserted, whole, outcomes)


@dataclass
class Seed:
    outcomes: DataFrame
    providers: DataFrame
    services: DataFrame


def seed_directory(catalog: DataFrame, categories: DataFrame, providers: DataFrame,
                   locations: DataFrame, services: DataFrame) -> Seed:
    """Load the catalogue: upgrade the providers table, add missing providers
    (ids in order of each name's first entry), resolve names, then update or
    insert services.  Entries that do not resolve are 'skipped'."""
    providers = conform_schema(providers, "providers")
    missing = insert_missing(catalog, providers)
    first_seen = catalog.groupBy("business_name").agg(F.min("seq").alias("_first"))
    ordered = positions(missing.join(first_seen, "business_name"), [F.col("_first").asc()], name="_r")
    max_pid = providers.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    created = providers.select(F.max("created_at")).scalar()
    new_providers = ordered.select(
        (max_pid + F.col("_r")).cast("long").alias("id"), F.lit(None).cast("long").alias("user_id"),
        "business_name", "phone", *[F.lit(None).cast("string").alias(c) for c in
                                    ("website", "linkedin_url", "about", "logo_url", "cover_image", "email")],
        "is_imported", "imported_from", "verified", created.alias("created_at"))
    all_providers = providers.unionByName(new_providers)
    resolved = resolve_keys(catalog, categories, all_providers, locations)
    up = upsert_services(resolved, services)
    outcomes = (catalog.select("seq").join(up.outcomes, "seq", "left")
                .select("seq", F.coalesce("outcome", F.lit("skipped")).alias("outcome"), "service_id"))
    return Seed(outcomes, all_providers, up.services)


def expand_templates(templates: DataFrame, lookups: DataFrame, categories: DataFrame,
                     locations: DataFrame) -> DataFrame:
    """Starter services from the typical services of each category.

    The template at position i of a category (by id) is placed in area
    ``areas[i mod n]``, areas in order of first appearance among locations.
    ``lookups`` gives the provider and image of a category, with defaults where
    it has none.  Category names match without regard to case and outer spaces,
    templates of unknown categories are left out, and a template that repeats a
    name within its category counts once.  A missing detail is replaced by the
    name and a missing price by 'Contact for pricing'.
    """
    name = lambda c: F.lower(trim_ws(F.col(c)))
    known = categories.select(name("name").alias("_key"), F.col("name").alias("category"))
    rows = (templates.select(name("category").alias("_key"), "id", "name", "detail", "price").join(known, "_key")
            .groupBy("category", "name").agg(F.min(F.struct("id", "detail", "price")).alias("t")))
    rows = positions(rows.select("category", "name", "t.*"), [F.col("id").asc()], group=["category"], name="_pos")
    areas = locations.where(F.col("area").isNotNull()).groupBy("area").agg(F.min("id").alias("_first"))
    areas = positions(areas, [F.col("_first").asc()], name="_k").select("area", (F.col("_k") - 1).alias("_slot"))
    n_areas = areas.select(F.count(F.lit(1))).scalar()
    given = lookups.select(name("category").alias("_key"), "provider_name", "image_url").join(
        known, "_key").drop("_key").dropDuplicates(["category"])
    provider = F.coalesce("provider_name", F.lit("Local Service Provider"))
    filled = lambda c, default: F.coalesce(F.when(trim_ws(F.col(c)) != "", F.col(c)), default)
    return (rows.withColumn("_slot", F.pmod(F.col("_pos") - 1, n_areas)).join(given, "category", "left")
            .join(areas, "_slot", "left").select(
                provider.alias("title"), filled("detail", F.col("name")).alias("description"),
                filled("price", F.lit("Contact for pricing")).alias("price"), "category", provider.alias("provider"),
                F.col("area").alias("location"),
                F.coalesce("image_url", F.lit(DEFAULT_LISTING_IMAGE)).alias("image_url")))
