"""Repairs of the stored directory: merge providers that are one business, fill missing contact details from the
business lists, and find categories for services that have none."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirkit.functions.text import trim_ws, words
from dirkit.operators.matching import connected_groups
from dirkit.operators.sizing import left_join_spreading_nulls
from dirkit.sources.storage import materialize

#: Contact details that a provider takes over where it has none.
DETAILS = ("phone", "email", "website", "linkedin_url", "about")
#: The category of imported services that nobody has put anywhere yet.
IMPORTED = "Imported Listing"


def _blank(c: str) -> Column:
    return F.coalesce(trim_ws(c), F.lit("")) == ""


def _comparable(c: str) -> Column:
    """Lower case with single spaces; NULL if blank."""
    plain = F.array_join(words(F.lower(F.col(c))), " ")
    return F.when(plain != "", plain)


@dataclass
class Merged:
    report: DataFrame                   # one row per remaining provider
    tables: dict[str, DataFrame]        # providers, services, ratings, claim_requests after the merge


def duplicate_links(providers: DataFrame, services: DataFrame, locations: DataFrame) -> DataFrame:
    """(id, key): providers with a common key share their name and also a website, an email or a city of their services."""
    named = providers.select("id", _comparable("business_name").alias("name"), *(_comparable(c).alias(c) for c in ("website", "email"))
                             ).where("name is not null")
    repeated = named.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    named = materialize(named.join(repeated, "name"), "repeated-names")
    cities = (services.select(F.col("provider_id").alias("id"), "location_id").where("location_id is not null").distinct()
              .join(named.select("id", "name"), "id")
              .join(locations.select(F.col("id").alias("location_id"), _comparable("city").alias("value")), "location_id")
              .select("id", "name", F.lit("city").alias("kind"), "value"))
    contacts = [named.select("id", "name", F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("website", "email")]
    return (contacts[0].unionByName(contacts[1]).unionByName(cities).where("value is not null")
            .select("id", F.struct("name", "kind", "value").alias("key")).distinct())


def merge_duplicate_providers(providers: DataFrame, services: DataFrame, locations: DataFrame, ratings: DataFrame,
                              claims: DataFrame) -> Merged:
    """Providers that are one business become one.  Each group keeps its first provider with an owner, or its first one
    if none has an owner; the others without an owner are merged into it and owned ones stay.  What belonged to a merged
    provider moves along, and details that the kept one lacks come from the first merged provider that has them."""
    groups = connected_groups(duplicate_links(providers, services, locations), "id", "key")
    members = providers.join(groups, "id")
    keepers = members.groupBy("group_id").agg(F.min(F.struct(F.col("user_id").isNull(), "id")).alias("k")).select(
        "group_id", F.col("k.id").alias("kept_id"))
    moved = materialize(members.join(keepers, "group_id").where("user_id is null and id != kept_id")
                        .select("id", "kept_id", *DETAILS), "merged-providers")
    gained = moved.groupBy(F.col("kept_id").alias("id")).agg(
        F.sort_array(F.collect_list("id")).alias("merged_ids"),
        *(F.min(F.when(~_blank(c), F.struct("id", c)))[c].alias(f"new_{c}") for c in DETAILS))
    remaining = providers.join(moved.select("id"), "id", "left_anti").join(gained, "id", "left")
    filled = remaining.withColumns({c: F.when(_blank(c), F.coalesce(f"new_{c}", c)).otherwise(F.col(c)) for c in DETAILS})
    filled = filled.withColumn("merged_ids", F.coalesce("merged_ids", F.array().cast("array<long>")))

    new_ids = moved.select(F.col("id").alias("provider_id"), "kept_id")

    def redirected(rows: DataFrame) -> DataFrame:
        return left_join_spreading_nulls(rows, new_ids, "provider_id", spread_by="id").withColumn(
            "provider_id", F.coalesce("kept_id", "provider_id")).select(*rows.columns)

    tables = {"services": redirected(services), "ratings": redirected(ratings), "claim_requests": redirected(claims)}
    report = filled.select("id", *DETAILS, "merged_ids")
    for table, count in (("services", "service_count"), ("ratings", "rating_count"), ("claim_requests", "claim_count")):
        counts = tables[table].groupBy(F.col("provider_id").alias("id")).agg(F.count("*").alias(count))
        report = report.join(counts, "id", "left").withColumn(count, F.coalesce(count, F.lit(0)))
    return Merged(report, {"providers": filled.select(*providers.columns), **tables})


def enrich_providers(providers: DataFrame, records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changed, providers): blank details of stored providers filled from the business-list ``records`` of their name.
    Each detail comes from the first record that has it, by source and row_no."""
    name = F.lower(trim_ws("business_name"))
    known = providers.select(name.alias("name")).distinct()
    offered = (records.where("valid").withColumn("name", name).join(known, "name", "left_semi").groupBy("name")
               .agg(*(F.min(F.when(~_blank(c), F.struct("source", "row_no", c)))[c].alias(f"new_{c}") for c in DETAILS)))
    fills = {c: _blank(c) & F.col(f"new_{c}").isNotNull() for c in DETAILS}
    joined = providers.withColumn("name", name).join(offered, "name", "left").withColumn(
        "filled", F.array_compact(F.array(*(F.when(fill, F.lit(c)) for c, fill in fills.items()))))
    filled = joined.withColumns({c: F.when(fill, F.col(f"new_{c}")).otherwise(F.col(c)) for c, fill in fills.items()})
    return filled.where(F.size("filled") > 0).select("id", *DETAILS, "filled"), filled.select(*providers.columns)


def categorize_services(services: DataFrame, categories: DataFrame) -> DataFrame:
    """(id, category_id, category_name) for every service without a real category, learned from all others.

    A title that most of its examples put into one category decides by itself.  Otherwise the words of title and
    description do, by how often they occur in each category (naive Bayes), and without any known word the largest
    category.  Equal scores go to the lowest category id."""
    real = categories.where(F.col("name") != IMPORTED).select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    examples = services.join(real.select("category_id"), "category_id", "left_semi")
    todo = materialize(left_join_spreading_nulls(services, real.select("category_id"), "category_id", spread_by="id",
                                                 how="left_anti").select("id", "title", "description"), "uncategorised")
    back = (-F.col("category_id")).alias("back")
    by_title = (examples.join(todo.select("title").distinct(), "title", "left_semi").groupBy("title", "category_id").count()
                .groupBy("title").agg(F.sum("count").alias("all"), F.max(F.struct("count", back)).alias("top"))
                .where(F.col("top.count") * 2 > F.col("all"))
                .select("title", (-F.col("top.back")).alias("by_title")))

    text = F.lower(F.concat_ws(" ", "title", "description"))
    tokens = lambda rows, *keep: rows.select(*keep, F.explode(F.array_distinct(F.split(text, r"(?U)\W+"))).alias("word")).where("word != ''")
    asked = tokens(todo, "id")
    sizes = examples.groupBy("category_id").agg(F.count("*").alias("size"))
    counts = (tokens(examples, "category_id").join(asked.select("word").distinct(), "word", "left_semi")
              .groupBy("word", "category_id").count())
    lengths = asked.groupBy("id").agg(F.count("*").alias("words"))
    # A word that a category lacks counts as half an example, a word it has as half an example more.
    evidence = asked.join(counts, "word").groupBy("id", "category_id").agg(F.sum(F.log(F.col("count") * 2 + 1)).alias("evidence"))
    score = F.col("evidence") + F.log("size") - F.col("words") * F.log(F.col("size") * 2 + 2)
    by_words = (evidence.join(sizes, "category_id").join(lengths, "id").groupBy("id")
                .agg((-F.max(F.struct(score.alias("score"), back))["back"]).alias("by_words")))
    largest = (real.join(sizes, "category_id", "left")
               .agg((-F.max(F.struct(F.coalesce("size", F.lit(0)).alias("size"), back))["back"]).alias("largest")).first()[0])
    found = (todo.select("id", "title").join(by_title, "title", "left").join(by_words, "id", "left")
             .select("id", F.coalesce("by_title", "by_words", F.lit(largest).cast("long")).alias("category_id")))
    return found.join(real, "category_id").select("id", "category_id", "category_name")


def with_learned_categories(services: DataFrame, learned: DataFrame) -> DataFrame:
    """``services`` with the categories that :func:`categorize_services` found."""
    new = learned.select("id", F.col("category_id").alias("learned"))
    return services.join(new, "id", "left").withColumn("category_id", F.coalesce("learned", "category_id")).select(*services.columns)
