"""Publishing jobs: display names, card titles and JSON feeds of the directory
stored under ``root``.  JSON goes to a fresh folder (``out_dir`` or under the
session's checkpoint folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dirkit.functions.text import card_title, import_name, import_title, listing_name
from dirkit.operators import browse as B
from dirkit.operators import listings as L
from dirkit.operators import reports as R
from dirkit.operators.sizing import left_join_spreading_nulls
from dirkit.sources.sinks import export_json as write_json
from dirkit.sources.storage import fresh_folder
from dirkit.sources.tables import load_directory


def standardize_names(spark: SparkSession, root: str) -> DataFrame:
    """Every provider name in listing style and import style."""
    p = load_directory(spark, root).providers
    return p.select("id", listing_name("business_name").alias("listing_name"),
                    import_name("business_name").alias("import_name"))


def clean_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every service title cleaned in import style and listing-card style."""
    db = load_directory(spark, root)
    names = db.providers.select(F.col("id").alias("provider_id"), F.col("business_name").alias("_name"))
    s = left_join_spreading_nulls(db.services, names, "provider_id", spread_by="id")
    return s.select("id", import_title("title", "_name").alias("import_title"),
                    card_title("title").alias("card_title"))


def export_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the providers table as JSON records and read them back as text."""
    db = load_directory(spark, root)
    path = write_json(db.providers, out_dir or fresh_folder(spark, "export_json"))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("business_name", T.StringType()),
                           T.StructField("email", T.StringType()), T.StructField("created_at", T.StringType())])
    rec = spark.read.text(path).select(F.from_json("value", schema).alias("r"))
    return rec.select("r.id", "r.business_name", "r.email", F.col("r.created_at").alias("created_at_text"))


FEED_COLUMNS = ("position", "id", "category_name", "card_title", "short_description", "full_stars",
                "half_star", "review_label", "price", "provider_verified")


def publish_listing_feed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every ranked listing card written as a JSON feed; returns the feed read
    back with its declared schema."""
    ranked = L.search_listings(load_directory(spark, root))
    cards = B.listing_cards(ranked)
    feed = ranked.select("position", "id", "category_name", "price", "provider_verified").join(
        cards, "id").select(*FEED_COLUMNS)
    path = write_json(feed, out_dir or fresh_folder(spark, "publish_listing_feed"))
    return spark.read.schema(feed.schema).json(path).select(*FEED_COLUMNS)


def provider_detail_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One nested JSON document per provider with services: profile, services
    and reviews; returns the documents read back."""
    db = load_directory(spark, root)
    svc_rows = R.provider_services(db)
    profiles = R.provider_profiles(db, svc_rows)
    services = svc_rows.groupBy("provider_id").agg(
        F.sort_array(F.collect_list(F.struct("id", "title", "price", "category_name"))).alias("services"))
    reviews = (R.provider_reviews(db).groupBy("provider_id")
               .agg(F.sort_array(F.collect_list(F.struct("position", "id", "score", "comment", "username",
                                                         "created_at"))).alias("_r"))
               .select("provider_id", F.transform("_r", lambda r: F.struct(
                   r["id"].alias("id"), r["score"].alias("score"), r["comment"].alias("comment"),
                   r["username"].alias("username"), r["created_at"].alias("created_at"))).alias("reviews")))
    empty = F.array().cast("array<struct<id:bigint,score:int,comment:string,username:string,created_at:timestamp>>")
    docs = (profiles.select("provider_id", "provider_name", "main_address", "average_rating", "total_ratings")
            .join(services, "provider_id", "inner").join(reviews, "provider_id", "left")
            .withColumn("reviews", F.coalesce("reviews", empty)))
    path = write_json(docs, out_dir or fresh_folder(spark, "provider_detail_export"))
    text_schema = T.StructType([f if f.name != "reviews" else T.StructField(
        "reviews", T.ArrayType(T.StructType([T.StructField("id", T.LongType()), T.StructField("score", T.IntegerType()),
                                             T.StructField("comment", T.StringType()),
                                             T.StructField("username", T.StringType()),
                                             T.StructField("created_at", T.StringType())])))
        for f in docs.schema.fields])
    back = spark.read.schema(text_schema).json(path)
    return back.withColumn("reviews", F.transform("reviews", lambda r: r.withField(
        "created_at", F.to_timestamp(r["created_at"]))))
