"""Feed import jobs over the directory and feeds stored under ``root``.

Jobs that change tables write the changed tables to a fresh folder (under
``out_dir``, or the session's checkpoint folder) and return their report
read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.operators import feeds as FD
from dirkit.operators.ranking import positions
from dirkit.sources.storage import fresh_folder, write_table
from dirkit.sources.tables import load_directory


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed records bound to their header names, one row per cell."""
    return FD.read_feed(load_directory(spark, root).feed_rows)


def normalize_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed records mapped onto provider fields and cleaned."""
    return FD.normalize_feed(load_directory(spark, root).feed_rows)


def drop_known_providers(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed records that name no stored provider."""
    db = load_directory(spark, root)
    kept = FD.drop_known_providers(FD.normalize_feed(db.feed_rows).where("valid"), db.providers)
    return kept.select("source", "row_no", "business_name", "email")


def dedupe_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed records accepted in file order, with their rank."""
    db = load_directory(spark, root)
    kept = FD.drop_known_providers(FD.normalize_feed(db.feed_rows).where("valid"), db.providers)
    return FD.dedupe_feed(kept).select("source", "row_no", "business_name", "email", "rank")


def _run_import(spark: SparkSession, root: str, out_dir: str | None):
    db = load_directory(spark, root)
    result = FD.import_business_feed(db, db.feed_rows)
    folder = out_dir or fresh_folder(spark, "import_business_feed")
    paths = {}
    for name in ("providers", "locations", "categories", "services"):
        paths[name] = write_table(getattr(result, name), folder, name)
    for name in ("outcomes", "report", "placeholders"):
        paths[name] = write_table(getattr(result, name), folder, name)
    return {k: spark.read.parquet(v) for k, v in paths.items()}


def import_business_feed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Import every feed file: write the updated directory tables and return
    one outcome row per distinct data record."""
    return _run_import(spark, root, out_dir)["outcomes"]


def import_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-file counts of an import of every feed file."""
    return _run_import(spark, root, out_dir)["report"]


def add_placeholder_services(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder services for stored imported providers without services."""
    db = load_directory(spark, root)
    return FD.add_placeholder_services(db.providers, db.services, db.categories).select(
        "provider_id", "category_name", "title", "price", "image_url", "description", "location_id")


def backfill_locations(spark: SparkSession, root: str) -> DataFrame:
    """First-service location backfill from the name-to-location map that an
    import of every feed file builds."""
    db = load_directory(spark, root)
    name_locations = _import_name_locations(db)
    scoped = db.providers.join(db.feed_rows.where(F.col("row_no") == 0)
                               .select(F.col("source").alias("imported_from")).distinct(),
                               "imported_from", "left_semi")
    return FD.backfill_locations(scoped, db.services, name_locations)


def _import_name_locations(db) -> DataFrame:
    """(source, business_name, location_id) of the locations an import of every
    feed file creates; the latest inserted record of a repeated name wins."""
    norm = FD.normalize_feed(db.feed_rows).where("valid")
    accepted = FD.dedupe_feed(FD.drop_known_providers(norm, db.providers))
    max_lid = db.locations.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    located = positions(accepted.where(F.col("city").isNotNull() & F.col("state").isNotNull()),
                        [F.col("rank").asc()], name="lrank")
    return (located.groupBy("source", "business_name")
            .agg(F.max_by((max_lid + F.col("lrank")).cast("long"), "rank").alias("location_id")))
