"""Batch-merge jobs: apply the request log stored under ``root`` to the
directory tables, write the changed tables to a fresh folder (``out_dir`` or
under the session's checkpoint folder) and return the job's report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.operators import changes as C
from dirkit.sources.storage import fresh_folder, write_table
from dirkit.sources.tables import load_directory


def _persist(spark: SparkSession, merge: C.Merge, label: str, out_dir: str | None,
             report: str = "outcomes") -> DataFrame:
    """Write the merge's changed tables and outcomes; return ``report`` read back."""
    folder = out_dir or fresh_folder(spark, label)
    paths = {name: write_table(df, folder, name) for name, df in merge.tables.items()}
    paths["outcomes"] = write_table(merge.outcomes, folder, "outcomes")
    for name, df in merge.extra.items():
        paths[name] = write_table(df, folder, name)
    return spark.read.parquet(paths[report])


def apply_rating_submissions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge every 'rate' request into ratings; returns the ratings table after the merge."""
    db = load_directory(spark, root)
    m = C.apply_rating_submissions(db.ratings, db.users, db.providers, db.directory_requests)
    return _persist(spark, m, "apply_rating_submissions", out_dir, report="ratings")


def submit_claims(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply every 'claim' request; one outcome per request."""
    db = load_directory(spark, root)
    m = C.submit_claims(db.claim_requests, db.providers, db.directory_requests)
    return _persist(spark, m, "submit_claims", out_dir)


def decide_claims(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply every admin approval and rejection; one outcome per request."""
    db = load_directory(spark, root)
    m = C.decide_claims(db.claim_requests, db.providers, db.users, db.directory_requests)
    return _persist(spark, m, "decide_claims", out_dir)


def set_verification(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply every verify/unverify request; one row per provider changed by one."""
    db = load_directory(spark, root)
    m = C.set_verification(db.providers, db.users, db.directory_requests)
    return _persist(spark, m, "set_verification", out_dir, report="changed")


def update_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply every profile edit; one row per changed provider."""
    db = load_directory(spark, root)
    m = C.update_profiles(db.providers, db.directory_requests)
    return _persist(spark, m, "update_profiles", out_dir, report="changed")


def add_services(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply every add-service request; one row per added service."""
    db = load_directory(spark, root)
    m = C.add_services(db.providers, db.services, db.categories, db.directory_requests)
    return _persist(spark, m, "add_services", out_dir, report="added")


def delete_services(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply every delete-service request; one row per deleted service."""
    db = load_directory(spark, root)
    m = C.delete_services(db.providers, db.services, db.directory_requests)
    return _persist(spark, m, "delete_services", out_dir, report="deleted")


def delete_providers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply every delete-provider request; one row per deleted object."""
    db = load_directory(spark, root)
    m = C.delete_providers(db.providers, db.services, db.locations, db.ratings, db.directory_requests)
    return _persist(spark, m, "delete_providers", out_dir, report="deleted")


def merge_signups(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply every signup; one outcome per request."""
    db = load_directory(spark, root)
    m = C.merge_signups(db.users, db.directory_requests)
    return _persist(spark, m, "merge_signups", out_dir)


def session_retention(spark: SparkSession, root: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Sessions after applying logins, logouts and expiry; written as the new table."""
    db = load_directory(spark, root)
    kept = C.session_retention(db.auth_sessions, db.directory_requests, as_of)
    folder = out_dir or fresh_folder(spark, "session_retention")
    return spark.read.parquet(write_table(kept, folder, "auth_sessions"))


def attribute_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request labeled with who made it."""
    db = load_directory(spark, root)
    return C.attribute_requests(db.directory_requests, db.auth_sessions, db.users)


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Rule-breaking fields of every request with a body or score."""
    return C.validate_records(load_directory(spark, root).directory_requests)


def read_provider_docs(spark: SparkSession, root: str) -> DataFrame:
    """Register and import documents, one row per listed service."""
    docs = C.read_provider_docs(load_directory(spark, root).directory_requests)
    return docs.select("seq", "action", "parse_ok", "position", *C.DOC_STRINGS, "longitude", "latitude",
                       "category_id", "service_title", "description", "price", "image_url")


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Documents rejected for naming an unknown category."""
    db = load_directory(spark, root)
    return C.check_references(C.read_provider_docs(db.directory_requests), db.categories)


def register_providers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply every provider registration; one outcome per request."""
    db = load_directory(spark, root)
    return _persist(spark, C.register_providers(db, db.directory_requests), "register_providers", out_dir)


def import_provider_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply every provider import document; one outcome per request."""
    db = load_directory(spark, root)
    return _persist(spark, C.import_provider_documents(db, db.directory_requests),
                    "import_provider_documents", out_dir)


def replay_change_log(spark: SparkSession, root: str, segments: int = 2,
                      state_dir: str | None = None) -> DataFrame:
    """Apply the whole request log in seq-ordered segments, committing the
    directory after each; rerun with the same ``state_dir`` to resume."""
    from dirkit.operators.replay import replay_change_log as replay
    folder = state_dir or fresh_folder(spark, "replay_change_log")
    return replay(spark, load_directory(spark, root), folder, segments)
