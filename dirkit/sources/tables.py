"""Declared schemas of the directory tables and readers for them.

Every table is read with its declared ``StructType`` so that column types never
depend on what a writer happened to infer, and so that Parquet column pruning
and filter pushdown see exactly the columns a job touches.  A file that lacks a
NOT NULL column of its schema is rejected up front instead of silently yielding
NULLs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, B, D, I, TS = (T.LongType(), T.StringType(), T.BooleanType(),
                     T.DoubleType(), T.IntegerType(), T.TimestampType())


def _schema(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in cols])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("id", L, False), ("name", S, False),
                          ("description", S, False), ("image_url", S, False)),
    "users": _schema(("id", L, False), ("username", S, False), ("email", S, False),
                     ("is_admin", B, False)),
    "providers": _schema(
        ("id", L, False), ("user_id", L, True), ("business_name", S, False),
        ("phone", S, False), ("website", S, True), ("linkedin_url", S, True),
        ("about", S, True), ("logo_url", S, True), ("cover_image", S, True),
        ("email", S, True), ("is_imported", B, False), ("imported_from", S, True),
        ("verified", B, False), ("created_at", TS, False)),
    "locations": _schema(("id", L, False), ("area", S, True), ("city", S, False),
                         ("state", S, False), ("address", S, True),
                         ("longitude", D, True), ("latitude", D, True)),
    "services": _schema(("id", L, False), ("title", S, False), ("image_url", S, False),
                         ("description", S, True), ("price", S, True),
                         ("location_id", L, True), ("provider_id", L, True),
                         ("category_id", L, True)),
    "ratings": _schema(("id", L, False), ("user_id", L, False), ("provider_id", L, False),
                       ("score", I, False), ("comment", S, True), ("created_at", TS, False)),
    "claim_requests": _schema(("id", L, False), ("user_id", L, False),
                              ("provider_id", L, False), ("status", S, False),
                              ("created_at", TS, False), ("updated_at", TS, False)),
    "auth_sessions": _schema(("id", L, False), ("user_id", L, False),
                             ("token_hash", S, False), ("expires_at", TS, False),
                             ("created_at", TS, False)),
    "feed_rows": _schema(("source", S, False), ("row_no", L, False),
                         ("cells", T.ArrayType(S, True), False)),
    "service_templates": _schema(("id", L, False), ("category", S, False), ("name", S, False),
                                 ("detail", S, False), ("price", S, False)),
    "category_lookups": _schema(("category", S, False), ("provider_name", S, False), ("image_url", S, False)),
    "catalog_entries": _schema(("seq", L, False), ("category", S, False), ("title", S, False),
                               ("description", S, True), ("price", S, True),
                               ("business_name", S, False), ("area", S, True),
                               ("image_url", S, True)),
    "directory_requests": _schema(
        ("seq", L, False), ("ts", TS, False), ("action", S, False), ("user_id", L, True),
        ("token", S, True), ("provider_id", L, True), ("service_id", L, True),
        ("claim_id", L, True), ("score", I, True), ("comment", S, True), ("body", S, True)),
}

#: The eight stored tables of the directory itself (the rest are raw inputs).
STORED_TABLES = ("categories", "users", "providers", "locations", "services",
                 "ratings", "claim_requests", "auth_sessions")


def required_columns(name: str) -> list[str]:
    """Columns the model declares NOT NULL for table ``name``."""
    return [f.name for f in SCHEMAS[name].fields if not f.nullable]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder)."""
    single = os.path.join(root, f"{name}.parquet")
    return single


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    With ``check`` the file's own schema is looked up first (a footer read) and
    a missing NOT NULL column raises ``ValueError``.  Declared nullability is
    relaxed on read so that dirty inputs load; the audit job counts violations.
    """
    path = table_path(root, name)
    schema = SCHEMAS[name]
    if check:
        present = set(spark.read.parquet(path).columns)
        missing = [c for c in required_columns(name) if c not in present]
        if missing:
            raise ValueError(f"table {name!r} at {path} lacks required columns {missing}")
    relaxed = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.read.schema(relaxed).parquet(path)


@dataclass
class Directory:
    """Lazily loaded bundle of directory tables under one root folder.

    Attribute access (``db.services``) reads the table on first use; tables can
    also be replaced with :meth:`with_tables` to run a job on changed data.
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["frames"]
        if name not in frames:
            if self.root is None:
                raise AttributeError(f"table {name!r} was not supplied")
            frames[name] = read_table(self.spark, self.root, name)
        return frames[name]

    def with_tables(self, **tables: DataFrame) -> "Directory":
        merged = dict(self.frames)
        merged.update(tables)
        return Directory(self.spark, self.root, merged)


def load_directory(spark: SparkSession, root: str) -> Directory:
    """Open the directory stored under ``root``; tables load on first use."""
    return Directory(spark, root)
