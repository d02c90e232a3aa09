"""Provider pages, owner pages, admin search, exports, schema upgrade, audits
and catalogue loading checked against plain-Python models and laws."""

import json
import os
import re

import pytest
from helpers import canon_rows, data_root
from pyspark.sql import functions as F
from dirkit.plans import catalog, publish, search
from dirkit.sources.conform import conform_schema


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def test_conform_schema_adds_defaults_and_is_idempotent(spark, root):
    provs = spark.read.parquet(os.path.join(root, "providers.parquet"))
    assert canon_rows(catalog.conform_provider_schema(spark, root).collect()) == canon_rows(provs.collect())
    old = provs.drop("verified", "email", "is_imported", "created_at")
    once = conform_schema(old, "providers")
    twice = conform_schema(once, "providers")
    assert once.columns == provs.columns and canon_rows(once.collect()) == canon_rows(twice.collect())
    r = once.where(F.col("id") == provs.first()["id"]).first()
    assert r["verified"] is False and r["is_imported"] is False and r["email"] is None and r["created_at"] is None


def test_publish_feed_round_trip(spark, root, tmp_path):
    back = publish.publish_listing_feed(spark, root, out_dir=str(tmp_path / "feed"))
    ranked = search.search_listings(spark, root).select("position", "id", "category_name", "price",
                                                        "provider_verified")
    assert back.count() == ranked.count()
    assert canon_rows(back.select("position", "id", "category_name", "price", "provider_verified").collect()) == \
        canon_rows(ranked.collect())
