"""Merging, enriching and categorising stored rows, against plain models and the laws that a second run must keep."""

import os
import re

import pytest
from helpers import data_root

from dirkit.operators import cleanup

DETAILS = cleanup.DETAILS


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def _plain(v):
    return re.sub(r"\s+", " ", (v or "").strip()).lower() or None


def _rerun_root(root, changed, folder):
    """A table folder in which the tables found in ``changed`` replace the stored ones."""
    for name in os.listdir(root):
        new = os.path.join(changed, name)
        os.symlink(new if os.path.exists(new) else os.path.join(root, name), os.path.join(folder, name))
    return str(folder)


def test_owned_providers_stay(spark):
    """Links need two equal attributes and reach over several providers."""
    schema = "id long, user_id long, business_name string, phone string, email string, website string, linkedin_url string, about string"
    rows = [(1, None, "Ace  Plumbing", "", "a@x.example", None, None, None), (2, 9, "ACE plumbing ", None, "A@x.example", "w", None, " "),
            (3, 8, "ace plumbing", "33", None, "W ", None, None), (4, None, "ace plumbing", "44", None, "w", "l", "text"),
            (5, None, "Other", "5", "a@x.example", "w", None, None), (6, None, None, None, "a@x.example", "w", None, None)]
    none = {"services": "id long, provider_id long, location_id long", "locations": "id long, city string",
            "ratings": "id long, provider_id long", "claims": "id long, provider_id long"}
    empty = {name: spark.createDataFrame([(7, 4)] if name == "ratings" else [], s) for name, s in none.items()}
    got = {r["id"]: r for r in cleanup.merge_duplicate_providers(spark.createDataFrame(rows, schema), **empty).report.collect()}
    assert sorted(got) == [2, 3, 5, 6]
    assert got[2][1:8] == ("44", "A@x.example", "w", "l", "text", [1, 4], 0) and got[2]["rating_count"] == 1


def test_words_decide_for_unknown_titles(spark, root):
    """Held-out services whose title has no other example still land in their category far more often than by chance."""
    services = spark.read.parquet(os.path.join(root, "services.parquet")).where("category_id is not null")
    categories = spark.read.parquet(os.path.join(root, "categories.parquet"))
    held = "pmod(xxhash64(title), 5) = 0"
    hidden = services.selectExpr("id", "title", "description", "provider_id", "location_id",
                                 f"if({held}, null, category_id) as category_id")
    truth = services.where(held).join(categories.selectExpr("id as category_id"), "category_id").selectExpr("id", "category_id as truth")
    share = cleanup.categorize_services(hidden, categories).join(truth, "id").selectExpr("avg(int(category_id = truth))").first()[0]
    assert share > 0.3


def test_no_examples_and_no_words(spark):
    schema = "id long, title string, description string, category_id long"
    categories = spark.createDataFrame([(1, "Imported Listing"), (5, "Plumbing"), (6, "Cleaning")], "id long, name string")
    alone = spark.createDataFrame([(1, "??", None, None), (2, "pipe", None, 1)], schema)
    assert {r[1] for r in cleanup.categorize_services(alone, categories).collect()} == {5}
    taught = alone.union(spark.createDataFrame([(3, "Pipe work", "", 5), (4, "Mop", None, 6), (5, "Dust", None, 6)], schema))
    assert dict(cleanup.categorize_services(taught, categories).select("id", "category_id").collect()) == {1: 6, 2: 5}
