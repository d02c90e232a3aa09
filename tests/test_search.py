import os

from helpers import assert_same_rows, duckdb_rows

from dirkit.plans import search as S

HERE = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "dirkit", "plans")


def _sql(name):
    with open(os.path.join(HERE, name + ".sql")) as f:
        return f.read()


def test_search_listings_matches_sql(spark, sf_mid):
    df = S.search_listings(spark, sf_mid)
    assert_same_rows(df, duckdb_rows(sf_mid, _sql("search_listings")))
