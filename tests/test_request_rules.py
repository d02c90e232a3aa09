"""Request-body rules, document imports, profile edits, added services, cards
and browser search checked against plain-Python models."""

import os

import models_docs as D
import pytest
from helpers import canon_rows, data_root
from dirkit.plans import reports, search


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def test_listing_cards_follow_card_rules(spark, root):
    ranked = search.search_listings(spark, root).collect()
    want = canon_rows([D.card(r.asDict()) for r in ranked])
    got = canon_rows(reports.listing_cards(spark, root).collect())
    assert got == want


def test_paging_laws(spark, root):
    full = {r["position"]: r["id"] for r in search.search_listings(spark, root).collect()}
    total = search.listing_counts(spark, root).collect()[0]["total"]
    assert len(full) == total and set(full) == set(range(1, total + 1))
    page = search.paginate_listings(spark, root, page=2, page_size=7).collect()
    assert {r["position"]: r["id"] for r in page} == {p: full[p] for p in range(8, 15) if p in full}
    assert all(r["total"] == total and r["total_pages"] == max(1, -(-total // 7)) for r in page)
