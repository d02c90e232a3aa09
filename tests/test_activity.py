"""Coverage and activity reports on small hand-built directories."""

import datetime as dt

from dirkit.operators import activity as A
from dirkit.sources.tables import SCHEMAS, Directory

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 1, 10, 0, tzinfo=UTC)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def provider(i, name, user_id=None):
    return (i, user_id, name, "555-0100", None, None, None, None, None, None, False, None, False, T0)


def service(i, title, category_id, provider_id, location_id):
    return (i, title, "img.png", "d", "100", location_id, provider_id, category_id)


def request(seq, ts, action, user_id=None, provider_id=None):
    return (seq, ts, action, user_id, None, provider_id, None, None, None, None, None)


def test_coverage_counts_places_providers_and_rated_ones(spark):
    db = Directory(spark, frames={
        "categories": frame(spark, "categories", [(1, "Plumbing", "d", "i")]),
        "locations": frame(spark, "locations", [(1, "Ikeja", "Lagos", "Lagos", None, None, None),
                                                (2, "Yaba", "Lagos", "Lagos", None, None, None)]),
        "services": frame(spark, "services", [
            service(1, "Pipe fix", 1, 1, 1), service(2, "Drain fix", 1, 1, 2),
            service(3, "Leak fix", 1, 2, 1),
            service(4, "Pipe fix", 1, 3, 1),        # same category and title as 1: not a listing
            service(5, "Tap fix", 1, None, None),   # no provider, no location
            service(6, "Roof fix", 9, 2, 1),        # unknown category keeps its id
        ]),
        "ratings": frame(spark, "ratings", [(1, 7, 2, 5, None, T0), (2, 8, 2, 3, None, T0),
                                            (3, 7, 99, 4, None, T0)]),
    })
    got = {(r.category_id, r.city): (r.category_name, r.listings, r.providers, r.rated_providers)
           for r in A.category_coverage(db).collect()}
    assert got == {(1, "Lagos"): ("Plumbing", 3, 2, 1),
                   (1, None): ("Plumbing", 1, 0, 0),
                   (9, "Lagos"): (None, 1, 1, 1)}


def test_activity_report_joins_ratings_and_claims_by_month(spark):
    feb, mar = dt.datetime(2024, 2, 29, 23, 59, tzinfo=UTC), dt.datetime(2024, 3, 1, 0, 0, tzinfo=UTC)
    db = Directory(spark, frames={
        "providers": frame(spark, "providers", [provider(1, "A"), provider(2, "B")]),
        "ratings": frame(spark, "ratings", [(1, 7, 1, 4, None, feb), (2, 8, 1, 5, None, feb),
                                            (3, 7, 1, 1, None, mar),
                                            (4, 7, 50, 5, None, mar)]),   # provider not stored
        "claim_requests": frame(spark, "claim_requests", [
            (1, 7, 2, "approved", mar, mar), (2, 8, 2, "pending", mar, mar), (3, 9, 1, "rejected", mar, mar)]),
    })
    got = {(r.provider_id, r.month.isoformat()): (r.ratings, r.average_score, r.claims, r.approved_claims)
           for r in A.provider_activity_report(db).collect()}
    assert got == {(1, "2024-02-01"): (2, 4.5, 0, 0),
                   (1, "2024-03-01"): (1, 1.0, 1, 0),
                   (2, "2024-03-01"): (0, None, 2, 1)}


def test_stale_listings_counts_owner_requests_as_activity(spark):
    old, recent = dt.datetime(2023, 1, 1, tzinfo=UTC), dt.datetime(2024, 4, 20, tzinfo=UTC)
    db = Directory(spark, frames={
        "providers": frame(spark, "providers", [provider(1, "Rated long ago"), provider(2, "Owner active", user_id=5),
                                                provider(3, "Never active"), provider(4, "Claimed recently")]),
        "ratings": frame(spark, "ratings", [(1, 7, 1, 4, None, old)]),
        "claim_requests": frame(spark, "claim_requests", [(1, 7, 4, "pending", recent, recent)]),
        "directory_requests": frame(spark, "directory_requests", [
            request(1, recent, "update_profile", user_id=5),
            request(1, recent, "update_profile", user_id=5),   # a repeated copy of the same request
            request(2, T0, "login", user_id=8)]),
    })
    got = {r.provider_id: (r.last_activity is None, r.idle_days) for r in A.stale_listings(db, days=30).collect()}
    assert got == {1: (False, 486), 3: (True, None)}
