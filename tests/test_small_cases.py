"""Hand-built directories for the rules that are easy to get wrong."""

import datetime as dt
import re

import pytest
from dirkit.operators import changes as C
from dirkit.operators import listings as L
from dirkit.operators import reports as R
from dirkit.operators.matching import greedy_accept
from dirkit.sources.tables import SCHEMAS, Directory

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 1, 10, 0, tzinfo=UTC)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def provider(i, name, verified=False, user_id=None, email=None, imported=False, source=None):
    return (i, user_id, name, "555-0100", None, None, None, None, None, email, imported, source, verified, T0)


def service(i, title, category_id, provider_id, location_id=None, price="100", description="Fast fix"):
    return (i, title, "img.png", description, price, location_id, provider_id, category_id)


@pytest.fixture
def one_service(spark):
    return Directory(spark, frames={
        "providers": frame(spark, "providers", [provider(1, "Acme Repairs", verified=True)]),
        "categories": frame(spark, "categories", [(1, "Plumbing", "Plumbing services", "img.png")]),
        "locations": frame(spark, "locations", [(1, "Downtown", "Lagos", "Lagos", "10 Main St", None, None)]),
        "services": frame(spark, "services", [service(1, "Pipe Repair", 1, 1, 1)]),
        "ratings": frame(spark, "ratings", []),
    })


def test_listing_shows_verified_provider(one_service):
    rows = L.search_listings(one_service, category=1).collect()
    assert len(rows) == 1 and rows[0]["provider_verified"] is True
    assert rows[0]["average_rating"] == 0.0 and rows[0]["total_ratings"] == 0


def test_provider_detail_shows_verified_flag(one_service):
    rows = R.provider_services(one_service).collect()
    assert rows[0]["provider_verified"] is True and rows[0]["verification_status"] == "verified"
    assert rows[0]["location_name"] == "10 Main St"


def test_dedup_hides_second_business_before_search(spark):
    # Two businesses list the same title in one category; only the first is a listing.
    db = Directory(spark, frames={
        "providers": frame(spark, "providers", [provider(1, "A"), provider(2, "B")]),
        "categories": frame(spark, "categories", [(1, "Plumbing", "d", "i")]),
        "locations": frame(spark, "locations", [(1, "Ikeja", "Lagos", "Lagos", None, None, None),
                                                (2, "Wuse", "Abuja", "FCT", None, None, None)]),
        "services": frame(spark, "services", [service(1, "Pipe Repair", 1, 1, 1), service(2, "Pipe Repair", 1, 2, 2)]),
        "ratings": frame(spark, "ratings", []),
    })
    assert L.search_listings(db, location="abuja").collect() == []
    assert [r["id"] for r in L.search_listings(db, query="pipe").collect()] == [1]


def test_like_wildcards_and_literal_backslash(one_service):
    assert [r["id"] for r in L.search_listings(one_service, query="p_pe").collect()] == [1]
    assert [r["id"] for r in L.search_listings(one_service, query="PIPE%air").collect()] == [1]
    assert L.search_listings(one_service, query="pipe\\").collect() == []


def test_rating_rounds_half_up(spark):
    provs = frame(spark, "providers", [provider(1, "A"), provider(2, "B")])
    scores = [4, 4, 4, 5] + [4, 5, 4, 4, 4, 5, 4, 4]
    ratings = frame(spark, "ratings", [(i, i, 1 if i <= 4 else 2, s, None, T0) for i, s in enumerate(scores, 1)])
    got = {r["provider_id"]: r["average_rating"] for r in L.rating_summary(provs, ratings).collect()}
    assert got == {1: 4.3, 2: 4.3}
    ratings = frame(spark, "ratings", [(1, 1, 1, 4, None, T0), (2, 2, 1, 5, None, T0), (3, 3, 1, 4, None, T0),
                                       (4, 4, 1, 4, None, T0)])
    assert L.rating_summary(provs, ratings).where("provider_id = 1").collect()[0]["average_rating"] == 4.3


def test_category_average_counts_ratings_per_service(spark):
    db = Directory(spark, frames={
        "providers": frame(spark, "providers", [provider(1, "A"), provider(2, "B")]),
        "categories": frame(spark, "categories", [(1, "Plumbing", "d", "i")]),
        "services": frame(spark, "services", [service(1, "x", 1, 1), service(2, "y", 1, 1), service(3, "z", 1, 1),
                                              service(4, "w", 1, 2)]),
        "ratings": frame(spark, "ratings", [(1, 9, 1, 5, None, T0), (2, 9, 2, 1, None, T0)]),
    })
    row = R.top_categories(db).collect()[0]
    assert (row["service_count"], row["average_rating"], row["total_ratings"]) == (4, 4.0, 2)


def test_names_keep_acronyms_by_style(spark):
    df = spark.createDataFrame([("bank of B2B iPhone",), ("semmat tech",), ("HAE Consulting",), ("  ",), (None,)],
                               "n string")
    from dirkit.functions.text import import_name, listing_name
    got = [(r[0], r[1]) for r in df.select(listing_name("n"), import_name("n")).collect()]
    assert got == [("Bank Of B2b Iphone", "Bank of B2B Iphone"), ("Semmat Tech", "Semmat Tech"),
                   ("HAE Consulting", "HAE Consulting"), ("", ""), ("", "")]


def test_placeholder_title_is_cleaned(spark):
    from dirkit.functions.text import import_title
    df = spark.createDataFrame([("United Ecosystem Placeholder Service", "United Ecosystem"),
                                (" placeholder", "acme ltd"), ("   ", "acme ltd"), (None, None)],
                               "t string, p string")
    assert [r[0] for r in df.select(import_title("t", "p")).collect()] == [
        "United Ecosystem", "Placeholder", "Acme ltd", "Imported Provider"]


def test_greedy_acceptance_keeps_only_accepted_keys(spark):
    # (A, x), (B, x), (B, y): the first and third are accepted.
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "b", "y")], "o long, n string, e string")
    assert sorted(r["o"] for r in greedy_accept(rows, "o", ["n", "e"]).collect()) == [1, 3]
    rows = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "y"), (4, "c", None), (5, "c", None)],
                                 "o long, n string, e string")
    assert sorted(r["o"] for r in greedy_accept(rows, "o", ["n", "e"]).collect()) == [1, 3, 4]


def test_rating_repeat_keeps_first_id_and_time(spark):
    users = frame(spark, "users", [(7, "u", "u@x", False)])
    provs = frame(spark, "providers", [provider(1, "A")])
    reqs = spark.createDataFrame([
        (1, T0, "rate", 7, None, 1, None, None, 2, "meh", None),
        (2, T0 + dt.timedelta(days=1), "rate", 7, None, 1, None, None, 5, None, None),
        (2, T0 + dt.timedelta(days=1), "rate", 7, None, 1, None, None, 5, None, None)],
        SCHEMAS["directory_requests"])
    m = C.apply_rating_submissions(frame(spark, "ratings", []), users, provs, reqs)
    rows = m.tables["ratings"].collect()
    assert len(rows) == 1
    assert (rows[0]["id"], rows[0]["score"], rows[0]["comment"], rows[0]["created_at"]) == (1, 5, None, T0.replace(tzinfo=None))


def test_session_at_expiry_is_expired(spark):
    import hashlib
    token = "token-made-up-for-this-test"
    h = hashlib.sha256(token.encode()).hexdigest()
    sessions = frame(spark, "auth_sessions", [(1, 7, h, T0, T0 - dt.timedelta(days=7))])
    users = frame(spark, "users", [(7, "u", "u@x", False)])
    reqs = spark.createDataFrame([
        (1, T0, "rate", 7, token, 1, None, None, 5, None, None),
        (2, T0 - dt.timedelta(minutes=1), "rate", 7, token, 1, None, None, 5, None, None),
        (3, T0, "rate", 7, "", 1, None, None, 5, None, None)], SCHEMAS["directory_requests"])
    got = {r["seq"]: (r["label"], r["session_user_id"]) for r in C.attribute_requests(reqs, sessions, users).collect()}
    assert got == {1: ("expired", None), 2: ("user", 7), 3: ("no_token", None)}


def test_second_approval_for_same_user_stays_pending(spark):
    users = frame(spark, "users", [(1, "admin", "a@x", True), (5, "u", "u@x", False)])
    provs = frame(spark, "providers", [provider(10, "P"), provider(11, "Q")])
    claims = frame(spark, "claim_requests", [(100, 5, 10, "pending", T0, T0), (101, 5, 11, "pending", T0, T0)])
    reqs = spark.createDataFrame([
        (1, T0, "approve_claim", 1, None, None, None, 100, None, None, None),
        (2, T0, "approve_claim", 1, None, None, None, 101, None, None, None)], SCHEMAS["directory_requests"])
    m = C.decide_claims(claims, provs, users, reqs)
    assert {r["seq"]: r["outcome"] for r in m.outcomes.collect()} == {1: "approved", 2: "owns_other"}
    status = {r["id"]: r["status"] for r in m.tables["claim_requests"].collect()}
    assert status == {100: "approved", 101: "pending"}
    owner = {r["id"]: (r["user_id"], r["verified"]) for r in m.tables["providers"].collect()}
    assert owner == {10: (5, True), 11: (None, False)}


def test_card_titles_lose_the_placeholder_ending(spark):
    from dirkit.functions.text import card_title
    df = spark.createDataFrame([("Pipe repair Placeholder Service",), ("Pipe repair placeholder  service.",),
                                ("Placeholder", ), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(card_title("t")).collect()] == [
        "Pipe repair", "Pipe repair", "Placeholder", "Service", "Service"]


def test_anonymous_requests_delete_no_provider(spark):
    providers = spark.createDataFrame([(1, 7), (2, None), (3, 7)], "id long, user_id long")
    none = "id long, provider_id long, location_id long"
    requests = spark.createDataFrame(
        [(1, "delete_provider", None, 1), (2, "delete_provider", None, 2), (3, "delete_provider", 7, 3)],
        "seq long, action string, user_id long, provider_id long")
    from dirkit.operators.changes import delete_providers
    merge = delete_providers(providers, spark.createDataFrame([], none), spark.createDataFrame([], "id long"),
                             spark.createDataFrame([], "provider_id long"), requests)
    assert {r["seq"]: r["outcome"] for r in merge.outcomes.collect()} == {1: "forbidden", 2: "forbidden", 3: "deleted"}


def test_admin_search_takes_any_digits(spark, sf_small):
    from dirkit.plans import reports
    assert [r["id"] for r in reports.admin_provider_search(spark, sf_small, search="0012").where("id = 12").collect()] == [12]
    for phrase in ("²", "9" * 23):
        assert reports.admin_provider_search(spark, sf_small, search=phrase).isEmpty()


def test_stale_listings_need_a_reference_time(spark, sf_small):
    import pytest

    from dirkit.operators.activity import stale_listings
    from dirkit.sources.tables import load_directory
    db = load_directory(spark, sf_small)
    with pytest.raises(ValueError, match="empty"):
        stale_listings(db.with_tables(directory_requests=db.directory_requests.limit(0)))


def test_wide_feed_files_are_read_whole(spark, tmp_path):
    from dirkit.sources.feeds import read_feed_files
    (tmp_path / "wide.csv").write_text(",".join(f"c{i}" for i in range(300)) + "\n" + '"a\nb",' * 299 + "z\n")
    rows = read_feed_files(spark, str(tmp_path)).orderBy("row_no").collect()
    assert [len(r["cells"]) for r in rows] == [300, 300] and rows[1]["cells"][-1] == "z"


def test_templates_take_areas_in_turn_and_defaults(spark):
    from dirkit.operators.catalog import expand_templates
    templates = spark.createDataFrame(
        [(1, "Repair ", "fix", "Fixes", "5"), (2, "repair", "mend", None, None), (3, "repair", "fix", "Again", "6"),
         (4, "unknown", "x", "y", "z")], "id long, category string, name string, detail string, price string")
    lookups = spark.createDataFrame([("Repair", "Fixers", None)], "category string, provider_name string, image_url string")
    rows = expand_templates(templates, lookups, spark.createDataFrame([(1, "Repair")], "id long, name string"),
                            spark.createDataFrame([(1, "North"), (2, "South")], "id long, area string")).collect()
    assert sorted((r["description"], r["price"], r["provider"], r["location"]) for r in rows) == [
        ("Fixes", "5", "Fixers", "North"), ("mend", "Contact for pricing", "Fixers", "South")]
