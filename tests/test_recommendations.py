"""Nearest providers, co-rated providers and search suggestions against comparisons of all rows."""

import math
import os
import random
from collections import defaultdict

import pytest
from helpers import assert_same_rows, data_root

from dirkit.operators import nearby, recommend


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


def _nearest(places, offers):
    """{(location, category): (km, provider)} by measuring every offer."""
    return {(i, c): min((_km(p, q), provider) for q, provider in at)
            for i, p in places.items() for c, at in offers.items()}


def _check_nearest(got, want):
    assert {(r["location_id"], r["category_id"]) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        km, provider = want[r["location_id"], r["category_id"]]
        assert r["distance_km"] == pytest.approx(km, abs=1e-6)
        assert r["provider_id"] == provider or km > 0 and abs(r["distance_km"] - km) < 1e-6


def test_nearest_at_the_date_line_and_the_poles(spark):
    rng = random.Random(4)
    spots = [(90.0, 0.0), (89.9, 170.0), (-90.0, 10.0), (-89.5, -60.0), (0.0, 180.0), (0.0, -179.99), (10.0, -180.0),
             (10.0, 179.9), (5.0, 0.0)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places = dict(enumerate(spots))
    offers = {1: {(p, 100 + i) for i, p in enumerate(spots[::3])}, 2: {((-45.0, 100.0), 7), ((-45.0, 100.0), 5)},
              3: {((20 + i / 1e5, 30.0), i) for i in range(50)}}
    got = nearby.nearest_offers(
        spark.createDataFrame([(i, *p) for i, p in places.items()], "location_id long, latitude double, longitude double"),
        spark.createDataFrame([(c, provider, *q) for c, at in offers.items() for q, provider in at],
                              "category_id long, provider_id long, latitude double, longitude double")).collect()
    _check_nearest(got, _nearest(places, offers))


def test_nearest_keeps_fewer_cells_than_answers(spark, monkeypatch):
    rng, kept = random.Random(6), []
    write = nearby.materialize

    def counted(df, label):
        table = write(df, label)
        if label == "near-cells":
            kept.append(table.count())
        return table

    monkeypatch.setattr(nearby, "materialize", counted)
    # A crowded town in a thinly settled country.
    spots = [(rng.uniform(4, 14), rng.uniform(3, 14)) for _ in range(3000)] + [
        (6.5 + rng.uniform(0, 0.01), 3.4 + rng.uniform(0, 0.01)) for _ in range(1500)]
    offers = {c: {(p, i) for i, p in enumerate(spots) if rng.random() < 0.3} for c in range(4)}
    got = nearby.nearest_offers(
        spark.createDataFrame([(i, *p) for i, p in enumerate(spots)], "location_id long, latitude double, longitude double"),
        spark.createDataFrame([(c, provider, *q) for c, at in offers.items() for q, provider in at],
                              "category_id long, provider_id long, latitude double, longitude double")).collect()
    assert len(got) == 4 * len(spots) and 0 < sum(kept) < len(got)
    few = dict(list(enumerate(spots))[::50])
    _check_nearest([r for r in got if r["location_id"] in few], _nearest(few, offers))


def test_offers_are_measured_in_few_cells(spark, monkeypatch):
    rng, sent = random.Random(8), []
    choose = nearby._in_reach

    def counted(*args):
        wares = choose(*args)
        sent.append(wares.count())
        return wares

    monkeypatch.setattr(nearby, "_in_reach", counted)
    spots = [(rng.uniform(6, 7), rng.uniform(3, 4)) for _ in range(6000)]
    offers = {1: {(p, i) for i, p in enumerate(spots[::2])}, 2: {((60.0, -100.0), 9), ((6.5, 3.5), 8)}}
    got = nearby.nearest_offers(
        spark.createDataFrame([(i, *p) for i, p in enumerate(spots)], "location_id long, latitude double, longitude double"),
        spark.createDataFrame([(c, provider, *q) for c, at in offers.items() for q, provider in at],
                              "category_id long, provider_id long, latitude double, longitude double")).collect()
    assert len(got) == 2 * len(spots) and len(spots) / 2 < sum(sent) < 3 * len(spots) / 2
    few = dict(list(enumerate(spots))[::100])
    _check_nearest([r for r in got if r["location_id"] in few], _nearest(few, offers))


def test_nearest_providers_of_odd_rows(spark):
    locations = spark.createDataFrame(
        [(1, 6.0, 3.0), (1, 6.0, 3.0), (2, 6.5, 3.5), (3, None, 3.0), (4, 0.0, 0.0), (5, 95.0, 3.0), (None, 7.0, 4.0)],
        "id long, latitude double, longitude double")
    services = [(1, 10, 2), (1, 10, 2), (1, 11, 2), (1, 12, 3), (1, 9, 99), (2, 10, 1), (None, 10, 1), (2, None, 1), (2, 10, None),
                (7, 10, 1), (2, 77, 1)]
    ids = lambda *found: spark.createDataFrame([(i,) for i in found], "id long")
    table = lambda rows: spark.createDataFrame(rows, "category_id long, provider_id long, location_id long")
    found = lambda rows: nearby.nearest_providers(table(rows), ids(10, 11, 12, 9, 10, None), ids(1, 2, 2), locations).collect()
    at, km = {1: (6.0, 3.0), 2: (6.5, 3.5), None: (7.0, 4.0)}, lambda a, b: round(_km(at[a], at[b]), 6)
    want = [(i, c, 10, km(i, offered)) for i in (1, 1, 2, None) for c, offered in ((1, 2), (2, 1))]
    assert sorted(((*r[:3], round(r[3], 6)) for r in found(services)), key=repr) == sorted(want, key=repr)
    assert found([]) == found([(1, 12, 3)]) == []


def _also_rated(pairs, k):
    raters = defaultdict(set)
    for provider, user in pairs:
        raters[provider].add(user)
    rows = []
    for a, mine in raters.items():
        found = [(-len(mine & theirs) / len(mine | theirs), -len(mine & theirs), b)
                 for b, theirs in raters.items() if a != b and mine & theirs]
        rows += [(a, i, b, -common, -s) for i, (s, common, b) in enumerate(sorted(found)[:k], 1)]
    return rows


def test_busy_raters_lose_no_pair(spark):
    rng = random.Random(2)
    pairs = {(p, u) for u, n in [(1, 60), (2, 45), (3, 30), *((u, rng.randrange(1, 4)) for u in range(10, 60))]
             for p in rng.sample(range(70), n)}
    ratings = spark.createDataFrame([*pairs, (999, 1), (5, None)], "provider_id long, user_id long")
    got = recommend.also_rated_providers(ratings, spark.range(100), k=3, busy=10)
    assert_same_rows(got, _also_rated(pairs, 3))


def test_suggestions_match_from_word_starts(spark):
    titles = spark.createDataFrame([(1, "Pipe Repair"), (2, "pipe repair"), (2, "Pipe pipe"), (9, "Gone"), (1, "")],
                                   "provider_id long, title string")
    got = {(r["typed"], r["position"]): r["suggestion"] for r in recommend.search_suggestions(titles, spark.range(5)).collect()}
    assert got["pipe r", 1] == got["rep", 1] == got["repair", 1] == got["p", 1] == "pipe repair"
    assert got["p", 2] == "pipe pipe" and ("p", 3) not in got
    assert not {t for t, _ in got} & {"air", "pipe ", "gone", ""}
