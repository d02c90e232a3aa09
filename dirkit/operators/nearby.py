"""The nearest offer of every category for every place on the map.

Places and offers lie on the unit sphere in three dimensions, so the date line and the poles need no special care.  The
cube around the sphere is halved along each axis again and again.  At each level, every cell with places keeps, per
category, only those smaller cells with offers that can still hold the nearest one: a cell is dropped when another one is
sure to be nearer even at its far end.  A cell with few places and few offers left is not divided any more: its places
and offers meet in one group, where they are measured.  They first meet the offers in the cell itself: these tell how far
its places have to look at most, and offers farther away are not sent there.  So only offers near the edge of a cell are
sent to several groups, and crowded places are divided further than empty ones.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirkit.sources.storage import materialize

EARTH_RADIUS_KM = 6371.0
#: Levels of cells at most; the smallest are 12 metres wide.
MAX_LEVEL = 20
#: Levels that cells with offers are below those with places.
FINER = 2
#: Places, and offers of one category, that are measured together.
PLACES = 512
OFFERS = 4096

_AXIS_BITS = 21
_AXES = (0, _AXIS_BITS, 2 * _AXIS_BITS)


def is_mapped(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Whether coordinates name a real point: both present, in range and not both 0."""
    lat, lon = F.col(latitude), F.col(longitude)
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)), F.lit(False))


def distances_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances in kilometres between the points of two lists, pair by pair; columns: latitude, longitude."""
    half = np.sin(np.radians(a - b) / 2) ** 2
    h = half[:, 0] + np.cos(np.radians(a[:, 0])) * np.cos(np.radians(b[:, 0])) * half[:, 1]
    return np.arcsin(np.sqrt(np.minimum(h, 1))) * 2 * EARTH_RADIUS_KM


def _on_sphere(points: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(points).T
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)


def _smallest_cell() -> Column:
    """The cell of a point (latitude, longitude) at the last level; its three coordinates share one number."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    along = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    last = (1 << MAX_LEVEL) - 1
    parts = [F.shiftleft(F.least(F.floor((x + 1) / 2 * (1 << MAX_LEVEL)), F.lit(last)).cast("long"), at)
             for x, at in zip(along, _AXES)]
    return parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2])


def _above(cell: Column | str, levels: int) -> Column:
    """The cell that holds this one so many levels up."""
    mask = sum(((1 << (_AXIS_BITS - levels)) - 1) << at for at in _AXES)
    return F.shiftright(cell, levels).bitwiseAND(F.lit(mask))


def _gaps(mine: str, theirs: str, farthest: bool, below: int = FINER) -> Column:
    """The squared distance between a cell of places and one of offers, so many levels below, in widths of the latter:
    the least possible, or the greatest."""
    part = lambda cell, at: F.shiftright(cell, at).bitwiseAND(F.lit((1 << _AXIS_BITS) - 1))
    wide = 1 << below
    total = F.lit(0)
    for at in _AXES:
        behind = part(theirs, at) - part(mine, at) * wide  # where the small cell begins, seen from the large one
        gap = F.greatest(behind + 1, wide - behind) if farthest else F.greatest(behind - wide, -behind - 1, F.lit(0))
        total = total + gap * gap
    return total


def _measured(key: tuple, places: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
    """The nearest of ``offers`` of each category for all ``places`` of a cell."""
    across = lambda df: df[["latitude", "longitude"]].to_numpy()
    found = []
    offers = offers.sort_values(["category_id", "provider_id"])
    for start in range(0, len(places), PLACES):
        some = places.iloc[start:start + PLACES]
        here = across(some)
        center = _on_sphere(here[:1])
        mine = _on_sphere(here) - center
        for category, there in offers.groupby("category_id"):
            at = across(there)
            best, chosen = np.full(len(some), np.inf), np.zeros(len(some), "int64")
            for first in range(0, len(there), OFFERS):
                part = at[first:first + OFFERS]
                theirs = _on_sphere(part) - center
                squares = (theirs ** 2).sum(1) - 2 * mine @ theirs.T + (mine ** 2).sum(1)[:, None]
                # Only those that rounding can't tell from the nearest one are measured exactly.
                near = squares.min(1)
                slack = 1e-9 * near + 1e-14 * ((mine ** 2).sum(1) + (theirs ** 2).sum(1).max()) + 1e-30
                i, j = np.nonzero(squares <= (near + slack)[:, None])
                km = distances_km(here[i], part[j])
                order = np.lexsort((j, km, i))  # offers are in order of provider_id
                i, j, km = i[order], j[order], km[order]
                i, at_first = np.unique(i, return_index=True)
                j, km = j[at_first], km[at_first]
                provider = there["provider_id"].to_numpy()[first + j]
                better = (km < best[i]) | ((km == best[i]) & (provider < chosen[i]))
                best[i[better]], chosen[i[better]] = km[better], provider[better]
            found.append(pd.DataFrame({"latitude": some["latitude"].to_numpy(), "longitude": some["longitude"].to_numpy(),
                                       "category_id": category, "provider_id": chosen, "distance_km": best}))
    columns = ["latitude", "longitude", "category_id", "provider_id", "distance_km"]
    return pd.concat(found) if found else pd.DataFrame(columns=columns)


def _rivals(offer_cells: DataFrame, place_cells: DataFrame) -> DataFrame:
    """For every cell of places (mine, category_id) those cells of offers (outer, category_id, theirs, offers) that can hold
    its nearest offer, out of the same outer cell.  The pairs of cells are compared where they meet and never sent on."""
    within = lambda df: df.withColumn("outer", _above("mine", 1))
    keys = ["outer", "category_id"]
    sure = (offer_cells.join(within(place_cells), keys).groupBy("mine", "category_id")
            .agg(F.min(_gaps("mine", "theirs", True)).alias("sure")))
    return offer_cells.join(within(sure), keys).where(_gaps("mine", "theirs", False) <= F.col("sure")).select(
        "category_id", "mine", "theirs", "offers")


def _reach(key: tuple, places: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
    """How far, straight through the unit sphere, the places of a cell are at most from the nearest of its own ``offers``."""
    across = lambda df: _on_sphere(df[["latitude", "longitude"]].to_numpy())
    here, found = across(places), []
    for category, there in offers.groupby("category_id"):
        theirs, least = across(there), 1.0
        for start in range(0, len(here), PLACES):
            some = here[start:start + PLACES]
            cosines = [(some @ theirs[first:first + OFFERS].T).max(1) for first in range(0, len(theirs), OFFERS)]
            least = min(least, np.max(cosines, 0).min())
        found.append((*key, category, np.sqrt(2 - 2 * least)))
    return pd.DataFrame(found, columns=["level", "mine", "category_id", "reach"])


def _in_reach(offered: DataFrame, rivals: DataFrame, reach: DataFrame, level: int) -> DataFrame:
    """The offers in ``rivals`` (category_id, mine, theirs) that are within ``reach`` (mine, category_id, reach) of a cell of
    places; one without offers of its own keeps all rivals."""
    # In widths of the smallest cells, and one more for rounding.
    most = F.coalesce(F.col("reach") * (1 << MAX_LEVEL - 1) + 1, F.lit(float("inf")))
    within = lambda theirs, below: F.sqrt(_gaps("mine", theirs, False, below)) * (1 << MAX_LEVEL - level - below) <= most
    near = rivals.join(reach, ["mine", "category_id"], "left").where(within("theirs", FINER))
    return (offered.withColumn("theirs", _above("cell", MAX_LEVEL - level - FINER)).join(near, ["category_id", "theirs"])
            .where(within("cell", MAX_LEVEL - level))
            .select(F.lit(level).alias("level"), "mine", "category_id", "provider_id", "latitude", "longitude"))


def nearest_offers(places: DataFrame, offers: DataFrame) -> DataFrame:
    """For every place (location_id, latitude, longitude) and every category of ``offers`` (category_id, provider_id,
    latitude, longitude): the provider of the nearest offer, the lowest id among equally near ones, and distance_km.
    All coordinates must be mapped."""
    points = materialize(places.select("latitude", "longitude").distinct().withColumn("cell", _smallest_cell()), "near-points")
    offered = materialize(offers.groupBy("category_id", "latitude", "longitude").agg(F.min("provider_id").alias("provider_id"))
                          .withColumn("cell", _smallest_cell()), "near-offers")
    stocked = lambda level: offered.groupBy("category_id", _above("cell", MAX_LEVEL - level - FINER).alias("theirs")).agg(
        F.count("*").alias("offers"))
    spots, own, rivals = [], [], {}
    # At level 0 all places are in one cell.
    offer_cells = stocked(0).withColumn("outer", F.lit(0).cast("long"))
    place_cells = offer_cells.select("category_id", F.col("outer").alias("mine")).distinct()
    for level in range(MAX_LEVEL - FINER + 1):
        place_cell = _above("cell", MAX_LEVEL - level)
        near = materialize(_rivals(offer_cells, place_cells), "near-cells")
        crowds = points.groupBy(place_cell.alias("mine")).agg(F.count("*").alias("places"))
        wanted = near.groupBy("mine", "category_id").agg(F.sum("offers").alias("n"))
        loads = wanted.groupBy("mine").agg(F.max("n").alias("offers"))
        small = (F.col("places") <= PLACES) & (F.col("offers") <= OFFERS) | F.lit(level == MAX_LEVEL - FINER)
        cells = materialize(loads.join(crowds, "mine").select("mine", small.alias("small")), "near-sizes")
        ready = cells.where("small").select("mine")
        if not ready.isEmpty():
            in_cell = lambda df, *columns: df.withColumn("mine", place_cell).join(ready, "mine").select(
                F.lit(level).alias("level"), "mine", *columns, "latitude", "longitude")
            spots.append(in_cell(points))
            own.append(in_cell(offered, "category_id"))
            rivals[level] = near.join(ready, "mine").drop("offers")
        crowded = cells.where("not small").select("mine")
        if crowded.isEmpty():
            break
        finer_places = points.select(_above("cell", MAX_LEVEL - level - 1).alias("inner")).distinct().withColumn(
            "mine", _above("inner", 1))
        finer_offers = stocked(level + 1).withColumnRenamed("theirs", "finer").withColumn("theirs", _above("finer", 1))
        place_cells = wanted.join(crowded, "mine").join(finer_places, "mine").select("category_id", F.col("inner").alias("mine"))
        offer_cells = near.drop("offers").join(crowded, "mine").join(finer_offers, ["category_id", "theirs"]).select(
            F.col("mine").alias("outer"), "category_id", F.col("finer").alias("theirs"), "offers")
    if not spots:
        return places.select("location_id", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("category_id", "long"), ("provider_id", "long"), ("distance_km", "double")))).where("false")
    keyed = lambda parts: reduce(DataFrame.unionByName, parts).groupBy("level", "mine")
    reach = materialize(keyed(spots).cogroup(keyed(own)).applyInPandas(
        _reach, "level int, mine long, category_id long, reach double"), "near-reach")
    wares = [_in_reach(offered, cells, reach.where(F.col("level") == level).drop("level"), level)
             for level, cells in rivals.items()]
    best = keyed(spots).cogroup(keyed(wares)).applyInPandas(
        _measured, "latitude double, longitude double, category_id long, provider_id long, distance_km double")
    return places.join(best, ["latitude", "longitude"]).select("location_id", "category_id", "provider_id", "distance_km")


def nearest_providers(services: DataFrame, providers: DataFrame, categories: DataFrame, locations: DataFrame) -> DataFrame:
    """For every mapped location and every category offered at one, the nearest provider offering it."""
    mapped = locations.where(is_mapped()).select(F.col("id").alias("location_id"), "latitude", "longitude")
    offers = (services.select("category_id", "provider_id", "location_id").where(
        "category_id is not null and provider_id is not null and location_id is not null").distinct()
        .join(providers.select(F.col("id").alias("provider_id")), "provider_id", "left_semi")
        .join(categories.select(F.col("id").alias("category_id")), "category_id", "left_semi")
        .join(mapped, "location_id"))
    return nearest_offers(mapped, offers)
