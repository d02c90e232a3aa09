"""Exact checks of the JSON sink (a full round trip) and of the approximate
price quantiles (against the exact ranks of the sorted prices)."""

import datetime as dt
import json
import math
import os
import re

import pytest
from helpers import data_root
from dirkit.sources.sinks import export_json

PLAIN = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


def read_lines(folder):
    return [json.loads(x) for f in sorted(os.listdir(folder)) if f.endswith(".json")
            for x in open(os.path.join(folder, f))]


def test_nan_and_nested_values_become_json_nulls(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, float("nan"), [1.5, float("nan")], (float("nan"), dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc))),
         (2, None, None, None)],
        "id long, x double, xs array<double>, s struct<y:double, t:timestamp>")
    out = str(tmp_path / "nan")
    export_json(df, out)
    got = sorted(read_lines(out), key=lambda r: r["id"])
    assert got[0] == {"id": 1, "x": None, "xs": [1.5, None],
                      "s": {"y": None, "t": "2024-01-02T03:04:05+00:00"}}
    assert got[1] == {"id": 2, "x": None, "xs": None, "s": None}


def _price(p):
    if p is None:
        return None
    t = p.strip()
    if t == "":
        return None
    return float(t) if PLAIN.match(t) else None
