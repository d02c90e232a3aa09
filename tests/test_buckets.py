"""Streamed rating summaries: equal to the batch merge, and a batch writes the buckets of its own providers only."""

import datetime as dt
import os

from dirkit.operators.changes import apply_rating_submissions
from dirkit.operators.listings import rating_summary
from dirkit.sources.storage import fresh_folder
from dirkit.streaming import ratings as R

DAY = dt.datetime(2026, 1, 1)


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_nothing_landed_gives_the_stored_summary(spark):
    providers = spark.range(1, 3).select("id")
    ratings = spark.createDataFrame([(1, 4)], "provider_id long, score int")
    empty = fresh_folder(spark, "no-ratings")
    assert R.current_summary(spark, empty, ratings, providers).count() == 2
