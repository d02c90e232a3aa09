"""Each job that has a SQL statement of its result beside it must return the
same rows as that SQL run by DuckDB over the same Parquet tables."""

import glob
import importlib
import os

import pytest
from helpers import assert_same_rows, data_root, duckdb_rows

PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "dirkit", "plans")
MODULES = ("search", "reports", "publish", "ingest", "catalog", "changes")


def _job(name):
    for m in MODULES:
        mod = importlib.import_module(f"dirkit.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise LookupError(name)


SQL_FILES = sorted(glob.glob(os.path.join(PLANS, "*.sql")))


@pytest.mark.parametrize("path", SQL_FILES, ids=[os.path.basename(p)[:-4] for p in SQL_FILES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, path, tables):
    root = os.path.join(data_root(), tables)
    name = os.path.basename(path)[:-4]
    with open(path) as f:
        sql = f.read()
    df = _job(name)(spark, root)
    assert_same_rows(df, duckdb_rows(root, sql))
