"""Upgrade old tables to the current column set.

An older directory may lack columns added later.  :func:`conform_schema` adds
each missing column with its default (``false`` for flags, NULL otherwise) and
puts every column in the table's declared order; present columns are left
untouched, so applying it twice is the same as applying it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dirkit.sources.tables import SCHEMAS

#: Defaults of columns that an upgrade adds, when not NULL.
ADDED_DEFAULTS = {("providers", "is_imported"): False, ("providers", "verified"): False}


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """``df`` with every column of ``table`` in declared order, missing ones
    filled with their default."""
    present = set(df.columns)
    cols = []
    for f in SCHEMAS[table].fields:
        if f.name in present:
            cols.append(F.col(f.name))
        else:
            default = ADDED_DEFAULTS.get((table, f.name))
            cols.append(F.lit(default).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def table_schema(table: str) -> T.StructType:
    return SCHEMAS[table]
