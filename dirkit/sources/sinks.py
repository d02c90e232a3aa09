"""JSON publishing: records with explicit nulls, NaN as null and ISO-8601
timestamps with their UTC offset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def iso_timestamp(c: Column) -> Column:
    """ISO-8601 text of a timestamp with its offset, microseconds only when
    non-zero: 2024-05-01T10:00:00+00:00 or 2024-05-01T10:00:00.250000+00:00."""
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ssxxx")
    frac = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(frac)


def _clean(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None).cast(dtype)).otherwise(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return iso_timestamp(c)
    if isinstance(dtype, T.StructType):
        # A NULL struct stays NULL instead of becoming a struct of NULL fields.
        return F.when(c.isNotNull(),
                      F.struct(*[_clean(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: _clean(e, dtype.elementType))
    return c


def json_ready(df: DataFrame) -> DataFrame:
    """Columns prepared for JSON: NaN as NULL and timestamps as ISO text, also
    inside structs and arrays."""
    return df.select(*[_clean(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def export_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON lines to the new folder ``path``, every field present
    in every record (NULL as an explicit null)."""
    json_ready(df).write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path
