"""Positions in a total order, computed without funnelling rows into one task.

``Window.orderBy`` with no partition key moves every row into a single task,
and ``partitionBy(group)`` sends a hot group (one chain may own a third of all
rows) to one task.  :func:`positions` instead range-partitions on the full sort
key, so a hot group is split across many tasks, numbers rows inside each task,
and adds the number of earlier rows of the same group in earlier tasks.  The
per-(task, group) counts are tiny next to the data.

The sort key must be a total order (end it with a unique column) so that the
numbering is deterministic and a recomputed task yields the same positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirkit.sources.storage import materialize

#: Last position that a page is taken from by sorting the best rows in one task.
TOP_ROWS = 10_000
_PART, _MONO, _N, _FIRST, _OFF = "_rk_part", "_rk_mono", "_rk_n", "_rk_first", "_rk_off"


def positions(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
              name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column: the row's rank in ``order`` within its
    ``group`` (the whole frame when no group is given)."""
    group = list(group)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    tagged = materialize(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
          .withColumn(_PART, F.spark_partition_id())
          .withColumn(_MONO, F.monotonically_increasing_id()),
        "ranked")
    counts = tagged.groupBy(_PART, *group).agg(F.count(F.lit(1)).alias(_N),
                                               F.min(_MONO).alias(_FIRST))
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, *group, _FIRST,
                            F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_OFF))
    if not group:
        # One row per task: bounded by the partition count, safe to broadcast.
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets, on=[_PART, *group] if group else [_PART], how="inner")
    pos = F.col(_OFF) + (F.col(_MONO) - F.col(_FIRST)) + F.lit(1)
    return joined.withColumn(name, pos.cast("long")).drop(_PART, _MONO, _FIRST, _OFF)


def page_slice(df: DataFrame, order: Sequence[Column], page: int, page_size: int,
               name: str = "position") -> DataFrame:
    """Rows at positions ``(page-1)*page_size+1 .. page*page_size`` of ``order``
    (a total order).

    Early pages run as a top-k (each task keeps its best ``page*page_size``
    rows).  For pages beyond ``TOP_ROWS`` that would bring most rows into one
    task, so there the rows are numbered in parallel by :func:`positions`.
    """
    start = (page - 1) * page_size
    if start + page_size > TOP_ROWS:
        ranked = positions(df, order, name=name)
        return ranked.where(F.col(name).between(start + 1, start + page_size))
    top = df.orderBy(*order).offset(start).limit(page_size) if start else \
        df.orderBy(*order).limit(page_size)
    w = Window.orderBy(*order)
    return top.withColumn(name, (F.row_number().over(w) + F.lit(start)).cast("long"))
