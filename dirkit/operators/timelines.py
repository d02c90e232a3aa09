"""What was known before each event: running totals that keep hot keys in many tasks.

A window over a key sorts all rows of that key in one task.  :func:`running_before` cuts the order into parts, runs
the window inside each part, and carries the totals of earlier parts over, one row per key and part.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Steps of the order that one window of a hot key handles at a time.
PART_STEPS = 100_000


def part_of(order: Column | str) -> Column:
    """The part that a place in the order belongs to."""
    return F.floor((F.col(order) if isinstance(order, str) else order) / PART_STEPS).cast("long")


def latest(value: Column | str, when: Column) -> tuple[Callable, Column]:
    """A total for :func:`running_before`: ``(seq, value)`` of the last earlier row on which ``when`` holds."""
    held = F.col(value) if isinstance(value, str) else value
    return F.max, F.when(when, F.struct(F.col("seq").alias("at"), held.alias("value")))


def running_before(rows: DataFrame, keys: Sequence[str], totals: dict[str, tuple[Callable, Column]]) -> DataFrame:
    """``rows`` with one column per total: its aggregate over the rows of the same keys with a smaller ``seq``.

    ``totals`` maps a new column's name to (``F.sum`` or ``F.max``, argument); a sum over nothing is 0, a maximum NULL.
    ``part`` must not decrease as ``seq`` grows.  Keys must not be NULL.
    """
    named = rows.select("*", *[arg.alias(f"_{name}") for name, (_, arg) in totals.items()])
    inside = Window.partitionBy(*keys, "part").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (named.groupBy(*keys, "part").agg(*[f(f"_{name}").alias(f"_{name}") for name, (f, _) in totals.items()])
               .select(*keys, "part", *[f(f"_{name}").over(earlier).alias(f"_carried_{name}")
                                        for name, (f, _) in totals.items()]))
    local = named.select("*", *[f(f"_{name}").over(inside).alias(f"_local_{name}") for name, (f, _) in totals.items()])

    def joined(name: str, total: Callable) -> Column:
        ends = [F.col(f"_carried_{name}"), F.col(f"_local_{name}")]
        if total is F.sum:
            return F.coalesce(ends[0], F.lit(0)) + F.coalesce(ends[1], F.lit(0))
        return F.greatest(*ends)

    return local.join(carried, [*keys, "part"], "left").select(
        *rows.columns, *[joined(name, f).alias(name) for name, (f, _) in totals.items()])
