"""Column expressions for prices, coordinates and rating averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dirkit.functions.text import col_or_name, trim_ws

#: A plain decimal number: optional sign, digits, optional fraction.  Free-text
#: prices such as '15k', '12d', 'inf', 'NaN' or '1e3' are deliberately not
#: numbers, although a bare cast to double would accept some of them.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def plain_number(c: Column | str) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else NULL."""
    t = trim_ws(col_or_name(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def price_value(c: Column | str) -> Column:
    """Numeric value of a free-text price: 0 for NULL or blank, the number for a
    plain decimal, NULL (never matches a range) for anything else."""
    p = col_or_name(c)
    t = trim_ws(p)
    return (F.when(p.isNull() | (t == ""), F.lit(0.0))
            .when(t.rlike(PLAIN_DECIMAL), t.cast("double")))


def rounded_average(score_sum: Column | str, count: Column | str) -> Column:
    """Mean ``score_sum / count`` rounded half up to one decimal, 0.0 when count is 0.

    Computed in exact integer arithmetic, ``floor((20*s + c) / (2*c)) / 10``, so a
    tie such as 4.25 always rounds up and no floating-point error can move a value
    across a rounding boundary however many ratings a provider has.
    """
    s = col_or_name(score_sum).cast("long")
    c = col_or_name(count).cast("long")
    rounded = F.floor((s * 20 + c) / (c * 2)).cast("long")
    return F.when(F.coalesce(c, F.lit(0)) > 0, F.try_divide(rounded, F.lit(10.0))).otherwise(F.lit(0.0))
