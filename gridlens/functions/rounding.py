"""Exact rounding of means and ratios.

Consumption values carry two decimals. Summing them as whole cents and rounding
the quotient with integer arithmetic gives the exactly rounded result, whatever
the partitioning or summation order, where double arithmetic could flip a tie.
All helpers use whole division of longs and are kept short: Spark copies an
expression to each place that uses it, and Java runs very long generated methods
without compiling them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c, scale: int = 2) -> Column:
    """A column with at most ``scale`` decimals as a whole number of units."""
    return F.rint(_col(c) * F.lit(float(10 ** scale))).cast("long")


def to_scaled(units: Column, scale: int) -> Column:
    """Whole units back to the nearest double with ``scale`` decimals."""
    return units.cast("double") / F.lit(float(10 ** scale))


def _div(a: Column, b: Column) -> Column:
    """Whole part of ``a / b``, rounded toward zero."""
    return F.call_function("div", a, b)


def round_ratio(num: Column, den: Column, mode: str = "half_up", wide: bool = False) -> Column:
    """Round ``num / den`` to a whole number exactly; NULL when ``den`` is NULL or 0.

    ``num`` and ``den`` are integral columns. ``half_up`` rounds ties away from
    zero, ``half_even`` to the even neighbour. ``wide`` uses 38-digit decimals
    for numerators beyond the long range.
    """
    if mode not in ("half_up", "half_even"):
        raise ValueError(f"unknown rounding mode {mode!r}")
    kind = "decimal(38,0)" if wide else "long"
    n, d = num.cast(kind), den.cast(kind)
    rest = n % d
    # ``div`` gives longs, so decimals are divided after their remainder is taken off.
    q = ((n - rest) / d).cast(kind) if wide else _div(n, d)
    # Quotient and remainder both carry the sign, so the step from a half on does too.
    twice = rest * F.lit(2)
    rounded = q + _div(twice, d)
    if mode == "half_even":
        tie = (twice != 0) & (twice % d == 0)
        rounded = F.when(tie & (q % F.lit(2) == 0), q).otherwise(rounded)
    return F.when(d != 0, rounded)


def round_offset_from_mean(x: Column, total: Column, n: Column) -> Column:
    """Round ``x - total / n`` to a whole number, half away from zero, exactly.

    ``x`` and ``total`` are integral (``total >= 0``), ``n > 0``. Splits
    total = q * n + r so only longs of the size of ``total`` appear, never
    ``x * n``; NULL when ``n`` is NULL or 0.
    """
    t, d = total.cast("long"), n.cast("long")
    z = x.cast("long") - _div(t, d)
    # x - total/n = z - r/n with 0 <= r/n < 1; a half goes down from z unless that is toward zero.
    down = t % d * F.lit(2) + (z < 1).cast("long") > d
    return F.when(d > 0, z - down.cast("long"))
