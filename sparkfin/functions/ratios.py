"""Percentages, growth rates and rounding as column expressions.

All ratios are computed in double precision from exact decimal inputs; differences of money
amounts are taken in decimal first so no cents are lost before the division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def growth_pct(new: Column | str, old: Column | str, guard: str = "positive",
               otherwise: Column | float | None = 0.0) -> Column:
    """``(new - old) / old x 100``.

    ``guard`` picks when the ratio is defined: ``"positive"`` (old > 0) or ``"nonzero"``
    (old != 0). Elsewhere the result is ``otherwise`` (0 by default, ``None`` for NULL).
    """
    new = F.col(new) if isinstance(new, str) else new
    old = F.col(old) if isinstance(old, str) else old
    cond = old > 0 if guard == "positive" else old != 0
    value = as_double(new - old) / as_double(old) * F.lit(100.0)
    fallback = F.lit(otherwise).cast("double") if not isinstance(otherwise, Column) else otherwise
    return F.when(cond, value).otherwise(fallback)


def share_pct(part: Column | str, whole: Column | str, otherwise: float | None = 0.0) -> Column:
    """``part / whole x 100``; ``otherwise`` when whole is 0 or NULL."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return (F.when(whole != 0, as_double(part) / as_double(whole) * F.lit(100.0))
            .otherwise(F.lit(otherwise).cast("double")))


def round_half_up(c: Column | str, places: int = 1) -> Column:
    """Round half away from zero (Spark's ``round``), as decimal-minded reports expect."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, places)
