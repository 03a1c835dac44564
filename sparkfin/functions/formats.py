"""Display text for amounts and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compact money suffixes, largest first: (threshold, divisor, suffix).
MONEY_SCALES = ((10 ** 9, "B"), (10 ** 6, "M"), (10 ** 3, "K"))


def compact_money(c: Column | str) -> Column:
    """``$1.2B``, ``$3.4M``, ``$5.6K`` or ``$7.89``; a minus sign goes before ``$``; NULL is ``$0``.

    Amounts are divided and rounded as decimals (half away from zero), so the text never
    depends on binary floating point.
    """
    c = F.col(c) if isinstance(c, str) else c
    a = F.abs(c).cast("decimal(38,10)")
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    expr = None
    for threshold, suffix in MONEY_SCALES:
        text = F.concat(F.format_string("%.1f", F.round(a / F.lit(threshold), 1).cast("double")), F.lit(suffix))
        expr = F.when(a >= threshold, text) if expr is None else expr.when(a >= threshold, text)
    expr = expr.otherwise(F.format_string("%.2f", F.round(a, 2).cast("double")))
    return F.when(c.isNull(), F.lit("$0")).otherwise(F.concat(sign, F.lit("$"), expr))


def signed_pct(c: Column | str, places: int = 1) -> Column:
    """``+3.4%`` for positive, ``-3.4%`` for negative, ``0.0%`` for zero, NULL for NULL.

    Digits are rounded half-up from the value's shortest decimal form (Java's formatter), so a
    small negative value keeps its sign (``-0.0%``).
    """
    c = F.col(c) if isinstance(c, str) else c
    zero = "0." + "0" * places + "%" if places else "0%"
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c == 0, F.lit(zero))
            .otherwise(F.format_string(f"%+.{places}f%%", c.cast("double"))))
