"""Cell cleaning for imported text: trimming, numbers, money, dates and periods.

Every function maps a raw text column to a typed column and, where a value can fail, a
``rejected`` flag. Parsing stays inside Spark expressions (regular expressions, ``try_cast``
and ``try_to_timestamp``), so no cell ever crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, CR, LF, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s+"
# Characters removed from amounts before parsing: thousands separators and currency signs.
_AMOUNT_NOISE = r"[,$£¥€]"
# A plain signed decimal number with an optional exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted date layouts, tried in order: (pattern that must match the whole text, Spark format).
DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$", "yyyy-M-d'T'H:m:s"),
    (r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$", "MMM d, yyyy"),
    (r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$", "MMMM d, yyyy"),
    (r"^[0-9]{4}-[0-9]{1,2}$", "yyyy-M"),
)

_LEADING_PERIOD = r"^[0-9]{4}-[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; inner spaces, case and accents stay."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def coerce_text(c: Column | str) -> Column:
    """Trimmed text; a missing cell becomes the empty string, never NULL."""
    return F.coalesce(trim_ws(c), F.lit(""))


def _amount_text(c: Column | str, drop_inner_space: bool) -> Column:
    t = trim_ws(c)
    if drop_inner_space:
        t = F.regexp_replace(t, _ANY_SPACE, "")
    return F.regexp_replace(t, _AMOUNT_NOISE, "")


def _is_blank(c: Column | str) -> Column:
    t = trim_ws(c)
    return t.isNull() | (t == "")


def coerce_number(c: Column | str) -> tuple[Column, Column]:
    """``(value double, rejected)``: separators and currency signs removed, blank is 0."""
    t = _amount_text(c, drop_inner_space=False)
    ok = t.rlike(_PLAIN_NUMBER)
    blank = _is_blank(c)
    value = F.when(blank, F.lit(0.0)).when(ok, t.try_cast("double"))
    return value, ~blank & ~ok


def coerce_currency(c: Column | str) -> tuple[Column, Column]:
    """``(value decimal(18,2), rejected)``: as numbers, also without inner spaces, half-up cents."""
    t = _amount_text(c, drop_inner_space=True)
    blank = _is_blank(c)
    cents = F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("decimal(18,2)"))  # the cast rounds, once
    value = F.when(blank, F.lit(0).cast("decimal(18,2)")).otherwise(cents)
    return value, ~blank & cents.isNull()


def coerce_date(c: Column | str) -> tuple[Column, Column]:
    """``(value date, rejected)``: the first accepted layout that gives a real date; blank is NULL."""
    t = trim_ws(c)
    blank = _is_blank(c)
    candidates = [F.when(t.rlike(rx), F.to_date(F.try_to_timestamp(F.initcap(t), F.lit(fmt))))
                  for rx, fmt in DATE_FORMATS]
    value = F.when(blank, F.lit(None).cast("date")).otherwise(F.coalesce(*candidates))
    return value, ~blank & value.isNull()


def period_of(value: Column | str, raw: Column | str) -> Column:
    """``YYYY-MM`` of a converted date, else the raw text's leading ``YYYY-MM``, else NULL."""
    t = trim_ws(raw)
    lead = F.when(t.rlike(_LEADING_PERIOD), F.substring(t, 1, 7))
    return F.coalesce(F.date_format(_col(value), "yyyy-MM"), lead)
