"""Calendar helpers: month truncation, trailing windows, calendar ranges and labels.

Date filters are written as ranges on the raw column, never as ``year(col) = y``, so that
Parquet scans receive them as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month arithmetic on a Python date, clamping the day like Spark's add_months."""
    m = d.month - 1 + n
    year, month = d.year + m // 12, m % 12 + 1
    last = [31, 29 if (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else 28,
            31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    return dt.date(year, month, min(d.day, last))


def first_of_month(d: dt.date) -> dt.date:
    return d.replace(day=1)


def trailing(c: Column | str, as_of, months: int) -> Column:
    """Rows later than ``as_of`` minus ``months`` months, with no upper bound."""
    c = F.col(c) if isinstance(c, str) else c
    return c > F.lit(add_months(to_date(as_of), -months))


def year_range(c: Column | str, year: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def quarter_range(c: Column | str, year: int, quarter: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    start = dt.date(year, 3 * (quarter - 1) + 1, 1)
    return (c >= F.lit(start)) & (c < F.lit(add_months(start, 3)))


def parse_quarter(label: str) -> tuple[int, int]:
    """``'2025-Q4'`` to ``(2025, 4)``."""
    year, q = label.upper().split("-Q")
    return int(year), int(q)


def quarter_label(c: Column | str) -> Column:
    """``'2025-Q1'`` style text of a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string("%04d-Q%d", F.year(c), F.quarter(c))


def iso_month(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyy-MM")


def long_month(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "MMM yyyy")


def short_month(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "MMM yy")


def display_quarter(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string("Q%d %04d", F.quarter(c), F.year(c))
