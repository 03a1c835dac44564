"""Cell cleaning in Spark against plain-Python versions of the same rules, on every uploaded cell."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from sparkfin.functions import coerce
from sparkfin.plans.hub import AMOUNT_FIELDS, DATE_FIELDS
from sparkfin.sources.tables import read_table
from sparkfin.sources.uploads import cells, parse_uploads

PLAIN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
FORMATS = (("%Y-%m-%d", r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), ("%m/%d/%Y", r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"),
           ("%d/%m/%Y", r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"),
           ("%Y-%m-%dT%H:%M:%S", r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"),
           ("%b %d, %Y", r"[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}"), ("%B %d, %Y", r"[A-Za-z]+ [0-9]{1,2}, [0-9]{4}"),
           ("%Y-%m", r"[0-9]{4}-[0-9]{1,2}"))


def py_number(raw):
    t = (raw or "").strip()
    if not t:
        return 0.0, False
    t = re.sub(r"[,$£¥€]", "", t)
    return (float(t), False) if PLAIN.fullmatch(t) else (None, True)


def py_currency(raw):
    t = (raw or "").strip()
    if not t:
        return Decimal("0.00"), False
    t = re.sub(r"[,$£¥€]", "", re.sub(r"\s+", "", t))
    if not PLAIN.fullmatch(t):
        return None, True
    try:
        v = Decimal(t).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    return (v, False) if abs(v) < Decimal("1e16") else (None, True)


def py_date(raw):
    t = (raw or "").strip()
    if not t:
        return None, False
    for fmt, shape in FORMATS:
        if re.fullmatch(shape, t):
            try:
                return dt.datetime.strptime(t, fmt).date(), False
            except ValueError:
                continue
    return None, True


def all_cells(spark, sf, fields):
    return cells(parse_uploads(read_table(spark, sf, "hub_uploads"))).filter(F.col("field").isin(list(fields)))


def check(rows, fn):
    assert rows
    for raw, value, rejected in rows:
        assert (value, rejected) == fn(raw), raw


def test_numbers(spark, sf):
    c = all_cells(spark, sf, AMOUNT_FIELDS)
    value, rejected = coerce.coerce_number(F.col("raw"))
    check([tuple(r) for r in c.select("raw", value, rejected).collect()], py_number)


def test_money(spark, sf):
    c = all_cells(spark, sf, AMOUNT_FIELDS)
    value, rejected = coerce.coerce_currency(F.col("raw"))
    check([tuple(r) for r in c.select("raw", value, rejected).collect()], py_currency)


def test_dates(spark, sf):
    c = all_cells(spark, sf, DATE_FIELDS)
    value, rejected = coerce.coerce_date(F.col("raw"))
    check([tuple(r) for r in c.select("raw", value, rejected).collect()], py_date)
