"""Cell cleaning, formulas and display text on small made-up values."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkfin.functions import coerce
from sparkfin.functions.formats import compact_money, signed_pct
from sparkfin.operators.datasets import apply_filters, calculated_columns
from sparkfin.sources import uploads


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"raw {typ}")


def test_coerce_text_trims_unicode_space_and_keeps_inner(spark):
    df = one_col(spark, ["  a b\t", " x\r\n", "", None, "Éé "])
    got = [r[0] for r in df.select(coerce.coerce_text("raw")).collect()]
    assert got == ["a b", "x", "", "", "Éé"]
    spaced = one_col(spark, [" y 　"]).select(coerce.coerce_text("raw")).first()[0]
    assert spaced == "y"


def test_coerce_text_is_idempotent(spark):
    df = one_col(spark, ["  a  ", "\tb ", ""]).select(coerce.coerce_text("raw").alias("raw"))
    once = [r[0] for r in df.collect()]
    twice = [r[0] for r in df.select(coerce.coerce_text("raw")).collect()]
    assert once == twice


def test_coerce_number(spark):
    df = one_col(spark, ["$1,234.5", "", "£7", "€7", "(5)", "5%", "1d", "n/a", "nan", "inf", "1 200", "-2e3", ".5"])
    value, rejected = coerce.coerce_number(F.col("raw"))
    got = [(r[0], r[1]) for r in df.select(value, rejected).collect()]
    assert got == [(1234.5, False), (0.0, False), (7.0, False), (7.0, False), (None, True), (None, True),
                   (None, True), (None, True), (None, True), (None, True), (None, True), (-2000.0, False),
                   (0.5, False)]


def test_coerce_currency_rounds_half_up_and_drops_inner_spaces(spark):
    df = one_col(spark, ["$ 1 200.10", "2.675", "-0.005", "1e30", "abc"])
    value, rejected = coerce.coerce_currency(F.col("raw"))
    got = [(r[0], r[1]) for r in df.select(value, rejected).collect()]
    assert got == [(Decimal("1200.10"), False), (Decimal("2.68"), False), (Decimal("-0.01"), False),
                   (None, True), (None, True)]


def test_coerce_date_formats_in_order(spark):
    raw = ["03/04/2024", "13/02/2024", "2024-1-5", "jan 5, 2024", "JANUARY 5, 2024", "2024-03",
           "2024-03-04T10:11:12", "2024-02-30", "1/2/24", "soon", "  "]
    value, rejected = coerce.coerce_date(F.col("raw"))
    got = [(r[0], r[1]) for r in one_col(spark, raw).select(value, rejected).collect()]
    d = dt.date
    assert got == [(d(2024, 3, 4), False), (d(2024, 2, 13), False), (d(2024, 1, 5), False), (d(2024, 1, 5), False),
                   (d(2024, 1, 5), False), (d(2024, 3, 1), False), (d(2024, 3, 4), False), (None, True),
                   (None, True), (None, True), (None, False)]


def test_period_falls_back_to_raw_text(spark):
    raw = ["2024-02-30", "2024-99", "soon", "", "2024-03-05"]
    value, _ = coerce.coerce_date(F.col("raw"))
    got = [r[0] for r in one_col(spark, raw).select(coerce.period_of(value, F.col("raw"))).collect()]
    assert got == ["2024-02", "2024-99", None, None, "2024-03"]


def formula_values(spark, rows, schema, formulas):
    df = spark.createDataFrame(rows, schema)
    out = calculated_columns(df, formulas)
    return out.orderBy("x").collect()


def test_formula_arithmetic_edge_cases(spark):
    rows = formula_values(spark, [(1.0,)], "x double", [
        ("div0", "x / 0"), ("floordiv", "-7 // 2"), ("mod", "-7 % 3"), ("mod_neg", "7 % -3"), ("mod0", "x % 0"),
        ("pow", "2 ** 3"), ("chain", "IF(0 < x < 2, 10, 20)"), ("rnd", "ROUND(2.5)"), ("mx", "MAX(x, 5)"),
        ("logic", "IF(x > 0 and x < 1, 1, 0)")])
    r = rows[0]
    assert (r["div0"], r["floordiv"], r["mod"], r["mod_neg"], r["mod0"]) == (0.0, -4.0, 2.0, -2.0, None)
    assert (r["pow"], r["chain"], r["rnd"], r["mx"], r["logic"]) == (8.0, 10.0, 2.0, 5.0, 0.0)


def test_formula_aggregates_cover_whole_column_not_running_total(spark):
    rows = formula_values(spark, [(1.0,), (2.0,), (3.0,)], "x double",
                          [("y", "x * 2"), ("z", "SUM(y)"), ("n", "COUNT()"), ("share", "y / SUM(y) * 100")])
    assert [r["z"] for r in rows] == [12.0, 12.0, 12.0]
    assert [r["n"] for r in rows] == [3.0, 3.0, 3.0]
    assert [round(r["share"], 6) for r in rows] == [round(200 / 12, 6), round(400 / 12, 6), 50.0]


def test_formula_errors_give_null_and_spread(spark):
    rows = formula_values(spark, [(1.0, "a")], "x double, t string",
                          [("bad", "x * fx_rate"), ("child", "bad + 1"), ("broken", "x * (1 +"),
                           ("joined", "t + ' / ' + t")])
    r = rows[0]
    assert (r["bad"], r["child"], r["broken"], r["joined"]) == (None, None, None, "a / a")


def test_compact_money_and_signed_pct(spark):
    df = spark.createDataFrame([(Decimal("1234567.89"), 3.45), (Decimal("-2500.00"), -0.04), (None, 0.0),
                                (Decimal("12.345"), None), (Decimal("2000000000"), 12.0)],
                               "v decimal(28,3), g double")
    got = [(r[0], r[1]) for r in df.select(compact_money("v"), signed_pct("g")).collect()]
    assert got == [("$1.2M", "+3.5%"), ("-$2.5K", "-0.0%"), ("$0", "0.0%"), ("$12.35", None), ("$2.0B", "+12.0%")]


@pytest.mark.parametrize("text,expected", [("1 / 0", 0.0), ("-7 // 2", -4.0), ("7 % -3", -2.0)])
def test_formula_constants(spark, text, expected):
    assert formula_values(spark, [(0.0,)], "x double", [("v", text)])[0]["v"] == expected


def test_formula_if_on_unknown_value_is_null(spark):
    rows = formula_values(spark, [(1.0, None), (2.0, 20000.0)], "x double, amount double",
                          [("big", "IF(amount > 10000, 1, 0)"), ("k", "amount / 1000"), ("cap", "MIN(amount, 5000)")])
    assert [(r["big"], r["k"], r["cap"]) for r in rows] == [(None, None, None), (1.0, 20.0, 5000.0)]


def test_money_text_is_rounded_once(spark):
    df = spark.createDataFrame([("1.00499999999999",), ("1.005",), ("-1.005",)], "t string")
    assert [str(r[0]) for r in df.select(coerce.coerce_currency("t")[0]).collect()] == ["1.00", "1.01", "-1.01"]


def test_a_very_long_cell_is_parsed():
    header, rows, _ = uploads._parse_file("a,b\n1," + "x" * 1_000_000, True)
    assert header == ["a", "b"] and len(rows[0][1]) == 1_000_000


def test_range_bounds_keep_their_decimals(spark):
    df = spark.createDataFrame([(Decimal("999.99"),), (Decimal("1000.00"),)], "amount decimal(18,2)")
    assert [r[0] for r in apply_filters(df, [("amount", "gt", 999.995)]).collect()] == [Decimal("1000.00")]


def test_parsed_records_leave_in_small_batches():
    # Made-up uploads: 30 files of 1,500 rows and one of 5,000.
    sizes = [1_500] * 30 + [5_000]
    n = len(sizes)
    batch = pa.RecordBatch.from_pydict({
        "upload_id": list(range(n)), "content": ["a,b\n" + "1,x\n" * size for size in sizes], "dataset_id": ["d"] * n, "source_file": ["f"] * n,
        "uploaded_at": [dt.datetime(2025, 1, 1)] * n, "import_mode": ["append"] * n, "has_header": [True] * n})
    out = list(uploads._parse_batches(iter([batch])))
    assert max(b.num_rows for b in out) <= 2_000
    assert sum(b.num_rows for b in out) == sum(sizes) + n
    assert [r for b in out for r in b["row_no"].to_pylist()] == [r for size in sizes for r in range(size + 1)]
