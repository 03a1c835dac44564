"""Formulas that have one value for a whole dataset."""

import pytest

from sparkfin.operators.datasets import formula_aggregate_value


@pytest.mark.parametrize("formula, value", [
    ("SUM(x)", 6.0), ("SUM(x) / COUNT()", 2.0), ("ROUND(MAX(x) - MIN(x), 1) * 10", 20.0), ("sum(x) + AVG(x)", 8.0),
    ("x / SUM(x) * 100", 6.0), ("x + 1", None), ("SUM(", None), ("SUM(x) / NOPE(1)", None)])
def test_value_of_all_rows(spark, formula, value):
    rows = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    assert rows.limit(1).select(formula_aggregate_value(rows, formula)).first()[0] == value
