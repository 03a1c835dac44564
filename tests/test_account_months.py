import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sparkfin.operators import revenue as rev

REVENUE = "user_id bigint, month date, month_revenue decimal(18,2)"


def fullest_partition(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def made_up_revenue(spark):
    """400 accounts over 12 months; the first has most rows of the table."""
    rows = [(u, dt.date(2025, m, 3), Decimal(u + m)) for u in range(400) for m in range(1, 13)]
    rows += [(0, dt.date(2025, m, 9), Decimal(-1)) for m in range(1, 13) for _ in range(500)]
    return spark.createDataFrame(rows, REVENUE)


def test_summed_account_months_stay_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(rev, "ROWS_PER_PARTITION", 200)
    revenue = made_up_revenue(spark)
    rows = rev.revenue_rows(revenue)
    assert fullest_partition(rev.summed_account_months(rows, rev.partitions_for(rows))) < 300
    totals = {r["month"].month: r for r in rev.account_totals(revenue).collect()}
    for m in range(1, 13):
        assert (totals[m]["account_value"], totals[m]["customers"]) == (sum(range(400)) + 400 * m - 500, 400)
        assert totals[m]["active_customers"] == 400


def test_typed_account_months_stay_in_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(rev, "ROWS_PER_PARTITION", 200)
    types = spark.createDataFrame([(u, "VARIABLE" if u % 2 else None) for u in range(400)] + [(1, "VARIABLE"), (2, "BASE"), (3, "BASE")],
                                  "user_id bigint, rev_type string")
    revenue = made_up_revenue(spark)
    assert fullest_partition(rev.typed_account_months(revenue, types)) < 400
    january = {r["revenue_type"]: (r["revenue"], r["account_count"]) for r in rev.revenue_by_type(revenue, types, "2025-01-01").collect()
               if r["month"].month == 1}
    # Accounts 1 and 2 are listed twice with one type, so their revenue counts twice; account 3 has two types.
    assert january == {"BASE": (sum(range(0, 400, 2)) + 200 - 500 + 3 + 4, 201), "VARIABLE": (sum(range(1, 400, 2)) + 200 + 2, 200)}
