"""Invoice settlement, payables of a crowded day and month-end postings on made-up rows."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from sparkfin.operators import journal, schedules
from sparkfin.plans import accounting

GL = "entry_id bigint, line_no int, posted date, account string, party_id bigint, amount decimal(18,2), due_date date"
ITEMS = "item_id bigint, kind string, category string, amount decimal(18,2), start_month date, end_month date, periods int"


def settled(invoices, credits):
    """(open amount, settlement day) per invoice, by paying them one cent-exact step at a time."""
    result, paid = {}, sorted(credits)
    for key, posted, amount in sorted(invoices, key=lambda i: (i[1], i[0])):
        left, day = amount, None
        while left > 0 and paid:
            when, credit = paid.pop(0)
            used = min(left, credit)
            left, day = left - used, when
            if credit > used:
                paid.insert(0, (when, credit - used))
        result[key] = (left, max(day, posted) if left == 0 else None)
    return result


def test_settlement_matches_paying_one_invoice_after_the_other(spark):
    pick, rows, expected = random.Random(4), [], {}
    for party in range(40):
        invoices, credits = [], []
        for k in range(pick.randint(0, 30)):
            day, amount = dt.date(2026, 1, 1) + dt.timedelta(pick.randint(0, 8)), Decimal(pick.randint(1, 6))
            entry = party * 20_000_000 + pick.choice((k, k * 9_973))
            if pick.random() < 0.55:
                invoices.append(((entry, k), day, amount))
                rows.append((entry, k, day, "1100 Trade Receivables", party, amount, None))
            else:
                credits.append((day, amount))
                rows.append((entry, k, day, "1100 Trade Receivables", party, -amount, None))
        expected |= settled(invoices, credits)
    rows += rows[:50] + [(1, 99, dt.date(2026, 2, 2), "1100 Trade Receivables", 1, Decimal(-500), None)]
    got = journal.invoice_settlement(spark.createDataFrame(rows, GL), "2026-01-31").collect()
    assert {(r.entry_id, r.line_no): (r.open_amount, r.settled_on) for r in got} == expected and len(got) == len(expected)
    assert journal.invoice_settlement(spark.createDataFrame([], GL), "2026-01-31").count() == 0


def test_open_invoices_add_up_to_the_customer_balance(spark, sf):
    balances = {r.party_id: max(r.balance, Decimal(0)) for r in accounting.receivables_aging(spark, sf).collect()}
    opened = accounting.invoice_settlement(spark, sf).groupBy("party_id").agg(F.sum("open_amount").alias("left")).collect()
    assert all(r.left == balances.get(r.party_id, 0) for r in opened)


def test_one_day_with_many_bills_is_summed_in_ranges(spark):
    """One vendor's bills of a single day, in entry ranges; payments cover all but the newest 5,000."""
    bills = spark.range(60_000).select(F.col("id").alias("entry_id"), F.lit(1).alias("line_no"), F.lit(dt.date(2026, 5, 1)).alias("posted"),
                                       F.lit("2000 Trade Payables").alias("account"), F.lit(7).cast("bigint").alias("party_id"),
                                       F.lit(-1).cast("decimal(18,2)").alias("amount"),
                                       F.when(F.col("id") >= 55_000, F.lit(dt.date(2026, 6, 30))).otherwise(F.lit(dt.date(2026, 1, 1))).alias("due_date"))
    payment = spark.createDataFrame([(99_999, 1, dt.date(2026, 5, 2), "2000 Trade Payables", 7, Decimal(55_000), None)], GL)
    rows = journal.payables_aging(bills.unionByName(payment), "2026-06-30").collect()
    assert [(r.balance, r.current, r.d90_plus) for r in rows] == [(5000, 5000, 0)]


def test_postings_of_full_terms_add_up_and_entries_balance(spark):
    first, last = dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    rows = [(1, "asset", "a", Decimal(100), first, None, 3), (2, "prepaid", "b", Decimal("-0.05"), first, last, None),
            (3, "deferred", "c", Decimal("0.01"), first, last, None), (4, "asset", "a", Decimal(9), first, None, 0),
            (5, "asset", "a", Decimal(9), first, None, None), (6, "loan", "d", Decimal(9), first, None, 3),
            (7, "prepaid", "b", Decimal(9), last, first, None), (8, "asset", "a", Decimal(9), dt.date(2027, 1, 1), None, 3)]
    postings = schedules.month_end_postings(spark.createDataFrame(rows, ITEMS), "2026-06-01")
    got = postings.collect()
    assert [(r.month.month, r.posted, r.balance) for r in sorted(got, key=lambda r: r.month) if r.item_id == 1] == [
        (1, Decimal("33.33"), Decimal("66.67")), (2, Decimal("33.34"), Decimal("33.33")), (3, Decimal("33.33"), 0)]
    assert {k: sum(r.posted for r in got if r.item_id == k) for k in {r.item_id for r in got}} == {1: 100, 2: Decimal("-0.05"), 3: Decimal("0.01")}
    entries = schedules.posting_lines(postings)
    assert entries.count() == 2 * len(got)
    assert entries.groupBy("item_id", "posted").agg(F.sum("amount").alias("net")).where("net <> 0").isEmpty()
