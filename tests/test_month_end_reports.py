"""Receivables over several month ends and the board package on small made-up rows."""

import datetime as dt
from decimal import Decimal

from sparkfin.operators import board, journal
from sparkfin.plans import accounting

GL = "entry_id bigint, line_no int, posted date, account string, section string, party_id bigint, amount decimal(18,2)"


def line(entry, posted, account, section, party, amount):
    return (entry, 1, dt.date.fromisoformat(posted), account, section, party, Decimal(amount))


def test_summary_agrees_with_aging_at_every_month_end(spark, sf):
    got = {r.month_end: r for r in accounting.receivables_summary(spark, sf).collect()}
    assert list(sorted(got)) == [dt.date(2026, m, d) for m, d in ((1, 31), (2, 28), (3, 31), (4, 30), (5, 31), (6, 30))]
    for end in (dt.date(2026, 2, 28), dt.date(2026, 6, 30)):
        parties = accounting.receivables_aging(spark, sf, end).collect()
        r = got[end]
        assert r.customers == sum(p.balance > 0 for p in parties)
        assert r.open_balance == sum((p.balance for p in parties if p.balance > 0), Decimal(0))
        assert r.credit_balance == sum((p.balance for p in parties if p.balance < 0), Decimal(0))
        for name in ("d0_30", "d31_60", "d61_90", "d90_plus"):
            assert r[name] == sum((p[name] for p in parties), Decimal(0))
    assert all(r.d0_30 + r.d31_60 + r.d61_90 + r.d90_plus == r.open_balance for r in got.values())


def test_sales_outstanding_and_empty_journals(spark):
    ar = "1100 Trade Receivables"
    rows = [line(1, "2026-04-02", ar, "asset", 1, 90), line(2, "2026-04-01", ar, "asset", 1, 60), line(3, "2026-06-30", ar, "asset", 2, -5),
            line(3, "2026-06-30", ar, "asset", 2, -5), line(4, "2026-07-01", ar, "asset", 1, 999)]
    last = {r.month_end: r for r in journal.receivables_summary(spark.createDataFrame(rows, GL), "2026-06-30").collect()}[dt.date(2026, 6, 30)]
    # Of the two invoices only the one posted within 90 days counts as invoiced.
    assert (last.customers, last.open_balance, last.credit_balance, last.d61_90, last.d90_plus) == (1, 150, -5, 150, 0)
    assert last.dso == 150
    empty = journal.receivables_summary(spark.createDataFrame([], GL), "2026-06-30").collect()
    assert len(empty) == 6 and all(r.customers == r.open_balance == 0 and r.dso is None and r.pct_0_30 is None for r in empty)


def test_board_figures_of_three_months(spark):
    ledger = spark.createDataFrame([(dt.date(2026, 6, 1), "CSM Revenue", "Total", Decimal(110)), (dt.date(2026, 5, 1), "CSM Revenue", "Total", Decimal(100)),
                                    (dt.date(2026, 6, 1), "CSM Revenue", "Voice", Decimal(7))],
                                   "month_year date, metric_type string, product_category string, value decimal(18,2)")
    accounts = spark.createDataFrame([(1, dt.date(2026, 6, 3), Decimal(5)), (1, dt.date(2026, 6, 9), Decimal(5)), (2, dt.date(2026, 6, 30), Decimal(1)),
                                      (3, dt.date(2026, 6, 1), Decimal(-1)), (3, dt.date(2025, 6, 1), Decimal(4)), (4, None, Decimal(4))],
                                     "user_id bigint, month date, month_revenue decimal(18,2)")
    gl = spark.createDataFrame([line(1, "2025-06-30", "1000 Cash", "asset", None, 50), line(2, "2026-06-30", "1000 Cash", "asset", None, 25),
                                line(3, "2026-05-31", "2000 Trade Payables", "liability", 9, -8)], GL)
    staff = spark.createDataFrame([("a", "2024-01-01", None, None), ("b", "2026-05-02", None, "2026-06-30")],
                                  "id string, startDate string, w2StartDate string, endDate string")
    got = {r.metric: tuple(r)[1:] for r in board.board_deck(ledger, accounts, gl, staff, "2026-06-01").collect()}
    assert got["revenue"][:4] == (110, 100, None, 10.0) and got["revenue"][4] is None
    assert got["gross_profit"] == (None,) * 5
    assert got["active_accounts"] == (2, 0, 1, None, 100.0)
    assert got["cash"] == (75, 50, 50, 50.0, 50.0)
    assert got["receivables"][:3] == (0, 0, 0)
    assert got["payables"][:3] == (8, 8, 0)
    assert got["headcount"][:3] == (1, 2, 1)
