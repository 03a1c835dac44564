"""Laws and compositions for reports that have no reference SQL. Uploads and ledgers here are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sparkfin.operators import datasets as ds
from sparkfin.operators import journal, ledger, revenue
from sparkfin.plans import accounting, hub
from sparkfin.plans import ledger as ledger_plans
from sparkfin.sources.tables import HUB_UPLOADS, read_table
from sparkfin.sources.uploads import parse_uploads

D = dt.date
LEDGER = "month_year date, metric_type string, product_category string, value decimal(18,2)"


def test_approximate_customers_within_two_percent(spark, sf):
    rev = read_table(spark, sf, "account_revenue")
    approx = revenue.monthly_customers_approx(rev)
    exact = revenue.revenue_rows(rev).groupBy(F.col("rev_month").alias("month")).agg(
        F.count_distinct("user_id").alias("exact"))
    j = approx.join(exact, "month", "full_outer").collect()
    assert all(r["customers_approx"] is not None and r["exact"] is not None for r in j)
    assert all(abs(r["customers_approx"] - r["exact"]) <= max(0.02 * r["exact"], 1) for r in j)


def test_scenario_forecast_run_rate_and_gaps(spark):
    rows = [(D(2026, m, 1), "CSM Revenue", "Total", Decimal(v)) for m, v in ((1, 100), (2, 200), (3, 300), (5, 600))]
    rows += [(D(2026, 1, 1), "CSM Revenue", "A", Decimal(999)), (D(2025, 12, 1), "CSM Revenue", "Total", Decimal(1))]
    out = ledger.scenario_forecast(spark.createDataFrame(rows, LEDGER), 2026)
    base = {r["month"]: (r["kind"], r["revenue"]) for r in out.filter(F.col("scenario") == "base").collect()}
    up = {r["month"]: r["revenue"] for r in out.filter(F.col("scenario") == "upside").collect()}
    assert base[D(2026, 3, 1)] == ("actual", Decimal("300.00"))
    run_rate = (Decimal(200) + Decimal(300) + Decimal(600)) / 3
    assert base[D(2026, 7, 1)] == ("forecast", run_rate.quantize(Decimal("0.01")))
    assert up[D(2026, 7, 1)] == (run_rate * Decimal("1.15")).quantize(Decimal("0.01"))
    assert base[D(2026, 4, 1)][0] == "forecast"
    assert base[None][0] == "total" and base[None][1] == sum(v for k, (_, v) in base.items() if k is not None)
    assert out.count() == 3 * 13


def test_indirect_cash_flow_explains_the_change_in_cash(spark, sf):
    balanced, _ = journal.split_journal(read_table(spark, sf, "gl_lines"))
    change = {r["month"]: r["net"] for r in journal.cash_lines(balanced).groupBy(
        F.trunc("posted", "month").alias("month")).agg(F.sum("amount").alias("net")).collect()}
    indirect = {r["month"]: r["amount"] for r in
                journal.cash_flow_indirect(balanced).filter(F.col("line") == "net_change").collect()}
    assert indirect
    assert all(indirect[m] == change.get(m, Decimal(0)) for m in indirect)


def test_reconciliation_totals_agree_per_month(spark, sf):
    rec = accounting.cash_reconciliation(spark, sf)
    sums = rec.groupBy("month").agg(F.sum("direct").alias("d"), F.sum("indirect").alias("i")).collect()
    unmapped = {r["month"]: r["amount"] for r in accounting.cash_flow_indirect(spark, sf)
                .filter(F.col("line") == "unmapped").collect()}
    assert all(r["d"] == r["i"] + unmapped.get(r["month"], Decimal(0)) for r in sums)


def test_import_report_on_made_up_uploads(spark):
    t0 = dt.datetime(2025, 1, 1)
    up = spark.createDataFrame([
        (1, "ds_t", "a.csv", t0, "append", True, "Date,Amount,Note\n2025-01-05,(5),x\n2025-02-30,7,y\n2025-01-06,1,z\n"),
        (2, "ds_t", "b.csv", t0, "append", True, "Date,Amount\n"),
        (3, "ds_t", "c.csv", t0, "append", True, "")], HUB_UPLOADS)
    maps = spark.createDataFrame([("m1", "ds_t", "Date", "posting_date", "date", True),
                                  ("m2", "ds_t", "Amount", "amount", "currency", True)],
                                 "id string, dataset_id string, source_field string, target_field string, "
                                 "data_type string, is_active boolean")
    rep = {r["upload_id"]: r for r in ds.import_report(parse_uploads(up), maps).collect()}
    a = rep[1]
    assert (a["imported_rows"], a["total_rows"], a["rejected_rows"], a["rejected_cells"]) == (3, 3, 2, 2)
    assert a["errors"] == ["row 1: amount: (5)", "row 2: posting_date: 2025-02-30"]
    assert a["fields"] == ["Date -> posting_date (date)", "Amount -> amount (currency)", "Note -> Note (text)"]
    for k in (2, 3):
        assert (rep[k]["imported_rows"], rep[k]["rejected_cells"], rep[k]["errors"], rep[k]["fields"]) == (0, 0, [], [])


def test_executive_summary_is_composed_from_its_reports(spark, sf):
    e = ledger_plans.executive_summary(spark, sf).first()
    gm = ledger_plans.gross_margin(spark, sf).orderBy(F.desc("month")).first()
    ms = ledger_plans.margin_summary(spark, sf).first()
    assert (e["latest_month"], e["revenue"], e["gross_profit"]) == (gm["month"], gm["revenue"], gm["gross_profit"])
    assert (e["change_pct"], e["ebitda_proxy_pct"]) == (ms["change_pct"], ms["ebitda_proxy_pct"])
    staff = read_table(spark, sf, "staff_records")
    assert e["headcount"] == staff.filter(F.col("roleState") == "ACTIVE").count()


def test_income_statement_laws(spark, sf):
    inc = ledger_plans.income_statement(spark, sf)
    assert inc.filter(F.col("gross_profit") != F.col("revenue") - F.col("cogs")).count() == 0
    months = inc.filter(F.col("month").isNotNull()).groupBy("year").agg(F.sum("revenue").alias("m"))
    years = inc.filter(F.col("month").isNull()).select("year", F.col("revenue").alias("y"))
    assert months.join(years, "year").filter(F.col("m") != F.col("y")).count() == 0


def test_dataset_stats_total_row(spark, sf):
    stats = hub.dataset_stats(spark, sf).collect()
    per = [r for r in stats if r["dataset_id"] is not None]
    total = [r for r in stats if r["dataset_id"] is None]
    assert len(total) == 1 and total[0]["row_count"] == sum(r["row_count"] for r in per)


def test_month_answers_equal_the_month_revenue_report(spark, sf):
    from sparkfin.plans import questions
    from sparkfin.plans import revenue as revenue_plans
    answers = questions.question_answers(spark, sf).filter(F.col("intent") == "month_revenue")
    report = {r["month"].strftime("%Y-%m"): r["revenue"] for r in revenue_plans.month_revenue(spark, sf).collect()}
    got = answers.collect()
    assert got
    for r in got:
        expected = report.get(r["period"])
        assert (r["value"] is None and expected is None) or abs(r["value"] - float(expected)) < 1e-6
