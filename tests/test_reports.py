"""Report rules checked on small made-up tables, including the awkward rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sparkfin.operators import hierarchy, journal, ledger, questions, revenue, schedules, workforce

D = dt.date
REV = "user_id bigint, month date, month_revenue decimal(18,2)"


def test_mom_growth_skips_gaps(spark):
    rows = [(1, D(2025, 1, 1), Decimal(100)), (1, D(2025, 2, 1), Decimal(0)), (2, D(2025, 3, 10), Decimal(50)),
            (1, D(2025, 5, 1), Decimal(75)), (3, None, Decimal(999))]
    monthly = revenue.monthly_revenue(spark.createDataFrame(rows, REV), "2025-12-31", 24)
    got = [r["revenue_growth_pct"] for r in revenue.mom_growth(monthly).orderBy("month").collect()]
    assert got == [None, -100.0, 0.0, 50.0]


def test_retention_cohort_rules(spark):
    base, cur = D(2025, 7, 1), D(2026, 6, 1)
    rows = [(1, base, Decimal(100)), (1, cur, Decimal(150)), (2, base, Decimal(60)), (2, base, Decimal(40)),
            (2, cur, Decimal(50)), (3, base, Decimal(100)), (4, base, Decimal(100)), (4, cur, Decimal(-20)),
            (5, base, Decimal(0)), (5, cur, Decimal(70))]
    r = revenue.retention(spark.createDataFrame(rows, REV), "2026-07-15").first()
    assert (r["base_customers"], r["retained_customers"], r["churned_customers"], r["negative_customers"]) == (4, 2, 1, 1)
    assert (r["nrr"], r["grr"], r["grr_strict"], r["logo_retention"]) == (45.0, 45.0, 37.5, 50.0)


def test_retention_empty_cohort_gives_zeros(spark):
    r = revenue.retention(spark.createDataFrame([], REV), "2026-07-15").first()
    assert (r["base_customers"], r["nrr"], r["grr"], r["logo_retention"]) == (0, 0.0, 0.0, 0.0)
    assert r["base_revenue"] == Decimal("0.00")


def test_revenue_types_fan_out_and_default(spark):
    rev_rows = [(1, D(2024, 1, 5), Decimal(10)), (2, D(2024, 1, 1), Decimal(5)), (3, D(2024, 1, 1), None)]
    types = spark.createDataFrame([(1, "VARIABLE"), (1, "VARIABLE"), (2, None), (9, "BASE")],
                                  "user_id bigint, rev_type string")
    got = {(r["revenue_type"]): (r["revenue"], r["account_count"]) for r in
           revenue.revenue_by_type(spark.createDataFrame(rev_rows, REV), types, "2024-01-01").collect()}
    assert got == {"VARIABLE": (Decimal("20.00"), 1), "BASE": (Decimal("5.00"), 2)}


def test_headcount_trend_running_total(spark):
    staff = spark.createDataFrame(
        [("a", "ACTIVE", "2025-01-03", None, None), ("b", "TERMINATED", "", "2025-01-20", "2025-04-02"),
         ("c", "ACTIVE", "2025-04-11", None, ""), ("d", "ACTIVE", None, "", None)],
        "id string, roleState string, startDate string, w2StartDate string, endDate string")
    got = [tuple(r) for r in workforce.headcount_trend(staff).orderBy("month").collect()]
    assert got == [("2025-01", 2, 0, 2), ("2025-04", 1, 1, 2)]


def test_descendants_stop_on_cycles_and_missing_parents(spark):
    nodes = spark.createDataFrame(
        [("r", "Root", None, 0), ("c", "Child", "r", 1), ("a", "Loop A", "b", 1), ("b", "Loop B", "a", 1),
         ("o", "Orphan", "missing", 1), ("x", "Under A", "a", 2)],
        "id string, name string, parent_id string, level int")
    d = {(r[0], r[1]): r[2] for r in hierarchy.descendants(nodes).collect()}
    assert d[("a", "b")] == 1 and d[("b", "a")] == 1 and d[("a", "a")] == 0 and d[("a", "x")] == 1
    assert ("o", "r") not in d and d[("r", "c")] == 1
    tree = {r["id"]: (r["root_id"], r["depth"], r["path"], r["children"]) for r in
            hierarchy.department_tree(nodes).collect()}
    assert tree["c"] == ("r", 1, ["Root", "Child"], [])
    assert tree["o"] == ("o", 0, ["Orphan"], [])
    assert tree["a"][0] == "a" and tree["b"][0] == "b"
    assert tree["x"] == ("a", 1, ["Loop A", "Under A"], [])
    assert tree["a"][3] == ["b", "x"]


def test_rollup_counts_each_row_once_per_department(spark):
    nodes = spark.createDataFrame([("p", "Parent", None, 0), ("k", "Kid", "p", 1), ("z", "Other", None, 0)],
                                  "id string, name string, parent_id string, level int")
    rules = spark.createDataFrame([("p", "region", "EMEA"), ("k", "country", "GB"), ("k", "country", "GB")],
                                  "department_id string, field_name string, field_value string")
    rows = spark.createDataFrame([(1, "EMEA", "GB", Decimal(10)), (2, "EMEA", "DE", Decimal(5)),
                                  (3, "AMER", "US", Decimal(1)), (4, "emea", "GB", Decimal(2))],
                                 "rid bigint, region string, country string, amount decimal(18,2)")
    got = {r[0]: (r[1], r[2]) for r in hierarchy.department_rollup(rows, nodes, rules).collect()}
    assert got["p"] == (3, Decimal("17.00"))
    assert got["k"] == (2, Decimal("12.00"))
    assert got["z"] == (4, Decimal("18.00"))


def test_allocation_rounds_each_part(spark):
    staff = spark.createDataFrame(
        [(str(i), "ACTIVE", (c,)) for i, c in enumerate(["US", "GB", "IN"])] + [("9", "active", ("US",))],
        "id string, roleState string, workLocation struct<country:string>")
    regions = workforce.country_regions_frame(spark)
    total = spark.range(1).select(F.lit(Decimal("100.00")).cast("decimal(18,2)").alias("t")).agg(F.max("t")).scalar()
    got = {r["region"]: r["allocated"] for r in workforce.allocate_revenue(total, staff, regions).collect()}
    assert got == {"North America": Decimal("33.33"), "Europe": Decimal("33.33"), "Asia Pacific": Decimal("33.33")}


def test_function_lookup_first_match_wins(spark):
    staff = spark.createDataFrame([("1", "ACTIVE", "Product Marketing"), ("2", "ACTIVE", "Finance "),
                                   ("3", "ACTIVE", None)], "id string, roleState string, department string")
    got = {r[0]: r[1] for r in workforce.headcount_by_function(staff, workforce.department_functions_frame(spark)).collect()}
    assert got == {"Product": 1, "Other": 2}


LEDGER = "month_year date, metric_type string, product_category string, value decimal(18,2)"


def test_driver_growth_and_forecast_fallbacks(spark):
    rows = [(D(2025, 1, 1), "CSM Revenue", "A", Decimal(1200)), (D(2026, 3, 1), "CSM Revenue", "A", Decimal(330)),
            (D(2025, 1, 1), "CSM Revenue", "B", Decimal(1000)), (D(2026, 3, 1), "CSM Revenue", "B", Decimal(250)),
            (D(2025, 1, 1), "CSM Revenue", "C", Decimal(100)), (D(2026, 3, 1), "CSM Revenue", "C", Decimal(1)),
            (D(2026, 3, 1), "CSM Revenue", "Total", Decimal(1))]
    drivers = ledger.product_drivers(spark.createDataFrame(rows, LEDGER), 2026)
    growth = {r[0]: r[1] for r in drivers.select("product_category", "yoy_growth").collect()}
    assert growth["A"] == 10.0 and growth["B"] == 0.0 and growth["Total"] is None
    overrides = ledger.overrides_frame(spark, {"C": 0.0})
    fc = {r["product_category"]: (r["growth_used"], r["forecast"]) for r in
          ledger.driver_forecast(drivers, overrides).collect()}
    assert fc["A"] == (10.0, Decimal("1320.00"))
    assert fc["B"] == (10.0, Decimal("1100.00"))
    assert fc["C"] == (0.0, Decimal("100.00"))
    assert fc["Total"][1] == Decimal("2520.00")


def test_questions_intent_and_periods(spark):
    asked = dt.datetime(2025, 1, 20, 10, 0)
    qs = spark.createDataFrame(
        [(1, asked, "revenue margin"), (2, asked, "Revenue last month"), (3, asked, "gross margin for march 26"),
         (4, asked, "Compare Q1 2025 vs Q1 2026"), (5, asked, "   "), (6, asked, None),
         (7, asked, "Revenue in jan 25"), (8, asked, "what about June 22 and sep 2025"),
         (9, asked, "revenue for 2024"), (10, asked, "show revenue for the last 9 months")],
        "question_id bigint, asked_at timestamp, question string")
    t = {r["question_id"]: r for r in questions.question_intents(qs).collect()}
    assert t[1]["intent"] == "gross_margin" and t[1]["month"] is None
    assert (t[2]["intent"], t[2]["month"]) == ("month_revenue", D(2024, 12, 1))
    assert t[3]["month"] == D(2026, 3, 1)
    assert (t[4]["intent"], t[4]["quarter_1"], t[4]["quarter_2"]) == ("quarter_comparison", "2025-Q1", "2026-Q1")
    assert t[5]["intent"] == "unknown" and t[6]["intent"] == "unknown"
    assert (t[7]["intent"], t[7]["month"]) == ("month_revenue", D(2025, 1, 1))
    assert t[8]["month"] == D(2022, 6, 1)
    assert (t[9]["intent"], t[9]["year"]) == ("year_revenue", 2024)
    assert (t[10]["intent"], t[10]["n_months"]) == ("revenue_trend", 9)


GL = ("entry_id bigint, line_no int, posted date, account string, section string, activity string, "
      "party_id bigint, due_date date, amount decimal(18,2)")


def test_receivables_buckets_sum_to_balance(spark):
    lines = [(1, 1, D(2026, 1, 1), "1100 AR", "asset", None, 7, None, Decimal(100)),
             (2, 1, D(2026, 5, 1), "1100 AR", "asset", None, 7, None, Decimal(50)),
             (3, 1, D(2026, 6, 20), "1100 AR", "asset", None, 7, None, Decimal(30)),
             (3, 1, D(2026, 6, 20), "1100 AR", "asset", None, 7, None, Decimal(30)),
             (4, 1, D(2026, 6, 25), "1100 AR", "asset", None, 7, None, Decimal(-120)),
             (5, 1, D(2026, 6, 1), "1100 AR", "asset", None, 8, None, Decimal(-5))]
    got = {r["party_id"]: tuple(r)[1:] for r in journal.receivables_aging(spark.createDataFrame(lines, GL),
                                                                        "2026-06-30").collect()}
    assert got[7] == (Decimal("60.00"), Decimal("30.00"), Decimal("30.00"), Decimal("0.00"), Decimal("0.00"))
    assert got[8] == (Decimal("-5.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))


def test_payables_age_by_due_date_newest_bills_open(spark):
    lines = [(1, 1, D(2026, 1, 10), "2000 AP", "liability", None, 9, D(2026, 7, 15), Decimal(-100)),
             (2, 1, D(2026, 3, 1), "2000 AP", "liability", None, 9, D(2026, 3, 31), Decimal(-40)),
             (3, 1, D(2026, 4, 1), "2000 AP", "liability", None, 9, None, Decimal(-10)),
             (4, 1, D(2026, 5, 1), "2000 AP", "liability", None, 9, None, Decimal(70))]
    r = journal.payables_aging(spark.createDataFrame(lines, GL), "2026-06-30").first()
    assert r["balance"] == Decimal("80.00")
    # Newest first: Apr 1 bill (10, 90 days late), then Mar 1 bill (40, 91 days), then 30 of the Jan bill (not due).
    assert (r["current"], r["d61_90"], r["d90_plus"]) == (Decimal("30.00"), Decimal("10.00"), Decimal("40.00"))


def test_loan_schedule_example(spark):
    items = spark.createDataFrame(
        [(1, "loan", D(2026, 1, 1), 4, 4, Decimal("4500000.00"), Decimal("0.062500"))],
        "item_id bigint, kind string, start_month date, periods int, periods_per_year int, "
        "amount decimal(18,2), annual_rate decimal(9,6)")
    rows = schedules.loan_schedule(items).orderBy("period").collect()
    assert rows[0]["interest"] == Decimal("70312.50") and rows[1]["due_month"] == D(2026, 4, 1)
    assert rows[-1]["closing"] == Decimal("0.00")


def test_results_do_not_depend_on_partitioning(spark, sf):
    from sparkfin.sources.tables import read_table
    rev = read_table(spark, sf, "account_revenue")
    one = revenue.monthly_revenue(rev.repartition(1), "2026-07-15").collect()
    many = revenue.monthly_revenue(rev.repartition(13, "user_id"), "2026-07-15").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_revenue_bridge_against_brute_force(spark):
    rows = [(1, D(2025, 1, 1), Decimal(100)), (1, D(2025, 2, 1), Decimal(150)), (2, D(2025, 1, 1), Decimal(80)),
            (2, D(2025, 2, 1), Decimal(30)), (3, D(2025, 1, 1), Decimal(50)), (4, D(2025, 2, 9), Decimal(20)),
            (5, D(2025, 1, 1), Decimal(-5)), (5, D(2025, 2, 1), Decimal(10)), (6, D(2025, 2, 1), None),
            (7, D(2025, 4, 1), Decimal(9))]
    got = {r["month"]: tuple(r)[1:] for r in revenue.revenue_bridge(spark.createDataFrame(rows, REV)).collect()}
    # Brute force over the same rows: per month, per account, previous calendar month vs this one.
    per = {}
    for u, m, a in rows:
        per[(u, m.replace(day=1))] = per.get((u, m.replace(day=1)), Decimal(0)) + (a or Decimal(0))
    months = sorted({m for _, m in per})
    for m in months:
        pm = D(m.year - (m.month == 1), 12 if m.month == 1 else m.month - 1, 1)
        users = {u for u, _ in per}
        prev = {u: per.get((u, pm), Decimal(0)) for u in users}
        cur = {u: per.get((u, m), Decimal(0)) for u in users}
        new = sum(cur[u] for u in users if prev[u] <= 0 < cur[u])
        exp = sum(cur[u] - prev[u] for u in users if 0 < prev[u] < cur[u])
        con = sum(cur[u] - prev[u] for u in users if 0 < cur[u] < prev[u])
        churn = sum(-prev[u] for u in users if prev[u] > 0 >= cur[u])
        opening, closing = sum(prev.values()), sum(cur.values())
        g = got[m]
        assert (g[0], g[1], g[2], g[3], g[4], g[6]) == (opening, new, exp, con, churn, closing)
        assert g[0] + g[1] + g[2] + g[3] + g[4] + g[5] == g[6]


def test_retention_series_matches_single_month_report(spark, sf):
    from sparkfin.sources.tables import read_table
    rev_df = read_table(spark, sf, "account_revenue")
    one = revenue.retention(rev_df, "2026-07-15").first()
    row = revenue.retention_series(rev_df).filter(F.col("month") == D(2026, 6, 1)).first()
    for c in ("base_revenue", "current_revenue", "base_customers", "retained_customers", "churned_customers",
              "negative_customers"):
        assert row[c] == one[c], c
    for c in ("nrr", "grr", "grr_strict", "logo_retention"):
        assert abs(row[c] - one[c]) < 1e-9, c


def test_revenue_concentration_brute_force(spark):
    rows = [(1, D(2025, 1, 1), Decimal(60)), (1, D(2025, 1, 9), Decimal(20)), (2, D(2025, 1, 1), Decimal(20)),
            (3, D(2025, 1, 1), Decimal(-5)), (4, D(2025, 1, 1), None)]
    r = revenue.revenue_concentration(spark.createDataFrame(rows, REV)).first()
    assert (r["revenue"], r["paying_accounts"], r["arpa"]) == (Decimal("100.00"), 2, 50.0)
    assert abs(r["largest_share_pct"] - 80.0) < 1e-9 and abs(r["hhi"] - (0.8 ** 2 + 0.2 ** 2) * 10000) < 1e-6
