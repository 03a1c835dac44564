"""Reports that put the figures of several sources side by side: reconciliation and the monthly board package."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfin.functions.periods import add_months, to_date
from sparkfin.operators import journal, revenue, schedules, workforce

REVENUE, GROSS_PROFIT, TOTAL = "CSM Revenue", "CSM Gross Profit", "Total"


def revenue_reconciliation(accounts: DataFrame, ledger: DataFrame, gl: DataFrame) -> DataFrame:
    """Monthly revenue by customer accounts, product ledger and journal, and how far they are apart.

    Each source is added up per month before they meet; a source without an amount for a month is NULL.
    """
    sources = {
        "accounts_revenue": revenue.revenue_rows(accounts).select(F.col("rev_month").alias("month"), F.col("month_revenue").alias("amount")),
        "ledger_revenue": ledger.filter((F.col("metric_type") == REVENUE) & (F.col("product_category") == TOTAL))
        .select(F.trunc("month_year", "month").alias("month"), F.col("value").alias("amount")),
        "journal_revenue": journal.journal_lines(gl.filter(F.lower("section") == "income"))
        .select(F.trunc("posted", "month").alias("month"), (-F.col("amount")).alias("amount"))}
    monthly = [rows.groupBy("month").agg(F.sum("amount").alias("amount")).withColumn("source", F.lit(name)) for name, rows in sources.items()]
    side_by_side = reduce(DataFrame.unionByName, monthly).groupBy("month").agg(
        *[journal.dec(F.max(F.when(F.col("source") == name, F.col("amount")))).alias(name) for name in sources])
    return side_by_side.select("*", journal.dec(F.col("ledger_revenue") - F.col("accounts_revenue")).alias("accounts_difference"),
                               journal.dec(F.col("ledger_revenue") - F.col("journal_revenue")).alias("journal_difference"))


def _figures(rows: DataFrame, months: list[dt.date], metrics: dict[str, Callable[[dt.date], Column]]) -> DataFrame:
    """One row per metric: an aggregate of ``rows`` for each of the three months."""
    names = ("value", "prior_month", "prior_year")
    listed = F.array(*[F.struct(F.lit(metric).alias("metric"), *[journal.dec(of(m)).alias(n) for n, m in zip(names, months)])
                       for metric, of in metrics.items()])
    return rows.agg(listed.alias("metrics")).select(F.inline("metrics"))


def subledger_reconciliation(gl: DataFrame, items: DataFrame, as_of) -> DataFrame:
    """Journal balance of each account that has a subledger, the subledger's own total, and the difference.

    Assets are debit positive; accumulated depreciation and liabilities are credit positive.
    """
    as_of = to_date(as_of)
    month = as_of.replace(day=1)
    items = items.filter(F.col("start_month") <= F.lit(as_of))
    assets = schedules.depreciation(items, month)
    loans = schedules.loan_schedule(items, keep=["amount"])
    paid = F.sum(F.when(F.col("due_month") <= F.lit(as_of), F.col("principal_paid")))
    owed = loans.groupBy("item_id").agg((F.first("amount") - F.coalesce(paid, F.lit(0))).alias("owed"))
    subledgers = {
        "1100": (1, journal.receivables_aging(gl, as_of), "balance"),
        "1200": (1, schedules.prepaid_amortization(items, month), "balance"),
        "1500": (1, assets, "cost"),
        "1590": (-1, assets, "accumulated"),
        "2000": (-1, journal.payables_aging(gl, as_of), "balance"),
        "2200": (-1, schedules.deferred_revenue(items, month), "deferred"),
        "2500": (-1, owed, "owed")}
    own = reduce(DataFrame.unionByName, [
        rows.agg(F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("subledger_balance"))
        .select(F.lit(code).alias("account_code"), F.lit(sign).alias("sign"), "subledger_balance")
        for code, (sign, rows, amount) in subledgers.items()])
    lines = journal.journal_lines(gl.filter((F.col("posted") <= F.lit(as_of)) & journal.account_code().isin(*subledgers)))
    booked = lines.groupBy(F.col("code").alias("account_code")).agg(F.sum("amount").alias("booked"))
    balance = F.coalesce(F.col("booked") * F.col("sign"), F.lit(0)).cast("decimal(28,2)")
    return (own.join(booked, "account_code", "left").withColumn("journal_balance", balance)
            .select("account_code", "journal_balance", "subledger_balance",
                    (F.col("journal_balance") - F.col("subledger_balance")).cast("decimal(28,2)").alias("difference")))


def board_deck(ledger: DataFrame, accounts: DataFrame, gl: DataFrame, staff: DataFrame, month) -> DataFrame:
    """Key figures of profit, cash, customers and staff for a month, the month before and a year before.

    Every source is cut to the rows that count before it is added up, once for all three months.
    """
    month = to_date(month).replace(day=1)
    months = [month, add_months(month, -1), add_months(month, -12)]

    def within(column: str) -> Column:
        return reduce(Column.__or__, [(F.col(column) >= F.lit(m)) & (F.col(column) < F.lit(add_months(m, 1))) for m in months])

    def ledger_total(metric: str) -> Callable[[dt.date], Column]:
        return lambda m: F.sum(F.when((F.col("metric_type") == metric) & (F.trunc("month_year", "month") == F.lit(m)), F.col("value")))

    def balance(code: str, sign: int = 1) -> Callable[[dt.date], Column]:
        counted = lambda m: (F.col("code") == code) & (F.col("posted") < F.lit(add_months(m, 1)))
        return lambda m: F.coalesce(F.sum(F.when(counted(m), F.col("amount") * sign)), F.lit(0))

    totals = ledger.filter((F.col("product_category") == TOTAL) & within("month_year"))
    paying = (revenue.revenue_rows(accounts.filter((F.col("month_revenue") > 0) & within("month"))).select("rev_month", "user_id").distinct())
    codes = [journal.CASH, journal.RECEIVABLES, journal.PAYABLES]
    lines = journal.journal_lines(gl.filter((F.col("posted") < F.lit(add_months(month, 1))) & journal.account_code().isin(codes)))
    parts = [
        _figures(totals, months, {"revenue": ledger_total(REVENUE), "gross_profit": ledger_total(GROSS_PROFIT)}),
        _figures(paying, months, {"active_accounts": lambda m: F.count_if(F.col("rev_month") == F.lit(m))}),
        _figures(lines, months, {"cash": balance(journal.CASH), "receivables": balance(journal.RECEIVABLES), "payables": balance(journal.PAYABLES, -1)}),
        _figures(workforce.headcount_trend(staff), months, {"headcount": lambda m: F.coalesce(
            F.sum(F.when(F.col("month") <= m.strftime("%Y-%m"), F.col("hires") - F.col("leavers"))), F.lit(0))})]

    def change(earlier: str) -> Column:
        before = F.col(earlier).cast("double")
        return F.when(before > 0, (F.col("value").cast("double") - before) / before * 100)

    return reduce(DataFrame.unionByName, parts).select("*", change("prior_month").alias("mom_pct"), change("prior_year").alias("yoy_pct"))
