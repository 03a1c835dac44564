"""Runnable general-ledger and balance-sheet schedule jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfin.operators import board
from sparkfin.operators import journal as jr
from sparkfin.operators import schedules as sch
from sparkfin.session import new_work_dir, use_utc
from sparkfin.sources.tables import read_table
from sparkfin.sources.versions import new_version

AS_OF = "2026-06-30"
AS_OF_MONTH = "2026-06-01"


def _gl(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "gl_lines")


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedule_items")


def journal_balance_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine the lines of unbalanced entries, pass balanced lines on, report the bad entries.

    Writes ``quarantine`` (lines of unbalanced entries) and ``balanced`` (distinct lines of
    balanced entries) as Parquet into a new version folder below ``out_dir``, and returns one row
    per unbalanced entry.
    """
    run = new_version(out_dir or new_work_dir(spark, "journal"))
    balanced, quarantined = jr.split_journal(_gl(spark, data_dir))
    quarantined.write.parquet(f"{run}/quarantine")
    balanced.write.parquet(f"{run}/balanced")
    return jr.unbalanced_entries(spark.read.parquet(f"{run}/quarantine"))


def receivables_aging(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Open receivables per customer by invoice age."""
    return jr.receivables_aging(_gl(spark, data_dir), as_of)


def payables_aging(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Open payables per vendor by days past due."""
    return jr.payables_aging(_gl(spark, data_dir), as_of)


def balance_sheet(spark: SparkSession, data_dir: str, date_1="2025-12-31", date_2=AS_OF) -> DataFrame:
    """Balances per account at two dates."""
    return jr.balance_sheet(_gl(spark, data_dir), date_1, date_2)


def receivables_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Open receivables, their age and days sales outstanding at six month ends."""
    return jr.receivables_summary(_gl(spark, data_dir), as_of)


def balance_sheet_summary(spark: SparkSession, data_dir: str, dates=("2025-12-31", AS_OF)) -> DataFrame:
    """Balance sheet subtotals, current ratio and balance check at two dates."""
    return jr.balance_sheet_summary(_gl(spark, data_dir), dates)


def trial_balance(spark: SparkSession, data_dir: str, from_date="2026-06-01", to_date=AS_OF) -> DataFrame:
    """Opening balance, movements and closing balance of every account."""
    return jr.trial_balance(_gl(spark, data_dir), from_date, to_date)


def debt_maturity(spark: SparkSession, data_dir: str, as_of_month=AS_OF_MONTH) -> DataFrame:
    """Principal and interest still due per year."""
    return sch.debt_maturity(_items(spark, data_dir), as_of_month)


def fixed_asset_summary(spark: SparkSession, data_dir: str, as_of_month=AS_OF_MONTH) -> DataFrame:
    """Fixed assets by category with a grand total."""
    return sch.fixed_asset_summary(_items(spark, data_dir), as_of_month)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of customer accounts, product ledger and journal side by side."""
    return board.revenue_reconciliation(read_table(spark, data_dir, "account_revenue"), read_table(spark, data_dir, "product_ledger"),
                                        _gl(spark, data_dir))


def invoice_settlement(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Open amount, settlement day and delay of every customer invoice."""
    return jr.invoice_settlement(_gl(spark, data_dir), as_of)


def cash_projection(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Expected cash of the next thirteen weeks."""
    return jr.cash_projection(_gl(spark, data_dir), as_of)


def month_end_postings(spark: SparkSession, data_dir: str, to_month=AS_OF_MONTH, out_dir: str | None = None) -> DataFrame:
    """Monthly postings of all schedule items.

    Writes their journal entries, two lines each, as Parquet into a new version folder below ``out_dir``.
    """
    postings = sch.month_end_postings(_items(spark, data_dir), to_month)
    run = new_version(out_dir or new_work_dir(spark, "postings"))
    sch.posting_lines(postings).write.parquet(f"{run}/entries")
    return postings


def subledger_reconciliation(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Journal accounts against the subledgers behind them."""
    return board.subledger_reconciliation(_gl(spark, data_dir), _items(spark, data_dir), as_of)


def board_deck(spark: SparkSession, data_dir: str, month=AS_OF_MONTH) -> DataFrame:
    """The monthly board package."""
    return board.board_deck(read_table(spark, data_dir, "product_ledger"), read_table(spark, data_dir, "account_revenue"),
                            _gl(spark, data_dir), read_table(spark, data_dir, "staff_records"), month)


def cash_flow_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cash receipts and payments by activity."""
    return jr.cash_flow_direct(_gl(spark, data_dir))


def cash_13_week(spark: SparkSession, data_dir: str, start="2026-04-06", min_cash: float = 0.0) -> DataFrame:
    """Thirteen-week cash view."""
    return jr.cash_13_week(_gl(spark, data_dir), start, min_cash)


def cash_flow_indirect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indirect cash flow per month over balanced journal entries."""
    balanced, _ = jr.split_journal(_gl(spark, data_dir))
    return jr.cash_flow_indirect(balanced)


def cash_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct against indirect cash flow per month and section."""
    balanced, _ = jr.split_journal(_gl(spark, data_dir))
    return jr.cash_reconciliation(balanced)


def depreciation(spark: SparkSession, data_dir: str, as_of_month=AS_OF_MONTH) -> DataFrame:
    """Straight-line depreciation per asset."""
    return sch.depreciation(_items(spark, data_dir), as_of_month)


def loan_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repayment schedule per loan and period."""
    return sch.loan_schedule(_items(spark, data_dir))


def prepaid_amortization(spark: SparkSession, data_dir: str, as_of_month=AS_OF_MONTH) -> DataFrame:
    """Prepaid expense amortization at a month."""
    return sch.prepaid_amortization(_items(spark, data_dir), as_of_month)


def deferred_revenue(spark: SparkSession, data_dir: str, as_of_month=AS_OF_MONTH) -> DataFrame:
    """Deferred revenue by category."""
    return sch.deferred_revenue(_items(spark, data_dir), as_of_month)


def cents_half_up_sql(num: str, den: str) -> str:
    """DuckDB text for money ``num / den`` (``num`` in whole cents) rounded half away from zero.

    DuckDB divides decimals in floating point, so exact money is rounded here in integer
    arithmetic on cents.
    """
    return (f"(CAST(CASE WHEN ({num}) >= 0 THEN (2 * ({num}) + ({den})) // (2 * ({den})) "
            f"ELSE -((-2 * ({num}) + ({den})) // (2 * ({den}))) END AS DECIMAL(38,0)) * 0.01)")


_CENTS = "CAST(amount * 100 AS HUGEINT)"


# Reference SQL (DuckDB, tables as views under their names) stating what the default runs return.

_LINES = ("(SELECT DISTINCT ON (entry_id, line_no) *, regexp_extract(account, '^\\s*(\\d+)', 1) AS code "
          "FROM gl_lines)")

JOURNAL_BALANCE_CHECK_SQL = f"""
SELECT entry_id, count(*) AS line_count,
  CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(28,2)) AS debit_total,
  CAST(coalesce(sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(28,2)) AS credit_total,
  CAST(sum(amount) AS DECIMAL(28,2)) AS imbalance
FROM {_LINES} l GROUP BY entry_id HAVING sum(amount) <> 0
"""

BALANCE_SHEET_SQL = f"""
WITH k AS (SELECT CASE WHEN lower(section) IN ('income', 'expense') THEN 'Current Earnings' ELSE account END AS account,
                  CASE WHEN lower(section) IN ('income', 'expense') THEN 'equity' ELSE lower(section) END AS section,
                  posted, amount FROM {_LINES} l WHERE posted <= DATE '2026-06-30'),
g AS (SELECT account, max(section) AS section,
             coalesce(sum(CASE WHEN posted <= DATE '2025-12-31' THEN amount END), 0) AS r1, sum(amount) AS r2
      FROM k GROUP BY 1)
SELECT account, section,
  CAST(CASE WHEN section = 'asset' THEN r1 ELSE -r1 END AS DECIMAL(28,2)) AS balance_1,
  CAST(CASE WHEN section = 'asset' THEN r2 ELSE -r2 END AS DECIMAL(28,2)) AS balance_2
FROM g
"""

CASH_FLOW_DIRECT_SQL = f"""
WITH c AS (SELECT CAST(date_trunc('month', posted) AS DATE) AS month, coalesce(activity, 'unclassified') AS activity,
                  amount FROM {_LINES} l WHERE code = '1000'),
g AS (SELECT month, activity,
             CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(28,2)) AS receipts,
             CAST(coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS DECIMAL(28,2)) AS payments
      FROM c GROUP BY 1, 2),
m AS (SELECT month, sum(receipts - payments) AS net FROM g GROUP BY 1),
o AS (SELECT month, coalesce(sum(net) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS opening, net FROM m)
SELECT g.month, activity, receipts, payments, CAST(receipts - payments AS DECIMAL(28,2)) AS net,
       CAST(opening AS DECIMAL(28,2)) AS opening, CAST(opening + o.net AS DECIMAL(28,2)) AS closing
FROM g JOIN o ON g.month = o.month
"""

DEPRECIATION_SQL = f"""
WITH a AS (SELECT *, (year(DATE '2026-06-01') * 12 + month(DATE '2026-06-01'))
                     - (year(start_month) * 12 + month(start_month)) + 1 AS span
           FROM schedule_items WHERE kind = 'asset'),
u AS (SELECT *, CASE WHEN periods > 0 THEN least(greatest(span, 0), periods) ELSE 0 END AS used FROM a),
v AS (SELECT *, CASE WHEN periods > 0 THEN {cents_half_up_sql(f"{_CENTS} * used", "periods")} ELSE 0 END AS acc FROM u)
SELECT item_id, category, amount AS cost, CAST(used AS INTEGER) AS months_used,
  CASE WHEN periods > 0 THEN CAST({cents_half_up_sql(_CENTS, "periods")} AS DECIMAL(18,2)) END AS monthly_charge,
  CAST(acc AS DECIMAL(18,2)) AS accumulated, CAST(amount - acc AS DECIMAL(18,2)) AS net
FROM v
"""

PREPAID_AMORTIZATION_SQL = f"""
WITH t AS (SELECT *, (year(end_month) * 12 + month(end_month)) - (year(start_month) * 12 + month(start_month)) + 1
                     AS months,
                  (year(DATE '2026-06-01') * 12 + month(DATE '2026-06-01'))
                     - (year(start_month) * 12 + month(start_month)) + 1 AS span
           FROM schedule_items WHERE kind = 'prepaid' AND end_month IS NOT NULL AND end_month >= start_month),
u AS (SELECT *, least(greatest(span, 0), months) AS used FROM t),
v AS (SELECT *, {cents_half_up_sql(f"{_CENTS} * used", "months")} AS amortized FROM u)
SELECT item_id, category, amount, CAST(months AS INTEGER) AS months, CAST(used AS INTEGER) AS used,
  CAST(amortized AS DECIMAL(18,2)) AS amortized, CAST(amount - amortized AS DECIMAL(18,2)) AS balance,
  used * 100.0 / months AS pct_used
FROM v
"""

RECEIVABLES_AGING_SQL = f"""
WITH l AS (SELECT party_id, amount, date_diff('day', posted, DATE '2026-06-30') AS age FROM {_LINES} x
           WHERE posted <= DATE '2026-06-30' AND code = '1100' AND party_id IS NOT NULL),
p AS (SELECT party_id, sum(amount) AS balance,
             coalesce(sum(CASE WHEN amount > 0 AND age <= 30 THEN amount END), 0) AS s1,
             coalesce(sum(CASE WHEN amount > 0 AND age BETWEEN 31 AND 60 THEN amount END), 0) AS s2,
             coalesce(sum(CASE WHEN amount > 0 AND age BETWEEN 61 AND 90 THEN amount END), 0) AS s3,
             coalesce(sum(CASE WHEN amount > 0 AND age > 90 THEN amount END), 0) AS s4
      FROM l GROUP BY 1 HAVING sum(amount) <> 0),
a AS (SELECT *, greatest(balance, 0) AS b0 FROM p),
b AS (SELECT *, least(b0, s1) AS d1 FROM a),
c AS (SELECT *, least(b0 - d1, s2) AS d2 FROM b),
d AS (SELECT *, least(b0 - d1 - d2, s3) AS d3 FROM c)
SELECT party_id, CAST(balance AS DECIMAL(28,2)) AS balance, CAST(d1 AS DECIMAL(28,2)) AS d0_30,
       CAST(d2 AS DECIMAL(28,2)) AS d31_60, CAST(d3 AS DECIMAL(28,2)) AS d61_90,
       CAST(least(b0 - d1 - d2 - d3, s4) AS DECIMAL(28,2)) AS d90_plus
FROM d
"""

LOAN_SCHEDULE_SQL = f"""
WITH l AS (SELECT item_id, start_month, periods AS p, periods_per_year AS f, {_CENTS} AS c,
                  CAST(annual_rate * 1000000 AS HUGEINT) AS r, unnest(range(1, periods + 1)) AS k
           FROM schedule_items WHERE kind = 'loan' AND periods > 0 AND periods_per_year > 0 AND annual_rate IS NOT NULL)
SELECT item_id, CAST(k AS INTEGER) AS period,
       CAST(start_month + to_months(CAST(floor((k - 1) * 12 / f) AS INTEGER)) AS DATE) AS due_month,
       CAST({cents_half_up_sql("c * (p - k + 1)", "p")} AS DECIMAL(18,2)) AS opening,
       CAST({cents_half_up_sql("c", "p")} AS DECIMAL(18,2)) AS principal_paid,
       CAST({cents_half_up_sql("c * (p - k + 1) * r", "p * f * 1000000")} AS DECIMAL(18,2)) AS interest,
       CAST({cents_half_up_sql("c * (p - k)", "p")} AS DECIMAL(18,2)) AS closing
FROM l
"""

DEFERRED_REVENUE_SQL = f"""
WITH t AS (SELECT category, amount, {_CENTS} AS c,
                  (year(end_month) * 12 + month(end_month)) - (year(start_month) * 12 + month(start_month)) + 1 AS months,
                  (year(DATE '2026-06-01') * 12 + month(DATE '2026-06-01'))
                    - (year(start_month) * 12 + month(start_month)) + 1 AS span
           FROM schedule_items WHERE kind = 'deferred' AND end_month IS NOT NULL AND end_month >= start_month),
u AS (SELECT *, least(greatest(span, 0), months) AS used FROM t),
c AS (SELECT category, amount, {cents_half_up_sql("c * used", "months")} AS rec,
             {cents_half_up_sql("c * least(used + 12, months)", "months")} AS nxt FROM u)
SELECT category, count(*) AS contracts, CAST(sum(rec) AS DECIMAL(28,2)) AS recognized,
       CAST(sum(amount - rec) AS DECIMAL(28,2)) AS deferred, CAST(sum(nxt - rec) AS DECIMAL(28,2)) AS next_12,
       CAST(sum(amount - rec - (nxt - rec)) AS DECIMAL(28,2)) AS later
FROM c GROUP BY 1
"""

CASH_13_WEEK_SQL = f"""
WITH c AS (SELECT posted, amount FROM {_LINES} x WHERE code = '1000' AND posted < DATE '2026-07-06'),
w AS (SELECT CAST(k AS INTEGER) AS week FROM range(1, 14) t(k)),
f AS (SELECT w.week,
             CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(28,2)) AS receipts,
             CAST(coalesce(sum(CASE WHEN amount < 0 THEN -amount END), 0) AS DECIMAL(28,2)) AS payments
      FROM w LEFT JOIN c ON c.posted >= DATE '2026-04-06' + 7 * (w.week - 1)
                        AND c.posted < DATE '2026-04-06' + 7 * w.week GROUP BY 1),
o AS (SELECT coalesce(sum(amount), 0) AS start_cash FROM c WHERE posted < DATE '2026-04-06'),
r AS (SELECT week, receipts, payments, receipts - payments AS net,
             start_cash + coalesce(sum(receipts - payments) OVER (ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING
                                                                   AND 1 PRECEDING), 0) AS opening
      FROM f, o)
SELECT week, CAST(DATE '2026-04-06' + 7 * (week - 1) AS DATE) AS week_start, receipts, payments,
       CAST(net AS DECIMAL(28,2)) AS net, CAST(opening AS DECIMAL(28,2)) AS opening,
       CAST(opening + net AS DECIMAL(28,2)) AS closing,
       row_number() OVER (ORDER BY opening + net, week) = 1 AS lowest, opening + net < 0 AS below_minimum
FROM r
"""

PAYABLES_AGING_SQL = f"""
WITH l AS (SELECT * FROM {_LINES} x WHERE posted <= DATE '2026-06-30' AND code = '2000' AND party_id IS NOT NULL),
bal AS (SELECT party_id, -sum(amount) AS balance FROM l GROUP BY 1 HAVING sum(amount) <> 0),
bills AS (SELECT party_id, -amount AS amt, date_diff('day', coalesce(due_date, posted), DATE '2026-06-30') AS late,
                 coalesce(sum(-amount) OVER (PARTITION BY party_id ORDER BY posted DESC, entry_id DESC, line_no DESC
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
          FROM l WHERE amount < 0),
a AS (SELECT b.party_id, late, greatest(least(amt, balance - newer), 0) AS part
      FROM bills b JOIN bal USING (party_id) WHERE balance > 0)
SELECT bal.party_id, CAST(balance AS DECIMAL(28,2)) AS balance,
  CAST(coalesce(sum(CASE WHEN late <= 0 THEN part END), 0) AS DECIMAL(28,2)) AS current,
  CAST(coalesce(sum(CASE WHEN late BETWEEN 1 AND 30 THEN part END), 0) AS DECIMAL(28,2)) AS d1_30,
  CAST(coalesce(sum(CASE WHEN late BETWEEN 31 AND 60 THEN part END), 0) AS DECIMAL(28,2)) AS d31_60,
  CAST(coalesce(sum(CASE WHEN late BETWEEN 61 AND 90 THEN part END), 0) AS DECIMAL(28,2)) AS d61_90,
  CAST(coalesce(sum(CASE WHEN late > 90 THEN part END), 0) AS DECIMAL(28,2)) AS d90_plus
FROM bal LEFT JOIN a USING (party_id) GROUP BY bal.party_id, balance
"""

_MONEY_SUM = "CAST(coalesce(sum({}), 0) AS DECIMAL(28,2))"

TRIAL_BALANCE_SQL = f"""
WITH t AS (SELECT account, section,
    {_MONEY_SUM.format("CASE WHEN posted < DATE '2026-06-01' THEN amount END")} AS opening,
    {_MONEY_SUM.format("CASE WHEN posted >= DATE '2026-06-01' AND amount > 0 THEN amount END")} AS debits,
    {_MONEY_SUM.format("CASE WHEN posted >= DATE '2026-06-01' AND amount < 0 THEN -amount END")} AS credits
  FROM {_LINES} l WHERE posted <= DATE '2026-06-30' GROUP BY 1, 2)
SELECT *, CAST(opening + debits - credits AS DECIMAL(28,2)) AS closing FROM t
"""

BALANCE_SHEET_SUMMARY_SQL = f"""
WITH l AS (SELECT *, lower(section) AS part, coalesce(TRY_CAST(code AS INTEGER), 0) AS n FROM {_LINES} l),
t AS (SELECT as_of, {_MONEY_SUM.format("CASE WHEN code = '1000' THEN amount END")} AS cash,
    {_MONEY_SUM.format("CASE WHEN part = 'asset' AND n BETWEEN 1000 AND 1499 THEN amount END")} AS current_assets,
    {_MONEY_SUM.format("CASE WHEN part = 'asset' THEN amount END")} AS total_assets,
    {_MONEY_SUM.format("CASE WHEN part = 'liability' AND n BETWEEN 2000 AND 2499 THEN -amount END")} AS current_liabilities,
    {_MONEY_SUM.format("CASE WHEN part = 'liability' THEN -amount END")} AS total_liabilities,
    {_MONEY_SUM.format("CASE WHEN part IN ('equity', 'income', 'expense') THEN -amount END")} AS equity
  FROM (VALUES (DATE '2025-12-31'), (DATE '2026-06-30')) d(as_of) LEFT JOIN l ON posted <= as_of GROUP BY 1)
SELECT *, total_assets - current_assets AS non_current_assets, total_liabilities - current_liabilities AS long_term_liabilities,
  total_assets - total_liabilities - equity AS difference, total_assets - total_liabilities - equity = 0 AS balanced,
  CASE WHEN current_liabilities <> 0 THEN CAST(current_assets AS DOUBLE) / CAST(current_liabilities AS DOUBLE) END AS current_ratio
FROM t
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT date_trunc('month', month) AS month, month_revenue AS a, NULL AS b, NULL AS c FROM account_revenue WHERE month IS NOT NULL
  UNION ALL SELECT date_trunc('month', month_year), NULL, value, NULL FROM product_ledger
    WHERE metric_type = 'CSM Revenue' AND product_category = 'Total'
  UNION ALL SELECT date_trunc('month', posted), NULL, NULL, -amount FROM {_LINES} l WHERE lower(section) = 'income')
SELECT CAST(month AS DATE) AS month, CAST(sum(a) AS DECIMAL(28,2)) AS accounts_revenue, CAST(sum(b) AS DECIMAL(28,2)) AS ledger_revenue,
  CAST(sum(c) AS DECIMAL(28,2)) AS journal_revenue, CAST(sum(b) - sum(a) AS DECIMAL(28,2)) AS accounts_difference,
  CAST(sum(b) - sum(c) AS DECIMAL(28,2)) AS journal_difference
FROM r GROUP BY 1
"""

FIXED_ASSET_SUMMARY_SQL = f"""
WITH a AS (SELECT d.*, s.periods, date_diff('month', s.start_month, DATE '2026-06-01') + 1 AS span
           FROM ({DEPRECIATION_SQL}) d JOIN schedule_items s USING (item_id))
SELECT category, count(*) AS assets, {_MONEY_SUM.format("cost")} AS gross, {_MONEY_SUM.format("accumulated")} AS accumulated,
  {_MONEY_SUM.format("net")} AS net, CASE WHEN grouping(category) = 0 THEN avg(CASE WHEN periods > 0 THEN periods END) / 12 END AS avg_life_years,
  {_MONEY_SUM.format("CASE WHEN span BETWEEN 1 AND periods THEN monthly_charge END")} AS month_charge
FROM a GROUP BY GROUPING SETS ((category), ())
"""

DEBT_MATURITY_SQL = f"""
WITH p AS (SELECT l.*, s.annual_rate FROM ({LOAN_SCHEDULE_SQL}) l JOIN schedule_items s USING (item_id)
           WHERE due_month > DATE '2026-06-01' AND s.start_month <= DATE '2026-06-01')
SELECT CAST(year(due_month) AS INTEGER) AS year, count(DISTINCT item_id) AS loans, {_MONEY_SUM.format("principal_paid")} AS principal_due,
  {_MONEY_SUM.format("interest")} AS interest_due,
  {_MONEY_SUM.format("CASE WHEN due_month <= DATE '2027-06-01' THEN principal_paid END")} AS due_12_months,
  CASE WHEN sum(principal_paid) <> 0 THEN sum(CAST(principal_paid AS DOUBLE) * annual_rate) / CAST(sum(principal_paid) AS DOUBLE) * 100 END
    AS weighted_rate_pct
FROM p GROUP BY GROUPING SETS ((year(due_month)), ())
"""

INVOICE_SETTLEMENT_SQL = f"""
WITH l AS (SELECT * FROM {_LINES} x WHERE posted <= DATE '2026-06-30' AND code = '1100' AND party_id IS NOT NULL),
i AS (SELECT *, sum(amount) OVER (PARTITION BY party_id ORDER BY posted, entry_id, line_no ROWS UNBOUNDED PRECEDING) AS claim
      FROM l WHERE amount > 0),
c AS (SELECT party_id, posted AS day, sum(-sum(amount)) OVER (PARTITION BY party_id ORDER BY posted) AS paid
      FROM l WHERE amount < 0 GROUP BY 1, 2),
s AS (SELECT i.entry_id, i.line_no, i.party_id, i.posted, i.due_date, i.amount, claim, coalesce(max(paid), 0) AS paid_in_all,
             min(CASE WHEN paid >= claim THEN greatest(day, i.posted) END) AS settled_on
      FROM i LEFT JOIN c USING (party_id) GROUP BY ALL)
SELECT entry_id, line_no, party_id, posted, due_date, amount,
       CAST(greatest(least(claim - paid_in_all, amount), 0) AS DECIMAL(28,2)) AS open_amount, settled_on,
       date_diff('day', posted, settled_on) AS days_to_pay,
       date_diff('day', due_date, coalesce(settled_on, DATE '2026-06-30')) AS days_late
FROM s
"""

MONTH_END_POSTINGS_SQL = f"""
WITH t AS (SELECT *, {_CENTS} AS c, CASE kind WHEN 'asset' THEN periods ELSE date_diff('month', start_month, end_month) + 1 END AS n
           FROM schedule_items WHERE kind IN ('asset', 'prepaid', 'deferred')),
k AS (SELECT *, unnest(range(1, least(n, date_diff('month', start_month, DATE '2026-06-01') + 1) + 1)) AS k FROM t WHERE n > 0),
p AS (SELECT *, {cents_half_up_sql("c * k", "n")} AS total, {cents_half_up_sql("c * (k - 1)", "n")} AS before FROM k)
SELECT item_id, CAST(date_trunc('month', start_month) + to_months(CAST(k - 1 AS INTEGER)) AS DATE) AS month, kind,
       CAST(total - before AS DECIMAL(18,2)) AS posted, CAST(amount - total AS DECIMAL(18,2)) AS balance
FROM p WHERE total <> before
"""

SUBLEDGER_RECONCILIATION_SQL = f"""
WITH started AS (SELECT item_id FROM schedule_items WHERE start_month <= DATE '2026-06-30'),
deferred AS (SELECT s.amount - coalesce(sum(p.posted), 0) AS left_over
             FROM schedule_items s JOIN started USING (item_id) LEFT JOIN ({MONTH_END_POSTINGS_SQL}) p USING (item_id)
             WHERE s.kind = 'deferred' AND s.end_month >= s.start_month GROUP BY s.item_id, s.amount),
loans AS (SELECT s.amount - coalesce(sum(CASE WHEN l.due_month <= DATE '2026-06-30' THEN l.principal_paid END), 0) AS owed
          FROM ({LOAN_SCHEDULE_SQL}) l JOIN schedule_items s USING (item_id) JOIN started USING (item_id) GROUP BY s.item_id, s.amount),
own AS (SELECT '1100' AS account_code, 1 AS sign, (SELECT sum(balance) FROM ({RECEIVABLES_AGING_SQL})) AS b
        UNION ALL SELECT '2000', -1, (SELECT sum(balance) FROM ({PAYABLES_AGING_SQL}))
        UNION ALL SELECT '1500', 1, (SELECT sum(cost) FROM ({DEPRECIATION_SQL}) JOIN started USING (item_id))
        UNION ALL SELECT '1590', -1, (SELECT sum(accumulated) FROM ({DEPRECIATION_SQL}) JOIN started USING (item_id))
        UNION ALL SELECT '1200', 1, (SELECT sum(balance) FROM ({PREPAID_AMORTIZATION_SQL}) JOIN started USING (item_id))
        UNION ALL SELECT '2200', -1, (SELECT sum(left_over) FROM deferred)
        UNION ALL SELECT '2500', -1, (SELECT sum(owed) FROM loans)),
j AS (SELECT code, sum(amount) AS booked FROM {_LINES} x WHERE posted <= DATE '2026-06-30' GROUP BY 1)
SELECT account_code, CAST(coalesce(booked * sign, 0) AS DECIMAL(28,2)) AS journal_balance, CAST(coalesce(b, 0) AS DECIMAL(28,2)) AS subledger_balance,
       CAST(coalesce(booked * sign, 0) - coalesce(b, 0) AS DECIMAL(28,2)) AS difference
FROM own LEFT JOIN j ON code = account_code
"""

CASH_PROJECTION_SQL = f"""
WITH l AS (SELECT * FROM {_LINES} x WHERE posted <= DATE '2026-06-30'),
cash AS (SELECT coalesce(sum(amount), 0) AS held,
                CAST(coalesce(sum(CASE WHEN activity = 'operating' AND party_id IS NULL AND posted > DATE '2026-06-30' - 91 THEN amount END), 0) * 100 AS HUGEINT) AS c
         FROM l WHERE code = '1000'),
bal AS (SELECT party_id, -sum(amount) AS balance FROM l WHERE code = '2000' AND party_id IS NOT NULL GROUP BY 1),
bills AS (SELECT party_id, coalesce(due_date, posted) AS due, -amount AS amt,
                 sum(-amount) OVER (PARTITION BY party_id ORDER BY posted DESC, entry_id DESC, line_no DESC ROWS UNBOUNDED PRECEDING) AS upto
          FROM l WHERE code = '2000' AND party_id IS NOT NULL AND amount < 0),
parts AS (SELECT coalesce(due_date, posted) AS due, open_amount AS inflow, 0 AS outflow FROM ({INVOICE_SETTLEMENT_SQL})
          UNION ALL SELECT due, 0, greatest(least(amt, balance - upto + amt), 0) FROM bills JOIN bal USING (party_id)),
w AS (SELECT k AS week, coalesce(sum(inflow), 0) AS collections, coalesce(sum(outflow), 0) AS vendor_payments
      FROM range(1, 14) r(k) LEFT JOIN parts ON due <= DATE '2026-06-30' + CAST(7 * k AS INTEGER)
                                            AND (k = 1 OR due > DATE '2026-06-30' + CAST(7 * k - 7 AS INTEGER)) GROUP BY 1),
n AS (SELECT *, {cents_half_up_sql("c", "13")} AS other_operating FROM w, cash),
t AS (SELECT *, collections - vendor_payments + other_operating AS net,
             held + sum(collections - vendor_payments + other_operating) OVER (ORDER BY week) AS closing FROM n)
SELECT CAST(week AS INTEGER) AS week, DATE '2026-06-30' + CAST(7 * week AS INTEGER) AS week_end, CAST(closing - net AS DECIMAL(28,2)) AS opening,
       CAST(collections AS DECIMAL(28,2)) AS collections, CAST(vendor_payments AS DECIMAL(28,2)) AS vendor_payments,
       CAST(other_operating AS DECIMAL(28,2)) AS other_operating, CAST(net AS DECIMAL(28,2)) AS net,
       CAST(closing AS DECIMAL(28,2)) AS closing, row_number() OVER (ORDER BY closing, week) = 1 AS lowest
FROM t
"""
