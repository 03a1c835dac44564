"""Runnable product-ledger jobs: each reads the tables in ``data_dir`` and returns a report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfin.operators import ledger as led
from sparkfin.operators import workforce as wf
from sparkfin.session import new_work_dir, use_utc
from sparkfin.sources import snapshots
from sparkfin.sources.tables import read_table

AS_OF = "2026-07-15"
# Growth overrides used by the default forecast run: category -> growth percent.
DEFAULT_OVERRIDES = {"Cloud Calling": 5.0, "Smart Agents": 0.0}


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "product_ledger")


def category_by_month(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Category revenue per month over the last twelve months, with month totals."""
    return led.category_by_month(_ledger(spark, data_dir), as_of, 12)


def revenue_by_product(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """A year's revenue per category with total, share and rank."""
    return led.revenue_by_product(_ledger(spark, data_dir), year)


def product_month_matrix(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Month by category revenue grid of a year."""
    return led.product_month_matrix(_ledger(spark, data_dir), year)


def product_drivers(spark: SparkSession, data_dir: str, current_year: int = 2026) -> DataFrame:
    return led.product_drivers(_ledger(spark, data_dir), current_year)


def drivers_snapshot(spark: SparkSession, data_dir: str, current_year: int = 2026, generated_at=None,
                     path: str | None = None) -> DataFrame:
    """Refresh the saved product drivers at ``path`` and return them as read back."""
    path = path or new_work_dir(spark, "drivers")
    snapshots.write_drivers_snapshot(product_drivers(spark, data_dir, current_year), path,
                                     last_year=current_year - 1, current_year=current_year,
                                     generated_at=generated_at or dt.date.today())
    return snapshots.read_drivers_snapshot(spark, path).select(
        "product_category", "last_year_actual", "ytd_actual", "latest_month_actual", "yoy_growth", "latest_month")


def driver_forecast(spark: SparkSession, data_dir: str, current_year: int = 2026,
                    overrides: Mapping[str, float] = DEFAULT_OVERRIDES) -> DataFrame:
    """Next-year forecast per category from the drivers and growth overrides."""
    drivers = product_drivers(spark, data_dir, current_year)
    return led.driver_forecast(drivers, led.overrides_frame(spark, overrides) if overrides else None)


def product_yoy(spark: SparkSession, data_dir: str, current_year: int = 2026) -> DataFrame:
    """Current-year category revenue against the whole prior year."""
    return led.product_yoy(_ledger(spark, data_dir), current_year)


def fastest_growing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by twelve-month growth to the latest ledger month."""
    return led.fastest_growing(_ledger(spark, data_dir))


def category_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by category revenue with month totals and year subtotals."""
    return led.category_subtotals(_ledger(spark, data_dir))


def revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category revenue over the latest twelve ledger months and latest-month shares."""
    return led.revenue_mix(_ledger(spark, data_dir))


def ledger_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Total rows checked against their detail rows."""
    return led.ledger_total_check(_ledger(spark, data_dir))


def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, gross profit and margin of the latest six ledger months."""
    return led.gross_margin(_ledger(spark, data_dir))


def margin_summary(spark: SparkSession, data_dir: str, ebitda_factor: float = 0.4) -> DataFrame:
    """Summary of the six-month margin history."""
    return led.margin_summary(led.gross_margin(_ledger(spark, data_dir)), ebitda_factor)


def pnl_detail(spark: SparkSession, data_dir: str, year: int = 2025, month: int | None = None) -> DataFrame:
    """Ledger sums by month, metric and category."""
    return led.pnl_detail(_ledger(spark, data_dir), year, month)


def pnl_statement(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Profit and loss statement from stored totals with a year total."""
    return led.pnl_statement(_ledger(spark, data_dir), year)


def pnl_kpis(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Monthly P&L ratios from stored totals."""
    return led.pnl_kpis(_ledger(spark, data_dir), year)


def annual_revenue(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """A year's monthly total revenue and year total."""
    return led.annual_revenue(_ledger(spark, data_dir), year)


def quarter_comparison(spark: SparkSession, data_dir: str, first: str = "2025-Q4",
                       second: str = "2026-Q1") -> DataFrame:
    """Two quarters' total revenue compared."""
    return led.quarter_comparison(_ledger(spark, data_dir), first, second)


def scenario_forecast(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Actual then forecast months under base, upside and downside cases."""
    return led.scenario_forecast(_ledger(spark, data_dir), year)


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue per category against the forecast from the months before it."""
    return led.forecast_vs_actual(_ledger(spark, data_dir))


def budget_variance(spark: SparkSession, data_dir: str, year: int = 2026, budget_growth: float = 10.0) -> DataFrame:
    """Actual totals against a prior-year-based budget and the prior month."""
    return led.budget_variance(_ledger(spark, data_dir), year, budget_growth)


def income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue joined to the monthly cost feed implied by the ledger, with year totals."""
    ledger = _ledger(spark, data_dir)
    revenue = led.monthly_pnl_totals(ledger).select("month", "revenue")
    return led.income_statement(revenue, led.cost_feed_from_ledger(ledger))


def executive_summary(spark: SparkSession, data_dir: str, ebitda_factor: float = 0.4) -> DataFrame:
    """Latest month's revenue, margin and trend with active headcount, in one row."""
    gm = led.gross_margin(_ledger(spark, data_dir))
    latest = gm.orderBy(F.desc("month")).limit(1).select(
        F.col("month").alias("latest_month"), "revenue", "gross_profit", "margin_pct")
    summary = led.margin_summary(gm, ebitda_factor).select("change_pct", "avg_margin_pct", "ebitda_proxy_pct")
    staff = read_table(spark, data_dir, "staff_records")
    headcount = wf.headcount_summary(staff).agg(F.max("total")).scalar()
    return latest.join(summary, how="left").select(
        "latest_month", "revenue", "gross_profit", "margin_pct", "change_pct", "avg_margin_pct",
        "ebitda_proxy_pct", headcount.alias("headcount"))


# Reference SQL (DuckDB, tables as views under their names) stating what the default runs return.

_DETAIL = ("(SELECT CAST(date_trunc('month', month_year) AS DATE) AS month, product_category, value "
           "FROM product_ledger WHERE metric_type = 'CSM Revenue' AND product_category IS NOT NULL "
           "AND product_category <> 'Total')")
_TOTALS = ("(SELECT CAST(date_trunc('month', month_year) AS DATE) AS month, metric_type, value "
           "FROM product_ledger WHERE product_category = 'Total')")

CATEGORY_BY_MONTH_SQL = f"""
SELECT month, product_category, CAST(sum(value) AS DECIMAL(28,2)) AS revenue FROM {_DETAIL} d
WHERE month > DATE '2025-07-15' GROUP BY GROUPING SETS ((month, product_category), (month))
"""

REVENUE_BY_PRODUCT_SQL = f"""
WITH p AS (SELECT product_category, CAST(sum(value) AS DECIMAL(28,2)) AS revenue FROM {_DETAIL} d
           WHERE month >= DATE '2025-01-01' AND month < DATE '2026-01-01' GROUP BY 1)
SELECT product_category, revenue, CAST(sum(revenue) OVER () AS DECIMAL(28,2)) AS total,
       CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) * 100
            ELSE 0 END AS share_pct,
       CAST(row_number() OVER (ORDER BY revenue DESC, product_category) AS INTEGER) AS rank
FROM p
"""

PRODUCT_MONTH_MATRIX_SQL = f"""
WITH y AS (SELECT * FROM {_DETAIL} d WHERE month >= DATE '2025-01-01' AND month < DATE '2026-01-01'),
ms AS (SELECT DISTINCT month FROM y), cs AS (SELECT DISTINCT product_category FROM y),
s AS (SELECT month, product_category, sum(value) AS v FROM y GROUP BY 1, 2)
SELECT ms.month, cs.product_category, CAST(coalesce(s.v, 0) AS DECIMAL(28,2)) AS revenue
FROM ms CROSS JOIN cs LEFT JOIN s ON s.month = ms.month AND s.product_category = cs.product_category
"""

PRODUCT_YOY_SQL = f"""
WITH p AS (SELECT product_category,
                  CAST(sum(CASE WHEN year(month) = 2026 THEN value END) AS DECIMAL(28,2)) AS current,
                  CAST(coalesce(sum(CASE WHEN year(month) = 2025 THEN value END), 0) AS DECIMAL(28,2)) AS prior,
                  count(CASE WHEN year(month) = 2026 THEN 1 END) AS n
           FROM {_DETAIL} d GROUP BY 1)
SELECT product_category, current, prior,
       CASE WHEN prior > 0 THEN CAST(current - prior AS DOUBLE) / CAST(prior AS DOUBLE) * 100 ELSE 0 END AS growth_pct,
       CAST(row_number() OVER (ORDER BY current DESC, product_category) AS INTEGER) AS rank
FROM p WHERE n > 0
"""

FASTEST_GROWING_SQL = f"""
WITH lm AS (SELECT max(month_year) AS latest FROM product_ledger),
p AS (SELECT product_category,
             CAST(sum(CASE WHEN month = latest THEN value END) AS DECIMAL(28,2)) AS latest_revenue,
             CAST(sum(CASE WHEN month = CAST(latest - INTERVAL 12 MONTH AS DATE) THEN value END) AS DECIMAL(28,2))
               AS base_revenue,
             count(CASE WHEN month = latest THEN 1 END) AS nl,
             count(CASE WHEN month = CAST(latest - INTERVAL 12 MONTH AS DATE) THEN 1 END) AS nb
      FROM {_DETAIL} d, lm GROUP BY 1),
g AS (SELECT *, CAST(latest_revenue - base_revenue AS DOUBLE) / CAST(base_revenue AS DOUBLE) * 100 AS growth_pct
      FROM p WHERE nl > 0 AND nb > 0 AND base_revenue > 0)
SELECT product_category, latest_revenue, base_revenue, growth_pct,
       CAST(row_number() OVER (ORDER BY growth_pct DESC, product_category) AS INTEGER) AS rank FROM g
"""

LEDGER_TOTAL_CHECK_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', month_year) AS DATE) AS month, metric_type,
    CAST(coalesce(sum(CASE WHEN product_category IS NOT NULL AND product_category <> 'Total' THEN value END), 0)
         AS DECIMAL(28,2)) AS detail_sum,
    CAST(sum(CASE WHEN product_category = 'Total' THEN value END) AS DECIMAL(28,2)) AS stored_total,
    count(CASE WHEN product_category IS NOT NULL AND product_category <> 'Total' THEN 1 END) AS nd,
    count(CASE WHEN product_category = 'Total' THEN 1 END) AS nt,
    count(CASE WHEN product_category IS NULL THEN 1 END) AS null_category_rows
  FROM product_ledger GROUP BY 1, 2)
SELECT month, metric_type, detail_sum, stored_total, CAST(stored_total - detail_sum AS DECIMAL(28,2)) AS difference,
  null_category_rows,
  CASE WHEN stored_total - detail_sum = 0 THEN 'ok' WHEN nt = 0 THEN 'missing_total' WHEN nd = 0 THEN 'no_detail'
       ELSE 'mismatch' END AS status
FROM g WHERE nd > 0 OR nt > 0
"""

GROSS_MARGIN_SQL = f"""
WITH lm AS (SELECT max(month_year) AS latest FROM product_ledger),
g AS (SELECT month,
             CAST(coalesce(sum(CASE WHEN metric_type = 'CSM Revenue' THEN value END), 0) AS DECIMAL(28,2)) AS revenue,
             CAST(coalesce(sum(CASE WHEN metric_type = 'CSM Gross Profit' THEN value END), 0) AS DECIMAL(28,2))
               AS gross_profit
      FROM {_TOTALS} t, lm WHERE month >= CAST(latest - INTERVAL 5 MONTH AS DATE) AND month <= latest GROUP BY 1)
SELECT month, revenue, gross_profit,
       CASE WHEN revenue > 0 THEN CAST(gross_profit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS margin_pct
FROM g
"""

PNL_DETAIL_SQL = """
SELECT CAST(date_trunc('month', month_year) AS DATE) AS month, metric_type, product_category,
       CAST(sum(value) AS DECIMAL(28,2)) AS amount
FROM product_ledger WHERE month_year >= DATE '2025-01-01' AND month_year < DATE '2026-01-01' GROUP BY 1, 2, 3
"""

PNL_KPIS_SQL = f"""
WITH g AS (SELECT month,
  CAST(coalesce(sum(CASE WHEN metric_type = 'CSM Revenue' THEN value END), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(coalesce(sum(CASE WHEN metric_type = 'CSM Gross Profit' THEN value END), 0) AS DECIMAL(28,2)) AS gross_profit,
  CAST(coalesce(sum(CASE WHEN metric_type = 'CSM Opex' THEN value END), 0) AS DECIMAL(28,2)) AS opex
  FROM {_TOTALS} t WHERE month >= DATE '2025-01-01' AND month < DATE '2026-01-01' GROUP BY 1),
k AS (SELECT *, CAST(revenue - gross_profit AS DECIMAL(28,2)) AS cogs,
             CASE WHEN opex <> 0 THEN CAST(gross_profit - abs(opex) AS DECIMAL(28,2)) END AS operating_income FROM g)
SELECT month, revenue, gross_profit, cogs, opex, operating_income,
  CASE WHEN revenue <> 0 THEN CAST(gross_profit AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS gross_margin_pct,
  CASE WHEN revenue <> 0 THEN CAST(cogs AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS cogs_pct,
  CASE WHEN revenue <> 0 THEN CAST(abs(opex) AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS opex_pct,
  CASE WHEN revenue <> 0 AND operating_income IS NOT NULL
       THEN CAST(operating_income AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS operating_margin_pct
FROM k
"""

ANNUAL_REVENUE_SQL = f"""
WITH m AS (SELECT month, CAST(sum(value) AS DECIMAL(28,2)) AS revenue FROM {_TOTALS} t
           WHERE metric_type = 'CSM Revenue' AND month >= DATE '2025-01-01' AND month < DATE '2026-01-01' GROUP BY 1),
n AS (SELECT CAST(count(*) AS INTEGER) AS k, CAST(sum(revenue) AS DECIMAL(28,2)) AS total FROM m)
SELECT month, revenue, k AS months_with_data FROM m, n
UNION ALL SELECT NULL, total, k FROM n
"""

QUARTER_COMPARISON_SQL = f"""
WITH s AS (SELECT
  CAST(coalesce(sum(CASE WHEN month >= DATE '2025-10-01' AND month < DATE '2026-01-01' THEN value END), 0)
       AS DECIMAL(28,2)) AS f,
  CAST(coalesce(sum(CASE WHEN month >= DATE '2026-01-01' AND month < DATE '2026-04-01' THEN value END), 0)
       AS DECIMAL(28,2)) AS s
  FROM {_TOTALS} t WHERE metric_type = 'CSM Revenue')
SELECT '2025-Q4' AS first_quarter, '2026-Q1' AS second_quarter, f AS first_revenue, s AS second_revenue,
       CAST(s - f AS DECIMAL(28,2)) AS change,
       CASE WHEN f <> 0 THEN CAST(s - f AS DOUBLE) / CAST(f AS DOUBLE) * 100 ELSE 0 END AS change_pct
FROM s
"""

BUDGET_VARIANCE_SQL = f"""
WITH m AS (SELECT metric_type, month, sum(value) AS amount FROM {_TOTALS} t GROUP BY 1, 2)
SELECT c.metric_type, c.month, CAST(c.amount AS DECIMAL(28,2)) AS actual,
  CAST(round(b.amount * 1.1, 2) AS DECIMAL(28,2)) AS budget,
  CAST(c.amount - round(b.amount * 1.1, 2) AS DECIMAL(28,2)) AS variance,
  CASE WHEN round(b.amount * 1.1, 2) <> 0
       THEN CAST(c.amount - round(b.amount * 1.1, 2) AS DOUBLE) / abs(CAST(round(b.amount * 1.1, 2) AS DOUBLE)) * 100
  END AS variance_pct,
  CAST(p.amount AS DECIMAL(28,2)) AS prior_month
FROM m c
LEFT JOIN m b ON b.metric_type = c.metric_type AND b.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)
LEFT JOIN m p ON p.metric_type = c.metric_type AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
WHERE c.month >= DATE '2026-01-01' AND c.month < DATE '2027-01-01'
"""

CATEGORY_SUBTOTALS_SQL = f"""
WITH d AS (SELECT year(month) AS year, month, product_category, value FROM {_DETAIL} x),
full_years AS (SELECT year, count(DISTINCT month) AS n FROM d GROUP BY 1),
g AS (SELECT year, month, product_category, CAST(sum(value) AS DECIMAL(28,2)) AS revenue,
             grouping(month) AS is_year_row
      FROM d GROUP BY GROUPING SETS ((year, month, product_category), (year, month), (year, product_category), (year)))
SELECT CAST(g.year AS INTEGER) AS year, month, product_category, revenue,
       CASE WHEN is_year_row = 1 THEN CASE WHEN n = 12 THEN 'Total' ELSE 'YTD' END END AS label
FROM g JOIN full_years f ON g.year = f.year
"""

REVENUE_MIX_SQL = f"""
WITH recent AS (SELECT DISTINCT month FROM {_DETAIL} a ORDER BY month DESC LIMIT 12),
newest AS (SELECT max(month) AS m FROM recent),
p AS (SELECT product_category, CAST(sum(value) AS DECIMAL(28,2)) AS window_revenue,
             CAST(coalesce(sum(CASE WHEN month = (SELECT m FROM newest) THEN value END), 0) AS DECIMAL(28,2))
               AS latest_revenue
      FROM {_DETAIL} d WHERE month IN (SELECT month FROM recent) GROUP BY 1)
SELECT product_category, window_revenue,
       CAST(row_number() OVER (ORDER BY window_revenue DESC, product_category) AS INTEGER) AS rank, latest_revenue,
       CASE WHEN sum(latest_revenue) OVER () <> 0
            THEN CAST(latest_revenue AS DOUBLE) / CAST(sum(latest_revenue) OVER () AS DOUBLE) * 100 ELSE 0 END
         AS latest_share_pct
FROM p
"""

MARGIN_SUMMARY_SQL = f"""
WITH m AS (SELECT month, round(margin_pct, 1) AS m FROM ({GROSS_MARGIN_SQL}) g WHERE margin_pct IS NOT NULL)
SELECT arg_max(m, month) AS latest_margin_pct, arg_max(m, month) - arg_min(m, month) AS change_pct,
       avg(m) AS avg_margin_pct, 0.4 * arg_max(m, month) AS ebitda_proxy_pct, CAST(count(*) AS INTEGER) AS months
FROM m
"""

PNL_STATEMENT_SQL = """
WITH y AS (SELECT CAST(date_trunc('month', month_year) AS DATE) AS month, metric_type, product_category, value
           FROM product_ledger WHERE month_year >= DATE '2025-01-01' AND month_year < DATE '2026-01-01'),
ms AS (SELECT DISTINCT month FROM y), mt AS (SELECT DISTINCT metric_type FROM y),
s AS (SELECT metric_type, month, sum(value) AS v FROM y WHERE product_category = 'Total' GROUP BY 1, 2)
SELECT mt.metric_type, ms.month, CAST(coalesce(s.v, 0) AS DECIMAL(28,2)) AS amount
FROM mt CROSS JOIN ms LEFT JOIN s ON s.metric_type = mt.metric_type AND s.month = ms.month
UNION ALL
SELECT mt.metric_type, NULL, CAST(coalesce((SELECT sum(v) FROM s WHERE s.metric_type = mt.metric_type), 0)
                                  AS DECIMAL(28,2))
FROM mt
"""

DRIVERS_SQL = f"""
WITH lm AS (SELECT max(month_year) AS latest FROM product_ledger),
p AS (SELECT product_category,
             CAST(coalesce(sum(CASE WHEN year(month) = 2025 THEN value END), 0) AS DECIMAL(28,2)) AS ly,
             CAST(coalesce(sum(CASE WHEN year(month) = 2026 THEN value END), 0) AS DECIMAL(28,2)) AS ytd,
             CAST(coalesce(sum(CASE WHEN month = latest THEN value END), 0) AS DECIMAL(28,2)) AS lmv,
             count(CASE WHEN year(month) = 2025 THEN 1 END) AS n1, count(CASE WHEN year(month) = 2026 THEN 1 END) AS n2,
             any_value(month(latest)) AS mn
      FROM {_DETAIL} d, lm WHERE year(month) IN (2025, 2026) GROUP BY 1)
SELECT product_category, ly AS last_year_actual, ytd AS ytd_actual, lmv AS latest_month_actual,
       CASE WHEN n1 > 0 AND n2 > 0 AND ly > 0
            THEN round((CAST(ytd AS DOUBLE) * 12 / mn - CAST(ly AS DOUBLE)) / CAST(ly AS DOUBLE) * 100, 1)
            ELSE 0 END AS yoy_growth,
       (SELECT latest FROM lm) AS latest_month
FROM p
UNION ALL
SELECT 'Total', CAST(sum(ly) AS DECIMAL(28,2)), CAST(sum(ytd) AS DECIMAL(28,2)), CAST(sum(lmv) AS DECIMAL(28,2)),
       NULL, (SELECT latest FROM lm) FROM p
"""

_OVERRIDES = "(VALUES " + ", ".join(f"('{k}', {float(v)})" for k, v in DEFAULT_OVERRIDES.items()) + \
    ") AS o(product_category, growth_pct)"

DRIVER_FORECAST_SQL = f"""
WITH d AS (SELECT * FROM ({DRIVERS_SQL}) x WHERE product_category <> 'Total'),
g AS (SELECT d.product_category, d.last_year_actual,
             CAST(CASE WHEN o.growth_pct IS NOT NULL THEN o.growth_pct
                       WHEN d.yoy_growth IS NOT NULL AND d.yoy_growth <> 0 THEN d.yoy_growth ELSE 10 END AS DOUBLE)
               AS growth_used
      FROM d LEFT JOIN {_OVERRIDES} ON d.product_category = o.product_category),
f AS (SELECT *, CAST(round(last_year_actual * (100 + CAST(growth_used AS DECIMAL(20,10))) / 100, 2) AS DECIMAL(28,2))
               AS forecast FROM g)
SELECT product_category, last_year_actual, growth_used, forecast FROM f
UNION ALL
SELECT 'Total', CAST(sum(last_year_actual) AS DECIMAL(28,2)),
       CASE WHEN sum(last_year_actual) <> 0
            THEN (CAST(sum(forecast) AS DOUBLE) / CAST(sum(last_year_actual) AS DOUBLE) - 1) * 100 END,
       CAST(sum(forecast) AS DECIMAL(28,2))
FROM f
"""

SCENARIO_FORECAST_SQL = f"""
WITH a AS (SELECT month(month) AS m, CAST(sum(value) AS DECIMAL(28,2)) AS actual FROM {_TOTALS} t
           WHERE metric_type = 'CSM Revenue' AND month >= DATE '2026-01-01' AND month < DATE '2027-01-01' GROUP BY 1),
rr AS (SELECT avg(actual) AS run_rate FROM (SELECT actual FROM a ORDER BY m DESC LIMIT 3) x),
cases AS (SELECT * FROM (VALUES ('base', 1.00), ('upside', 1.15), ('downside', 0.90)) AS c(scenario, factor)),
grid AS (SELECT scenario, factor, CAST(k AS INTEGER) AS m FROM cases, range(1, 13) r(k)),
mo AS (SELECT scenario, make_date(2026, grid.m, 1) AS month,
              CASE WHEN actual IS NOT NULL THEN 'actual' ELSE 'forecast' END AS kind,
              CAST(coalesce(actual, round(run_rate * CAST(factor AS DECIMAL(10,4)), 2)) AS DECIMAL(28,2)) AS revenue
       FROM grid LEFT JOIN a ON a.m = grid.m, rr)
SELECT * FROM mo
UNION ALL SELECT scenario, NULL, 'total', CAST(sum(revenue) AS DECIMAL(28,2)) FROM mo GROUP BY scenario
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH g AS ({GROSS_MARGIN_SQL}), s AS ({MARGIN_SUMMARY_SQL}),
l AS (SELECT * FROM g ORDER BY month DESC LIMIT 1)
SELECT l.month AS latest_month, l.revenue, l.gross_profit, l.margin_pct, s.change_pct, s.avg_margin_pct,
       s.ebitda_proxy_pct, (SELECT count(*) FROM staff_records WHERE roleState = 'ACTIVE') AS headcount
FROM l, s
"""

FORECAST_VS_ACTUAL_SQL = """
WITH m AS (SELECT product_category, CAST(date_trunc('month', month_year) AS DATE) AS month, sum(value) AS actual
           FROM product_ledger WHERE metric_type = 'CSM Revenue' AND product_category IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, CAST(sum(actual * 100) OVER p AS HUGEINT) AS cents, count(*) OVER p AS n FROM m
      WINDOW p AS (PARTITION BY product_category ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
f AS (SELECT *, CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(30,0)) * 0.01 AS forecast FROM w WHERE n > 0)
SELECT product_category, month, CAST(forecast AS DECIMAL(28,2)) AS forecast, CAST(actual AS DECIMAL(28,2)) AS actual,
       CAST(actual - forecast AS DECIMAL(28,2)) AS variance,
       CASE WHEN forecast <> 0 THEN CAST(actual - forecast AS DOUBLE) / abs(CAST(forecast AS DOUBLE)) * 100 END AS variance_pct
FROM f
"""
