"""Runnable account-revenue jobs: each reads the tables in ``data_dir`` and returns a report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sparkfin.operators import revenue as rev
from sparkfin.session import new_work_dir, use_utc
from sparkfin.sources import snapshots
from sparkfin.sources.tables import read_table

AS_OF = "2026-07-15"


def _revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "account_revenue").select("user_id", "month", "month_revenue")


def _types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_types").select("user_id", "rev_type")


def monthly_revenue(spark: SparkSession, data_dir: str, as_of=AS_OF, months: int = 24) -> DataFrame:
    """Monthly revenue and distinct paying accounts over the trailing window."""
    return rev.monthly_revenue(_revenue(spark, data_dir), as_of, months)


def mom_growth(spark: SparkSession, data_dir: str, as_of=AS_OF, months: int = 24) -> DataFrame:
    """Month-over-month change of revenue and customers."""
    return rev.mom_growth(rev.monthly_revenue(_revenue(spark, data_dir), as_of, months))


def retention(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Net, gross and logo retention of the cohort paying twelve months ago."""
    return rev.retention(_revenue(spark, data_dir), as_of)


def top_customers(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 10) -> DataFrame:
    """Top accounts by positive revenue over the last three months."""
    return rev.top_customers(_revenue(spark, data_dir), as_of, months=3, n=n)


def revenue_trend(spark: SparkSession, data_dir: str, as_of=AS_OF, n: int = 6) -> DataFrame:
    """Monthly revenue over the last ``n`` months with the first-to-last change."""
    return rev.revenue_trend(_revenue(spark, data_dir), as_of, n)


def month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ledger total revenue, falling back to account revenue."""
    return rev.month_revenue(_revenue(spark, data_dir), read_table(spark, data_dir, "product_ledger"))


def mom_growth_summary(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Rounded month-over-month growth over the last 13 months, with latest and mean."""
    return rev.mom_growth_summary(_revenue(spark, data_dir), as_of, 13)


def monthly_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct accounts per month over the whole history."""
    return rev.monthly_customers_approx(_revenue(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Accounts with a positive row, per month of the last twelve."""
    return rev.active_customers(_revenue(spark, data_dir), as_of, 12)


def like_for_like_ytd(spark: SparkSession, data_dir: str, current_year: int = 2026) -> DataFrame:
    """Year to date against the same months of last year."""
    return rev.like_for_like_ytd(_revenue(spark, data_dir), current_year)


def same_month_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest two months against the same months a year earlier."""
    return rev.same_month_yoy(_revenue(spark, data_dir))


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels of every revenue month."""
    return rev.period_labels(_revenue(spark, data_dir))


def format_amounts(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Monthly revenue and growth as display text."""
    return rev.format_amounts(mom_growth(spark, data_dir, as_of))


def revenue_by_type(spark: SparkSession, data_dir: str, start_date="2024-01-01") -> DataFrame:
    return rev.revenue_by_type(_revenue(spark, data_dir), _types(spark, data_dir), start_date)


def revenue_type_snapshot(spark: SparkSession, data_dir: str, start_date="2024-01-01",
                          generated_at=None, path: str | None = None) -> DataFrame:
    """Refresh the revenue-by-type snapshot at ``path`` and return its rows as read back."""
    generated_at = generated_at or dt.date.today()
    path = path or new_work_dir(spark, "revenue_by_type")
    snapshots.write_revenue_snapshot(revenue_by_type(spark, data_dir, start_date), path,
                                     generated_at=generated_at)
    rows = snapshots.read_revenue_snapshot(spark, path)
    return rows.select("month", "revenue_type", "revenue", "account_count", "generated_at")


def revenue_snapshot_read(spark: SparkSession, data_dir: str, start_date="2024-01-01",
                          generated_at=None, path: str | None = None) -> DataFrame:
    """Save the revenue-by-type envelope, then read it back flattened, header on every row."""
    generated_at = generated_at or dt.date.today()
    path = path or new_work_dir(spark, "revenue_by_type")
    snapshots.write_revenue_snapshot(revenue_by_type(spark, data_dir, start_date), path,
                                     generated_at=generated_at)
    rows = snapshots.read_revenue_snapshot(spark, path)
    return rows.select("source", "table_name", "generated_at", "month", "revenue_type", "revenue",
                       "account_count")


def revenue_type_pivot(spark: SparkSession, data_dir: str, start_date="2024-01-01") -> DataFrame:
    """Base, variable, political and total revenue per month."""
    return rev.revenue_type_pivot(revenue_by_type(spark, data_dir, start_date))


def monthly_totals(spark: SparkSession, data_dir: str, start_date="2024-01-01") -> DataFrame:
    """Monthly revenue with summed per-type account counts."""
    return rev.monthly_totals(revenue_by_type(spark, data_dir, start_date))


def ytd_summary(spark: SparkSession, data_dir: str, start_date="2024-01-01") -> DataFrame:
    """Per-year revenue by type with shares."""
    return rev.ytd_summary(revenue_type_pivot(spark, data_dir, start_date))


def yoy_comparison(spark: SparkSession, data_dir: str, year1: int = 2025, year2: int = 2026) -> DataFrame:
    """Two years' base, variable and total revenue compared."""
    return rev.yoy_comparison(ytd_summary(spark, data_dir), year1, year2)


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly revenue by revenue type with totals and shares."""
    return rev.segment_revenue(_revenue(spark, data_dir), _types(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) stating what the default runs return.

_REV_ROWS = "(SELECT user_id, month, month_revenue, CAST(date_trunc('month', month) AS DATE) AS rev_month " \
            "FROM account_revenue WHERE month IS NOT NULL)"

MONTHLY_REVENUE_SQL = f"""
SELECT rev_month AS month, CAST(sum(month_revenue) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT user_id) AS customers
FROM {_REV_ROWS} r WHERE month > DATE '2024-07-15' GROUP BY rev_month
"""

MOM_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
l AS (SELECT *, lag(revenue) OVER (ORDER BY month) AS pr, lag(customers) OVER (ORDER BY month) AS pc,
             row_number() OVER (ORDER BY month) AS rn FROM m)
SELECT month, revenue, customers,
  CASE WHEN rn = 1 THEN NULL WHEN pr > 0 THEN CAST(revenue - pr AS DOUBLE) / CAST(pr AS DOUBLE) * 100 ELSE 0 END
    AS revenue_growth_pct,
  CASE WHEN rn = 1 THEN NULL WHEN pc > 0 THEN CAST(customers - pc AS DOUBLE) / pc * 100 ELSE 0 END
    AS customers_growth_pct
FROM l
"""

RETENTION_SQL = f"""
WITH per AS (
  SELECT user_id,
         sum(CASE WHEN rev_month = DATE '2025-07-01' THEN month_revenue END) AS base,
         sum(CASE WHEN rev_month = DATE '2026-06-01' THEN month_revenue END) AS cur_raw
  FROM {_REV_ROWS} r GROUP BY user_id),
c AS (SELECT base, coalesce(cur_raw, 0) AS cur FROM per WHERE base > 0),
t AS (SELECT coalesce(sum(base), 0) AS b, coalesce(sum(cur), 0) AS c, count(*) AS n,
             count(*) FILTER (WHERE cur > 0) AS kept, count(*) FILTER (WHERE cur = 0) AS lost,
             count(*) FILTER (WHERE cur < 0) AS neg,
             coalesce(sum(least(greatest(cur, 0), base)), 0) AS strict FROM c)
SELECT CAST(b AS DECIMAL(28,2)) AS base_revenue, CAST(c AS DECIMAL(28,2)) AS current_revenue,
       n AS base_customers, kept AS retained_customers, lost AS churned_customers, neg AS negative_customers,
       CASE WHEN b > 0 THEN CAST(c AS DOUBLE) / CAST(b AS DOUBLE) * 100 ELSE 0 END AS nrr,
       least(CASE WHEN b > 0 THEN CAST(c AS DOUBLE) / CAST(b AS DOUBLE) * 100 ELSE 0 END, 100) AS grr,
       CASE WHEN b > 0 THEN CAST(strict AS DOUBLE) / CAST(b AS DOUBLE) * 100 ELSE 0 END AS grr_strict,
       CASE WHEN n > 0 THEN kept * 100.0 / n ELSE 0 END AS logo_retention
FROM t
"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, user_id) AS INTEGER) AS rank, user_id, revenue FROM (
  SELECT user_id, CAST(sum(month_revenue) AS DECIMAL(28,2)) AS revenue FROM account_revenue
  WHERE month IS NOT NULL AND month > DATE '2026-04-15' AND month_revenue > 0 GROUP BY user_id
  ORDER BY revenue DESC, user_id LIMIT 10) t
"""

REVENUE_TREND_SQL = f"""
WITH m AS (SELECT rev_month AS month, CAST(sum(month_revenue) AS DECIMAL(28,2)) AS revenue
           FROM {_REV_ROWS} r WHERE month > DATE '2026-01-15' GROUP BY rev_month),
e AS (SELECT arg_min(revenue, month) AS f, arg_max(revenue, month) AS l, count(*) AS n FROM m)
SELECT month, revenue,
       CASE WHEN n >= 2 AND f <> 0 THEN CAST(l - f AS DOUBLE) / CAST(f AS DOUBLE) * 100 END AS change_pct
FROM m, e
"""

MONTH_REVENUE_SQL = f"""
WITH led AS (SELECT CAST(date_trunc('month', month_year) AS DATE) AS month, sum(value) AS lv FROM product_ledger
             WHERE metric_type = 'CSM Revenue' AND product_category = 'Total' GROUP BY 1),
acc AS (SELECT rev_month AS month, sum(month_revenue) AS av, count(DISTINCT user_id) AS n
        FROM {_REV_ROWS} r GROUP BY 1)
SELECT coalesce(led.month, acc.month) AS month,
  CAST(CASE WHEN lv IS NOT NULL AND lv <> 0 THEN lv WHEN av IS NOT NULL AND av <> 0 THEN av END AS DECIMAL(28,2))
    AS revenue,
  CASE WHEN lv IS NOT NULL AND lv <> 0 THEN 'ledger' WHEN av IS NOT NULL AND av <> 0 THEN 'accounts' ELSE 'none' END
    AS source,
  coalesce(n, 0) AS customers
FROM led FULL OUTER JOIN acc ON led.month = acc.month
"""

ACTIVE_CUSTOMERS_SQL = f"""
SELECT rev_month AS month, count(DISTINCT CASE WHEN month_revenue > 0 THEN user_id END) AS active_customers
FROM {_REV_ROWS} r WHERE month > DATE '2025-07-15' GROUP BY rev_month
"""

LIKE_FOR_LIKE_YTD_SQL = f"""
WITH pm AS (SELECT month(rev_month) AS m,
                   sum(CASE WHEN year(rev_month) = 2026 THEN month_revenue END) AS cur,
                   count(CASE WHEN year(rev_month) = 2026 THEN 1 END) AS cur_rows,
                   sum(CASE WHEN year(rev_month) = 2025 THEN month_revenue END) AS prior
            FROM {_REV_ROWS} r WHERE month >= DATE '2025-01-01' AND month < DATE '2027-01-01' GROUP BY 1),
t AS (SELECT CAST(count(*) FILTER (WHERE cur_rows > 0) AS INTEGER) AS months_compared,
             CAST(coalesce(sum(cur), 0) AS DECIMAL(28,2)) AS ytd_current,
             CAST(coalesce(sum(CASE WHEN cur_rows > 0 THEN prior END), 0) AS DECIMAL(28,2)) AS ytd_prior,
             CAST(coalesce(sum(prior), 0) AS DECIMAL(28,2)) AS prior_year_total FROM pm)
SELECT *, CASE WHEN ytd_prior > 0 THEN CAST(ytd_current - ytd_prior AS DOUBLE) / CAST(ytd_prior AS DOUBLE) * 100 END
  AS growth_pct FROM t
"""

SAME_MONTH_YOY_SQL = f"""
WITH m AS (SELECT rev_month AS month, CAST(sum(month_revenue) AS DECIMAL(28,2)) AS revenue FROM {_REV_ROWS} r GROUP BY 1),
recent AS (SELECT * FROM m ORDER BY month DESC LIMIT 2)
SELECT r.month, r.revenue, p.revenue AS prior_revenue,
       CASE WHEN p.revenue > 0 THEN CAST(r.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) * 100 END
         AS growth_pct
FROM recent r LEFT JOIN m p ON p.month = CAST(r.month - INTERVAL 12 MONTH AS DATE)
"""

_BY_TYPE = f"""
SELECT r.rev_month AS month, coalesce(t.rev_type, 'BASE') AS revenue_type, r.month_revenue, r.user_id
FROM {_REV_ROWS} r LEFT JOIN account_types t ON r.user_id = t.user_id
"""

REVENUE_TYPE_SNAPSHOT_ROWS_SQL = f"""
SELECT month, revenue_type, CAST(sum(month_revenue) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT user_id) AS account_count
FROM ({_BY_TYPE}) x WHERE month >= DATE '2024-01-01' GROUP BY 1, 2
"""

REVENUE_TYPE_PIVOT_SQL = f"""
SELECT month,
  CAST(coalesce(sum(CASE WHEN revenue_type = 'BASE' THEN revenue END), 0) AS DECIMAL(28,2)) AS base,
  CAST(coalesce(sum(CASE WHEN revenue_type = 'VARIABLE' THEN revenue END), 0) AS DECIMAL(28,2)) AS variable,
  CAST(coalesce(sum(CASE WHEN revenue_type = 'POLITICAL' THEN revenue END), 0) AS DECIMAL(28,2)) AS political,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS total
FROM ({REVENUE_TYPE_SNAPSHOT_ROWS_SQL}) s GROUP BY month
"""

MONTHLY_TOTALS_SQL = f"""
SELECT month, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, sum(account_count) AS accounts
FROM ({REVENUE_TYPE_SNAPSHOT_ROWS_SQL}) s GROUP BY month
"""

YTD_SUMMARY_SQL = f"""
WITH y AS (SELECT CAST(year(month) AS INTEGER) AS year, CAST(count(*) AS INTEGER) AS months,
                  CAST(sum(base) AS DECIMAL(28,2)) AS base, CAST(sum(variable) AS DECIMAL(28,2)) AS variable,
                  CAST(sum(political) AS DECIMAL(28,2)) AS political, CAST(sum(total) AS DECIMAL(28,2)) AS total
           FROM ({REVENUE_TYPE_PIVOT_SQL}) p GROUP BY 1)
SELECT *, CASE WHEN total <> 0 THEN CAST(base AS DOUBLE) / CAST(total AS DOUBLE) * 100 ELSE 0 END AS base_share_pct,
  CASE WHEN total <> 0 THEN CAST(variable AS DOUBLE) / CAST(total AS DOUBLE) * 100 ELSE 0 END AS variable_share_pct,
  CASE WHEN total <> 0 THEN CAST(political AS DOUBLE) / CAST(total AS DOUBLE) * 100 ELSE 0 END AS political_share_pct
FROM y
"""

SEGMENT_REVENUE_SQL = f"""
WITH per AS (SELECT user_id, rev_month, sum(month_revenue) AS revenue FROM {_REV_ROWS} r GROUP BY 1, 2),
typed AS (SELECT p.*, coalesce(t.rev_type, 'BASE') AS revenue_type,
                 printf('%04d-Q%d', year(p.rev_month), quarter(p.rev_month)) AS quarter
          FROM per p LEFT JOIN account_types t ON p.user_id = t.user_id),
bt AS (SELECT quarter, revenue_type, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue FROM typed GROUP BY 1, 2),
qt AS (SELECT quarter, CAST(sum(revenue) AS DECIMAL(28,2)) AS qt FROM bt GROUP BY 1)
SELECT bt.quarter, revenue_type, revenue,
       CASE WHEN qt <> 0 THEN CAST(revenue AS DOUBLE) / CAST(qt AS DOUBLE) * 100 ELSE 0 END AS share_pct
FROM bt JOIN qt USING (quarter)
UNION ALL SELECT quarter, NULL, qt, 100.0 FROM qt
"""

PERIOD_LABELS_SQL = f"""
SELECT DISTINCT rev_month AS month, strftime(rev_month, '%Y-%m') AS iso, strftime(rev_month, '%b %Y') AS long,
       strftime(rev_month, '%b %y') AS short, printf('Q%d %04d', quarter(rev_month), year(rev_month)) AS quarter
FROM {_REV_ROWS} r
"""

REVENUE_TYPE_SNAPSHOT_SQL = f"""
SELECT month, revenue_type, revenue, account_count, current_date AS generated_at
FROM ({REVENUE_TYPE_SNAPSHOT_ROWS_SQL}) s
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue bridge: opening, new, expansion, contraction, churn, other, closing."""
    return rev.revenue_bridge(_revenue(spark, data_dir))


def revenue_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and revenue left of every cohort in each later month."""
    return rev.revenue_cohorts(_revenue(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's revenue changed as late rows were loaded."""
    use_utc(spark)
    return rev.revenue_restatements(read_table(spark, data_dir, "account_revenue"))


def retention_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net, gross and logo retention measured in every month, against 11 months earlier."""
    return rev.retention_series(_revenue(spark, data_dir))

YOY_COMPARISON_SQL = f"""
WITH y AS ({YTD_SUMMARY_SQL}),
w AS (SELECT coalesce(sum(CASE WHEN year = 2025 THEN base END), 0) AS b1,
             coalesce(sum(CASE WHEN year = 2026 THEN base END), 0) AS b2,
             coalesce(sum(CASE WHEN year = 2025 THEN variable END), 0) AS v1,
             coalesce(sum(CASE WHEN year = 2026 THEN variable END), 0) AS v2,
             coalesce(sum(CASE WHEN year = 2025 THEN total END), 0) AS t1,
             coalesce(sum(CASE WHEN year = 2026 THEN total END), 0) AS t2 FROM y),
l AS (SELECT 'base' AS measure, b1 AS value1, b2 AS value2 FROM w
      UNION ALL SELECT 'variable', v1, v2 FROM w UNION ALL SELECT 'total', t1, t2 FROM w)
SELECT measure, CAST(value1 AS DECIMAL(28,2)) AS value1, CAST(value2 AS DECIMAL(28,2)) AS value2,
       CAST(value2 - value1 AS DECIMAL(28,2)) AS change,
       CASE WHEN value1 <> 0 THEN CAST(value2 - value1 AS DOUBLE) / CAST(value1 AS DOUBLE) * 100 ELSE 0 END AS change_pct
FROM l
"""

REVENUE_BRIDGE_SQL = f"""
WITH per AS (SELECT user_id, rev_month, coalesce(sum(month_revenue), 0) AS r FROM {_REV_ROWS} x GROUP BY 1, 2),
months AS (SELECT DISTINCT rev_month AS month FROM per),
pairs AS (
  SELECT u.user_id, m.month,
         coalesce((SELECT r FROM per p WHERE p.user_id = u.user_id
                   AND p.rev_month = CAST(m.month - INTERVAL 1 MONTH AS DATE)), 0) AS prev,
         coalesce((SELECT r FROM per c WHERE c.user_id = u.user_id AND c.rev_month = m.month), 0) AS cur
  FROM (SELECT DISTINCT user_id FROM per) u CROSS JOIN months m),
g AS (SELECT month, sum(prev) AS opening,
        coalesce(sum(CASE WHEN prev <= 0 AND cur > 0 THEN cur END), 0) AS new,
        coalesce(sum(CASE WHEN prev > 0 AND cur > prev THEN cur - prev END), 0) AS expansion,
        coalesce(sum(CASE WHEN prev > 0 AND cur > 0 AND cur < prev THEN cur - prev END), 0) AS contraction,
        coalesce(sum(CASE WHEN prev > 0 AND cur <= 0 THEN -prev END), 0) AS churn,
        sum(cur) AS closing,
        count(*) FILTER (WHERE prev <= 0 AND cur > 0) AS new_customers,
        count(*) FILTER (WHERE prev > 0 AND cur <= 0) AS churned_customers
      FROM pairs GROUP BY 1)
SELECT month, CAST(opening AS DECIMAL(28,2)) AS opening, CAST(new AS DECIMAL(28,2)) AS new,
       CAST(expansion AS DECIMAL(28,2)) AS expansion, CAST(contraction AS DECIMAL(28,2)) AS contraction,
       CAST(churn AS DECIMAL(28,2)) AS churn,
       CAST(closing - opening - new - expansion - contraction - churn AS DECIMAL(28,2)) AS other,
       CAST(closing AS DECIMAL(28,2)) AS closing, new_customers, churned_customers
FROM g
"""

MOM_GROWTH_SUMMARY_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', month) AS DATE) AS month, sum(month_revenue) AS revenue
           FROM account_revenue WHERE month IS NOT NULL AND month > DATE '2025-06-15' GROUP BY 1),
l AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev, row_number() OVER (ORDER BY month) AS rn
      FROM m),
g AS (SELECT month, round(CASE WHEN prev <> 0 THEN CAST(revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100
                               ELSE 0 END, 1) AS growth_pct FROM l WHERE rn > 1)
SELECT month, growth_pct, arg_max(growth_pct, month) OVER () AS latest_growth_pct, avg(growth_pct) OVER ()
  AS avg_growth_pct FROM g
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly paying accounts, revenue per account, largest account share and concentration index."""
    return rev.revenue_concentration(_revenue(spark, data_dir))


REVENUE_CONCENTRATION_SQL = f"""
WITH per AS (SELECT user_id, rev_month, coalesce(sum(month_revenue), 0) AS r FROM {_REV_ROWS} x GROUP BY 1, 2),
g AS (SELECT rev_month AS month, sum(r) AS revenue, count(*) AS paying_accounts, max(r) AS largest,
             sum(CAST(r AS DOUBLE) * CAST(r AS DOUBLE)) AS sum_sq FROM per WHERE r > 0 GROUP BY 1)
SELECT month, CAST(revenue AS DECIMAL(28,2)) AS revenue, paying_accounts,
       CAST(revenue AS DOUBLE) / paying_accounts AS arpa,
       CAST(largest AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 AS largest_share_pct,
       sum_sq / (CAST(revenue AS DOUBLE) * CAST(revenue AS DOUBLE)) * 10000 AS hhi
FROM g
"""

RETENTION_SERIES_SQL = f"""
WITH per AS (SELECT user_id, rev_month, coalesce(sum(month_revenue), 0) AS r FROM {_REV_ROWS} x GROUP BY 1, 2),
months AS (SELECT DISTINCT rev_month AS month FROM per),
c AS (SELECT m.month, b.r AS base, coalesce(cur.r, 0) AS cur
      FROM months m JOIN per b ON b.rev_month = CAST(m.month - INTERVAL 11 MONTH AS DATE)
      LEFT JOIN per cur ON cur.user_id = b.user_id AND cur.rev_month = m.month
      WHERE b.r > 0),
g AS (SELECT month, sum(base) AS b, sum(cur) AS c, count(*) AS n, count(*) FILTER (WHERE cur > 0) AS kept,
             count(*) FILTER (WHERE cur = 0) AS lost, count(*) FILTER (WHERE cur < 0) AS neg,
             sum(least(greatest(cur, 0), base)) AS strict FROM c GROUP BY 1)
SELECT month, CAST(month - INTERVAL 11 MONTH AS DATE) AS base_month, CAST(b AS DECIMAL(28,2)) AS base_revenue,
       CAST(c AS DECIMAL(28,2)) AS current_revenue, n AS base_customers, kept AS retained_customers,
       lost AS churned_customers, neg AS negative_customers,
       CAST(c AS DOUBLE) / CAST(b AS DOUBLE) * 100 AS nrr, least(CAST(c AS DOUBLE) / CAST(b AS DOUBLE) * 100, 100) AS grr,
       CAST(strict AS DOUBLE) / CAST(b AS DOUBLE) * 100 AS grr_strict, kept * 100.0 / n AS logo_retention
FROM g
"""

REVENUE_COHORTS_SQL = """
WITH p AS (SELECT user_id, CAST(date_trunc('month', month) AS DATE) AS month, sum(month_revenue) AS revenue
           FROM account_revenue WHERE month IS NOT NULL GROUP BY 1, 2),
c AS (SELECT user_id, min(month) AS cohort_month FROM p WHERE revenue > 0 GROUP BY 1),
g AS (SELECT cohort_month, month, count(CASE WHEN revenue > 0 THEN 1 END) AS paying_accounts, coalesce(sum(revenue), 0) AS revenue
      FROM p JOIN c USING (user_id) WHERE month >= cohort_month GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_accounts FROM c GROUP BY 1)
SELECT g.cohort_month, g.month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since, cohort_accounts,
  g.paying_accounts, CAST(g.revenue AS DECIMAL(28,2)) AS revenue, g.paying_accounts * 100.0 / cohort_accounts AS account_pct,
  CAST(g.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) * 100 AS revenue_pct
FROM g JOIN s USING (cohort_month) JOIN g b ON b.cohort_month = g.cohort_month AND b.month = g.cohort_month
"""

REVENUE_RESTATEMENTS_SQL = """
WITH r AS (SELECT CAST(date_trunc('month', month) AS DATE) AS month, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, month_revenue
           FROM account_revenue WHERE month IS NOT NULL),
k AS (SELECT DISTINCT month, load_month FROM r),
t AS (SELECT k.month, k.load_month, count(CASE WHEN r.load_month = k.load_month THEN 1 END) AS rows,
             coalesce(sum(CASE WHEN r.load_month = k.load_month THEN month_revenue END), 0) AS added, coalesce(sum(month_revenue), 0) AS known
      FROM k JOIN r ON r.month = k.month AND r.load_month <= k.load_month GROUP BY 1, 2),
f AS (SELECT month, arg_min(known, load_month) AS first FROM t GROUP BY 1)
SELECT t.month, load_month, rows, CAST(added AS DECIMAL(28,2)) AS added, CAST(known AS DECIMAL(28,2)) AS revenue_to_date,
  CASE WHEN first > 0 THEN CAST(known - first AS DOUBLE) / CAST(first AS DOUBLE) * 100 END AS change_pct
FROM t JOIN f USING (month)
"""
