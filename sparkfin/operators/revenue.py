"""Account revenue reports: monthly revenue, growth, retention, customers and revenue types.

Input ``revenue`` has ``user_id, month, month_revenue`` and may hold several rows per account
and month (adjustments), which are always re-summed. Rows with a NULL month are ignored and
NULL amounts add nothing.

Scale notes. Fact rows are first reduced to one row per account and month, by a partial (map-side)
aggregation before any shuffle, so that no single account fills a task. Windows only ever run over monthly aggregates, whose size is bounded by the number of
calendar months, never over fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfin.functions.periods import (add_months, display_quarter, first_of_month, iso_month,
                                        long_month, quarter_label, short_month, to_date,
                                        trailing)
from sparkfin.functions.ratios import growth_pct, round_half_up, share_pct

MONTH = "month"
AMOUNT = "month_revenue"
USER = "user_id"

# Revenue types reported in their own columns; anything else only counts in totals.
REVENUE_TYPES = ("BASE", "VARIABLE", "POLITICAL")
DEFAULT_REVENUE_TYPE = "BASE"

# Rows dealt to one task where accounts are followed by month: a task's memory depends on this
# number, not on the size of the table.
ROWS_PER_PARTITION = 250_000


def dec(c: Column | str) -> Column:
    """Money totals are reported as DECIMAL(28,2)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(28,2)")


def revenue_rows(revenue: DataFrame) -> DataFrame:
    """Rows with a month, tagged with ``rev_month``, the first day of that month."""
    return (revenue.filter(F.col(MONTH).isNotNull())
            .withColumn("rev_month", F.trunc(F.col(MONTH), "month")))


def partitions_for(rows: DataFrame) -> int:
    """How many partitions give each of them at most about ``ROWS_PER_PARTITION`` rows."""
    return rows.count() // ROWS_PER_PARTITION + 1


def summed_account_months(rows: DataFrame, partitions: int) -> DataFrame:
    """Per account and ``rev_month``: ``revenue``, and ``positive``, the sum of its positive rows or NULL.

    Rows are summed before any shuffle, so an account holding a large share of them fills no task;
    the sums are then dealt out by account.
    """
    return rows.groupBy(USER, "rev_month").agg(
        F.sum(AMOUNT).alias("revenue"), F.sum(F.when(F.col(AMOUNT) > 0, F.col(AMOUNT))).alias("positive"),
    ).repartition(partitions, USER)


def account_totals(revenue: DataFrame) -> DataFrame:
    """Per month: ``account_value``, distinct ``customers`` and ``active_customers``, those with a positive row."""
    rows = revenue_rows(revenue)
    return summed_account_months(rows, partitions_for(rows)).groupBy(F.col("rev_month").alias("month")).agg(
        F.sum("revenue").alias("account_value"), F.count(USER).alias("customers"),
        F.count(F.when(F.col("positive").isNotNull(), F.col(USER))).alias("active_customers"))


def _monthly(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.col("rev_month").alias("month"))
            .agg(F.sum(AMOUNT).alias("revenue"),
                 F.count_distinct(USER).alias("customers")))


def monthly_revenue(revenue: DataFrame, as_of, months: int = 24) -> DataFrame:
    """Revenue and distinct accounts per month for rows later than ``as_of - months``."""
    rows = revenue_rows(revenue.filter(trailing(MONTH, as_of, months)))
    return _monthly(rows)


def _with_previous(monthly: DataFrame, cols: list[str]) -> DataFrame:
    # The series holds one row per calendar month, so a single ordered window is cheap.
    w = Window.orderBy("month")
    for c in cols:
        monthly = monthly.withColumn(f"prev_{c}", F.lag(c).over(w))
    return monthly


def mom_growth(monthly: DataFrame) -> DataFrame:
    """Change against the previous month present; NULL on the oldest month."""
    m = _with_previous(monthly, ["revenue", "customers"])
    first = F.col("prev_customers").isNull() & F.col("prev_revenue").isNull()
    return m.select(
        "month", "revenue", "customers",
        F.when(first, None).otherwise(growth_pct("revenue", "prev_revenue")).alias("revenue_growth_pct"),
        F.when(first, None).otherwise(growth_pct("customers", "prev_customers")).alias("customers_growth_pct"),
    )


def retention(revenue: DataFrame, as_of, base_offset: int = 12, current_offset: int = 1) -> DataFrame:
    """Revenue and logo retention of the cohort paying in the base month, measured later.

    The cohort is every account whose base-month sum is positive. ``grr`` is NRR capped at 100;
    ``grr_strict`` caps each account's current revenue to 0..base before adding up.
    """
    as_of = to_date(as_of)
    base_m = first_of_month(add_months(as_of, -base_offset))
    cur_m = first_of_month(add_months(as_of, -current_offset))
    in_months = ((F.col(MONTH) >= F.lit(base_m)) & (F.col(MONTH) < F.lit(add_months(base_m, 1)))) | \
                ((F.col(MONTH) >= F.lit(cur_m)) & (F.col(MONTH) < F.lit(add_months(cur_m, 1))))
    rows = revenue_rows(revenue.filter(in_months))
    per_account = rows.groupBy(USER).agg(
        F.sum(F.when(F.col("rev_month") == F.lit(base_m), F.col(AMOUNT))).alias("base"),
        F.sum(F.when(F.col("rev_month") == F.lit(cur_m), F.col(AMOUNT))).alias("cur_raw"),
    )
    cohort = (per_account.filter(F.col("base") > 0)
              .withColumn("cur", F.coalesce(F.col("cur_raw"), F.lit(0).cast("decimal(28,2)"))))
    zero = F.lit(0).cast("decimal(28,2)")
    totals = cohort.agg(
        F.coalesce(F.sum("base"), zero).alias("base_revenue"),
        F.coalesce(F.sum("cur"), zero).alias("current_revenue"),
        F.count(F.lit(1)).alias("base_customers"),
        F.count_if(F.col("cur") > 0).alias("retained_customers"),
        F.count_if(F.col("cur") == 0).alias("churned_customers"),
        F.count_if(F.col("cur") < 0).alias("negative_customers"),
        F.coalesce(F.sum(F.least(F.greatest(F.col("cur"), zero), F.col("base"))), zero).alias("strict"),
    )
    nrr = F.when(F.col("base_revenue") > 0,
                 F.col("current_revenue").cast("double") / F.col("base_revenue").cast("double") * 100.0
                 ).otherwise(F.lit(0.0))
    return totals.select(
        dec("base_revenue").alias("base_revenue"), dec("current_revenue").alias("current_revenue"),
        "base_customers", "retained_customers",
        "churned_customers", "negative_customers",
        nrr.alias("nrr"),
        F.least(nrr, F.lit(100.0)).alias("grr"),
        F.when(F.col("base_revenue") > 0,
               F.col("strict").cast("double") / F.col("base_revenue").cast("double") * 100.0
               ).otherwise(F.lit(0.0)).alias("grr_strict"),
        F.when(F.col("base_customers") > 0,
               F.col("retained_customers") / F.col("base_customers") * 100.0
               ).otherwise(F.lit(0.0)).alias("logo_retention"),
    )


def top_customers(revenue: DataFrame, as_of, months: int = 3, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most positive revenue in the trailing window."""
    rows = revenue.filter(F.col(MONTH).isNotNull() & trailing(MONTH, as_of, months)
                          & (F.col(AMOUNT) > 0))
    per = rows.groupBy(USER).agg(F.sum(AMOUNT).alias("revenue"))
    top = per.orderBy(F.desc("revenue"), F.asc(USER)).limit(n)
    # ``top`` has at most n rows, so numbering them in one partition is free.
    w = Window.orderBy(F.desc("revenue"), F.asc(USER))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), USER, "revenue")


def revenue_trend(revenue: DataFrame, as_of, n: int = 6) -> DataFrame:
    """Monthly revenue over the last ``n`` months with the first-to-last change on every row."""
    rows = revenue_rows(revenue.filter(trailing(MONTH, as_of, n)))
    monthly = rows.groupBy(F.col("rev_month").alias("month")).agg(F.sum(AMOUNT).alias("revenue"))
    # One row per month: a whole-series window is calendar-sized.
    series = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first, last = F.first("revenue").over(series), F.last("revenue").over(series)
    n_months = F.count(F.lit(1)).over(series)
    change = F.when((n_months >= 2) & (first != 0),
                    (last - first).cast("double") / first.cast("double") * 100.0)
    return monthly.select("month", "revenue", change.alias("change_pct"))


def ledger_month_totals(ledger: DataFrame, metric: str = "CSM Revenue", total_label: str = "Total") -> DataFrame:
    return (ledger.filter((F.col("metric_type") == metric) & (F.col("product_category") == total_label))
            .groupBy(F.trunc("month_year", "month").alias("month"))
            .agg(F.sum("value").alias("ledger_value")))


def month_revenue_from_totals(accounts: DataFrame, ledger: DataFrame, metric: str = "CSM Revenue",
                              total_label: str = "Total") -> DataFrame:
    """``month_revenue`` from account totals ``month, account_value, customers`` already aggregated."""
    led = ledger_month_totals(ledger, metric, total_label)
    j = led.join(accounts.select("month", "account_value", "customers"), "month", "full_outer")
    lv, av = F.col("ledger_value"), F.col("account_value")
    use_ledger = lv.isNotNull() & (lv != 0)
    use_accounts = av.isNotNull() & (av != 0)
    return j.select(
        "month",
        F.when(use_ledger, lv).when(use_accounts, av).cast("decimal(28,2)").alias("revenue"),
        F.when(use_ledger, "ledger").when(use_accounts, "accounts").otherwise("none").alias("source"),
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
    )


def month_revenue(revenue: DataFrame, ledger: DataFrame, metric: str = "CSM Revenue",
                  total_label: str = "Total") -> DataFrame:
    """Ledger total of each month, else account revenue, else nothing; with distinct accounts."""
    return month_revenue_from_totals(account_totals(revenue), ledger, metric, total_label)


def mom_growth_summary(revenue: DataFrame, as_of, months: int = 13) -> DataFrame:
    """Rounded month-over-month growth series, its latest value and its mean."""
    rows = revenue_rows(revenue.filter(trailing(MONTH, as_of, months)))
    monthly = rows.groupBy(F.col("rev_month").alias("month")).agg(F.sum(AMOUNT).alias("revenue"))
    m = _with_previous(monthly, ["revenue"])
    growth = (m.withColumn("pos", F.row_number().over(Window.orderBy("month")))
              .filter(F.col("pos") > 1)
              .withColumn("growth_pct",
                          round_half_up(growth_pct("revenue", "prev_revenue", guard="nonzero"), 1)))
    # The series holds at most ``months`` rows.
    series = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return growth.select("month", "growth_pct", F.last("growth_pct").over(series).alias("latest_growth_pct"),
                         F.avg("growth_pct").over(series).alias("avg_growth_pct"))


def monthly_customers_approx(revenue: DataFrame, rsd: float = 0.008) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per month.

    ``rsd`` 0.008 keeps the relative standard error near 0.6%, so a 2% band is over three
    standard errors wide, while each month's sketch stays at a few tens of kilobytes.
    """
    return (revenue_rows(revenue).groupBy(F.col("rev_month").alias("month"))
            .agg(F.approx_count_distinct(USER, rsd).alias("customers_approx")))


def active_customers(revenue: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Distinct accounts with at least one positive row, per month of the trailing window."""
    rows = revenue_rows(revenue.filter(trailing(MONTH, as_of, months)))
    return (rows.groupBy(F.col("rev_month").alias("month"))
            .agg(F.count_distinct(F.when(F.col(AMOUNT) > 0, F.col(USER))).alias("active_customers")))


def like_for_like_ytd(revenue: DataFrame, current_year: int) -> DataFrame:
    """This year to date against the same month numbers of last year, and last year's total."""
    prior_year = current_year - 1
    rows = revenue_rows(revenue.filter(
        (F.col(MONTH) >= F.lit(dt.date(prior_year, 1, 1))) & (F.col(MONTH) < F.lit(dt.date(current_year + 1, 1, 1)))))
    yr = F.year("rev_month")
    per_month = rows.groupBy(F.month("rev_month").alias("m")).agg(
        F.sum(F.when(yr == current_year, F.col(AMOUNT))).alias("cur"),
        F.count(F.when(yr == current_year, F.lit(1))).alias("cur_rows"),
        F.sum(F.when(yr == prior_year, F.col(AMOUNT))).alias("prior"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    out = per_month.agg(
        F.count_if(F.col("cur_rows") > 0).cast("int").alias("months_compared"),
        F.coalesce(F.sum("cur"), zero).alias("ytd_current"),
        F.coalesce(F.sum(F.when(F.col("cur_rows") > 0, F.col("prior"))), zero).alias("ytd_prior"),
        F.coalesce(F.sum("prior"), zero).alias("prior_year_total"),
    )
    out = out.select("months_compared", *[dec(c).alias(c) for c in ("ytd_current", "ytd_prior", "prior_year_total")])
    return out.withColumn("growth_pct", growth_pct("ytd_current", "ytd_prior", otherwise=None))


def same_month_yoy(revenue: DataFrame, latest: int = 2) -> DataFrame:
    """The latest months with rows against the month exactly one year earlier."""
    monthly = (revenue_rows(revenue).groupBy(F.col("rev_month").alias("month"))
               .agg(F.sum(AMOUNT).alias("revenue")))
    recent = monthly.orderBy(F.desc("month")).limit(latest)
    prior = monthly.select(F.col("month").alias("prior_month"), F.col("revenue").alias("prior_revenue"))
    j = recent.join(prior, F.add_months(recent["month"], -12) == prior["prior_month"], "left")
    return j.select("month", "revenue", "prior_revenue",
                    growth_pct("revenue", "prior_revenue", otherwise=None).alias("growth_pct"))


def period_labels(revenue: DataFrame) -> DataFrame:
    """Every revenue month in four display forms."""
    months = revenue_rows(revenue).select(F.col("rev_month").alias("month")).distinct()
    return months.select("month", iso_month("month").alias("iso"), long_month("month").alias("long"),
                         short_month("month").alias("short"), display_quarter("month").alias("quarter"))


def typed_account_months(revenue: DataFrame, account_types: DataFrame) -> DataFrame:
    """One row per account, month and revenue type: ``revenue`` counted once per listing of the type.

    Revenue is first summed per account and month, so the join input is bounded by accounts x
    months however many adjustment rows an account has. An account listed twice in
    ``account_types`` counts twice, as the warehouse query does; a missing or NULL type is BASE.
    """
    rows = revenue_rows(revenue)
    partitions = partitions_for(rows)
    per = summed_account_months(rows, partitions).select(USER, "rev_month", "revenue")
    base = F.lit(DEFAULT_REVENUE_TYPE)
    listed = (account_types.groupBy(USER, F.coalesce("rev_type", base).alias("revenue_type"))
              .agg(F.count(F.lit(1)).alias("listings")))
    return per.join(listed, USER, "left").select(
        USER, "rev_month", F.coalesce("revenue_type", base).alias("revenue_type"),
        (F.col("revenue") * F.coalesce("listings", F.lit(1))).alias("revenue"))


def revenue_by_type(revenue: DataFrame, account_types: DataFrame, start_date) -> DataFrame:
    """Monthly revenue and distinct accounts per revenue type from ``start_date`` on."""
    rows = revenue.filter(F.col(MONTH) >= F.lit(to_date(start_date)))
    typed = typed_account_months(rows, account_types)
    return (typed.groupBy(F.col("rev_month").alias("month"), "revenue_type")
            .agg(F.sum("revenue").alias("revenue"), F.count(USER).alias("account_count")))


def revenue_type_pivot(by_type: DataFrame) -> DataFrame:
    """Base, variable and political columns per month, with a total over every type."""
    zero = F.lit(0).cast("decimal(28,2)")
    cols = [F.coalesce(F.sum(F.when(F.col("revenue_type") == t, F.col("revenue"))), zero).alias(t.lower())
            for t in REVENUE_TYPES]
    agg = by_type.groupBy("month").agg(*cols, F.coalesce(F.sum("revenue"), zero).alias("total"))
    return agg.select("month", *[dec(c).alias(c) for c in ("base", "variable", "political", "total")])


def monthly_totals(by_type: DataFrame) -> DataFrame:
    """Monthly revenue with the sum of per-type account counts."""
    return by_type.groupBy("month").agg(dec(F.sum("revenue")).alias("revenue"),
                                        F.sum("account_count").alias("accounts"))


def ytd_summary(pivot: DataFrame) -> DataFrame:
    """Per calendar year: months present, revenue by type, total and shares."""
    y = pivot.groupBy(F.year("month").alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        *[dec(F.sum(t.lower())).alias(t.lower()) for t in REVENUE_TYPES],
        dec(F.sum("total")).alias("total"),
    )
    return y.select("year", "months", *[t.lower() for t in REVENUE_TYPES], "total",
                    *[share_pct(t.lower(), "total").alias(f"{t.lower()}_share_pct") for t in REVENUE_TYPES])


def yoy_comparison(ytd: DataFrame, year1: int, year2: int) -> DataFrame:
    """Base, variable and total of two years, with change and percent change."""
    zero = F.lit(0).cast("decimal(28,2)")

    def pick(col: str, year: int) -> Column:
        return dec(F.coalesce(F.sum(F.when(F.col("year") == year, F.col(col))), zero))

    wide = ytd.agg(pick("base", year1).alias("b1"), pick("base", year2).alias("b2"),
                   pick("variable", year1).alias("v1"), pick("variable", year2).alias("v2"),
                   pick("total", year1).alias("t1"), pick("total", year2).alias("t2"))
    long = wide.selectExpr(
        "stack(3, 'base', b1, b2, 'variable', v1, v2, 'total', t1, t2) AS (measure, value1, value2)")
    return long.select("measure", "value1", "value2",
                       dec(F.col("value2") - F.col("value1")).alias("change"),
                       growth_pct("value2", "value1", guard="nonzero").alias("change_pct"))


def segment_revenue(revenue: DataFrame, account_types: DataFrame) -> DataFrame:
    """Quarterly revenue per revenue type, with quarter totals and shares.

    One aggregation with grouping sets yields both the type rows and the quarter totals, so the
    revenue table is scanned once; shares come from a window over that small result.
    """
    typed = typed_account_months(revenue, account_types).withColumn("quarter", quarter_label("rev_month"))
    g = typed.groupingSets([["quarter", "revenue_type"], ["quarter"]], "quarter", "revenue_type").agg(
        dec(F.sum("revenue")).alias("revenue"), F.grouping("revenue_type").alias("is_total"))
    # One row per quarter and type: the window spans a handful of rows per quarter.
    quarter_total = F.max(F.when(F.col("is_total") == 1, F.col("revenue"))).over(Window.partitionBy("quarter"))
    share = F.when(F.col("is_total") == 1, F.lit(100.0)).otherwise(share_pct(F.col("revenue"), quarter_total))
    return g.select("quarter", "revenue_type", "revenue", share.alias("share_pct"))


def format_amounts(growth: DataFrame) -> DataFrame:
    """Compact money text (``$1.2M``) and signed percent text (``+3.4%``) per month."""
    from sparkfin.functions.formats import compact_money, signed_pct
    return growth.select("month", compact_money("revenue").alias("money"),
                         signed_pct("revenue_growth_pct").alias("growth"))


def account_months(revenue: DataFrame) -> DataFrame:
    """Revenue per account and month (adjustments re-summed; NULL amounts as 0)."""
    return (revenue_rows(revenue).groupBy(USER, "rev_month")
            .agg(F.coalesce(F.sum(AMOUNT), F.lit(0).cast("decimal(28,2)")).alias("revenue")))


def _paired(per: DataFrame, lag_months: int, first: str, second: str) -> DataFrame:
    """Each account's revenue at month m (``second``) beside its revenue ``lag_months`` earlier (``first``).

    Every account-month is emitted twice, as itself and shifted forward, and re-grouped: an
    equi-shuffle on (account, month) instead of a per-account sorted window.
    """
    zero = F.lit(0).cast("decimal(28,2)")
    now = per.select(USER, F.col("rev_month").alias("month"), zero.alias(first), F.col("revenue").alias(second))
    then = per.select(USER, F.add_months("rev_month", lag_months).alias("month"), F.col("revenue").alias(first),
                      zero.alias(second))
    return now.unionByName(then).groupBy(USER, "month").agg(
        F.sum(first).alias(first), F.sum(second).alias(second),
        F.max(F.col(second) != 0).alias("_has_second"))


def revenue_bridge(revenue: DataFrame) -> DataFrame:
    """Month-over-month revenue bridge: opening, new, expansion, contraction, churn, closing.

    For each month with revenue rows, every account's revenue is compared with the previous
    calendar month (absent counts as 0): new when it was not positive and now is, churn when it
    was positive and now is not, expansion or contraction when both are positive. ``other``
    holds what negative credits leave over, so opening + new + expansion + contraction + churn
    + other = closing.
    """
    per = account_months(revenue)
    months = per.select(F.col("rev_month").alias("month")).distinct()
    p = _paired(per, 1, "prev", "cur").join(F.broadcast(months), "month", "left_semi")
    prev, cur = F.col("prev"), F.col("cur")
    zero = F.lit(0).cast("decimal(28,2)")

    def part(cond: Column, value: Column) -> Column:
        return dec(F.coalesce(F.sum(F.when(cond, value)), zero))

    g = p.groupBy("month").agg(
        dec(F.sum(prev)).alias("opening"),
        part((prev <= 0) & (cur > 0), cur).alias("new"),
        part((prev > 0) & (cur > prev), cur - prev).alias("expansion"),
        part((prev > 0) & (cur > 0) & (cur < prev), cur - prev).alias("contraction"),
        part((prev > 0) & (cur <= 0), -prev).alias("churn"),
        dec(F.sum(cur)).alias("closing"),
        F.count_if((prev <= 0) & (cur > 0)).alias("new_customers"),
        F.count_if((prev > 0) & (cur <= 0)).alias("churned_customers"),
    )
    other = dec(F.col("closing") - F.col("opening") - F.col("new") - F.col("expansion")
                - F.col("contraction") - F.col("churn"))
    return g.select("month", "opening", "new", "expansion", "contraction", "churn", other.alias("other"),
                    "closing", "new_customers", "churned_customers")


def retention_series(revenue: DataFrame, lag_months: int = 11) -> DataFrame:
    """The retention report for every month at once.

    For each month c with revenue rows, the cohort is the accounts whose revenue ``lag_months``
    earlier was positive; measures are as in ``retention`` (which compares the month 12 months
    before ``as_of`` with the month before it, 11 months apart).
    """
    per = account_months(revenue)
    months = per.select(F.col("rev_month").alias("month")).distinct()
    p = _paired(per, lag_months, "base", "cur").join(F.broadcast(months), "month", "left_semi")
    cohort = p.filter(F.col("base") > 0)
    zero = F.lit(0).cast("decimal(28,2)")
    g = cohort.groupBy("month").agg(
        dec(F.sum("base")).alias("base_revenue"), dec(F.sum("cur")).alias("current_revenue"),
        F.count(F.lit(1)).alias("base_customers"), F.count_if(F.col("cur") > 0).alias("retained_customers"),
        F.count_if(F.col("cur") == 0).alias("churned_customers"),
        F.count_if(F.col("cur") < 0).alias("negative_customers"),
        F.coalesce(F.sum(F.least(F.greatest(F.col("cur"), zero), F.col("base"))), zero).alias("strict"))
    nrr = F.col("current_revenue").cast("double") / F.col("base_revenue").cast("double") * 100.0
    return g.select(
        "month", F.add_months("month", -lag_months).alias("base_month"), "base_revenue", "current_revenue",
        "base_customers", "retained_customers", "churned_customers", "negative_customers",
        nrr.alias("nrr"), F.least(nrr, F.lit(100.0)).alias("grr"),
        (F.col("strict").cast("double") / F.col("base_revenue").cast("double") * 100.0).alias("grr_strict"),
        (F.col("retained_customers") / F.col("base_customers") * 100.0).alias("logo_retention"))


def revenue_concentration(revenue: DataFrame) -> DataFrame:
    """Per month: revenue, paying accounts, average revenue per paying account, the largest
    account's share and the Herfindahl-Hirschman index of account shares (0-10,000).

    Only accounts whose month sum is positive count as paying. Every measure is a plain
    aggregate of per-account sums (sum, count, max, sum of squares), so no account list is
    sorted or gathered in one task.
    """
    per = account_months(revenue).filter(F.col("revenue") > 0)
    g = per.groupBy(F.col("rev_month").alias("month")).agg(
        dec(F.sum("revenue")).alias("revenue"), F.count(F.lit(1)).alias("paying_accounts"),
        F.max("revenue").alias("largest"),
        F.sum(F.col("revenue").cast("double") * F.col("revenue").cast("double")).alias("sum_sq"))
    total = F.col("revenue").cast("double")
    return g.select(
        "month", "revenue", "paying_accounts",
        (total / F.col("paying_accounts")).alias("arpa"),
        (F.col("largest").cast("double") / total * 100.0).alias("largest_share_pct"),
        (F.col("sum_sq") / (total * total) * 10000.0).alias("hhi"))


def revenue_cohorts(revenue: DataFrame) -> DataFrame:
    """Accounts by the month they first paid: who still pays, and how much revenue is left, in each later month."""
    per = revenue_rows(revenue).groupBy(USER, F.col("rev_month").alias("month")).agg(F.sum(AMOUNT).alias("revenue"))
    # An account has at most one row a month here.
    joined = F.min(F.when(F.col("revenue") > 0, F.col("month"))).over(Window.partitionBy(USER))
    per = per.withColumn("cohort_month", joined).filter(F.col("month") >= F.col("cohort_month"))
    cells = per.groupBy("cohort_month", "month").agg(F.count_if(F.col("revenue") > 0).alias("paying_accounts"),
                                                     dec(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"))
    # All accounts of a cohort pay in its first month, so that month holds the cohort's size and revenue.
    cohort = Window.partitionBy("cohort_month").orderBy("month")
    size, start = F.first("paying_accounts").over(cohort), F.first("revenue").over(cohort)
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return cells.select("cohort_month", "month", since.cast("int").alias("months_since"), size.alias("cohort_accounts"), "paying_accounts",
                        "revenue", (F.col("paying_accounts") / size * 100).alias("account_pct"),
                        (F.col("revenue").cast("double") / start.cast("double") * 100).alias("revenue_pct"))


def revenue_restatements(revenue: DataFrame) -> DataFrame:
    """What each load month added to every revenue month, and the revenue known by then."""
    loads = (revenue_rows(revenue).groupBy(F.col("rev_month").alias("month"), F.trunc("loaded_at", "month").alias("load_month"))
             .agg(F.count(F.lit(1)).alias("rows"), dec(F.coalesce(F.sum(AMOUNT), F.lit(0))).alias("added")))
    so_far = Window.partitionBy("month").orderBy("load_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    loads = loads.withColumns({"revenue_to_date": dec(F.sum("added").over(so_far)), "first": F.first("added").over(so_far)})
    change = (F.col("revenue_to_date") - F.col("first")).cast("double") / F.col("first").cast("double") * 100
    return loads.select("month", "load_month", "rows", "added", "revenue_to_date", F.when(F.col("first") > 0, change).alias("change_pct"))
