"""Product ledger reports: category revenue, drivers, margins, P&L statements and checks.

The ledger is long-form ``month_year, metric_type, product_category, value`` and stores
``Total`` rows beside the detail rows. Reports read either the detail rows (category neither
the total label nor NULL) or the stored total rows, never both, so nothing is counted twice.
A NULL category is neither detail nor total.

Ledger-wide scalars (the latest month) are uncorrelated scalar subqueries, computed once by
Spark; small dense grids (month x category) come from ``pivot`` and ``unpivot`` on aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfin.functions.periods import add_months, parse_quarter, quarter_range, trailing, year_range
from sparkfin.functions.ratios import growth_pct, round_half_up, share_pct

MONTH = "month_year"
METRIC = "metric_type"
CATEGORY = "product_category"
VALUE = "value"

REVENUE = "CSM Revenue"
GROSS_PROFIT = "CSM Gross Profit"
OPEX = "CSM Opex"
TOTAL = "Total"

DEFAULT_GROWTH_PCT = 10.0
# Scenario factors applied to the revenue run rate: (name, factor).
DEFAULT_SCENARIOS = (("base", 1.00), ("upside", 1.15), ("downside", 0.90))


def dec(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(28,2)")


def zero() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def is_detail(total_label: str = TOTAL) -> Column:
    return F.col(CATEGORY).isNotNull() & (F.col(CATEGORY) != total_label)


def is_total(total_label: str = TOTAL) -> Column:
    return F.col(CATEGORY) == total_label


def detail_revenue(ledger: DataFrame, metric: str = REVENUE, total_label: str = TOTAL) -> DataFrame:
    """Detail rows of one metric, with ``month`` the first day of the row's month."""
    return (ledger.filter((F.col(METRIC) == metric) & is_detail(total_label))
            .withColumn("month", F.trunc(MONTH, "month")))


def total_rows(ledger: DataFrame, total_label: str = TOTAL) -> DataFrame:
    return ledger.filter(is_total(total_label)).withColumn("month", F.trunc(MONTH, "month"))


def latest_month(ledger: DataFrame) -> Column:
    """The greatest ``month_year`` of the whole ledger, as a scalar subquery."""
    return ledger.agg(F.max(MONTH)).scalar()


def category_by_month(ledger: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Detail revenue per month and category, plus a month-total row with NULL category."""
    rows = detail_revenue(ledger).filter(trailing(MONTH, as_of, months))
    g = rows.groupingSets([["month", CATEGORY], ["month"]], "month", CATEGORY).agg(
        dec(F.sum(VALUE)).alias("revenue"))
    return g.select("month", CATEGORY, "revenue")


def _ranked(by: str) -> Column:
    return F.row_number().over(Window.orderBy(F.desc(by), F.asc(CATEGORY))).cast("int")


def revenue_by_product(ledger: DataFrame, year: int) -> DataFrame:
    """A year's revenue per category with the year total, shares and rank."""
    per = (detail_revenue(ledger).filter(year_range(MONTH, year))
           .groupBy(CATEGORY).agg(dec(F.sum(VALUE)).alias("revenue")))
    # One row per category: a whole-table window over it is a handful of rows.
    total = dec(F.sum("revenue").over(Window.partitionBy()))
    out = per.withColumn("total", total)
    return out.select(CATEGORY, "revenue", "total", share_pct("revenue", "total").alias("share_pct"),
                      _ranked("revenue").alias("rank"))


def product_month_matrix(ledger: DataFrame, year: int) -> DataFrame:
    """Dense month x category grid of a year's detail revenue, gaps as 0."""
    rows = detail_revenue(ledger).filter(year_range(MONTH, year))
    cells = rows.groupBy("month", CATEGORY).agg(F.sum(VALUE).alias("revenue"))
    # At most twelve months by the year's categories: as many rows as the grid itself has.
    grid = cells.select("month").distinct().crossJoin(cells.select(CATEGORY).distinct())
    known = cells.select(F.col("month").alias("_month"), F.col(CATEGORY).alias("_category"), "revenue")
    filled = grid.join(known, (F.col("month") == F.col("_month")) & F.col(CATEGORY).eqNullSafe(F.col("_category")), "left")
    return filled.select("month", CATEGORY, dec(F.coalesce(F.col("revenue"), zero())).alias("revenue"))


def product_drivers(ledger: DataFrame, current_year: int) -> DataFrame:
    """Per category: last year, year to date, latest month and annualised growth; plus Total."""
    last_year = current_year - 1
    latest = latest_month(ledger)
    # The latest month counts even where it lies outside the two years.
    rows = detail_revenue(ledger).filter(
        ((F.col(MONTH) >= F.lit(dt.date(last_year, 1, 1))) & (F.col(MONTH) < F.lit(dt.date(current_year + 1, 1, 1))))
        | (F.col(MONTH) == latest))
    yr = F.year(MONTH)
    per = rows.groupBy(CATEGORY).agg(
        dec(F.coalesce(F.sum(F.when(yr == last_year, F.col(VALUE))), zero())).alias("last_year_actual"),
        dec(F.coalesce(F.sum(F.when(yr == current_year, F.col(VALUE))), zero())).alias("ytd_actual"),
        dec(F.coalesce(F.sum(F.when(F.col(MONTH) == latest, F.col(VALUE))), zero())).alias("latest_month_actual"),
        F.count(F.when(yr == last_year, F.lit(1))).alias("n_last"),
        F.count(F.when(yr == current_year, F.lit(1))).alias("n_cur"),
    ).where("n_last + n_cur > 0")
    annualised = F.col("ytd_actual").cast("double") * 12.0 / F.month(latest)
    growth = F.when((F.col("n_last") > 0) & (F.col("n_cur") > 0) & (F.col("last_year_actual") > 0),
                    round_half_up((annualised - F.col("last_year_actual").cast("double"))
                                  / F.col("last_year_actual").cast("double") * 100.0, 1)
                    ).otherwise(F.lit(0.0))
    detail = per.select(CATEGORY, "last_year_actual", "ytd_actual", "latest_month_actual",
                        growth.alias("yoy_growth"))
    total = detail.agg(
        F.lit(TOTAL).alias(CATEGORY),
        dec(F.coalesce(F.sum("last_year_actual"), zero())).alias("last_year_actual"),
        dec(F.coalesce(F.sum("ytd_actual"), zero())).alias("ytd_actual"),
        dec(F.coalesce(F.sum("latest_month_actual"), zero())).alias("latest_month_actual"),
        F.lit(None).cast("double").alias("yoy_growth"),
    )
    return detail.unionByName(total).withColumn("latest_month", latest)


def driver_forecast(drivers: DataFrame, overrides: DataFrame | None = None,
                    default_growth: float = DEFAULT_GROWTH_PCT) -> DataFrame:
    """Next-year forecast per category: override, else computed growth unless 0, else default.

    ``overrides`` is a small caller-supplied table ``product_category, growth_pct``; an explicit
    0 override is honoured.
    """
    cats = drivers.filter(F.col(CATEGORY) != TOTAL)
    if overrides is not None:
        cats = cats.join(F.broadcast(overrides.select(CATEGORY, F.col("growth_pct").alias("override"))),
                         CATEGORY, "left")
    else:
        cats = cats.withColumn("override", F.lit(None).cast("double"))
    g = (F.when(F.col("override").isNotNull(), F.col("override"))
         .when(F.col("yoy_growth").isNotNull() & (F.col("yoy_growth") != 0), F.col("yoy_growth"))
         .otherwise(F.lit(default_growth))).cast("double")
    factor = (F.lit(100).cast("decimal(38,12)") + g.cast("decimal(38,12)")) / F.lit(100)
    per = cats.select(CATEGORY, "last_year_actual", g.alias("growth_used"),
                      dec(F.round(F.col("last_year_actual").cast("decimal(38,12)") * factor, 2)).alias("forecast"))
    total = per.agg(dec(F.coalesce(F.sum("last_year_actual"), zero())).alias("last_year_actual"),
                    dec(F.coalesce(F.sum("forecast"), zero())).alias("forecast"))
    total = total.select(
        F.lit(TOTAL).alias(CATEGORY), "last_year_actual",
        F.when(F.col("last_year_actual") != 0,
               (F.col("forecast").cast("double") / F.col("last_year_actual").cast("double") - 1.0) * 100.0
               ).alias("growth_used"),
        "forecast")
    return per.unionByName(total)


def overrides_frame(spark: SparkSession, overrides: Mapping[str, float]) -> DataFrame:
    """Growth overrides given as a mapping, as a small DataFrame."""
    return spark.createDataFrame([(k, float(v)) for k, v in overrides.items()],
                                 f"{CATEGORY} string, growth_pct double")


def product_yoy(ledger: DataFrame, current_year: int) -> DataFrame:
    """Current-year revenue per category against the whole prior year, ranked."""
    prior_year = current_year - 1
    rows = detail_revenue(ledger).filter(
        (F.col(MONTH) >= F.lit(dt.date(prior_year, 1, 1))) & (F.col(MONTH) < F.lit(dt.date(current_year + 1, 1, 1))))
    yr = F.year(MONTH)
    per = rows.groupBy(CATEGORY).agg(
        dec(F.sum(F.when(yr == current_year, F.col(VALUE)))).alias("current"),
        dec(F.coalesce(F.sum(F.when(yr == prior_year, F.col(VALUE))), zero())).alias("prior"),
        F.count(F.when(yr == current_year, F.lit(1))).alias("n_cur"),
    ).filter(F.col("n_cur") > 0)
    return per.select(CATEGORY, "current", "prior", growth_pct("current", "prior").alias("growth_pct"),
                      _ranked("current").alias("rank"))


def fastest_growing(ledger: DataFrame) -> DataFrame:
    """Categories ranked by growth from 12 months before the latest ledger month to it."""
    latest = latest_month(ledger)
    base = F.add_months(latest, -12)
    rows = detail_revenue(ledger).filter((F.col(MONTH) == latest) | (F.col(MONTH) == base))
    per = rows.groupBy(CATEGORY).agg(
        dec(F.sum(F.when(F.col(MONTH) == latest, F.col(VALUE)))).alias("latest_revenue"),
        dec(F.sum(F.when(F.col(MONTH) == base, F.col(VALUE)))).alias("base_revenue"),
        F.count(F.when(F.col(MONTH) == latest, F.lit(1))).alias("n_latest"),
        F.count(F.when(F.col(MONTH) == base, F.lit(1))).alias("n_base"),
    ).filter((F.col("n_latest") > 0) & (F.col("n_base") > 0) & (F.col("base_revenue") > 0))
    per = per.withColumn("growth_pct", growth_pct("latest_revenue", "base_revenue"))
    return per.select(CATEGORY, "latest_revenue", "base_revenue", "growth_pct",
                      _ranked("growth_pct").alias("rank"))


def category_subtotals(ledger: DataFrame) -> DataFrame:
    """Month x category revenue with month totals and year subtotals labelled Total or YTD."""
    rows = detail_revenue(ledger).withColumn("year", F.year("month"))
    g = rows.groupingSets(
        [["year", "month", CATEGORY], ["year", "month"], ["year", CATEGORY], ["year"]],
        "year", "month", CATEGORY,
    ).agg(dec(F.sum(VALUE)).alias("revenue"), F.grouping("month").alias("is_year_row"))
    full = rows.groupBy("year").agg(F.count_distinct("month").alias("n_months"))
    out = g.join(F.broadcast(full), "year")
    label = F.when(F.col("is_year_row") == 1,
                   F.when(F.col("n_months") == 12, F.lit(TOTAL)).otherwise(F.lit("YTD")))
    return out.select(F.col("year").cast("int").alias("year"), "month", CATEGORY, "revenue", label.alias("label"))


def revenue_mix(ledger: DataFrame, window_months: int = 12) -> DataFrame:
    """Category revenue over the latest months present and shares of the latest month."""
    rows = detail_revenue(ledger)
    recent = rows.select("month").distinct().orderBy(F.desc("month")).limit(window_months)
    in_window = rows.join(F.broadcast(recent), "month", "left_semi")
    newest = recent.agg(F.max("month")).scalar()
    per = in_window.groupBy(CATEGORY).agg(
        dec(F.sum(VALUE)).alias("window_revenue"),
        dec(F.coalesce(F.sum(F.when(F.col("month") == newest, F.col(VALUE))), zero())).alias("latest_revenue"),
    )
    all_latest = F.sum("latest_revenue").over(Window.partitionBy())
    return per.select(CATEGORY, "window_revenue", _ranked("window_revenue").alias("rank"),
                      "latest_revenue", share_pct(F.col("latest_revenue"), all_latest).alias("latest_share_pct"))


def ledger_total_check(ledger: DataFrame, total_label: str = TOTAL) -> DataFrame:
    """Stored Total rows against the sum of their detail rows, per month and metric."""
    det, tot = is_detail(total_label), is_total(total_label)
    g = ledger.groupBy(F.trunc(MONTH, "month").alias("month"), METRIC).agg(
        dec(F.coalesce(F.sum(F.when(det, F.col(VALUE))), zero())).alias("detail_sum"),
        dec(F.sum(F.when(tot, F.col(VALUE)))).alias("stored_total"),
        F.count(F.when(det, F.lit(1))).alias("n_detail"),
        F.count(F.when(tot, F.lit(1))).alias("n_total"),
        F.count(F.when(F.col(CATEGORY).isNull(), F.lit(1))).alias("null_category_rows"),
    ).filter((F.col("n_detail") > 0) | (F.col("n_total") > 0))
    diff = dec(F.col("stored_total") - F.col("detail_sum"))
    status = (F.when(diff == 0, "ok").when(F.col("n_total") == 0, "missing_total")
              .when(F.col("n_detail") == 0, "no_detail").otherwise("mismatch"))
    return g.select("month", METRIC, "detail_sum", "stored_total", diff.alias("difference"),
                    "null_category_rows", status.alias("status"))


def _metric_sum(metric: str) -> Column:
    return dec(F.coalesce(F.sum(F.when(F.col(METRIC) == metric, F.col(VALUE))), zero()))


def gross_margin(ledger: DataFrame, months: int = 6) -> DataFrame:
    """Revenue, gross profit and margin of the latest ``months`` ledger months, from totals."""
    latest = latest_month(ledger)
    rows = total_rows(ledger).filter((F.col(MONTH) >= F.add_months(latest, -(months - 1))) & (F.col(MONTH) <= latest))
    g = rows.groupBy("month").agg(_metric_sum(REVENUE).alias("revenue"), _metric_sum(GROSS_PROFIT).alias("gross_profit"))
    margin = F.when(F.col("revenue") > 0,
                    F.col("gross_profit").cast("double") / F.col("revenue").cast("double") * 100.0)
    return g.select("month", "revenue", "gross_profit", margin.alias("margin_pct"))


def margin_summary(margins: DataFrame, ebitda_factor: float = 0.4) -> DataFrame:
    """Latest margin, change since the first month, mean, and an EBITDA proxy."""
    m = margins.filter(F.col("margin_pct").isNotNull()).withColumn("m", round_half_up("margin_pct", 1))
    s = m.agg(F.max_by("m", "month").alias("latest"), F.min_by("m", "month").alias("first"),
              F.avg("m").alias("avg_margin_pct"), F.count(F.lit(1)).cast("int").alias("months"))
    return s.select(F.col("latest").alias("latest_margin_pct"),
                    (F.col("latest") - F.col("first")).alias("change_pct"),
                    "avg_margin_pct",
                    (F.lit(ebitda_factor) * F.col("latest")).alias("ebitda_proxy_pct"),
                    "months")


def pnl_detail(ledger: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """Sums by month, metric and category for a year or one month, totals included."""
    rng = year_range(MONTH, year) if month is None else (
        (F.col(MONTH) >= F.lit(dt.date(year, month, 1))) & (F.col(MONTH) < F.lit(add_months(dt.date(year, month, 1), 1))))
    return (ledger.filter(rng).groupBy(F.trunc(MONTH, "month").alias("month"), METRIC, CATEGORY)
            .agg(dec(F.sum(VALUE)).alias("amount")))


def pnl_statement(ledger: DataFrame, year: int) -> DataFrame:
    """Each metric by month from stored totals (0 when none), plus a year-total row per metric."""
    rows = ledger.filter(year_range(MONTH, year)).withColumn("month", F.trunc(MONTH, "month"))
    tot_value = F.when(is_total(), F.col(VALUE))
    wide = rows.groupBy(METRIC).pivot("month").agg(F.sum(tot_value))
    months = [c for c in wide.columns if c != METRIC]
    if not months:
        return rows.select(METRIC, "month", dec(F.col(VALUE)).alias("amount")).limit(0)
    long = wide.unpivot([METRIC], months, "month", "amount").select(
        METRIC, F.to_date("month").alias("month"), dec(F.coalesce(F.col("amount"), zero())).alias("amount"))
    year_rows = rows.groupBy(METRIC).agg(dec(F.coalesce(F.sum(tot_value), zero())).alias("amount")).select(
        METRIC, F.lit(None).cast("date").alias("month"), "amount")
    return long.unionByName(year_rows)


def pnl_kpis(ledger: DataFrame, year: int) -> DataFrame:
    """Cost of sales, operating income and their shares of revenue per month."""
    rows = total_rows(ledger).filter(year_range(MONTH, year))
    g = rows.groupBy("month").agg(_metric_sum(REVENUE).alias("revenue"),
                                  _metric_sum(GROSS_PROFIT).alias("gross_profit"),
                                  _metric_sum(OPEX).alias("opex"))
    cogs = dec(F.col("revenue") - F.col("gross_profit"))
    op_inc = F.when(F.col("opex") != 0, dec(F.col("gross_profit") - F.abs(F.col("opex"))))

    def pct(c: Column) -> Column:
        return F.when((F.col("revenue") != 0) & c.isNotNull(),
                      c.cast("double") / F.col("revenue").cast("double") * 100.0)

    g = g.withColumn("cogs", cogs).withColumn("operating_income", op_inc)
    return g.select("month", "revenue", "gross_profit", "cogs", "opex", "operating_income",
                    pct(F.col("gross_profit")).alias("gross_margin_pct"), pct(F.col("cogs")).alias("cogs_pct"),
                    pct(F.abs(F.col("opex"))).alias("opex_pct"),
                    pct(F.col("operating_income")).alias("operating_margin_pct"))


def annual_revenue(ledger: DataFrame, year: int) -> DataFrame:
    """A year's monthly total revenue, a NULL-month year-total row, and months with data."""
    rows = total_rows(ledger).filter((F.col(METRIC) == REVENUE) & year_range(MONTH, year))
    monthly = rows.groupBy("month").agg(dec(F.sum(VALUE)).alias("revenue"))
    n = monthly.agg(F.count(F.lit(1))).scalar()
    year_row = monthly.agg(dec(F.sum("revenue")).alias("revenue")).select(
        F.lit(None).cast("date").alias("month"), "revenue")
    return monthly.unionByName(year_row).withColumn("months_with_data", n.cast("int"))


def quarter_comparison(ledger: DataFrame, first: str, second: str) -> DataFrame:
    """Two calendar quarters' total revenue, change and percent change."""
    (y1, q1), (y2, q2) = parse_quarter(first), parse_quarter(second)
    in1, in2 = quarter_range(MONTH, y1, q1), quarter_range(MONTH, y2, q2)
    rows = total_rows(ledger).filter((F.col(METRIC) == REVENUE) & (in1 | in2))
    s = rows.agg(dec(F.coalesce(F.sum(F.when(in1, F.col(VALUE))), zero())).alias("first_revenue"),
                 dec(F.coalesce(F.sum(F.when(in2, F.col(VALUE))), zero())).alias("second_revenue"))
    return s.select(F.lit(first).alias("first_quarter"), F.lit(second).alias("second_quarter"),
                    "first_revenue", "second_revenue",
                    dec(F.col("second_revenue") - F.col("first_revenue")).alias("change"),
                    growth_pct("second_revenue", "first_revenue", guard="nonzero").alias("change_pct"))


def scenario_forecast(ledger: DataFrame, year: int,
                      scenarios: Sequence[tuple[str, float]] = DEFAULT_SCENARIOS,
                      run_rate_months: int = 3) -> DataFrame:
    """Actual months of a year, then run-rate forecasts per scenario, with year totals.

    The run rate is the mean total revenue of the last ``run_rate_months`` actual months.
    Months of the year without an actual total are forecast.
    """
    spark = ledger.sparkSession
    rows = total_rows(ledger).filter((F.col(METRIC) == REVENUE) & year_range(MONTH, year))
    actual = rows.groupBy(F.month("month").alias("m")).agg(dec(F.sum(VALUE)).alias("actual"))
    last_n = Window.orderBy(F.desc("m"))
    run_rate = (actual.withColumn("pos", F.row_number().over(last_n)).filter(F.col("pos") <= run_rate_months)
                .agg(F.avg("actual"))).scalar()
    cases = spark.createDataFrame([(n, float(f)) for n, f in scenarios], "scenario string, factor double")
    grid = cases.select("scenario", "factor", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m"))
    j = grid.join(F.broadcast(actual), "m", "left")
    factor = F.col("factor").cast("decimal(10,4)")
    revenue = F.when(F.col("actual").isNotNull(), F.col("actual")).otherwise(
        dec(F.round(run_rate.cast("decimal(38,10)") * factor, 2)))
    monthly = j.select("scenario", F.make_date(F.lit(year), F.col("m"), F.lit(1)).alias("month"),
                       F.when(F.col("actual").isNotNull(), "actual").otherwise("forecast").alias("kind"),
                       dec(revenue).alias("revenue"))
    totals = monthly.groupBy("scenario").agg(dec(F.sum("revenue")).alias("revenue")).select(
        "scenario", F.lit(None).cast("date").alias("month"), F.lit("total").alias("kind"), "revenue")
    return monthly.unionByName(totals)


def forecast_vs_actual(ledger: DataFrame, run_rate_months: int = 3) -> DataFrame:
    """Actual revenue of each category and month against the run rate of the months before it.

    The run rate is the mean of the category's last ``run_rate_months`` earlier months with revenue
    rows. A category's first month has no forecast and is left out, as are rows without a category.
    """
    revenue = ledger.filter((F.col(METRIC) == REVENUE) & F.col(CATEGORY).isNotNull())
    months = revenue.groupBy(CATEGORY, F.trunc(MONTH, "month").alias("month")).agg(dec(F.sum(VALUE)).alias("actual"))
    earlier = Window.partitionBy(CATEGORY).orderBy("month").rowsBetween(-run_rate_months, -1)
    out = months.withColumn("forecast", dec(F.round(F.avg("actual").over(earlier), 2))).filter("forecast IS NOT NULL")
    variance = F.col("actual") - F.col("forecast")
    pct = F.when(F.col("forecast") != 0, variance.cast("double") / F.abs("forecast").cast("double") * 100)
    return out.select(CATEGORY, "month", "forecast", "actual", dec(variance).alias("variance"), pct.alias("variance_pct"))


def budget_variance(ledger: DataFrame, year: int, budget_growth: float = 10.0) -> DataFrame:
    """Actual totals against last year's same month grown by ``budget_growth`` %, and the prior month."""
    rows = total_rows(ledger).filter(
        (F.col(MONTH) >= F.lit(dt.date(year - 1, 1, 1))) & (F.col(MONTH) < F.lit(dt.date(year + 1, 1, 1))))
    monthly = rows.groupBy(METRIC, "month").agg(dec(F.sum(VALUE)).alias("amount"))
    cur = monthly.filter(year_range("month", year)).withColumnRenamed("amount", "actual")
    prev_year = monthly.select(METRIC, F.add_months("month", 12).alias("month"), F.col("amount").alias("base"))
    prev_month = monthly.select(METRIC, F.add_months("month", 1).alias("month"), F.col("amount").alias("prior_month"))
    j = cur.join(prev_year, [METRIC, "month"], "left").join(prev_month, [METRIC, "month"], "left")
    factor = (F.lit(100).cast("decimal(38,12)") + F.lit(budget_growth).cast("decimal(38,12)")) / F.lit(100)
    budget = dec(F.round(F.col("base").cast("decimal(38,12)") * factor, 2))
    j = j.withColumn("budget", budget).withColumn("variance", dec(F.col("actual") - F.col("budget")))
    vpct = F.when(F.col("budget") != 0, F.col("variance").cast("double") / F.abs(F.col("budget")).cast("double") * 100.0)
    return j.select(METRIC, "month", "actual", "budget", "variance", vpct.alias("variance_pct"), "prior_month")


def monthly_pnl_totals(ledger: DataFrame) -> DataFrame:
    """Revenue, gross profit and opex per month from the stored totals."""
    return total_rows(ledger).groupBy("month").agg(
        _metric_sum(REVENUE).alias("revenue"), _metric_sum(GROSS_PROFIT).alias("gross_profit"),
        _metric_sum(OPEX).alias("opex"))


def cost_feed_from_ledger(ledger: DataFrame) -> DataFrame:
    """The monthly cost feed (``month, cogs, opex``) implied by the ledger's stored totals."""
    t = monthly_pnl_totals(ledger)
    return t.select("month", dec(F.col("revenue") - F.col("gross_profit")).alias("cogs"),
                    dec(F.abs(F.col("opex"))).alias("opex"))


def income_statement(revenue_by_month: DataFrame, cost_feed: DataFrame) -> DataFrame:
    """Monthly revenue joined to the cost feed, with gross profit, operating income and year totals.

    ``revenue_by_month`` has ``month, revenue``; ``cost_feed`` has ``month, cogs, opex``. Months
    missing from either side count as 0 on that side. Year rows have ``month`` NULL.
    """
    j = revenue_by_month.join(cost_feed, "month", "full_outer").select(
        "month", dec(F.coalesce("revenue", zero())).alias("revenue"),
        dec(F.coalesce("cogs", zero())).alias("cogs"), dec(F.coalesce("opex", zero())).alias("opex"))
    j = j.withColumn("year", F.year("month").cast("int"))
    g = j.groupingSets([["year", "month"], ["year"]], "year", "month").agg(
        dec(F.sum("revenue")).alias("revenue"), dec(F.sum("cogs")).alias("cogs"), dec(F.sum("opex")).alias("opex"))
    g = g.withColumn("gross_profit", dec(F.col("revenue") - F.col("cogs")))
    g = g.withColumn("operating_income", dec(F.col("gross_profit") - F.col("opex")))
    return g.select("year", "month", "revenue", "cogs", "gross_profit", "opex", "operating_income",
                    share_pct("gross_profit", "revenue", otherwise=None).alias("gross_margin_pct"),
                    share_pct("operating_income", "revenue", otherwise=None).alias("operating_margin_pct"))
