"""Balance-sheet schedules: depreciation, loan repayment, prepaid amortization, deferred revenue.

Month counts between two first-of-month dates include both ends. Money is computed in decimal
and each reported amount is rounded half-up to cents on its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfin.functions.periods import add_months, to_date


#: Accounts debited and credited by the monthly entry of each kind of item.
POSTING_ACCOUNTS = {"asset": ("6800 Depreciation", "1590 Accumulated Depreciation"), "prepaid": ("6200 Software", "1200 Prepaid Expenses"),
                    "deferred": ("2200 Deferred Revenue", "4000 Subscription Revenue")}


def dec(c: Column | str, precision: int = 18) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(f"decimal({precision},2)")


def month_index(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)


def months_inclusive(start: Column | str, end: Column | str) -> Column:
    """Months from ``start`` to ``end`` counting both ends (0 or less when end is earlier)."""
    return month_index(end) - month_index(start) + 1


def _clamp(c: Column, lo: Column | int, hi: Column) -> Column:
    return F.least(F.greatest(c, F.lit(lo) if isinstance(lo, int) else lo), hi)


def _prorate(amount: Column, used: Column, total: Column) -> Column:
    """``amount x used / total`` rounded to cents, in decimal arithmetic."""
    return F.round(amount.cast("decimal(38,12)") * used / total, 2)


def depreciation(items: DataFrame, as_of_month, keep: Sequence[str] = ()) -> DataFrame:
    """Straight-line charge, accumulated depreciation and net book value per asset, with columns to ``keep``."""
    as_of = F.lit(to_date(as_of_month))
    a = items.filter(F.col("kind") == "asset")
    life = F.col("periods")
    valid = life.isNotNull() & (life > 0)
    used = F.when(valid, _clamp(months_inclusive(F.col("start_month"), as_of), 0, life)).otherwise(F.lit(0))
    a = a.withColumn("months_used", used.cast("int"))
    acc = F.when(valid, _prorate(F.col("amount"), F.col("months_used"), life)).otherwise(F.lit(0))
    a = a.withColumn("accumulated", dec(acc))
    return a.select("item_id", "category", F.col("amount").alias("cost"), "months_used",
                    dec(F.when(valid, F.round(F.col("amount").cast("decimal(38,12)") / life, 2))).alias("monthly_charge"),
                    "accumulated", dec(F.col("amount") - F.col("accumulated")).alias("net"), *keep)


def fixed_asset_summary(items: DataFrame, as_of_month) -> DataFrame:
    """Assets by category, and over all in a row with category NULL: values, mean life and the month's charge."""
    assets = depreciation(items, as_of_month, keep=["periods", "start_month"])
    running = months_inclusive("start_month", F.lit(to_date(as_of_month))).between(F.lit(1), F.col("periods"))
    measures = [F.count(F.lit(1)).alias("assets"), *[_total(c).alias(n) for c, n in (("cost", "gross"), ("accumulated", "accumulated"), ("net", "net"))],
                (F.avg(F.when(F.col("periods") > 0, F.col("periods"))) / 12).alias("avg_life_years"),
                _total(F.when(running, F.col("monthly_charge"))).alias("month_charge")]
    overall = assets.agg(F.lit(None).cast("string").alias("category"), *measures)
    return assets.groupBy("category").agg(*measures).unionByName(overall.withColumn("avg_life_years", F.lit(None).cast("double")))


def _total(c: Column | str) -> Column:
    return dec(F.coalesce(F.sum(c), F.lit(0)), 28)


def loan_schedule(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per loan and period: equal principal, interest on the opening balance, and columns to ``keep``."""
    loans = items.filter((F.col("kind") == "loan") & (F.col("periods") > 0)
                         & F.col("periods_per_year").isNotNull() & (F.col("periods_per_year") > 0)
                         & F.col("annual_rate").isNotNull())
    k = loans.select("item_id", "start_month", "amount", "annual_rate",
                     F.col("periods").alias("p"), F.col("periods_per_year").alias("f"),
                     F.explode(F.sequence(F.lit(1), F.col("periods"))).alias("period"))
    a = F.col("amount").cast("decimal(38,12)")
    opening = a * (F.col("p") - F.col("period") + 1) / F.col("p")
    principal = a / F.col("p")
    interest = opening * F.col("annual_rate") / F.col("f")
    due = F.add_months(F.col("start_month"), F.floor((F.col("period") - 1) * 12 / F.col("f")).cast("int"))
    return k.select("item_id", F.col("period").cast("int").alias("period"), due.alias("due_month"),
                    dec(F.round(opening, 2)).alias("opening"), dec(F.round(principal, 2)).alias("principal_paid"),
                    dec(F.round(interest, 2)).alias("interest"),
                    dec(F.round(opening - principal, 2)).alias("closing"), *keep)


def debt_maturity(items: DataFrame, as_of_month) -> DataFrame:
    """Principal and interest still due per calendar year, and over all years in a row with year NULL.

    Loans drawn after ``as_of_month`` are left out. The rate is weighted by the principal due.
    """
    as_of = to_date(as_of_month)
    due = loan_schedule(items.filter(F.col("start_month") <= F.lit(as_of)), keep=["annual_rate"]).filter(F.col("due_month") > F.lit(as_of))
    principal = F.col("principal_paid")
    soon = F.when(F.col("due_month") <= F.lit(add_months(as_of, 12)), principal)
    weighted = F.sum(principal.cast("double") * F.col("annual_rate").cast("double")) / F.sum(principal).cast("double") * 100
    measures = [F.count_distinct("item_id").alias("loans"), _total(principal).alias("principal_due"), _total("interest").alias("interest_due"),
                _total(soon).alias("due_12_months"), F.when(F.sum(principal) != 0, weighted).alias("weighted_rate_pct")]
    return (due.groupBy(F.year("due_month").alias("year")).agg(*measures)
            .unionByName(due.agg(F.lit(None).cast("int").alias("year"), *measures)))


def _term_items(items: DataFrame, kind: str, as_of_month) -> DataFrame:
    as_of = F.lit(to_date(as_of_month))
    t = items.filter((F.col("kind") == kind) & F.col("end_month").isNotNull()
                     & (F.col("end_month") >= F.col("start_month")))
    t = t.withColumn("months", months_inclusive("start_month", "end_month").cast("int"))
    return t.withColumn("used", _clamp(months_inclusive(F.col("start_month"), as_of), 0, F.col("months")).cast("int"))


def prepaid_amortization(items: DataFrame, as_of_month) -> DataFrame:
    """Amount used and balance left of each prepaid expense at a month."""
    t = _term_items(items, "prepaid", as_of_month)
    t = t.withColumn("amortized", dec(_prorate(F.col("amount"), F.col("used"), F.col("months"))))
    return t.select("item_id", "category", "amount", "months", "used", "amortized",
                    dec(F.col("amount") - F.col("amortized")).alias("balance"),
                    (F.col("used") / F.col("months") * 100.0).alias("pct_used"))


def deferred_revenue(items: DataFrame, as_of_month, horizon: int = 12) -> DataFrame:
    """Recognised, deferred, due within ``horizon`` months and later, per category."""
    t = _term_items(items, "deferred", as_of_month)

    def cum(k: Column) -> Column:
        return _prorate(F.col("amount"), F.least(k, F.col("months")), F.col("months"))

    t = t.select("category", "amount", cum(F.col("used")).alias("recognized"),
                 cum(F.col("used") + horizon).alias("cum_next"))
    t = t.select("category", "recognized", (F.col("amount") - F.col("recognized")).alias("deferred"),
                 (F.col("cum_next") - F.col("recognized")).alias("next_12"))
    t = t.withColumn("later", F.col("deferred") - F.col("next_12"))
    return t.groupBy("category").agg(
        F.count(F.lit(1)).alias("contracts"),
        *[dec(F.sum(c), 28).alias(c) for c in ("recognized", "deferred", "next_12", "later")])


def month_end_postings(items: DataFrame, to_month) -> DataFrame:
    """What depreciation, prepaid amortization and revenue recognition post for each item and month up to ``to_month``.

    Each amount is the rounded total by its month less the one by the month before, so an item's
    postings add up to its amount with no cent left over.
    """
    last = F.lit(to_date(to_month))
    asset, term = F.col("kind") == "asset", F.col("kind").isin("prepaid", "deferred")
    months = F.when(asset, F.col("periods")).when(term, months_inclusive("start_month", "end_month"))
    k = (items.withColumn("months", months).filter("months > 0")
         .withColumn("elapsed", F.least("months", months_inclusive("start_month", last))).filter("elapsed > 0")
         .select("item_id", "kind", "amount", "start_month", "months", F.explode(F.sequence(F.lit(1), F.col("elapsed"))).alias("k")))
    total = _prorate(F.col("amount"), F.col("k"), F.col("months"))
    before = _prorate(F.col("amount"), F.col("k") - 1, F.col("months"))
    return k.select("item_id", F.add_months(F.trunc("start_month", "month"), F.col("k").cast("int") - 1).alias("month"), "kind",
                    dec(total - before).alias("posted"), dec(F.col("amount") - total).alias("balance")).filter("posted <> 0")


def posting_lines(postings: DataFrame, accounts: Mapping[str, tuple[str, str]] = POSTING_ACCOUNTS) -> DataFrame:
    """Two journal lines per posting, debit first, that cancel out; they are posted on the month's last day."""
    sides = F.create_map(*[x for kind, (debit, credit) in accounts.items() for x in (F.lit(kind), F.array(F.lit(debit), F.lit(credit)))])
    return (postings.select("item_id", "month", "posted", F.posexplode(sides[F.col("kind")]).alias("side", "account"))
            .select("item_id", (F.col("side") + 1).alias("line_no"), F.last_day("month").alias("posted"), "account",
                    dec(F.when(F.col("side") == 0, F.col("posted")).otherwise(-F.col("posted"))).alias("amount")))
