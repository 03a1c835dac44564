"""General-ledger reports: journal validation, aging, balance sheet and cash flow statements.

Journal lines are debit-positive. A line may arrive more than once (same ``entry_id`` and
``line_no``); it counts once. Account codes are the leading digits of ``account``.

Scale notes. De-duplication and per-entry checks are keyed on the entry, so they spread over
all tasks. Aging never sorts one party's lines in a single task when it can be avoided:
receivables are allocated per age bucket from per-party bucket sums (an exact shortcut, since
newest-first allocation fills buckets in age order). Payables age by due date, which does not
follow posting order, so they use a two-level running sum: across posting days per party
(bounded by the calendar), then within a party-day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkfin.functions.periods import add_months, to_date

CASH = "1000"
RECEIVABLES = "1100"
PAYABLES = "2000"

def zero() -> Column:
    return F.lit(0).cast("decimal(28,2)")

# Aging buckets as (column, lowest day, highest day); None means open-ended.
RECEIVABLE_BUCKETS = (("d0_30", None, 30), ("d31_60", 31, 60), ("d61_90", 61, 90), ("d90_plus", 91, None))
PAYABLE_BUCKETS = (("current", None, 0), ("d1_30", 1, 30), ("d31_60", 31, 60), ("d61_90", 61, 90),
                   ("d90_plus", 91, None))

# Indirect cash-flow classification of balance-sheet account codes: (first code, last code, section).
# Income and expense codes (4000 and up) form net income; cash (1000-1099) is the result.
INDIRECT_SECTIONS = (
    (1100, 1499, "working_capital"),
    (1500, 1589, "investing"),
    (1590, 1599, "non_cash"),
    (1600, 1999, "investing"),
    (2000, 2499, "working_capital"),
    (2500, 3999, "financing"),
)


def dec(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("decimal(28,2)")


def account_code() -> Column:
    return F.regexp_extract(F.col("account"), r"^\s*(\d+)", 1)


def journal_lines(gl: DataFrame, code: str | None = None) -> DataFrame:
    """Distinct journal lines with their account code, of one code if given.

    Repeated lines are copies, so lines of other accounts go before the shuffle that finds repeats.
    """
    lines = gl.withColumn("code", account_code())
    if code is not None:
        lines = lines.filter(F.col("code") == code)
    return lines.dropDuplicates(["entry_id", "line_no"])


def entry_balances(lines: DataFrame) -> DataFrame:
    """Per entry: distinct lines, debits, credits (negative) and the imbalance."""
    return lines.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        dec(F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), zero())).alias("debit_total"),
        dec(F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), zero())).alias("credit_total"),
    ).withColumn("imbalance", dec(F.col("debit_total") + F.col("credit_total")))


def unbalanced_entries(lines: DataFrame) -> DataFrame:
    return entry_balances(lines).filter(F.col("imbalance") != 0)


def split_journal(gl: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(balanced_lines, quarantined_lines)``: distinct lines of entries that sum to zero or not."""
    lines = journal_lines(gl)
    bad = unbalanced_entries(lines).select("entry_id")
    return lines.join(bad, "entry_id", "left_anti"), lines.join(bad, "entry_id", "left_semi")


def _bucket_case(days: Column, buckets) -> list[tuple[str, Column]]:
    out = []
    for name, lo, hi in buckets:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        out.append((name, cond))
    return out


def receivables_aging(gl: DataFrame, as_of) -> DataFrame:
    """Open receivable balance per customer by invoice age, oldest invoices settled first."""
    as_of = to_date(as_of)
    lines = journal_lines(gl.filter((F.col("posted") <= F.lit(as_of)) & F.col("party_id").isNotNull()), RECEIVABLES)
    age = F.datediff(F.lit(as_of), F.col("posted"))
    cases = _bucket_case(age, RECEIVABLE_BUCKETS)
    sums = [dec(F.coalesce(F.sum(F.when(c & (F.col("amount") > 0), F.col("amount"))), zero())).alias(f"s_{n}")
            for n, c in cases]
    per = lines.groupBy("party_id").agg(dec(F.sum("amount")).alias("balance"), *sums).filter(F.col("balance") != 0)
    parts = newest_first(F.col("balance"), [F.col(f"s_{n}") for n, _ in cases])
    return per.select("party_id", "balance", *[part.alias(n) for part, (n, _) in zip(parts, cases)])


def newest_first(balance: Column, invoiced: list[Column]) -> list[Column]:
    """The open part of each age bucket, youngest first: each takes what the younger ones left of the balance."""
    parts, left = [], F.greatest(balance, zero())
    for bucket in invoiced:
        parts.append(dec(F.least(left, bucket)))
        left = left - parts[-1]
    return parts


def receivables_summary(gl: DataFrame, as_of, months: int = 6) -> DataFrame:
    """Open receivables, their age and days sales outstanding at each of ``months`` month ends up to ``as_of``.

    One aggregation per customer holds the sums of all dates, so the journal is read and shuffled once.
    """
    last = to_date(as_of)
    ends = [add_months(last.replace(day=1), 1 - k) - dt.timedelta(days=1) for k in reversed(range(months))]
    lines = journal_lines(gl.filter(F.col("posted") <= F.lit(ends[-1])), RECEIVABLES)

    def total(condition: Column) -> Column:
        return dec(F.coalesce(F.sum(F.when(condition, F.col("amount"))), zero()))

    invoice, posted, sums = F.col("amount") > 0, F.col("posted"), []
    for i, end in enumerate(ends):
        age = F.datediff(F.lit(end), posted)
        sums += [total(age >= 0).alias(f"balance_{i}"), total(invoice & age.between(0, 89)).alias(f"invoiced_{i}")]
        sums += [total(invoice & (age >= 0) & case).alias(f"{n}_{i}") for n, case in _bucket_case(age, RECEIVABLE_BUCKETS)]
    per = lines.groupBy("party_id").agg(*sums)

    names, rows = [n for n, _, _ in RECEIVABLE_BUCKETS], []
    for i, end in enumerate(ends):
        # Lines without a customer count as invoiced but belong to no balance.
        balance = F.when(F.col("party_id").isNotNull(), F.col(f"balance_{i}")).otherwise(zero())
        parts = newest_first(balance, [F.col(f"{n}_{i}") for n in names])
        figures = {"open_balance": F.greatest(balance, zero()), "credit_balance": F.least(balance, zero()), **dict(zip(names, parts)),
                   "invoiced": F.col(f"invoiced_{i}")}
        rows.append(F.struct(F.lit(end).alias("month_end"), F.count_if(balance > 0).alias("customers"),
                             *[dec(F.coalesce(F.sum(v), zero())).alias(n) for n, v in figures.items()]))
    out = per.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    open_balance = F.col("open_balance").cast("double")
    shares = [F.when(F.col("open_balance") != 0, F.col(n).cast("double") / open_balance * 100).alias("pct_" + n.lstrip("d")) for n in names]
    dso = F.when(F.col("invoiced") != 0, open_balance / F.col("invoiced").cast("double") * 90)
    return out.select("month_end", "customers", "open_balance", "credit_balance", *names, *shares, dso.alias("dso"))


def before_in_day(lines: DataFrame, value: str, newest_first: bool = False, entries: int = 10_000) -> DataFrame:
    """``lines`` with ``before_in_day``: what the party's lines of the same day that come before add up to.

    Lines are ordered by entry and line number. A crowded day is summed in ranges of ``entries``
    entry ids, so its lines spread over tasks and only one row per range is ordered in one place.
    """
    def before(total: str, day_part: WindowSpec, *order: str) -> Column:
        by = [F.desc(c) if newest_first else F.asc(c) for c in order]
        return F.coalesce(F.sum(total).over(day_part.orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)), zero())

    lines = lines.withColumn("entry_range", F.floor(F.col("entry_id") / entries))
    ranges = lines.groupBy("party_id", "posted", "entry_range").agg(F.sum(value).alias("range_total"))
    ranges = ranges.select("party_id", "posted", "entry_range",
                           before("range_total", Window.partitionBy("party_id", "posted"), "entry_range").alias("before_range"))
    within = before(value, Window.partitionBy("party_id", "posted", "entry_range"), "entry_id", "line_no")
    return (lines.withColumn("before_line", within).join(ranges, ["party_id", "posted", "entry_range"])
            .withColumn("before_in_day", dec(F.col("before_range") + F.col("before_line")))
            .drop("entry_range", "before_range", "before_line"))


def invoice_settlement(gl: DataFrame, as_of) -> DataFrame:
    """What each invoice still has open, when payments settled it and how late, oldest invoices paid first.

    Invoices are laid end to end in posting order, and so are the credits; an invoice is settled on
    the day whose credits reach its end. Per customer only days are compared, whose number the
    calendar bounds; an invoice then looks at the few credit days that fall within its own day's stretch.
    """
    as_of = to_date(as_of)
    lines = journal_lines(gl.filter((F.col("posted") <= F.lit(as_of)) & F.col("party_id").isNotNull()), RECEIVABLES)
    amount = F.col("amount")
    days = lines.groupBy("party_id", "posted").agg(
        F.coalesce(F.sum(F.when(amount > 0, amount)), zero()).alias("invoiced"),
        F.coalesce(F.sum(F.when(amount < 0, -amount)), zero()).alias("credited"))
    so_far = Window.partitionBy("party_id").orderBy("posted").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select("party_id", "posted", "invoiced", "credited", F.sum("invoiced").over(so_far).alias("claimed"),
                       F.sum("credited").over(so_far).alias("paid"))
    credits = days.groupBy("party_id").agg(
        F.max("paid").alias("paid_in_all"),
        F.sort_array(F.collect_list(F.when(F.col("credited") > 0, F.struct("paid", F.col("posted").alias("day"))))).alias("credits"))
    # A credit day settles invoices of this day if its stretch overlaps the day's own.
    earlier = F.col("claimed") - F.col("invoiced")
    days = (days.filter("invoiced > 0").join(credits, "party_id")
            .withColumn("reaching", F.filter("credits", lambda c: c.paid > earlier))
            .withColumn("within", F.size(F.filter("reaching", lambda c: c.paid < F.col("claimed"))))
            .select("party_id", "posted", earlier.alias("before_day"), "paid_in_all", F.slice("reaching", 1, F.col("within") + 1).alias("credits")))
    invoices = before_in_day(lines.filter(amount > 0).select("entry_id", "line_no", "party_id", "posted", "due_date", "amount"), "amount")
    claim = F.col("before_day") + F.col("before_in_day") + amount
    settling = F.try_element_at(F.filter("credits", lambda c: c.paid >= F.col("claim")), F.lit(1))["day"]
    out = (invoices.join(days, ["party_id", "posted"]).withColumn("claim", claim)
           .withColumn("open_amount", dec(F.greatest(F.least(F.col("claim") - F.col("paid_in_all"), amount), zero())))
           .withColumn("settled_on", F.when(F.col("open_amount") == 0, F.greatest(settling, "posted"))))
    return out.select("entry_id", "line_no", "party_id", "posted", "due_date", "amount", "open_amount", "settled_on",
                      F.datediff("settled_on", "posted").alias("days_to_pay"),
                      F.datediff(F.coalesce("settled_on", F.lit(as_of)), "due_date").alias("days_late"))


def open_bills(gl: DataFrame, as_of) -> DataFrame:
    """party_id, balance, due and open_part of every bill, newest bills kept open first.

    A vendor without bills has rows too, with due NULL and nothing open.

    Per party and posting day one aggregation gives both the net movement (for the balance) and
    the bills' total (for the newest-first running sum); the lines are scanned twice, once for
    these day totals and once for the bills themselves.
    """
    as_of = to_date(as_of)
    lines = journal_lines(gl.filter((F.col("posted") <= F.lit(as_of)) & F.col("party_id").isNotNull()), PAYABLES)
    days = lines.groupBy("party_id", "posted").agg(
        F.sum("amount").alias("day_net"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), zero()).alias("day_bills"))
    # Rows per party are posting days, bounded by the calendar.
    party = Window.partitionBy("party_id")
    newer_days = party.orderBy(F.desc("posted")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("party_id", "posted", dec(-F.sum("day_net").over(party)).alias("balance"),
                       F.coalesce(F.sum("day_bills").over(newer_days), zero()).alias("before_day"))
    bills = lines.filter(F.col("amount") < 0).select(
        "party_id", "posted", "entry_id", "line_no", dec(-F.col("amount")).alias("open_amount"),
        F.coalesce(F.col("due_date"), F.col("posted")).alias("due"))
    bills = before_in_day(bills, "open_amount", newest_first=True)
    # Every party-day drives the result, so parties whose lines are all payments still appear.
    b = days.join(bills, ["party_id", "posted"], "left")
    newer = F.col("before_day") + F.col("before_in_day")
    assigned = F.greatest(F.least(F.col("open_amount"), F.col("balance") - newer), zero())
    return b.select("party_id", "balance", "due", assigned.alias("open_part"))


def payables_aging(gl: DataFrame, as_of) -> DataFrame:
    """Open payable balance per vendor by days past due."""
    cases = _bucket_case(F.datediff(F.lit(to_date(as_of)), F.col("due")), PAYABLE_BUCKETS)
    out = open_bills(gl, as_of).groupBy("party_id").agg(
        F.first("balance").alias("balance"),
        *[dec(F.coalesce(F.sum(F.when(c, F.col("open_part"))), zero())).alias(n) for n, c in cases])
    out = out.filter(F.col("balance") != 0)
    return out.select("party_id", "balance",
                      *[dec(F.when(F.col("balance") > 0, F.coalesce(F.col(n), zero())).otherwise(zero())).alias(n)
                        for n, _ in cases])


def balance_sheet(gl: DataFrame, date_1, date_2) -> DataFrame:
    """Account balances at two dates; income and expense roll into Current Earnings (equity)."""
    d1, d2 = to_date(date_1), to_date(date_2)
    lines = journal_lines(gl.filter(F.col("posted") <= F.lit(d2)))
    section = F.lower(F.col("section"))
    pl = section.isin("income", "expense")
    keyed = lines.select(
        F.when(pl, F.lit("Current Earnings")).otherwise(F.col("account")).alias("account"),
        F.when(pl, F.lit("equity")).otherwise(section).alias("section"),
        F.col("posted"), F.col("amount"))
    g = keyed.groupBy("account").agg(
        F.max("section").alias("section"),
        F.coalesce(F.sum(F.when(F.col("posted") <= F.lit(d1), F.col("amount"))), zero()).alias("raw_1"),
        F.coalesce(F.sum("amount"), zero()).alias("raw_2"))
    sign = F.when(F.col("section") == "asset", F.lit(1)).otherwise(F.lit(-1))
    return g.select("account", "section", dec(F.col("raw_1") * sign).alias("balance_1"),
                    dec(F.col("raw_2") * sign).alias("balance_2"))


def balance_sheet_summary(gl: DataFrame, dates) -> DataFrame:
    """Subtotals, current ratio and the balance check at each of the given dates, in one pass.

    Short-term items are those with codes below 1500 (assets) and 2500 (liabilities).
    """
    dates = [to_date(d) for d in dates]
    lines = journal_lines(gl.filter(F.col("posted") <= F.lit(max(dates))))
    section, code = F.lower("section"), F.col("code").try_cast("int")
    asset, liability = section == "asset", section == "liability"
    short_asset = asset & F.coalesce(code.between(1000, 1499), F.lit(False))
    short_liability = liability & F.coalesce(code.between(2000, 2499), F.lit(False))
    figures = {"cash": (F.col("code") == CASH, 1), "current_assets": (short_asset, 1), "non_current_assets": (asset & ~short_asset, 1),
               "current_liabilities": (short_liability, -1), "long_term_liabilities": (liability & ~short_liability, -1),
               "equity": (section.isin("equity", "income", "expense"), -1)}
    rows = [F.struct(F.lit(d).alias("as_of"), *[
        dec(F.coalesce(F.sum(F.when(which & (F.col("posted") <= F.lit(d)), F.col("amount") * sign)), zero())).alias(n)
        for n, (which, sign) in figures.items()]) for d in dates]
    out = lines.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    out = out.withColumns({"total_assets": dec(F.col("current_assets") + F.col("non_current_assets")),
                           "total_liabilities": dec(F.col("current_liabilities") + F.col("long_term_liabilities"))})
    out = out.withColumn("difference", dec(F.col("total_assets") - F.col("total_liabilities") - F.col("equity")))
    ratio = F.when(F.col("current_liabilities") != 0, F.col("current_assets").cast("double") / F.col("current_liabilities").cast("double"))
    return out.select("as_of", "cash", "current_assets", "non_current_assets", "total_assets", "current_liabilities",
                      "long_term_liabilities", "total_liabilities", "equity", "difference",
                      (F.col("difference") == 0).alias("balanced"), ratio.alias("current_ratio"))


def trial_balance(gl: DataFrame, from_date, to_date_) -> DataFrame:
    """Opening balance, debits, credits and closing balance of every account; amounts are debit positive."""
    first, last = F.lit(to_date(from_date)), F.lit(to_date(to_date_))
    amount, inside = F.col("amount"), F.col("posted") >= first

    def total(condition: Column, value: Column) -> Column:
        return dec(F.coalesce(F.sum(F.when(condition, value)), zero()))

    return (journal_lines(gl.filter(F.col("posted") <= last)).groupBy("account", "section")
            .agg(total(~inside, amount).alias("opening"), total(inside & (amount > 0), amount).alias("debits"),
                 total(inside & (amount < 0), -amount).alias("credits"))
            .withColumn("closing", dec(F.col("opening") + F.col("debits") - F.col("credits"))))


def cash_lines(gl: DataFrame) -> DataFrame:
    return journal_lines(gl, CASH)


def cash_flow_direct(gl: DataFrame) -> DataFrame:
    """Cash receipts and payments by month and activity, with opening and closing cash."""
    cash = cash_lines(gl).withColumn("month", F.trunc("posted", "month")).withColumn(
        "activity", F.coalesce(F.col("activity"), F.lit("unclassified")))
    g = cash.groupBy("month", "activity").agg(
        dec(F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), zero())).alias("receipts"),
        dec(F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), zero())).alias("payments"))
    g = g.withColumn("net", dec(F.col("receipts") - F.col("payments")))
    # Rows are months x activities (calendar-bounded): running cash over a month index.
    idx = F.year("month") * 12 + F.month("month")
    before = Window.orderBy(idx).rangeBetween(Window.unboundedPreceding, -1)
    month_net = F.sum("net").over(Window.partitionBy("month"))
    g = g.withColumn("opening", dec(F.coalesce(F.sum("net").over(before), zero())))
    return g.select("month", "activity", "receipts", "payments", "net", "opening",
                    dec(F.col("opening") + month_net).alias("closing"))


def cash_13_week(gl: DataFrame, start, min_cash: float = 0.0, weeks: int = 13) -> DataFrame:
    """Weekly cash for ``weeks`` weeks from ``start``: flows, balances, lowest week, shortfalls.

    Lines before ``start`` fall into week 0, so one aggregation gives the opening balance and
    every week's flows; the running balance is a window over the week spine.
    """
    start = to_date(start)
    end = start + dt.timedelta(days=7 * weeks)
    cash = cash_lines(gl.filter(F.col("posted") < F.lit(end)))
    week = F.when(F.col("posted") < F.lit(start), F.lit(0)).otherwise(
        (F.floor(F.datediff(F.col("posted"), F.lit(start)) / 7) + 1).cast("int"))
    flows = cash.groupBy(week.alias("week")).agg(
        dec(F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), zero())).alias("receipts"),
        dec(F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), zero())).alias("payments"))
    spine = gl.sparkSession.range(0, weeks + 1).select(F.col("id").cast("int").alias("week"))
    w = spine.join(flows, "week", "left").select(
        "week", dec(F.coalesce("receipts", zero())).alias("receipts"), dec(F.coalesce("payments", zero())).alias("payments"))
    w = w.withColumn("net", dec(F.col("receipts") - F.col("payments")))
    # Fourteen rows: running sums over the week spine (week 0 is everything before the start).
    before = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    w = w.withColumn("opening", dec(F.coalesce(F.sum("net").over(before), zero())))
    w = w.filter(F.col("week") > 0).withColumn("closing", dec(F.col("opening") + F.col("net")))
    lowest = F.row_number().over(Window.orderBy(F.asc("closing"), F.asc("week"))) == 1
    return w.select("week", F.date_add(F.lit(start), (F.col("week") - 1) * 7).alias("week_start"),
                    "receipts", "payments", "net", "opening", "closing",
                    lowest.alias("lowest"), (F.col("closing") < F.lit(min_cash)).alias("below_minimum"))


def cash_projection(gl: DataFrame, as_of, weeks: int = 13) -> DataFrame:
    """Cash of the coming ``weeks``: open invoices and bills when they fall due, and the usual other operating cash.

    Overdue parts are expected in the first week. Other operating cash is the weekly mean of the same
    number of weeks before, over lines that name no customer or vendor.
    """
    as_of = to_date(as_of)
    cash = cash_lines(gl.filter(F.col("posted") <= F.lit(as_of)))
    usual = (F.col("activity") == "operating") & F.col("party_id").isNull() & (F.col("posted") > F.lit(as_of - dt.timedelta(days=7 * weeks)))
    opening = cash.agg(dec(F.coalesce(F.sum("amount"), zero()))).scalar()
    other = cash.agg(dec(F.round(F.coalesce(F.sum(F.when(usual, F.col("amount"))), zero()) / weeks, 2))).scalar()

    def due_by_week(parts: DataFrame, due: Column, amount: str, name: str) -> DataFrame:
        week = F.greatest(F.ceil(F.datediff(due, F.lit(as_of)) / 7), F.lit(1)).cast("int")
        return parts.filter(F.col(amount) > 0).groupBy(week.alias("week")).agg(F.sum(amount).alias(name))

    collections = due_by_week(invoice_settlement(gl, as_of), F.coalesce("due_date", "posted"), "open_amount", "collections")
    payments = due_by_week(open_bills(gl, as_of), F.col("due"), "open_part", "vendor_payments")
    w = gl.sparkSession.range(1, weeks + 1).select(F.col("id").cast("int").alias("week")).join(collections, "week", "left").join(payments, "week", "left")
    w = w.select("week", *[dec(F.coalesce(c, zero())).alias(c) for c in ("collections", "vendor_payments")], other.alias("other_operating"))
    w = w.withColumn("net", dec(F.col("collections") - F.col("vendor_payments") + F.col("other_operating")))
    # One row per week: the windows are as small as the report.
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w = w.withColumn("closing", dec(F.sum("net").over(so_far) + opening)).withColumn("opening", dec(F.col("closing") - F.col("net")))
    lowest = F.row_number().over(Window.orderBy("closing", "week")) == 1
    return w.select("week", F.date_add(F.lit(as_of), F.col("week") * 7).alias("week_end"), "opening", "collections", "vendor_payments",
                    "other_operating", "net", "closing", lowest.alias("lowest"))


def indirect_section(sections=INDIRECT_SECTIONS) -> Column:
    code = account_code().cast("int")
    expr = F.when(code < 1100, F.lit("cash")).when(code >= 4000, F.lit("net_income"))
    for lo, hi, name in sections:
        expr = expr.when((code >= lo) & (code <= hi), F.lit(name))
    return expr.otherwise(F.lit("unmapped"))


def cash_flow_indirect(lines: DataFrame) -> DataFrame:
    """Indirect cash flow per month from journal lines.

    Net income is minus the income and expense lines. Every other non-cash line moves cash by
    minus its amount (an asset rising uses cash, a liability rising brings it in), classified as
    non-cash items, working capital, investing or financing. Operating is net income plus
    non-cash items plus working capital; ``net_change`` adds investing and financing and equals
    the change in cash when every entry balances.
    """
    x = lines.withColumn("section", indirect_section()).filter(F.col("section") != "cash")
    x = x.withColumn("month", F.trunc("posted", "month"))
    g = x.groupBy("month").agg(*[
        dec(F.coalesce(F.sum(F.when(F.col("section") == s, -F.col("amount"))), zero())).alias(s)
        for s in ("net_income", "non_cash", "working_capital", "investing", "financing", "unmapped")])
    g = g.withColumn("operating", dec(F.col("net_income") + F.col("non_cash") + F.col("working_capital")))
    g = g.withColumn("net_change", dec(F.col("operating") + F.col("investing") + F.col("financing")
                                       + F.col("unmapped")))
    long = g.selectExpr(
        "month",
        "stack(8, 'net_income', net_income, 'non_cash', non_cash, 'working_capital', working_capital, "
        "'operating', operating, 'investing', investing, 'financing', financing, 'unmapped', unmapped, "
        "'net_change', net_change) AS (line, amount)")
    return long


def cash_reconciliation(lines: DataFrame) -> DataFrame:
    """Direct cash flow per month and section against the indirect method, with the variance."""
    direct = (lines.filter(F.col("code") == CASH).withColumn("month", F.trunc("posted", "month"))
              .withColumn("section", F.coalesce(F.col("activity"), F.lit("unclassified")))
              .groupBy("month", "section").agg(dec(F.sum("amount")).alias("direct")))
    indirect = (cash_flow_indirect(lines).filter(F.col("line").isin("operating", "investing", "financing"))
                .select("month", F.col("line").alias("section"), F.col("amount").alias("indirect")))
    j = direct.join(indirect, ["month", "section"], "full_outer")
    d, i = F.coalesce(F.col("direct"), zero()), F.coalesce(F.col("indirect"), zero())
    return j.select("month", "section", dec(d).alias("direct"), dec(i).alias("indirect"),
                    dec(d - i).alias("variance"))
