"""Question logs: report intent and named periods of free-text finance questions, in bulk.

A question is taken as a set of words. Each intent asks for a subject (revenue, customers, margin)
together with words that say what is wanted of it (a count, a ranking, growth) or a named period;
the most specific intents are tried first. Periods are read relative to when the question was
asked. Everything runs as Spark expressions over whole question tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"

REVENUE = ("revenue", "revenues", "sales", "income", "turnover", "earn", "earned", "make", "made")
CUSTOMERS = ("customer", "customers", "client", "clients", "account", "accounts")
PRODUCTS = ("product", "products", "category", "categories")
MARGIN = ("margin", "margins", "profitability", "profitable")
GROWTH = ("growth", "grow", "grows", "growing", "grew", "grown", "mom")
TREND = ("trend", "trends", "trended", "trending", "history")
RANKING = ("top", "biggest", "largest", "best", "highest", "fastest", "quickest", "strongest", "most")
COUNTING = ("many", "number", "count", "active", "total")

# English month names in calendar order, and the words that stand for each.
MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december")
MONTH_WORDS = {word: number for number, name in enumerate(MONTHS, start=1) for word in (name, name[:3])} | {"sept": 9}


def words_of(question: Column) -> Column:
    """The question's runs of letters and digits, in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(question, F.lit(""))), r"(?U)[^\p{L}\p{N}]+"), lambda word: word != "")


def _year(word: Column) -> Column:
    """The year a word of two or four digits stands for, else NULL."""
    return F.when(word.rlike("^(20)?[0-9]{2}$"), F.right(word, F.lit(2)).try_cast("int") + 2000)


def question_periods(questions: DataFrame, question_col: str = "question", asked_col: str = "asked_at") -> DataFrame:
    """Add the periods a question names, relative to the day it was asked.

    Every word is read together with the two after it. ``month`` (first day) is the first of "last month",
    "this month" and a month's name followed by a year; ``quarter_1`` and ``quarter_2`` the first two of
    q1 to q4 followed by a year; ``n_months`` the number in "last N months", for N below 1,000; ``year``
    the first word from 2000 to 2099. Years may have two digits except when they stand alone.
    """
    words = words_of(F.col(question_col))
    this_month = F.trunc(F.to_date(F.col(asked_col)), "month")
    numbers = F.create_map(*[F.lit(x) for pair in MONTH_WORDS.items() for x in pair])
    read = questions.withColumn("_read", F.transform(words, lambda word, at: F.struct(
        word.alias("word"), F.get(words, at + 1).alias("next"), F.get(words, at + 2).alias("after"))))

    def named(period) -> Column:
        """All periods that ``period`` finds at a word, in the order of the question."""
        return F.filter(F.transform("_read", lambda r: period(r["word"], r["next"], r["after"])), lambda found: found.isNotNull())

    def month(word: Column, following: Column, _: Column) -> Column:
        return (F.when((word == "last") & (following == "month"), F.add_months(this_month, -1))
                .when((word == "this") & (following == "month"), this_month)
                .otherwise(F.make_date(_year(following), F.try_element_at(numbers, word), F.lit(1))))

    def quarter(word: Column, following: Column, _: Column) -> Column:
        return F.when(word.rlike("^q[1-4]$") & _year(following).isNotNull(), F.concat(_year(following).cast("string"), F.lit("-"), F.upper(word)))

    def span(word: Column, following: Column, after: Column) -> Column:
        return F.when(word.isin("last", "past", "previous", "latest") & after.isin("month", "months") & following.rlike("^[0-9]{1,3}$"),
                      following.try_cast("int"))

    def year(word: Column, *_: Column) -> Column:
        return F.when(word.rlike("^20[0-9]{2}$"), _year(word))

    quarters = named(quarter)
    return read.select(*questions.columns, F.to_date(F.col(asked_col)).alias("asked_on"), F.get(named(month), F.lit(0)).alias("month"),
                       F.get(quarters, F.lit(0)).alias("quarter_1"), F.get(quarters, F.lit(1)).alias("quarter_2"),
                       F.get(named(span), F.lit(0)).alias("n_months"), F.get(named(year), F.lit(0)).alias("year"))


def question_intents(questions: DataFrame, question_col: str = "question", asked_col: str = "asked_at") -> DataFrame:
    """Add ``intent``: the most specific report the question's words and periods ask for, else unknown."""
    p = question_periods(questions, question_col, asked_col)
    words = words_of(F.col(question_col))

    def has(*names: str) -> Column:
        return F.arrays_overlap(words, F.array(*[F.lit(n) for n in names]))

    money, people = has(*REVENUE), has(*CUSTOMERS)
    ordered = (
        ("quarter_comparison", F.col("quarter_2").isNotNull()),
        ("top_customers", people & has(*RANKING)),
        ("customer_count", people & (has(*COUNTING) | F.col("month").isNotNull())),
        ("gross_margin", has(*MARGIN) | (has("gross") & has("profit"))),
        ("fastest_growing", has(*GROWTH) & has(*RANKING)),
        ("mom_growth", has(*GROWTH) | (has("month") & has("over"))),
        ("revenue_by_product", has(*PRODUCTS)),
        ("revenue_trend", money & (has(*TREND) | F.col("n_months").isNotNull())),
        ("month_revenue", money & F.col("month").isNotNull()),
        ("year_revenue", money & F.col("year").isNotNull()),
    )
    intent = F.coalesce(*[F.when(asked_for, F.lit(name)) for name, asked_for in ordered], F.lit(UNKNOWN))
    return p.withColumn("intent", intent)


def question_answers(tagged: DataFrame, monthly: DataFrame, active: DataFrame, ledger_monthly: DataFrame,
                     categories: DataFrame, top_accounts: DataFrame) -> DataFrame:
    """Figures answering each tagged question for the period it names.

    Inputs are monthly report tables, each bounded by the calendar (one row per month, or per
    month and category, or per asked month), so they are broadcast to the question rows:

    * ``monthly``: ``month, revenue, source`` (ledger total, else account revenue);
    * ``active``: ``month, active_customers``;
    * ``ledger_monthly``: ``month, revenue, gross_profit`` from the ledger's stored totals;
    * ``categories``: ``month, product_category, revenue`` of detail rows;
    * ``top_accounts``: ``asked_month, user_id, revenue`` of the best account over the three
      months before each asked month.

    A fastest-growing question gets the category that grew most from twelve months before its month.

    Output: ``question_id, intent, period, label, value``. Without a named period the answer
    is for the last full month before the question (or its year). A trend question's value is
    the change over the N months ending there (6 when it names none).
    """
    t = tagged.withColumn("asked_month", F.trunc("asked_on", "month"))
    last_full = F.add_months(F.col("asked_month"), -1)
    month = F.coalesce(F.col("month"), last_full)
    t = t.withColumn("ref_month", month).withColumn("ref_year", F.coalesce(F.col("year"), F.year(last_full)))

    m = F.broadcast(monthly.select(F.col("month").alias("ref_month"), F.col("revenue").alias("m_revenue")))
    a = F.broadcast(active.select(F.col("month").alias("ref_month"), F.col("active_customers").alias("m_active")))
    lm = ledger_monthly.select("month", "revenue", "gross_profit")
    margin = F.broadcast(lm.select(F.col("month").alias("ref_month"),
                                   F.when(F.col("revenue") > 0, F.col("gross_profit").cast("double")
                                          / F.col("revenue").cast("double") * 100.0).alias("m_margin")))
    years = F.broadcast(lm.groupBy(F.year("month").alias("ref_year")).agg(F.sum("revenue").alias("y_revenue")))
    q_rev = lm.groupBy(F.format_string("%04d-Q%d", F.year("month"), F.quarter("month")).alias("q")).agg(
        F.sum("revenue").alias("q_revenue"))
    q1 = F.broadcast(q_rev.select(F.col("q").alias("quarter_1"), F.col("q_revenue").alias("q1_revenue")))
    q2 = F.broadcast(q_rev.select(F.col("q").alias("quarter_2"), F.col("q_revenue").alias("q2_revenue")))
    prev = F.broadcast(monthly.select(F.add_months("month", 1).alias("ref_month"), F.col("revenue").alias("p_revenue")))
    span_start = F.broadcast(monthly.select(F.col("month").alias("span_month"), F.col("revenue").alias("s_revenue")))
    cat_year = categories.groupBy(F.year("month").alias("ref_year"), "product_category").agg(
        F.sum("revenue").alias("c_revenue"))
    best_cat = F.broadcast(cat_year.groupBy("ref_year").agg(
        F.max_by("product_category", F.struct("c_revenue", F.col("product_category"))).alias("top_category"),
        F.max("c_revenue").alias("top_category_revenue")))
    top = F.broadcast(top_accounts.select(F.col("asked_month").alias("ref_month"),
                                          F.col("user_id").alias("top_user"), F.col("revenue").alias("top_revenue")))

    year_before = categories.select(F.add_months("month", 12).alias("ref_month"), "product_category", F.col("revenue").alias("before"))
    growth_of = (F.col("revenue") - F.col("before")).cast("double") / F.col("before").cast("double") * 100.0
    grown = (categories.withColumnRenamed("month", "ref_month").join(year_before, ["ref_month", "product_category"])
             .filter("before > 0 AND revenue IS NOT NULL").withColumn("growth", growth_of))
    fastest = F.broadcast(grown.groupBy("ref_month").agg(
        F.max("growth").alias("f_growth"), F.max_by("product_category", F.struct("growth", "product_category")).alias("f_category")))

    n = F.coalesce(F.col("n_months"), F.lit(6))
    t = t.withColumn("span_month", F.add_months(F.col("ref_month"), 1 - n))
    j = (t.join(m, "ref_month", "left").join(a, "ref_month", "left").join(margin, "ref_month", "left")
         .join(years, "ref_year", "left").join(q1, "quarter_1", "left").join(q2, "quarter_2", "left")
         .join(prev, "ref_month", "left").join(span_start, "span_month", "left")
         .join(best_cat, "ref_year", "left").join(top, "ref_month", "left")
         .join(fastest, "ref_month", "left"))
    month_label = F.date_format("ref_month", "yyyy-MM")
    period = (F.when(F.col("intent") == "quarter_comparison", F.concat_ws(" vs ", "quarter_1", "quarter_2"))
              .when(F.col("intent").isin("year_revenue", "revenue_by_product"), F.col("ref_year").cast("string"))
              .when(F.col("intent") == "revenue_trend", F.format_string("last %d months", n))
              .when(F.col("intent") == UNKNOWN, F.lit(None).cast("string"))
              .otherwise(month_label))
    trend = F.when(F.col("s_revenue") != 0, (F.col("m_revenue") - F.col("s_revenue")).cast("double")
                   / F.col("s_revenue").cast("double") * 100.0)
    growth = F.when(F.col("p_revenue") != 0, (F.col("m_revenue") - F.col("p_revenue")).cast("double")
                    / F.col("p_revenue").cast("double") * 100.0)
    value = (F.when(F.col("intent") == "month_revenue", F.col("m_revenue").cast("double"))
             .when(F.col("intent") == "customer_count", F.col("m_active").cast("double"))
             .when(F.col("intent") == "year_revenue", F.col("y_revenue").cast("double"))
             .when(F.col("intent") == "quarter_comparison",
                   F.when(F.col("q1_revenue") != 0, (F.col("q2_revenue") - F.col("q1_revenue")).cast("double")
                          / F.col("q1_revenue").cast("double") * 100.0).otherwise(F.lit(0.0)))
             .when(F.col("intent") == "gross_margin", F.col("m_margin"))
             .when(F.col("intent") == "mom_growth", growth)
             .when(F.col("intent") == "revenue_trend", trend)
             .when(F.col("intent") == "revenue_by_product", F.col("top_category_revenue").cast("double"))
             .when(F.col("intent") == "top_customers", F.col("top_revenue").cast("double"))
             .when(F.col("intent") == "fastest_growing", F.col("f_growth")))
    label = (F.when(F.col("intent") == "revenue_by_product", F.col("top_category"))
             .when(F.col("intent") == "top_customers", F.col("top_user").cast("string"))
             .when(F.col("intent") == "fastest_growing", F.col("f_category")))
    return j.select("question_id", "intent", period.alias("period"), label.alias("label"), value.alias("value"))
