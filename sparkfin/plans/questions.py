"""Runnable question-log jobs: intent tagging, period extraction and bulk answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfin.operators import ledger as led
from sparkfin.operators import questions as qs
from sparkfin.operators import revenue as rev
from sparkfin.session import ensure_checkpoint_dir, use_utc
from sparkfin.sources.tables import read_table


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "chat_questions").select("question_id", "asked_at", "question")


def question_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged question tagged with its report intent."""
    t = qs.question_intents(_questions(spark, data_dir))
    return t.select("question_id", "question", "intent")


def question_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, quarters, last-N-months and year named by every logged question."""
    p = qs.question_periods(_questions(spark, data_dir))
    return p.select("question_id", "asked_on", "month", "quarter_1", "quarter_2", "n_months", "year")


def question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged question answered with its intent's figure for the period it names."""
    questions = _questions(spark, data_dir)
    revenue = read_table(spark, data_dir, "account_revenue").select("user_id", "month", "month_revenue")
    ledger = read_table(spark, data_dir, "product_ledger")
    tagged = qs.question_intents(questions)
    ensure_checkpoint_dir(spark)
    # One row per month, used for several figures: the accounts are counted once.
    totals = rev.account_totals(revenue).checkpoint()
    monthly = rev.month_revenue_from_totals(totals, ledger)
    active = totals.select("month", "active_customers")
    ledger_monthly = led.monthly_pnl_totals(ledger)
    categories = led.detail_revenue(ledger).groupBy("month", led.CATEGORY).agg(F.sum(led.VALUE).alias("revenue"))
    asked = tagged.select(F.trunc("asked_on", "month").alias("asked_month")).distinct()
    paid = rev.revenue_rows(revenue).filter(F.col("month_revenue") > 0)
    partitions = rev.partitions_for(paid)
    # Each account-month counts toward the three asked months after it: an equi-join, no range join.
    spread = rev.summed_account_months(paid, partitions).select(
        "user_id", "revenue", F.explode(F.array(*[F.add_months("rev_month", k) for k in (1, 2, 3)])).alias("asked_month"))
    # Asked months are bounded by the calendar, so they are broadcast.
    window = spread.join(F.broadcast(asked), "asked_month", "left_semi")
    per = window.groupBy("asked_month", "user_id").agg(F.sum("revenue").alias("revenue"))
    top = per.groupBy("asked_month").agg(
        F.max_by("user_id", F.struct(F.col("revenue"), -F.col("user_id"))).alias("user_id"),
        F.max("revenue").alias("revenue"))
    return qs.question_answers(tagged, monthly, active, ledger_monthly, categories, top)
