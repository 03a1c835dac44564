"""Question routing and periods against questions labelled by hand. All questions are made up."""

import datetime as dt

import pytest

from sparkfin.operators import questions

ASKED = dt.datetime(2026, 3, 15, 9, 0)
INTENTS = {
    "Compare Q1 2025 vs Q1 2026": "quarter_comparison",
    "Q3 24 against q4 24, please": "quarter_comparison",
    "What was total revenue in last month?": "month_revenue",
    "revenue for April 2023": "month_revenue",
    "How has revenue trended over the last 20 months": "revenue_trend",
    "Sales of the past 3 months": "revenue_trend",
    "Which product category is growing fastest?": "fastest_growing",
    "What's our gross margin?": "gross_margin",
    "Gross profit in May 25": "gross_margin",
    "Product breakdown 2023": "revenue_by_product",
    "How many customers do we have?": "customer_count",
    "customers in Jan 25": "customer_count",
    "How much did we make in 2025": "year_revenue",
    "Who are our biggest clients?": "top_customers",
    "What is month over month growth?": "mom_growth",
    "MoM growth": "mom_growth",
    "Tell me a joke": "unknown",
    "Revenue": "unknown",
    " \t": "unknown",
    None: "unknown",
}


def ask(spark, texts):
    rows = [(k, ASKED, t) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "question_id long, asked_at timestamp, question string")
    return {r["question"]: r for r in questions.question_intents(table).collect()}


def test_intents(spark):
    assert {q: r["intent"] for q, r in ask(spark, INTENTS).items()} == INTENTS


@pytest.mark.parametrize("text, column, expected", [
    ("last month", "month", dt.date(2026, 2, 1)),
    ("this month", "month", dt.date(2026, 3, 1)),
    ("in march 26", "month", dt.date(2026, 3, 1)),
    ("march", "month", None),
    ("q1 25 or Q4 2025", "quarter_2", "2025-Q4"),
    ("q7 25 or Q4 2025", "quarter_2", None),
    ("past 12 months", "n_months", 12),
    ("last 99999999999 months", "n_months", None),
    ("last \u0663 months", "n_months", None),
    ("in 2021?", "year", 2021),
    ("Sept. 2025, then jan 2024", "month", dt.date(2025, 9, 1)),
    ("order 120215", "year", None),
])
def test_periods(spark, text, column, expected):
    assert ask(spark, [text])[text][column] == expected


def test_every_intent_is_answered_for_its_own_month(spark):
    """Made-up figures: Voice grew most up to February 2026, Data up to February 2025."""
    D = dt.date
    asked = {"fastest growing product": ("fastest_growing", "2026-02", "Voice", 100.0), "fastest growing product in feb 2025": ("fastest_growing", "2025-02", "Data", 50.0),
             "revenue last month": ("month_revenue", "2026-02", None, 30.0), "how many customers": ("customer_count", "2026-02", None, 3.0),
             "revenue in 2025": ("year_revenue", "2025", None, 25.0), "gross margin": ("gross_margin", "2026-02", None, 50.0),
             "compare q1 2025 and q1 2026": ("quarter_comparison", "2025-Q1 vs 2026-Q1", None, 20.0), "top customers": ("top_customers", "2026-02", "7", 9.0),
             "mom growth": ("mom_growth", "2026-02", None, 200.0), "revenue by product in 2025": ("revenue_by_product", "2025", "Data", 15.0),
             "revenue trend over the last 2 months": ("revenue_trend", "last 2 months", None, 200.0), "hello": ("unknown", None, None, None)}
    tagged = questions.question_intents(spark.createDataFrame([(k, ASKED, q) for k, q in enumerate(asked)], "question_id long, asked_at timestamp, question string"))
    monthly = spark.createDataFrame([(D(2026, 2, 1), 30), (D(2026, 1, 1), 10)], "month date, revenue int")
    ledger = spark.createDataFrame([(D(2026, 2, 1), 30, 15), (D(2025, 2, 1), 25, 5)], "month date, revenue int, gross_profit int")
    categories = spark.createDataFrame([(D(2026, 2, 1), "Voice", 20), (D(2025, 2, 1), "Voice", 10), (D(2024, 2, 1), "Voice", 10), (D(2026, 2, 1), "Data", 10),
                                        (D(2025, 2, 1), "Data", 15), (D(2024, 2, 1), "Data", 10)], "month date, product_category string, revenue int")
    active = spark.createDataFrame([(D(2026, 2, 1), 3)], "month date, active_customers int")
    top = spark.createDataFrame([(D(2026, 2, 1), 7, 9)], "asked_month date, user_id int, revenue int")
    got = {r.question_id: (r.intent, r.period, r.label, r.value) for r in questions.question_answers(tagged, monthly, active, ledger, categories, top).collect()}
    assert [got[k] for k in range(len(asked))] == list(asked.values())
