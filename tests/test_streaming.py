"""The streaming monthly revenue job resumes without loss or double counting."""

import datetime as dt
from decimal import Decimal

from sparkfin.operators import revenue
from sparkfin.sources.tables import ACCOUNT_REVENUE, GL_LINES
from sparkfin.streaming.balances import balances_from_state, run_balances_stream
from sparkfin.streaming.revenue import monthly_revenue_from_state, run_revenue_stream

D = dt.date
TS = dt.datetime(2026, 1, 1)


def test_stream_restart_matches_batch(spark, scratch):
    src, state = f"{scratch}/feed", f"{scratch}/state"
    batch1 = [(1, D(2025, 1, 1), Decimal(10), TS), (1, D(2025, 1, 1), Decimal(10), TS), (2, D(2025, 2, 3), None, TS)]
    batch2 = [(3, D(2025, 1, 9), Decimal(5), TS), (2, None, Decimal(1), TS), (4, D(2025, 2, 1), Decimal(-2), TS)]
    spark.createDataFrame(batch1, ACCOUNT_REVENUE).write.parquet(f"{src}/a")
    run_revenue_stream(spark, f"{src}/*", state, base_path=src)
    spark.createDataFrame(batch2, ACCOUNT_REVENUE).write.parquet(f"{src}/b")
    run_revenue_stream(spark, f"{src}/*", state, base_path=src)
    run_revenue_stream(spark, f"{src}/*", state, base_path=src)
    streamed = sorted(tuple(r) for r in monthly_revenue_from_state(spark, state).collect())
    everything = spark.createDataFrame(batch1 + batch2, ACCOUNT_REVENUE)
    batch = sorted(tuple(r) for r in revenue.monthly_revenue(everything, "2000-01-01", 1).collect())
    assert streamed == batch == [(D(2025, 1, 1), Decimal("25.00"), 2), (D(2025, 2, 1), Decimal("-2.00"), 2)]


def test_balances_count_repeated_lines_once_and_take_in_late_ones(spark, scratch):
    """Made-up lines: the second file repeats a line of the first and brings one for an earlier month."""
    src, state = f"{scratch}/feed", f"{scratch}/state"

    def deliver(name, *lines):
        rows = spark.createDataFrame(lines, "entry_id bigint, line_no int, posted date, amount decimal(18,2)")
        rows = rows.selectExpr("*", "'1000 Cash' AS account", "'asset' AS section")
        missing = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in GL_LINES if f.name not in rows.columns]
        rows.selectExpr("*", *missing).select(*GL_LINES.fieldNames()).write.parquet(f"{src}/{name}")
        run_balances_stream(spark, f"{src}/*", state, base_path=src)
        return {r.month.month: (r.line_count, r.movement, r.closing) for r in balances_from_state(spark, state).collect()}

    assert deliver("a", (1, 1, D(2026, 3, 9), Decimal(5)), (1, 2, D(2026, 3, 9), Decimal(2))) == {3: (2, 7, 7)}
    assert deliver("b", (1, 1, D(2026, 3, 9), Decimal(5)), (2, 1, D(2026, 1, 31), Decimal(-4))) == {1: (1, -4, -4), 3: (2, 7, 3)}
