"""Physical plans: filters reach the scan, no Python in the hot path, skew-safe pre-aggregation."""

from sparkfin.plans import ledger, revenue


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_filter_is_pushed_to_parquet(spark, sf):
    text = plan_text(revenue.monthly_revenue(spark, sf))
    assert "GreaterThan(month,2024-07-15)" in text.split("PushedFilters:")[1].split("]")[0]
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_revenue_types_pre_aggregate_before_the_join(spark, sf):
    df = revenue.revenue_by_type(spark, sf)
    text = plan_text(df)
    assert "HashAggregate" in text and ("SortMergeJoin" in text or "BroadcastHashJoin" in text)
    assert "Python" not in text


def test_ledger_reports_scan_only_needed_columns(spark, sf):
    text = plan_text(ledger.gross_margin(spark, sf))
    assert "ReadSchema: struct<month_year:date,metric_type:string,product_category:string,value:decimal(18,2)>" in text



def _indent(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def first_operator_above_scan(text: str, scan_marker: str) -> list[str]:
    """For each scan line containing ``scan_marker``, the nearest ancestor that is an exchange or
    an aggregate, read from the indented plan tree."""
    lines = text.splitlines()
    found = []
    for k, line in enumerate(lines):
        if "FileScan" not in line or scan_marker not in line:
            continue
        depth = _indent(line)
        for j in range(k - 1, -1, -1):
            if _indent(lines[j]) < depth:
                depth = _indent(lines[j])
                if "Exchange" in lines[j] or "HashAggregate" in lines[j]:
                    found.append(lines[j].strip())
                    break
    return found


def test_fact_rows_are_reduced_before_the_first_shuffle(spark, sf):
    for df in (revenue.retention(spark, sf), revenue.top_customers(spark, sf), revenue.segment_revenue(spark, sf),
               revenue.monthly_revenue(spark, sf)):
        above = first_operator_above_scan(plan_text(df), "month_revenue")
        assert above and all("HashAggregate" in op and "partial_" in op for op in above), above
