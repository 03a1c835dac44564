"""Saved outputs read back unchanged."""

import datetime as dt

from sparkfin.plans import ledger, revenue, workforce
from sparkfin.sources.tables import read_table


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_employee_export_round_trip(spark, sf, scratch):
    staff = read_table(spark, sf, "staff_records")
    back = workforce.employee_export_refresh(spark, sf, path=scratch)
    assert back.schema == staff.schema
    assert same(back, staff)
    again = workforce.employee_export_refresh(spark, sf, path=scratch)
    assert same(again, staff)


def test_revenue_snapshot_round_trip(spark, sf, scratch):
    saved = revenue.revenue_type_snapshot(spark, sf, generated_at="2026-07-01", path=scratch)
    assert {r[0] for r in saved.select("generated_at").distinct().collect()} == {dt.date(2026, 7, 1)}
    assert same(saved.drop("generated_at"), revenue.revenue_by_type(spark, sf))
    flat = revenue.revenue_snapshot_read(spark, sf, generated_at="2026-07-01", path=scratch)
    assert {tuple(r) for r in flat.select("source", "table_name").distinct().collect()} == {
        ("warehouse", "account_revenue + account_types")}


def test_drivers_snapshot_round_trip(spark, sf, scratch):
    saved = ledger.drivers_snapshot(spark, sf, path=scratch)
    assert same(saved, ledger.product_drivers(spark, sf))


def test_uncommitted_versions_are_invisible(spark, scratch):
    from sparkfin.sources.versions import commit, latest_version, new_version
    first = new_version(scratch)
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{first}/data")
    commit(spark, first)
    # A later write that never finished: data but no commit marker.
    broken = new_version(scratch)
    spark.createDataFrame([(2,)], "x int").write.parquet(f"{broken}/data")
    assert latest_version(spark, scratch) == first
    assert [r[0] for r in spark.read.parquet(f"{latest_version(spark, scratch)}/data").collect()] == [1]
