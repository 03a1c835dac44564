"""Stored datasets keep every column through upserts and compaction; listing errors are raised."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from sparkfin.operators.ledger import REVENUE, product_drivers, product_month_matrix
from sparkfin.plans import hub
from sparkfin.sources import versions
from sparkfin.sources.tables import PRODUCT_LEDGER


def test_only_a_missing_path_has_no_versions(spark, scratch, monkeypatch):
    assert versions.committed_versions(spark, f"{scratch}/none") == []
    monkeypatch.setattr(versions, "is_missing_path", lambda error: False)
    with pytest.raises(AnalysisException):
        versions.committed_versions(spark, f"{scratch}/none")


def ledger_of(spark, rows):
    """Made-up revenue rows of (month, category, value)."""
    rows = [(dt.date.fromisoformat(month), REVENUE, category, Decimal(value)) for month, category, value in rows]
    return spark.createDataFrame(rows, PRODUCT_LEDGER)


def test_month_grid_keeps_category_names_apart(spark):
    rows = [("2026-01-01", "Voice", 1), ("2026-02-01", "voice", 2), ("2026-02-01", "Voice 2.0", 3), ("2026-02-01", "Month", 4)]
    grid = {(r[0].month, r[1]): int(r[2]) for r in product_month_matrix(ledger_of(spark, rows), 2026).collect()}
    cells = {(int(month[5:7]), category): value for month, category, value in rows}
    assert grid == {(m, c): cells.get((m, c), 0) for m in (1, 2) for c in ("Voice", "voice", "Voice 2.0", "Month")}


def test_drivers_of_an_earlier_year_show_the_latest_month(spark):
    rows = [("2024-05-01", "Voice", 1), ("2025-05-01", "Voice", 2), ("2026-06-01", "Voice", 4), ("2026-06-01", "New", 8)]
    drivers = {r[0]: int(r.latest_month_actual) for r in product_drivers(ledger_of(spark, rows), 2025).collect()}
    assert drivers["Voice"] == 4 and "New" not in drivers


def test_a_later_upload_only_writes_its_own_periods(spark, scratch):
    """Made-up uploads: the second run finds one newer file and leaves the other months' files alone."""
    columns = ("upload_id long, dataset_id string, source_file string, uploaded_at timestamp, import_mode string, has_header boolean, content string")
    rows = [(k, hub.GL, f"f{k}.csv", dt.datetime(2026, 3, k), "append", True, f"posting_date,amount\n{day},{k}\n")
            for k, day in enumerate(("2026-01-05", "2026-02-05", "2026-02-06", "2026-01-07"), start=1)]
    maps = spark.createDataFrame([], "id string, dataset_id string, source_field string, target_field string, data_type string, is_active boolean")
    seen = []
    for run, count in enumerate((3, 4, 4)):
        data = f"{scratch}/tables{run}"
        spark.createDataFrame(rows[:count], columns).write.parquet(f"{data}/hub_uploads.parquet")
        maps.write.parquet(f"{data}/hub_field_maps.parquet")
        out = hub.dataset_period_upsert(spark, data, date_field="posting_date", path=f"{scratch}/stored")
        seen.append({(r["_import_id"], r["_period"]) for r in out.collect()})
    assert seen == [{(1, "2026-01"), (3, "2026-02")}, {(4, "2026-01"), (3, "2026-02")}, {(4, "2026-01"), (3, "2026-02")}]
    written = [sorted(p.name for p in (Path(scratch) / "stored" / v / "data").glob("_period=*")) for v in versions.committed_versions(spark, f"{scratch}/stored")]
    assert written == [["_period=2026-01", "_period=2026-02"], ["_period=2026-02"], ["_period=2026-01"]]
