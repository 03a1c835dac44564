"""Dataset hub: CSV parsing, import modes, period upserts, streams and filters.

All uploads here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sparkfin.operators import datasets as ds
from sparkfin.sources import uploads as upload_files
from sparkfin.sources.tables import HUB_UPLOADS
from sparkfin.sources.uploads import cells, parse_uploads

T0 = dt.datetime(2025, 1, 1, 9, 0)
MAPS = "id string, dataset_id string, source_field string, target_field string, data_type string, is_active boolean"
FIELDS = [("posting_date", "date"), ("amount", "currency"), ("memo", "text")]


def uploads(spark, rows):
    """rows: (upload_id, minutes after T0, import_mode, has_header, content)."""
    data = [(uid, "ds_t", f"f{uid}.csv", T0 + dt.timedelta(minutes=m), mode, hh, content)
            for uid, m, mode, hh, content in rows]
    return spark.createDataFrame(data, HUB_UPLOADS)


def maps(spark):
    return spark.createDataFrame([
        ("m1", "ds_t", "Date", "posting_date", "date", True), ("m2", "ds_t", "Amount", "amount", "currency", True),
        ("m3", "ds_t", "Amount", "amount_old", "number", False), ("m4", "ds_t", "Memo", "memo", "text", True)], MAPS)


def test_csv_parsing_edge_cases(spark):
    content = "\ufeffa,b,c\r\n4\r\n\r\n5,6,7,8\r\n\"x, y\",\"line\nbreak\",\"say \"\"hi\"\"\"\r\n"
    up = uploads(spark, [(1, 0, "append", True, content), (2, 1, "append", False, "p,q\nr"),
                         (3, 2, "append", True, ""), (4, 3, "append", True, "a,b\n")])
    got = [tuple(r) for r in cells(parse_uploads(up)).select("upload_id", "row_no", "field", "raw")
           .orderBy("upload_id", "row_no", "col_no").collect()]
    assert got[:9] == [(1, 1, "a", "4"), (1, 1, "b", ""), (1, 1, "c", ""), (1, 2, "a", "5"), (1, 2, "b", "6"),
                       (1, 2, "c", "7"), (1, 3, "a", "x, y"), (1, 3, "b", "line\nbreak"), (1, 3, "c", 'say "hi"')]
    assert got[9:] == [(2, 1, "col_0", "p"), (2, 1, "col_1", "q"), (2, 2, "col_0", "r"), (2, 2, "col_1", "")]
    preview = {r["upload_id"]: (r["row_no"], r["columns"], r["total_rows"])
               for r in ds.csv_preview(parse_uploads(up)).filter(F.col("upload_id") > 2).collect()}
    assert preview == {3: (None, [], 0), 4: (None, ["a", "b"], 0)}


def test_uploads_are_dealt_out_by_their_size(spark, monkeypatch):
    monkeypatch.setattr(upload_files, "BYTES_PER_PARTITION", 500)
    up = uploads(spark, [(k, k, "append", True, "a,b\n" + f"{k},x\n" * 20) for k in range(100)]).coalesce(1)
    files = parse_uploads(up).where("row_no = 1").select("upload_id", F.col("cells")[0].alias("cell"), F.spark_partition_id().alias("part")).collect()
    assert sorted((r["upload_id"], r["cell"]) for r in files) == [(k, str(k)) for k in range(100)]
    parts = [r["part"] for r in files]
    assert max(parts.count(p) for p in parts) <= 30


def build(spark, rows, all_update=False):
    rec = parse_uploads(uploads(spark, rows))
    return ds.build_dataset(rec, maps(spark), "ds_t", "posting_date", all_update=all_update, fields=FIELDS)


def keys(df):
    return sorted((r["_import_id"], r["_row_no"]) for r in df.collect())


def test_import_modes_replay(spark):
    head = "Date,Amount,Memo\n"
    rows = [(1, 0, "append", True, head + "2025-01-05,10,a\n2025-02-05,20,b\n"),
            (2, 1, "update_current", True, head + "2025-02-10,30,c\nsoon,5,d\n"),
            (3, 2, "replace_all", True, ""),
            (4, 3, "append", True, head + "2025-03-01,$1,234.50,e\n")]
    got = keys(build(spark, rows))
    assert got == [(1, 1), (2, 1), (2, 2), (4, 1)]
    emptied = keys(build(spark, rows + [(5, 4, "replace_all", True, head)]))
    assert emptied == []


def test_typed_rows_keep_rejects_and_periods(spark):
    head = "Date,Amount,Memo\n"
    rows = [(1, 0, "append", True, head + "2024-02-30,(5),  padded  \n")]
    r = build(spark, rows).first()
    assert (r["posting_date"], r["amount"], r["memo"], r["_period"]) == (None, None, "padded", "2024-02")
    assert r["_rejects"] == {"posting_date": "2024-02-30", "amount": "(5)"}


def test_filters_split_rows_by_range(spark):
    head = "Date,Amount,Memo\n"
    df = build(spark, [(1, 0, "append", True, head + "2025-01-05,999.99,ticket 1\n2025-01-06,1000,x\n"
                                                      "2025-01-07,n/a,Ticket\n")])
    ge = ds.apply_filters(df, {"amount": {"op": "gte", "value": 1000}})
    lt = ds.apply_filters(df, {"amount": {"op": "lt", "value": 1000}})
    assert ge.count() + lt.count() == df.filter(F.col("amount").isNotNull()).count() == 2
    assert keys(ds.apply_filters(df, {"memo": {"op": "contains", "value": "ticket"}})) == [(1, 1)]
    assert ds.apply_filters(df, {"memo": {"op": "in", "value": []}}).count() == 0
    assert keys(ds.apply_filters(df, {"amount": {"op": "neq", "value": Decimal("1000")}})) == [(1, 1), (1, 3)]


def test_group_sum_first_values_follow_stored_order(spark):
    head = "Date,Amount,Memo\n"
    df = build(spark, [(1, 0, "append", True, head + "2025-01-05,1,first\n2025-01-06,2,second\n"),
                       (2, 1, "append", True, head + "2025-01-07,4,third\n")])
    r = ds.group_sum(df.withColumn("k", F.lit("x")), ["k"]).first()
    assert (r["_count"], r["amount"], r["memo"]) == (3, Decimal("7.00"), "first")


def test_paginate_positions_and_total(spark):
    head = "Date,Amount,Memo\n"
    df = build(spark, [(1, 0, "append", True, head + "".join(f"2025-01-0{i},{i},m{i}\n" for i in range(1, 6))),
                       (2, 1, "append", True, head + "2025-02-01,9,late\n")])
    page = [(r["_import_id"], r["_row_no"], r["position"], r["total"]) for r in ds.paginate(df, 2, 1).collect()]
    assert page == [(1, 1, 2, 6), (1, 2, 3, 6)]
    assert ds.paginate(df, 5, 10).count() == 0


def test_parse_output_chunking_keeps_every_record(spark, monkeypatch):
    from sparkfin.sources import uploads as uploads_module
    head = "Date,Amount,Memo\n"
    up = uploads(spark, [(1, 0, "append", True, head + "".join(f"2025-01-0{i},{i},m\n" for i in range(1, 8))),
                         (2, 1, "append", True, head)])
    whole = sorted(tuple(r) for r in parse_uploads(up).select("upload_id", "row_no", "cells").collect())
    monkeypatch.setattr(uploads_module, "OUTPUT_BATCH_ROWS", 3)
    chunked = sorted(tuple(r) for r in parse_uploads(up).select("upload_id", "row_no", "cells").collect())
    assert chunked == whole and len(whole) == 9
