"""Import modes replayed file by file in plain Python against the declarative Spark replay."""

import csv
import io
import re

from pyspark.sql import functions as F

from sparkfin.operators import datasets as ds
from sparkfin.sources.tables import read_table
from sparkfin.sources.uploads import parse_uploads

from test_cleaning_brute_force import py_date


def period(raw):
    if raw is None:
        return None
    value, _ = py_date(raw)
    if value is not None:
        return value.strftime("%Y-%m")
    t = raw.strip()
    return t[:7] if re.match(r"[0-9]{4}-[0-9]{2}", t) else None


def sequential(uploads, sources, dataset_id, all_update=False):
    """Stored (upload_id, row_no) after applying every upload in order, one file at a time."""
    date_field = ds.DATE_FIELDS[dataset_id]
    stored = []
    for u in sorted(uploads, key=lambda u: (u["uploaded_at"], u["upload_id"])):
        text = (u["content"] or "").lstrip("\ufeff")
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if not records:
            continue
        header = records[0] if u["has_header"] else [f"col_{i}" for i in range(len(records[0]))]
        data = records[1:] if u["has_header"] else records
        targets = [sources.get(h, h) for h in header]
        pos = max((i for i, t in enumerate(targets) if t == date_field), default=None)
        rows = [(u["upload_id"], n + 1, period(r[pos] if pos is not None and pos < len(r) else
                                              ("" if pos is not None else None)))
                for n, r in enumerate(data)]
        mode = "update_current" if all_update else u["import_mode"]
        if mode == "replace_all":
            stored = []
        elif mode == "update_current":
            incoming = {p for _, _, p in rows if p is not None}
            stored = [s for s in stored if s[2] is None or s[2] not in incoming]
        stored.extend(rows)
    return sorted((a, b) for a, b, _ in stored)


def test_replay_matches_file_by_file(spark, data_root):
    sf = f"{data_root}/sf0.1"
    uploads = read_table(spark, sf, "hub_uploads")
    maps = read_table(spark, sf, "hub_field_maps")
    sources, _ = ds.mapping_tables(maps)
    rec = parse_uploads(uploads).checkpoint()
    for dataset_id in sorted(ds.DATE_FIELDS):
        mine = uploads.filter(F.col("dataset_id") == dataset_id).collect()
        for all_update in (False, True):
            built = ds.build_dataset(rec.filter(F.col("dataset_id") == dataset_id), maps, dataset_id,
                                     all_update=all_update)
            got = sorted((r["_import_id"], r["_row_no"]) for r in built.select("_import_id", "_row_no").collect())
            expected = sequential(mine, sources.get(dataset_id, {}), dataset_id, all_update)
            assert got == expected, (dataset_id, all_update)
