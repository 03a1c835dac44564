"""Uploaded CSV files stored whole in a table column, parsed into records.

Each upload row carries a complete file in ``content``. A file's records can span lines
(quoted newlines), so Spark's line-oriented readers cannot split the text; instead each file is
parsed by Python's standard ``csv`` module inside ``mapInArrow``. Spark distributes the files
over tasks (a file is one cell, so it is already one task's unit of work), and everything after
the parse is Spark expressions.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parser is shipped to Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

META_COLUMNS = ("dataset_id", "source_file", "uploaded_at", "import_mode", "has_header")
RECORD_SCHEMA = ("upload_id bigint, row_no int, header array<string>, cells array<string>, "
                 "n_rows int, has_records boolean, dataset_id string, source_file string, "
                 "uploaded_at timestamp, import_mode string, has_header boolean")


def _parse_file(content: str | None, has_header: bool) -> tuple[list[str], list[list[str]], bool]:
    """``(header, data_rows, has_records)`` of one file. Blank lines are skipped."""
    text = content or ""
    if text.startswith("\ufeff"):
        text = text[1:]
    csv.field_size_limit(2**31 - 1)  # the module's own limit of 128 KB a cell would stop the import
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not records:
        return [], [], False
    if has_header:
        header, data = records[0], records[1:]
    else:
        header, data = [f"col_{i}" for i in range(len(records[0]))], records
    width = len(header)
    rows = [(r + [""] * (width - len(r)))[:width] for r in data]
    return header, rows, True


# Records per output batch: bounds the memory a task holds besides the file it is parsing.
OUTPUT_BATCH_ROWS = 2_000
# Text dealt to one task: what Spark hands to Python at once depends on this, not on the number of uploads.
BYTES_PER_PARTITION = 4_000_000


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.schema.field("content").type
        texts = pa.list_(text)
        for i in range(batch.num_rows):
            upload = batch.slice(i, 1)
            header, rows, has_records = _parse_file(upload["content"][0].as_py(), bool(upload["has_header"][0].as_py()))
            # Row 0 describes the file itself, so header-only and empty files are not lost.
            for start in range(0, len(rows) + 1, OUTPUT_BATCH_ROWS):
                stop = min(start + OUTPUT_BATCH_ROWS, len(rows) + 1)
                n = stop - start
                cells = ([[]] if start == 0 else []) + rows[max(start - 1, 0):stop - 1]
                columns = {
                    "upload_id": pa.repeat(upload["upload_id"][0], n),
                    "row_no": pa.array(range(start, stop), pa.int32()),
                    "header": pa.array([header] * n, texts),
                    "cells": pa.array(cells, texts),
                    "n_rows": pa.repeat(pa.scalar(len(rows), pa.int32()), n),
                    "has_records": pa.repeat(has_records, n),
                    **{name: pa.repeat(upload[name][0], n) for name in META_COLUMNS},
                }
                yield pa.RecordBatch.from_pydict(columns)


def in_small_partitions(files: DataFrame) -> DataFrame:
    """The uploads in partitions of about ``BYTES_PER_PARTITION`` of text, or one longer file."""
    size = files.agg(F.sum(F.octet_length("content").cast("long"))).first()[0] or 0
    partitions = size // BYTES_PER_PARTITION + 1
    return files if partitions == 1 else files.repartition(partitions, "upload_id")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse every upload into records ``(upload_id, row_no, header, cells, n_rows, has_records)``.

    ``row_no`` 0 is a file-level row with empty ``cells``; data rows are numbered from 1 in file
    order, padded or cut to the header width. Upload metadata travels with every record.
    """
    files = uploads.select("upload_id", "content", *META_COLUMNS)
    return in_small_partitions(files).mapInArrow(_parse_batches, RECORD_SCHEMA)


def data_rows(records: DataFrame) -> DataFrame:
    return records.filter(F.col("row_no") > 0)


def cells(records: DataFrame) -> DataFrame:
    """One row per upload, data row and column: ``(upload_id, row_no, col_no, field, raw)``."""
    rows = data_rows(records)
    return rows.select(
        "upload_id", "dataset_id", "row_no",
        F.posexplode(F.arrays_zip(F.col("header").alias("field"), F.col("cells").alias("raw"))).alias("pos", "cell"),
    ).select("upload_id", "dataset_id", "row_no", (F.col("pos") + 1).cast("int").alias("col_no"),
             F.col("cell.field").alias("field"), F.col("cell.raw").alias("raw"))
