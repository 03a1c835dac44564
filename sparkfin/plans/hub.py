"""Runnable dataset-hub jobs: CSV parsing, cleaning, imports and queries over stored datasets.

Jobs that import write the dataset under a fresh folder of the shared root (or ``path``) and
query the stored copy, as a user of the hub would.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfin.functions import coerce
from sparkfin.operators import datasets as ds
from sparkfin.operators import hierarchy as hier
from sparkfin.session import ensure_checkpoint_dir, new_work_dir, use_utc
from sparkfin.sources import datasets as store
from sparkfin.sources.tables import read_table
from sparkfin.sources.uploads import cells, parse_uploads

GL = "ds_gl_actuals"
# Declared columns of the ledger-actuals dataset: (name, type). Files may add more.
DATASET_FIELDS = {
    GL: (("posting_date", "date"), ("account", "text"), ("amount", "currency"), ("memo", "text"),
         ("cost_center", "text"), ("region", "text"), ("country", "text"), ("Currency", "text"),
         ("Project", "text")),
}
# Raw columns holding amounts and dates in the uploaded files.
AMOUNT_FIELDS = ("Amount", "Amount (USD)", "Debit", "Credit", "Balance")
DATE_FIELDS = ("Posting Date", "Txn Date", "Bill Date", "Due Date", "Close Month")


def records(spark: SparkSession, data_dir: str, dataset_id: str | None = None) -> DataFrame:
    """Parsed upload records (of one dataset when given), checkpointed so each file is parsed once."""
    use_utc(spark)
    ensure_checkpoint_dir(spark)
    uploads = read_table(spark, data_dir, "hub_uploads")
    if dataset_id is not None:
        uploads = uploads.filter(F.col("dataset_id") == dataset_id)
    return parse_uploads(uploads).checkpoint()


def _maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hub_field_maps")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded file as raw cells."""
    return cells(records(spark, data_dir)).select("upload_id", "row_no", "col_no", "field", "raw")


def csv_preview(spark: SparkSession, data_dir: str, max_rows: int = 10) -> DataFrame:
    """Column names, first rows and row count of every upload."""
    return ds.csv_preview(records(spark, data_dir), max_rows)


def coerce_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell trimmed to clean text."""
    c = cells(records(spark, data_dir))
    return c.select("upload_id", "row_no", "field", "raw", coerce.coerce_text("raw").alias("value"))


def _typed_cells(spark: SparkSession, data_dir: str, fields: Sequence[str], fn) -> DataFrame:
    c = cells(records(spark, data_dir)).filter(F.col("field").isin(list(fields)))
    value, rejected = fn(F.col("raw"))
    return c.select("upload_id", "row_no", "field", "raw", value.alias("value"), rejected.alias("rejected"))


def coerce_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount cells converted to numbers."""
    return _typed_cells(spark, data_dir, AMOUNT_FIELDS, coerce.coerce_number)


def coerce_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount cells converted to money."""
    return _typed_cells(spark, data_dir, AMOUNT_FIELDS, coerce.coerce_currency)


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date cells parsed to dates."""
    return _typed_cells(spark, data_dir, DATE_FIELDS, coerce.coerce_date)


def extract_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period of every imported row from its dataset's date field."""
    r = ds.with_targets(records(spark, data_dir).filter(F.col("row_no") > 0), _maps(spark, data_dir))
    pairs = [x for k, v in ds.DATE_FIELDS.items() for x in (F.lit(k), F.lit(v))]
    date_field = F.element_at(F.create_map(*pairs), F.col("dataset_id"))
    from_end = F.array_position(F.reverse("targets"), date_field)
    idx = (F.size("targets") - from_end + 1).cast("int")
    raw = F.when(from_end > 0, F.try_element_at("cells", idx))
    typ = F.when(from_end > 0, F.try_element_at("types", idx))
    value, _ = coerce.coerce_date(raw)
    period = coerce.period_of(F.when(typ == "date", value), raw)
    return r.select("upload_id", "row_no", "dataset_id", raw.alias("raw"), period.alias("period"))


def map_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed cells renamed and typed by the dataset mappings."""
    m = ds.map_fields(records(spark, data_dir), _maps(spark, data_dir))
    return m.select("upload_id", "row_no", "target_field", "data_type", "text_value", "number_value",
                    "currency_value", "date_value", "raw", "rejected")


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-upload import counts, errors and field list."""
    return ds.import_report(records(spark, data_dir), _maps(spark, data_dir))


def import_dataset(spark: SparkSession, data_dir: str, dataset_id: str = GL, date_field: str | None = None,
                   path: str | None = None, report: bool = False) -> str:
    """Replay every upload of a dataset, write it partitioned by period, and return its folder.

    With ``report`` the import report of every upload is written beside the new version's data.
    """
    path = path or new_work_dir(spark, dataset_id)
    rec = records(spark, data_dir, dataset_id)
    maps = _maps(spark, data_dir)
    version = store.write_dataset(ds.build_dataset(rec, maps, dataset_id, date_field,
                                                   fields=DATASET_FIELDS.get(dataset_id, ())), path)
    if report:
        ds.import_report(rec, maps).write.parquet(f"{version}/report")
    return path


def stored_dataset(spark: SparkSession, data_dir: str, dataset_id: str = GL) -> DataFrame:
    return store.read_dataset(spark, import_dataset(spark, data_dir, dataset_id))


def dataset_import(spark: SparkSession, data_dir: str, dataset_id: str = GL, date_field: str | None = None) -> DataFrame:
    """The stored dataset after replaying all uploads in their import modes, with import reports."""
    return store.read_dataset(spark, import_dataset(spark, data_dir, dataset_id, date_field, report=True))


def dataset_period_upsert(spark: SparkSession, data_dir: str, dataset_id: str = GL, date_field: str | None = None,
                          path: str | None = None) -> DataFrame:
    """Uploads merged into the stored dataset by period, whatever their import mode.

    Uploads that arrived after the newest stored one replace the stored rows of their own periods and
    leave other periods' files alone. Where nothing is stored yet, the uploads before the last day of
    uploads are stored first, and that day's are then merged into them.
    """
    path = path or new_work_dir(spark, f"{dataset_id}-upsert")
    rec, maps = records(spark, data_dir, dataset_id), _maps(spark, data_dir)

    def merge(uploads: DataFrame) -> None:
        store.upsert_periods(ds.build_dataset(uploads, maps, dataset_id, date_field, all_update=True,
                                              fields=DATASET_FIELDS.get(dataset_id, ())), path)

    if store.is_stored(spark, path):
        newest = store.read_dataset(spark, path).agg(F.max(F.struct("_imported_at", "_import_id"))).first()[0]
        at, number = F.col("uploaded_at"), F.col("upload_id")
        newer = rec if newest is None else rec.filter((at > newest[0]) | ((at == newest[0]) & (number > newest[1])))
        if not newer.isEmpty():
            merge(newer)
    else:
        last_day = rec.agg(F.max(F.to_date("uploaded_at"))).scalar()
        merge(rec.filter(F.to_date("uploaded_at") < last_day))
        merge(rec.filter(F.to_date("uploaded_at") == last_day))
    return store.read_dataset(spark, path)


def _replayed(rec: DataFrame, maps: DataFrame, dataset_id: str) -> DataFrame:
    return ds.build_dataset(rec.filter(F.col("dataset_id") == dataset_id), maps, dataset_id,
                            fields=DATASET_FIELDS.get(dataset_id, ()))


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and newest import per dataset, with an overall total row.

    All uploads are parsed once; each dataset's rows are its uploads replayed in their modes.
    """
    rec = records(spark, data_dir)
    maps = _maps(spark, data_dir)
    # Dataset ids are configuration-sized: one small row each reaches the driver.
    ids = [r[0] for r in rec.select("dataset_id").distinct().orderBy("dataset_id").collect()]
    parts = [_replayed(rec, maps, dataset_id).agg(
        F.lit(dataset_id).alias("dataset_id"), F.count(F.lit(1)).alias("row_count"),
        F.max("_imported_at").alias("last_imported_at")) for dataset_id in ids]
    if not parts:
        return spark.createDataFrame([], "dataset_id string, row_count bigint, last_imported_at timestamp")
    per = parts[0]
    for p in parts[1:]:
        per = per.unionByName(p)
    per = per.checkpoint()
    total = per.agg(F.lit(None).cast("string").alias("dataset_id"), F.sum("row_count").alias("row_count"),
                    F.max("last_imported_at").alias("last_imported_at"))
    return per.unionByName(total)


def dataset_scan(spark: SparkSession, data_dir: str, period: str | None = "2025-03") -> DataFrame:
    """One period of the stored ledger-actuals dataset (all rows when ``period`` is None)."""
    return store.read_dataset(spark, import_dataset(spark, data_dir, GL), period)


def filter_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with region EMEA and an account other than salaries."""
    return ds.apply_filters(stored_dataset(spark, data_dir),
                            {"region": "EMEA", "account": {"op": "neq", "value": "6100 Salaries"}})


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with amount of at least 1000 posted before 2025."""
    return ds.apply_filters(stored_dataset(spark, data_dir),
                            {"amount": {"op": "gte", "value": 1000}, "posting_date": {"op": "lt", "value": "2025-01-01"}})


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose memo contains 'ticket'."""
    return ds.apply_filters(stored_dataset(spark, data_dir), {"memo": {"op": "contains", "value": "ticket"}})


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of two accounts in region APAC."""
    return ds.apply_filters(stored_dataset(spark, data_dir), {
        "account": {"op": "in", "value": ["6100 Salaries", "6200 Software"]},
        "region": {"op": "in", "value": "APAC"}})


def paginate(spark: SparkSession, data_dir: str, limit: int = 50, offset: int = 100) -> DataFrame:
    """One page of the stored dataset, newest import first."""
    return ds.paginate(stored_dataset(spark, data_dir), limit, offset)


def formulas_of(spark: SparkSession, data_dir: str, dataset_id: str) -> list[tuple[str, str, str, str]]:
    """``(id, name, formula, formula_type)`` of a dataset's calculated fields in creation order."""
    f = read_table(spark, data_dir, "hub_formulas").filter(F.col("dataset_id") == dataset_id)
    return [(r["id"], r["name"], r["formula"], r["formula_type"])
            for r in f.orderBy("created_at", "id").collect()]


def calculated_columns(spark: SparkSession, data_dir: str, dataset_id: str = GL) -> DataFrame:
    """Every stored row with the dataset's calculated fields."""
    formulas = formulas_of(spark, data_dir, dataset_id)
    out = ds.calculated_columns(stored_dataset(spark, data_dir, dataset_id), [(n, f) for _, n, f, _ in formulas])
    return out.select("_import_id", "_row_no", *[F.col(f"`{n}`") for _, n, _, _ in formulas])


def formula_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of every aggregate formula over its dataset's rows (uploads replayed in their modes)."""
    table = read_table(spark, data_dir, "hub_formulas")
    ids = [r[0] for r in table.filter(F.col("formula_type") == "aggregate")
           .select("dataset_id").distinct().orderBy("dataset_id").collect()]
    rec = records(spark, data_dir)
    maps = _maps(spark, data_dir)
    parts = []
    for dataset_id in ids:
        # Each formula's aggregate rescans the rows, so they are materialised once.
        rows = _replayed(rec, maps, dataset_id).checkpoint()
        earlier = []
        for fid, name, text, ftype in formulas_of(spark, data_dir, dataset_id):
            if ftype == "aggregate":
                frame = ds.calculated_columns(rows, earlier)
                value = ds.formula_aggregate_value(frame, text)
                parts.append(table.filter(F.col("id") == fid).select(
                    F.col("id").alias("formula_id"), "dataset_id", "name", value.alias("value")))
            earlier.append((name, text))
    out = parts[0] if parts else table.select(
        F.col("id").alias("formula_id"), "dataset_id", "name", F.lit(None).cast("double").alias("value")).limit(0)
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_sum(spark: SparkSession, data_dir: str, group_by: Sequence[str] = ("region", "account")) -> DataFrame:
    """Stored rows grouped by region and account."""
    return ds.group_sum(stored_dataset(spark, data_dir), list(group_by))


def dataset_query(spark: SparkSession, data_dir: str, period: str = "2025-03", group_by: Sequence[str] = ("account",),
                  limit: int = 20, offset: int = 0) -> DataFrame:
    """A period's EMEA rows with calculated fields, grouped by account, first page."""
    formulas = [(n, f) for _, n, f, _ in formulas_of(spark, data_dir, GL)]
    out = ds.dataset_query(stored_dataset(spark, data_dir), period=period, filters={"region": "EMEA"},
                           formulas=formulas, group_by=list(group_by), limit=limit, offset=offset)
    wanted = [*group_by, "_count", "amount", "amount_k", "is_large", "share_of_total", "total"]
    return out.select(*[F.col(f"`{c}`") for c in wanted if c in out.columns])


def department_rollup(spark: SparkSession, data_dir: str, dataset_id: str = GL) -> DataFrame:
    """Row count and amount of the stored dataset per department subtree."""
    rows = stored_dataset(spark, data_dir, dataset_id)
    rules = read_table(spark, data_dir, "dept_rules").filter(F.col("dataset_id") == dataset_id)
    nodes = read_table(spark, data_dir, "dept_nodes")
    return hier.department_rollup(rows, nodes, rules)


def dataset_rollup_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dataset rolled up the departments per period: rows and the sum of each numeric field."""
    rec, maps = records(spark, data_dir), _maps(spark, data_dir)
    rules, nodes = read_table(spark, data_dir, "dept_rules"), read_table(spark, data_dir, "dept_nodes")
    pairs = hier.descendants(nodes)
    parts = [spark.createDataFrame([], "dataset_id string, department_id string, period string, field string, row_count bigint, total double")]
    types = ds.mapping_tables(maps)[1]
    for (dataset_id,) in rec.select("dataset_id").distinct().orderBy("dataset_id").collect():
        rows = _replayed(rec, maps, dataset_id)
        numbers = sorted(f for f, t in types.get(dataset_id, {}).items() if t in ("number", "currency"))
        rows = rows.withColumns({f: F.lit(None).cast("double") for f in numbers if f not in rows.columns})
        totals = hier.subtree_totals(rows, nodes, rules.filter(F.col("dataset_id") == dataset_id), numbers, "_period", pairs)
        fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"`{f}`").cast("double").alias("total")) for f in numbers])
        if numbers:
            parts.append(totals.select(F.lit(dataset_id).alias("dataset_id"), "department_id", "period", "row_count", F.inline(fields)))
    return reduce(DataFrame.unionByName, parts)
