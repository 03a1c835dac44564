"""Dataset hub: typed datasets built from uploaded CSV files, and queries over them.

Pipeline: parsed records (``sparkfin.sources.uploads``) -> field mapping and typing -> import
replay -> stored dataset partitioned by ``_period`` -> filters, calculated fields, grouping
and paging.

Design notes.

* Mapping is row-local. The mapping table is configuration (a few rows per dataset), so it is
  read once and turned into literal map expressions (source to target, target to type); each
  record's header array is translated with array functions. No cell is exploded and regrouped
  to build a row, and no join is needed.
* Import modes are replayed declaratively. A row survives unless a later non-empty
  ``replace_all`` upload exists, or a later ``update_current`` upload carries the row's period.
  Both tests are joins against small aggregates (one scalar, one row per period), so replaying
  any number of uploads is a single pass.
* Row order is ``(_imported_at, _import_id, _row_no)``, carried from the upload.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfin.functions import coerce
from sparkfin.functions.formula import aggregate_parts, compile_formula, FormulaError, formula_column

# Date field of each known dataset, used to derive the row's period.
DATE_FIELDS = {
    "ds_gl_actuals": "posting_date",
    "ds_bank_feed": "txn_date",
    "ds_vendor_bills": "bill_date",
    "ds_deal_forecast": "close_month",
}

SPARK_TYPES = {"text": "string", "number": "double", "currency": "decimal(18,2)", "date": "date"}
ORDER = ["_imported_at", "_import_id", "_row_no"]


def active_mappings(field_maps: DataFrame) -> DataFrame:
    return field_maps.filter(F.col("is_active") == F.lit(True)).select(
        "dataset_id", "source_field", "target_field", "data_type")


def mapping_tables(field_maps: DataFrame) -> tuple[dict, dict]:
    """``(sources, types)``: per dataset, source to target and target to type.

    Mappings are configuration (a handful of rows per dataset), read once on the driver. When
    several active mappings share a source or a target, the greatest value wins, so the result
    does not depend on table order.
    """
    sources: dict[str, dict[str, str]] = {}
    types: dict[str, dict[str, str]] = {}
    for r in active_mappings(field_maps).collect():
        ds_src = sources.setdefault(r["dataset_id"], {})
        ds_src[r["source_field"]] = max(ds_src.get(r["source_field"], r["target_field"]), r["target_field"])
        ds_typ = types.setdefault(r["dataset_id"], {})
        dtype = r["data_type"] or "text"
        ds_typ[r["target_field"]] = max(ds_typ.get(r["target_field"], dtype), dtype)
    return sources, types


def _map_literal(mapping: dict[str, str]) -> Column:
    if not mapping:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for kv in sorted(mapping.items()) for x in kv])


def _per_dataset(tables: dict[str, dict[str, str]]) -> Column:
    if not tables:
        return F.lit(None).cast("map<string,string>")
    return F.element_at(F.create_map(*[x for ds, m in sorted(tables.items()) for x in (F.lit(ds), _map_literal(m))]),
                        F.col("dataset_id"))


def with_targets(records: DataFrame, field_maps: DataFrame, tables: tuple[dict, dict] | None = None) -> DataFrame:
    """Add ``targets`` and ``types`` arrays aligned with ``header``, and ``winners``.

    An unmapped column keeps its name and is text; a mapped column takes its target's type.
    ``winners[i]`` is false when a later column maps to the same target, since the later wins.
    The mappings become literal map expressions, so no join is needed.
    """
    sources, types = tables if tables is not None else mapping_tables(field_maps)
    empty = F.create_map().cast("map<string,string>")
    src = F.coalesce(_per_dataset(sources), empty)
    typ = F.coalesce(_per_dataset(types), empty)
    r = records.withColumn("targets", F.transform("header", lambda h: F.coalesce(F.try_element_at(src, h), h)))
    r = r.withColumn("types", F.transform(
        "header", lambda h: F.when(F.try_element_at(src, h).isNotNull(),
                                   F.coalesce(F.try_element_at(typ, F.try_element_at(src, h)), F.lit("text")))
        .otherwise(F.lit("text"))))
    return r.withColumn("winners", F.transform(
        "targets", lambda t, i: ~F.array_contains(F.slice(F.col("targets"), i + 2, F.size("targets")), t)))


def convert(raw: Column, data_type: Column | str) -> dict[str, Column]:
    """Typed values of ``raw`` for a data type, with a ``rejected`` flag.

    ``data_type`` may be a literal type name or a per-row column.
    """
    dt = F.lit(data_type) if isinstance(data_type, str) else data_type
    num, num_bad = coerce.coerce_number(raw)
    cur, cur_bad = coerce.coerce_currency(raw)
    day, day_bad = coerce.coerce_date(raw)
    return {
        "text_value": F.when(dt == "text", coerce.coerce_text(raw)),
        "number_value": F.when(dt == "number", num),
        "currency_value": F.when(dt == "currency", cur),
        "date_value": F.when(dt == "date", day),
        "rejected": (F.when(dt == "number", num_bad).when(dt == "currency", cur_bad)
                     .when(dt == "date", day_bad).otherwise(F.lit(False))),
    }


def map_fields(records: DataFrame, field_maps: DataFrame) -> DataFrame:
    """One row per upload, data row and target field: typed value columns and ``rejected``."""
    r = with_targets(records.filter(F.col("row_no") > 0), field_maps)
    z = F.arrays_zip(F.col("targets").alias("target_field"), F.col("types").alias("data_type"),
                     F.col("cells").alias("raw"), F.col("winners").alias("winner"))
    long = r.select("upload_id", "dataset_id", "row_no", F.posexplode(z).alias("pos", "c")).filter("c.winner")
    long = long.select("upload_id", "dataset_id", "row_no", (F.col("pos") + 1).cast("int").alias("col_no"),
                       "c.target_field", "c.data_type", "c.raw")
    vals = convert(F.col("raw"), F.col("data_type"))
    return long.select("upload_id", "dataset_id", "row_no", "col_no", "target_field", "data_type",
                       *[vals[c].alias(c) for c in ("text_value", "number_value", "currency_value", "date_value")],
                       "raw", vals["rejected"].alias("rejected"))


def dataset_fields(records: DataFrame, field_maps: DataFrame, dataset_id: str,
                   tables: tuple[dict, dict] | None = None) -> list[tuple[str, str]]:
    """``(target, type)`` of every column seen in the dataset's files.

    Mapped targets come first, then unmapped columns, each in order of first appearance. Only
    the distinct headers of the files (one small row each) reach the driver.
    """
    sources, types = tables if tables is not None else mapping_tables(field_maps)
    src, typ = sources.get(dataset_id, {}), types.get(dataset_id, {})
    heads = (records.filter((F.col("row_no") == 0) & (F.col("dataset_id") == dataset_id))
             .groupBy("header").agg(F.min(F.struct("uploaded_at", "upload_id")).alias("first")).collect())
    seen: dict[str, tuple] = {}
    for h in heads:
        for pos, name in enumerate(h["header"] or []):
            target = src.get(name, name)
            key = (name not in src, h["first"]["uploaded_at"], h["first"]["upload_id"], pos)
            dtype = typ.get(target, "text") if name in src else "text"
            if target not in seen or key < seen[target][0]:
                seen[target] = (key, dtype)
    return [(t, d) for t, (_, d) in sorted(seen.items(), key=lambda kv: kv[1][0])]


def dataset_schema(fields: Sequence[tuple[str, str]]) -> T.StructType:
    cols = [T.StructField(n, T._parse_datatype_string(SPARK_TYPES[t])) for n, t in fields]
    meta = [T.StructField("_period", T.StringType()), T.StructField("_imported_at", T.TimestampType()),
            T.StructField("_source_file", T.StringType()), T.StructField("_import_id", T.LongType()),
            T.StructField("_row_no", T.IntegerType()),
            T.StructField("_rejects", T.MapType(T.StringType(), T.StringType()))]
    return T.StructType(cols + meta)


def convert_one(raw: Column, data_type: str) -> tuple[Column, Column]:
    """``(value, rejected)`` of ``raw`` for one known data type (only that type's rules)."""
    if data_type == "number":
        return coerce.coerce_number(raw)
    if data_type == "currency":
        return coerce.coerce_currency(raw)
    if data_type == "date":
        return coerce.coerce_date(raw)
    return F.when(raw.isNotNull(), coerce.coerce_text(raw)), F.lit(False)


def typed_rows(records: DataFrame, field_maps: DataFrame, dataset_id: str,
               fields: Sequence[tuple[str, str]], date_field: str | None = None,
               tables: tuple[dict, dict] | None = None) -> DataFrame:
    """Wide typed rows of one dataset, with ``_period``, lineage columns and ``_rejects``.

    Also carries ``import_mode`` for the replay. Columns absent from a file are NULL. Each
    field's raw text is projected once, so the typing expressions stay small.
    """
    date_field = date_field or DATE_FIELDS.get(dataset_id)
    r = with_targets(records.filter((F.col("row_no") > 0) & (F.col("dataset_id") == dataset_id)), field_maps, tables)
    n = F.size("targets")
    raw_cols = []
    for i, (name, _) in enumerate(fields):
        from_end = F.array_position(F.reverse("targets"), F.lit(name))
        raw_cols.append(F.when(from_end > 0, F.try_element_at("cells", (n - from_end + 1).cast("int"))).alias(f"_raw{i}"))
    r = r.select("uploaded_at", "source_file", "upload_id", "row_no", "import_mode", *raw_cols)
    cols, rejects = [], []
    date_value = date_raw = None
    for i, (name, typ) in enumerate(fields):
        raw = F.col(f"_raw{i}")
        value, rejected = convert_one(raw, typ)
        cols.append(value.cast(SPARK_TYPES[typ]).alias(name))
        rejects.append(F.when(raw.isNotNull() & rejected, F.struct(F.lit(name).alias("k"), raw.alias("v"))))
        if name == date_field:
            date_value, date_raw = (value if typ == "date" else F.lit(None).cast("date")), raw
    period = coerce.period_of(date_value, date_raw) if date_raw is not None else F.lit(None).cast("string")
    rej = F.map_from_entries(F.filter(F.array(*rejects), lambda x: x.isNotNull())) if rejects else \
        F.create_map().cast("map<string,string>")
    return r.select(*cols, period.alias("_period"), F.col("uploaded_at").alias("_imported_at"),
                    F.col("source_file").alias("_source_file"), F.col("upload_id").alias("_import_id"),
                    F.col("row_no").alias("_row_no"), rej.alias("_rejects"), "import_mode")


def _key(ts: str, uid: str) -> Column:
    return F.struct(F.col(ts).alias("t"), F.col(uid).alias("u"))


def replay_imports(rows: DataFrame, files: DataFrame, all_update: bool = False) -> DataFrame:
    """Rows that survive replaying every upload in ``(uploaded_at, upload_id)`` order.

    ``files`` has one row per upload (``upload_id, uploaded_at, import_mode, has_records``).
    ``replace_all`` from a non-empty file drops every earlier row; ``update_current`` drops
    earlier rows of the periods it carries; ``append`` drops nothing. With ``all_update`` every
    upload acts as ``update_current``. Rows with a NULL period are never dropped by a period.
    """
    key = _key("_imported_at", "_import_id")
    keep = F.lit(True)
    if not all_update:
        last_replace = (files.filter((F.col("import_mode") == "replace_all") & F.col("has_records"))
                        .agg(F.max(_key("uploaded_at", "upload_id")))).scalar()
        keep = last_replace.isNull() | (key >= last_replace)
    updating = rows if all_update else rows.filter(F.col("import_mode") == "update_current")
    latest = (updating.filter(F.col("_period").isNotNull()).groupBy("_period")
              .agg(F.max(key).alias("_update_key")))
    # One row per period: bounded by the calendar, so it is broadcast.
    j = rows.join(F.broadcast(latest), "_period", "left")
    keep = keep & (F.col("_update_key").isNull() | (key >= F.col("_update_key")))
    return j.filter(keep).select(*[F.col(f"`{c}`") for c in rows.columns if c != "import_mode"])


def file_rows(records: DataFrame, dataset_id: str | None = None) -> DataFrame:
    f = records.filter(F.col("row_no") == 0)
    if dataset_id is not None:
        f = f.filter(F.col("dataset_id") == dataset_id)
    return f.select("upload_id", "dataset_id", "uploaded_at", "import_mode", "has_records", "header", "n_rows")


def merge_fields(declared: Sequence[tuple[str, str]], found: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """Declared fields first, in their order, then fields found in the files that are not declared."""
    names = {n for n, _ in declared}
    return list(declared) + [(n, t) for n, t in found if n not in names]


def build_dataset(records: DataFrame, field_maps: DataFrame, dataset_id: str, date_field: str | None = None,
                  all_update: bool = False, fields: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """The stored rows of a dataset after replaying all of its uploads.

    ``fields`` declares ``(name, type)`` columns the dataset always has; columns found in the
    files are added after them.
    """
    tables = mapping_tables(field_maps)
    fields = merge_fields(fields, dataset_fields(records, field_maps, dataset_id, tables))
    rows = typed_rows(records, field_maps, dataset_id, fields, date_field, tables)
    return replay_imports(rows, file_rows(records, dataset_id), all_update)


def import_report(records: DataFrame, field_maps: DataFrame, max_errors: int = 100) -> DataFrame:
    """Per upload: imported and total rows, rejected rows and cells, first errors, field list."""
    cells = map_fields(records, field_maps).filter("rejected")
    per_row = cells.groupBy("upload_id", "row_no").agg(F.count(F.lit(1)).alias("bad_cells"))
    counts = per_row.groupBy("upload_id").agg(F.count(F.lit(1)).alias("rejected_rows"),
                                               F.sum("bad_cells").alias("rejected_cells"))
    # A file is one upload cell, so ranking one file's errors stays within one file's size.
    first = Window.partitionBy("upload_id").orderBy("row_no", "col_no")
    errs = (cells.withColumn("k", F.row_number().over(first)).filter(F.col("k") <= max_errors)
            .groupBy("upload_id").agg(F.sort_array(F.collect_list(F.struct(
                "row_no", "col_no", F.format_string("row %d: %s: %s", "row_no", "target_field", "raw").alias("e"))))
                .alias("errs")))
    files = with_targets(file_rows(records).withColumn("row_no", F.lit(0)), field_maps)
    fields = F.transform(F.arrays_zip("header", "targets", "types"),
                         lambda c: F.format_string("%s -> %s (%s)", c["header"], c["targets"], c["types"]))
    out = files.join(counts, "upload_id", "left").join(errs, "upload_id", "left")
    no_rows = F.col("n_rows") == 0
    return out.select(
        "upload_id", "dataset_id", F.col("n_rows").cast("bigint").alias("imported_rows"),
        F.col("n_rows").cast("bigint").alias("total_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.coalesce("rejected_cells", F.lit(0)).cast("bigint").alias("rejected_cells"),
        F.coalesce(F.transform("errs", lambda e: e["e"]), F.array().cast("array<string>")).alias("errors"),
        F.when(no_rows, F.array().cast("array<string>")).otherwise(fields).alias("fields"))


def csv_preview(records: DataFrame, max_rows: int = 10) -> DataFrame:
    """First ``max_rows`` raw rows of each upload with its column names and data-row count."""
    r = records.filter(((F.col("row_no") > 0) & (F.col("row_no") <= max_rows))
                       | ((F.col("row_no") == 0) & (F.col("n_rows") == 0)))
    empty = F.col("row_no") == 0
    return r.select("upload_id", F.when(~empty, F.col("row_no")).alias("row_no"), F.col("header").alias("columns"),
                    F.when(~empty, F.col("cells")).alias("cells"), F.col("n_rows").cast("bigint").alias("total_rows"))


# ---------------------------------------------------------------- queries over a stored dataset

def _literal(df: DataFrame, field: str, value) -> Column:
    return F.lit(value).cast(df.schema[field].dataType)


def apply_filters(df: DataFrame, filters: Mapping[str, object] | Sequence[tuple[str, str, object]]) -> DataFrame:
    """AND of conditions ``field -> value`` (equality) or ``field -> {op, value}``.

    Operators: eq, neq (NULL rows kept), gt, gte, lt, lte (NULL fails), contains (literal,
    case-sensitive), in (a scalar acts as a one-item list). Values compare in the column's type.
    A list of ``(field, op, value)`` triples may be given instead. Unknown fields or operators
    raise ``ValueError``.
    """
    items = []
    if isinstance(filters, Mapping):
        for field, cond in filters.items():
            if isinstance(cond, Mapping):
                items.append((field, cond.get("op", "eq"), cond.get("value")))
            else:
                items.append((field, "eq", cond))
    else:
        items = list(filters)
    out = df
    for field, op, value in items:
        if field not in df.columns:
            raise ValueError(f"unknown field {field}")
        c = F.col(f"`{field}`")
        if op == "eq":
            cond = c == _literal(df, field, value)
        elif op == "neq":
            cond = ~c.eqNullSafe(_literal(df, field, value))
        elif op in ("gt", "gte", "lt", "lte"):
            money = isinstance(df.schema[field].dataType, T.DecimalType)  # a bound keeps its own decimals
            v = F.lit(Decimal(str(value))) if money and value is not None else _literal(df, field, value)
            cond = {"gt": c > v, "gte": c >= v, "lt": c < v, "lte": c <= v}[op]
        elif op == "contains":
            cond = c.contains(F.lit(str(value)))
        elif op == "in":
            values = list(value) if isinstance(value, (list, tuple, set)) else [value]
            cond = c.isin([_literal(df, field, v) for v in values]) if values else F.lit(False)
        else:
            raise ValueError(f"unknown operator {op}")
        out = out.filter(F.coalesce(cond, F.lit(False)))
    return out


def paginate(df: DataFrame, limit: int = 1000, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+limit``, newest import first, with ``position`` and ``total``."""
    order = [F.desc("_imported_at"), F.desc("_import_id"), F.asc("_row_no")]
    total = df.agg(F.count(F.lit(1))).scalar()
    page = df.orderBy(*order).offset(offset).limit(limit)
    # The page holds at most ``limit`` rows.
    pos = (F.row_number().over(Window.orderBy(*order)) + offset).cast("bigint")
    return page.select("*", pos.alias("position"), total.alias("total"))


def numeric_fields(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and not f.name.startswith("_")]


def group_sum(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Row count, sum of numeric fields and first value of other fields per group.

    "First" follows stored order. Fields starting with ``_`` are left out.
    """
    order = F.struct(*[F.col(c) for c in ORDER if c in df.columns])
    nums = [c for c in numeric_fields(df) if c not in group_by]
    others = [c for c in df.columns if c not in group_by and c not in nums and not c.startswith("_")]
    sums = []
    for c in nums:
        t = df.schema[c].dataType
        s = F.sum(F.col(f"`{c}`"))
        if isinstance(t, T.DecimalType):
            s = s.cast(f"decimal({min(t.precision + 10, 38)},{t.scale})")
        sums.append(s.alias(c))
    firsts = [F.min_by(F.col(f"`{c}`"), order).alias(c) for c in others]
    return df.groupBy(*[F.col(f"`{g}`") for g in group_by]).agg(F.count(F.lit(1)).alias("_count"), *sums, *firsts)


def calculated_columns(df: DataFrame, formulas: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``(name, formula)`` columns in order; later formulas see earlier ones.

    Aggregates inside formulas cover every row of ``df`` (and of the earlier columns).
    """
    out = df
    for name, text in formulas:
        col, _ = formula_column(text, out)
        out = out.withColumn(name, col)
    return out


def formula_aggregate_value(df: DataFrame, formula: str) -> Column:
    """The value of an aggregate formula over ``df`` as a scalar column.

    A formula whose fields all stand inside aggregates (``SUM(x) / COUNT()``) gives its value; one
    that also uses a row's own fields (``x / SUM(x)``) gives its first aggregate's. Invalid
    formulas give NULL.
    """
    parts = aggregate_parts(formula)
    if not parts:
        return F.lit(None).cast("double")
    try:
        col, _ = compile_formula(parts[0], df)
    except FormulaError:
        return F.lit(None).cast("double")
    return col.cast("double")


def dataset_query(df: DataFrame, period: str | None = None, filters=None,
                  formulas: Sequence[tuple[str, str]] = (), group_by: Sequence[str] | None = None,
                  limit: int = 1000, offset: int = 0) -> DataFrame:
    """Period, filters, calculated fields, grouping, paging, in that order, with ``total``.

    Filters cannot see calculated fields; aggregates in formulas cover the filtered rows only.
    Groups are ordered by their keys ascending (NULL first); ungrouped rows by stored order.
    """
    rows = df if period is None else df.filter(F.col("_period") == period)
    if filters:
        rows = apply_filters(rows, filters)
    rows = calculated_columns(rows, formulas)
    if group_by:
        g = group_sum(rows, group_by)
        total = g.agg(F.count(F.lit(1))).scalar()
        order = [F.asc_nulls_first(f"`{c}`") for c in group_by]
        page = g.orderBy(*order).offset(offset).limit(limit)
        return page.withColumn("total", total.cast("bigint"))
    return paginate(rows, limit, offset)
