"""Declared schemas of the planning tables and a reader for a folder of Parquet tables.

Each table lives in ``{data_dir}/{name}.parquet``. Reads go through Parquet so that column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ACCOUNT_REVENUE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("month", T.DateType()),
    T.StructField("month_revenue", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])

ACCOUNT_TYPES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("rev_type", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

PRODUCT_LEDGER = T.StructType([
    T.StructField("month_year", T.DateType()),
    T.StructField("metric_type", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("value", MONEY),
])

WORK_LOCATION = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
])

CUSTOM_FIELD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

STAFF_RECORDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("roleState", T.StringType()),
    T.StructField("isRemote", T.BooleanType()),
    T.StructField("department", T.StringType()),
    T.StructField("employmentType", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("workLocation", WORK_LOCATION),
    T.StructField("customFields", T.ArrayType(CUSTOM_FIELD)),
    T.StructField("startDate", T.StringType()),
    T.StructField("w2StartDate", T.StringType()),
    T.StructField("endDate", T.StringType()),
])

DEPT_NODES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

DEPT_RULES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("department_id", T.StringType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("field_value", T.StringType()),
])

HUB_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("import_mode", T.StringType()),
    T.StructField("has_header", T.BooleanType()),
    T.StructField("content", T.StringType()),
])

HUB_FIELD_MAPS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("source_field", T.StringType()),
    T.StructField("target_field", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

HUB_FORMULAS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("dataset_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("formula", T.StringType()),
    T.StructField("formula_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

CHAT_QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("asked_by", T.StringType()),
    T.StructField("question", T.StringType()),
])

GL_LINES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("posted", T.DateType()),
    T.StructField("account", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("party_id", T.LongType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])

SCHEDULE_ITEMS = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("start_month", T.DateType()),
    T.StructField("end_month", T.DateType()),
    T.StructField("periods", T.IntegerType()),
    T.StructField("periods_per_year", T.IntegerType()),
    T.StructField("amount", MONEY),
    T.StructField("annual_rate", T.DecimalType(9, 6)),
])

SCHEMAS = {
    "account_revenue": ACCOUNT_REVENUE,
    "account_types": ACCOUNT_TYPES,
    "product_ledger": PRODUCT_LEDGER,
    "staff_records": STAFF_RECORDS,
    "dept_nodes": DEPT_NODES,
    "dept_rules": DEPT_RULES,
    "hub_uploads": HUB_UPLOADS,
    "hub_field_maps": HUB_FIELD_MAPS,
    "hub_formulas": HUB_FORMULAS,
    "chat_questions": CHAT_QUESTIONS,
    "gl_lines": GL_LINES,
    "schedule_items": SCHEDULE_ITEMS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A glob naming exactly the table's file or folder, as file streams need a glob or folder.

    Use it with the ``basePath`` option set to ``data_dir``.
    """
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir``; known tables are read with their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
