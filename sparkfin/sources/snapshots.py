"""Saved report snapshots: a JSON envelope with a few header fields and an array of records.

A snapshot holds an aggregate (months x types, or one row per product), so its record array is
bounded by the calendar and the product list, not by the fact data. Each refresh writes a new
version folder and readers take the newest committed one, so a refresh replaces the snapshot as
a whole without deleting anything; reads use a declared schema so a missing or malformed file
fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfin.sources.versions import commit, latest_version, new_version

REVENUE_RECORD = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("revenue_type", T.StringType()),
    T.StructField("revenue", T.DecimalType(28, 2)),
    T.StructField("account_count", T.LongType()),
])

REVENUE_ENVELOPE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("generated_at", T.DateType()),
    T.StructField("monthly_revenue", T.ArrayType(REVENUE_RECORD)),
])

DRIVER_RECORD = T.StructType([
    T.StructField("product_category", T.StringType()),
    T.StructField("last_year_actual", T.DecimalType(28, 2)),
    T.StructField("ytd_actual", T.DecimalType(28, 2)),
    T.StructField("latest_month_actual", T.DecimalType(28, 2)),
    T.StructField("yoy_growth", T.DoubleType()),
    T.StructField("latest_month", T.DateType()),
])

DRIVERS_ENVELOPE = T.StructType([
    T.StructField("lastYear", T.IntegerType()),
    T.StructField("currentYear", T.IntegerType()),
    T.StructField("generated_at", T.DateType()),
    T.StructField("drivers", T.ArrayType(DRIVER_RECORD)),
])


def write_envelope(records: DataFrame, path: str, header: dict, array_field: str,
                   record_schema: T.StructType) -> None:
    """Write ``records`` as one JSON envelope ``{header..., array_field: [records]}``.

    The envelope goes to a new version folder below ``path``. The array is sorted so rewriting
    the same input gives the same file.
    """
    fields = [F.col(f.name) for f in record_schema.fields]
    arr = F.array_sort(F.collect_list(F.struct(*fields)))
    head = [F.lit(v).alias(k) for k, v in header.items()]
    envelope = records.agg(arr.alias(array_field)).select(*head, array_field)
    version = new_version(path)
    envelope.coalesce(1).write.json(f"{version}/envelope")
    commit(records.sparkSession, version)


def read_envelope(spark: SparkSession, path: str, schema: T.StructType, array_field: str) -> DataFrame:
    """Read the newest envelope with a declared schema and return one row per array element."""
    env = spark.read.schema(schema).option("mode", "FAILFAST").json(f"{latest_version(spark, path)}/envelope")
    header = [c for c in schema.fieldNames() if c != array_field]
    return env.select(*header, F.inline(F.col(array_field)))


def write_revenue_snapshot(by_type: DataFrame, path: str, generated_at, source: str = "warehouse",
                           table: str = "account_revenue + account_types") -> None:
    header = {"source": source, "table": table,
              "generated_at": generated_at}
    write_envelope(by_type, path, header, "monthly_revenue", REVENUE_RECORD)


def read_revenue_snapshot(spark: SparkSession, path: str) -> DataFrame:
    rows = read_envelope(spark, path, REVENUE_ENVELOPE, "monthly_revenue")
    return rows.withColumnRenamed("table", "table_name")


def write_drivers_snapshot(drivers: DataFrame, path: str, last_year: int, current_year: int,
                           generated_at) -> None:
    header = {"lastYear": last_year, "currentYear": current_year, "generated_at": generated_at}
    write_envelope(drivers, path, header, "drivers", DRIVER_RECORD)


def read_drivers_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_envelope(spark, path, DRIVERS_ENVELOPE, "drivers")
