"""The cached HR export: nested employee records stored as JSON Lines.

JSON Lines splits across tasks, unlike a single JSON array, so the cache reads in parallel at
any size. Reads use the declared nested schema, so nothing is inferred and empty strings,
NULLs and list order come back exactly as written. Each refresh is a new version folder; readers
take the newest committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkfin.sources.tables import STAFF_RECORDS
from sparkfin.sources.versions import commit, latest_version, new_version


def write_employee_export(staff: DataFrame, path: str) -> None:
    """Publish ``staff`` as the cached export at ``path`` (a new version replacing what readers see)."""
    version = new_version(path)
    (staff.select(*STAFF_RECORDS.fieldNames())
     .write.option("ignoreNullFields", "true").json(f"{version}/records"))
    commit(staff.sparkSession, version)


def read_employee_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STAFF_RECORDS).option("mode", "FAILFAST").json(f"{latest_version(spark, path)}/records")
