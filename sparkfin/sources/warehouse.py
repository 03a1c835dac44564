"""Warehouse tables read over JDBC with a statement timeout and parallel range partitions.

The caller supplies the connection URL and credentials (never stored here). With a numeric or
date ``partition_column`` and its bounds, Spark opens ``num_partitions`` connections, each
reading one slice of the range, so large tables are not pulled through a single connection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def reader_options(url: str, table: str, query_timeout_sec: int = 300, fetch_size: int = 10_000,
                   partition_column: str | None = None, lower_bound=None, upper_bound=None,
                   num_partitions: int | None = None, properties: Mapping[str, str] | None = None) -> dict[str, str]:
    """JDBC reader options; a partitioned read needs the column, both bounds and a partition count."""
    opts = {"url": url, "dbtable": table, "queryTimeout": str(int(query_timeout_sec)),
            "fetchsize": str(int(fetch_size))}
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(int(num_partitions))})
    for k, v in (properties or {}).items():
        opts[k] = str(v)
    return opts


def read_warehouse_table(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """Read ``table`` (or a ``(SELECT ...) t`` subquery) over JDBC; see ``reader_options``."""
    return spark.read.format("jdbc").options(**reader_options(url, table, **kwargs)).load()
