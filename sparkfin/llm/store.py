"""Intermediate results written to the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkfin.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the cluster's shared folder and read it back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
