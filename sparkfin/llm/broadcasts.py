"""Broadcast hints that are given only after the side's size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small_side(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows; else Spark shuffles the join.

    Counting runs a job: pass a stored table with short rows.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
