"""Monthly revenue kept up to date from the account revenue feed read as a stream.

Each micro-batch is reduced to partial aggregates per (month, account) and committed once. The
checkpoint records which batches are done, so a restart neither loses nor double-counts rows. The
report re-aggregates the partials: late rows simply land in their own month's partial and update
it, and nothing is dropped for lateness.

Partials of many batches are merged as the stream goes on, which adds up rows of the same month and
account. State grows with distinct account-months, not with batches or raw rows, and a report reads a
few folders however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfin.operators.revenue import revenue_rows
from sparkfin.sources import batches
from sparkfin.sources.tables import ACCOUNT_REVENUE

PARTIAL_SCHEMA = T.StructType([T.StructField("month", T.DateType()), T.StructField("user_id", T.LongType()),
                               T.StructField("revenue", T.DecimalType(28, 2))])


def _added_up(partials: DataFrame) -> DataFrame:
    return partials.groupBy("month", "user_id").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def _partials(batch: DataFrame) -> DataFrame:
    return _added_up(revenue_rows(batch).select(F.col("rev_month").alias("month"), "user_id", F.col("month_revenue").alias("revenue")))


def run_revenue_stream(spark: SparkSession, source: str, state_dir: str, base_path: str | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Consume every new file of the revenue feed at ``source`` (a folder or glob) once."""
    reader = spark.readStream.schema(ACCOUNT_REVENUE)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, batch_id, state_dir)

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def add_batch(batch: DataFrame, batch_id: int, state_dir: str, merge: int = batches.MERGE) -> None:
    """Add one micro-batch of revenue rows to the state, and merge earlier ones when due."""
    batches.write_batches(_partials(batch), f"{state_dir}/partials", batch_id, batch_id)
    batches.merge_due(batch.sparkSession, f"{state_dir}/partials", batch_id, PARTIAL_SCHEMA, _added_up, merge)


def monthly_revenue_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Revenue and distinct accounts per month over every row the stream has received."""
    partials = batches.read_batches(spark, f"{state_dir}/partials", PARTIAL_SCHEMA)
    return partials.groupBy("month").agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
                                         F.count_distinct("user_id").alias("customers"))
