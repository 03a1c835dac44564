"""Monthly account balances kept up to date from the journal feed read as a stream.

A journal line can arrive again in any later batch, so the state holds every distinct line once, with
no more columns than the balances need. The checkpoint records which files are done; a restart neither
loses nor repeats any. Late lines belong to their own month, and every later closing follows from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfin.sources import batches
from sparkfin.sources.tables import GL_LINES

LINE = ["entry_id", "line_no"]
LINE_SCHEMA = T.StructType([GL_LINES[c] for c in (*LINE, "account", "section", "posted", "amount")])


def _distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.select(*LINE_SCHEMA.fieldNames()).dropDuplicates(LINE)


def run_balances_stream(spark: SparkSession, source: str, state_dir: str, base_path: str | None = None,
                        max_files_per_trigger: int | None = None) -> None:
    """Consume every new file of the journal feed at ``source`` (a folder or glob) once."""
    options = {"basePath": base_path, "maxFilesPerTrigger": max_files_per_trigger}
    reader = spark.readStream.schema(GL_LINES).options(**{k: v for k, v in options.items() if v})

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batches.write_batches(_distinct_lines(batch), f"{state_dir}/lines", batch_id, batch_id)
        batches.merge_due(batch.sparkSession, f"{state_dir}/lines", batch_id, LINE_SCHEMA, _distinct_lines)

    (reader.parquet(source).writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{state_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def monthly_balances(lines: DataFrame) -> DataFrame:
    """Lines, movement and closing balance per account, section and month with a line; amounts are debit positive."""
    months = _distinct_lines(lines).groupBy("account", "section", F.trunc("posted", "month").alias("month")).agg(
        F.count("*").alias("line_count"), F.sum("amount").cast("decimal(28,2)").alias("movement"))
    so_far = Window.partitionBy("account", "section").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("closing", F.sum("movement").over(so_far).cast("decimal(28,2)"))


def balances_from_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """Monthly balances over every line the stream has received."""
    return monthly_balances(batches.read_batches(spark, f"{state_dir}/lines", LINE_SCHEMA))
