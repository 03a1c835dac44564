"""From raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet in between, so a lost executor costs
at most the stage at hand. The first four return the columns of ``documents``; the last returns the
token pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfin.llm import queries
from sparkfin.llm.broadcasts import small_side
from sparkfin.llm.decontamination import contamination
from sparkfin.llm.near_duplicates import near_duplicate_groups
from sparkfin.llm.repeated_lines import repeated_lines, without_repeated_lines
from sparkfin.llm.store import stored
from sparkfin.llm.toxicity import fit_tagger, tag_toxicity


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not in ``rejected``."""
    ids = stored(rejected.select(F.col("doc_id").alias("_rejected")).distinct(), "rejected")
    return documents.join(small_side(ids), F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    labels = queries.table(spark, data_dir, "labels").where(queries.fold(5) != 0)
    return _without(documents, tag_toxicity(documents, fit_tagger(documents, labels)).where("score >= 0.5"))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line already has."""
    return without_repeated_lines(documents, repeated_lines(documents))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return _without(documents, near_duplicate_groups(documents).where("doc_id <> group_id"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return _without(documents, contamination(documents, queries.table(spark, data_dir, "benchmark")).where("n_hit > 0"))


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences."""
    return queries.packed(documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents of ``data_dir``."""
    documents = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        documents = stored(stage(spark, documents, data_dir), name)
    return STAGES[-1][1](spark, documents, data_dir)
