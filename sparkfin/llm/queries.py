"""Jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfin.llm import decontamination, language, packing, quality, toxicity, url_filter, vector_search
from sparkfin.llm import repeated_lines as line_repeats
from sparkfin.llm.byte_tokens import read_definition
from sparkfin.llm.near_duplicates import near_duplicate_groups
from sparkfin.llm.online_packing import byte_pieces, pack_online
from sparkfin.llm.repeated_passages import repeated_spans, without_spans
from sparkfin.llm.shipping import ship_package
from sparkfin.llm.store import stored
from sparkfin.llm.token_alignment import align_tokens
from sparkfin.llm.vector_codes import compress_vectors


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder; the session's tasks can use this package from then on."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id, as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 is held out of training."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    tagger = toxicity.fit_tagger(documents, labels.where(fold(5) != 0))
    return (toxicity.tag_toxicity(documents, tagger)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is held out of training."""
    measured = stored(quality.measured(table(spark, data_dir, "documents")), "text-measures")
    model = quality.fit_quality(measured, table(spark, data_dir, "labels").where(fold(5) != 0))
    return (quality.score_quality(measured, model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; fold 2 of 4 is held out of training."""
    documents = table(spark, data_dir, "documents")
    trees = language.fit_languages(documents.where(fold(4) != 2))
    return (language.identify_language(documents, trees)
            .select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def packed(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as token pieces packed into sequences of 2048 tokens.

    ``tokenizer_dir`` holds word_bpe_49k.json; by default it is the environment's TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    return packing.pack_pieces(packing.token_pieces(documents, definition))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return packed(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark windows of ten words in every document."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its lines and those that repeat an earlier line of the corpus."""
    documents = table(spark, data_dir, "documents")
    removed = line_repeats.repeated_lines(documents)
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    return (documents.select("doc_id", lines.cast("long").alias("n_lines")).join(removed, "doc_id", "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines")))


#: Verdict, host and start of the path; the longest fitting rule decides.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]
#: A host with one of these words between its dots and hyphens is blocked unless a rule says otherwise.
BLOCKED_WORDS = ("ads", "adult", "bet", "casino", "poker", "porn", "track", "xxx")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = table(spark, data_dir, "pages").select("page_id", url_filter.host_of("url").alias("host"), url_filter.path_of("url").alias("path"))
    judged = url_filter.is_listed(pages, "host", url_filter.hosts_with_words(pages, BLOCKED_WORDS), "listed")
    rule, verdict = url_filter.matching_rule(F.col("host"), F.col("path"), URL_RULES)
    return judged.select("page_id", "host", "path", rule.alias("rule"),
                         F.coalesce(verdict, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 bytes and more that an earlier document has."""
    documents = table(spark, data_dir, "documents")
    return (without_spans(documents, repeated_spans(documents))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as eight codes, with its error and that of all vectors of its label."""
    codes, books = compress_vectors(table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.listed())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def online_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as byte-level tokens, packed as they arrive into sequences of 2048 tokens."""
    return pack_online(byte_pieces(table(spark, data_dir, "documents"), read_definition("byte_bpe_50k.json", tokenizer_dir)))


def token_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level tokens of every document align with its pieces, by corpus-wide counts of linked ids."""
    return align_tokens(table(spark, data_dir, "documents"), read_definition("byte_bpe_50k.json", tokenizer_dir),
                        read_definition("piece_bpe_32k.model", tokenizer_dir))[0]
