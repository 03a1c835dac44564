"""Benchmark passages in training documents, found with a positional inverted index.

The benchmark is cut into windows of consecutive words. A window occurs in a document where the
posting lists of all its words meet once each list is moved back by the word's offset in the window.
The two rarest words, counted over all documents, decide first: only their postings are stored, and
only where their moved lists meet are the window's remaining words compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkfin.llm.broadcasts import small_side
from sparkfin.llm.store import stored

#: Everything but digits, lower-case ASCII letters and characters beyond ASCII parts words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_list(text: str | Column) -> Column:
    """Words of a text with A-Z lowered; a null text has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.translate(F.coalesce(text.cast("string"), F.lit("")), _CAPITALS, _SMALL), SEPARATORS), "")


def windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Different windows of ``length`` words with the items they come from; a shorter item is one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), word_list("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    cut = items.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), F.lit(length)).alias("window"))
    return (cut.groupBy("window").agg(F.collect_set("item_id").alias("items"))
            .withColumn("window_id", F.xxhash64("window")))


def phrase_matches(documents: DataFrame, phrases: DataFrame, slack: int | None = None) -> DataFrame:
    """Where the phrases of ``phrases`` (window: array of words, window_id) occur in the documents.

    Returns doc_id, start (the first word's position, from 0) and window_id. With ``slack``, also
    returns ``proximity`` matches: places where the phrase's two rarest words stand at most ``slack``
    words further apart, or closer, than in the phrase; the column ``exact`` tells them apart.
    """
    exploded = phrases.select("window_id", "window", F.posexplode("window").alias("offset", "word"))
    terms = small_side(stored(exploded.select("word").distinct(), "terms"))
    listed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), word_list("text").alias("words"))
    counts = stored(listed.select(F.explode("words").alias("word")).join(terms, "word").groupBy("word").count(), "term-counts")
    rank = F.row_number().over(Window.partitionBy("window_id").orderBy("count", "word", "offset"))
    ranked = exploded.join(counts, "word", "left").withColumn("rank", rank)
    probe = lambda k, name: F.max(F.when(F.col("rank") == k, F.col(name)))
    wanted = stored(ranked.groupBy("window_id").agg(
        F.first("window").alias("window"), F.count("count").alias("present"), F.count("*").alias("n"),
        probe(1, "word").alias("word"), probe(1, "offset").alias("offset"),
        probe(2, "word").alias("word2"), probe(2, "offset").alias("offset2")).where("present = n").drop("present", "n"), "windows")
    probes = stored(wanted.select("word").union(wanted.select("word2")).where("word is not null").distinct(), "probe-terms")
    longest = wanted.agg(F.max(F.size("window"))).first()[0] or 1
    # A posting: the word's place in a document, with the words around it for the last comparison.
    around = F.slice("words", F.greatest(F.col("pos") - longest + 2, F.lit(1)), F.lit(2 * longest - 1))
    index = stored(listed.select("doc_id", "words", F.posexplode("words").alias("pos", "word")).join(small_side(probes), "word")
                   .select("word", "doc_id", "pos", around.alias("around"), F.greatest(F.col("pos") - longest + 1, F.lit(0)).alias("from")), "postings")
    heads = (index.join(small_side(wanted), "word").withColumn("start", F.col("pos") - F.col("offset")).where("start >= 0"))
    exact = F.slice("around", F.col("start") - F.col("from") + 1, F.size("window")) == F.col("window")
    second = index.select("doc_id", F.col("word").alias("word2"), F.col("pos").alias("pos2"))
    single = heads.where("word2 is null").where(exact).select("doc_id", "start", "window_id", F.lit(True).alias("exact"))
    if slack is None:
        pairs = heads.withColumn("pos2", F.col("start") + F.col("offset2")).join(second.distinct(), ["doc_id", "word2", "pos2"]).where(exact)
        return pairs.select("doc_id", "start", "window_id").union(single.drop("exact")).distinct()
    near = F.abs(F.col("pos2") - F.col("offset2") - F.col("start")) <= slack
    pairs = heads.join(second, ["doc_id", "word2"]).where(near).select("doc_id", "start", "window_id", exact.alias("exact"))
    return pairs.union(single).groupBy("doc_id", "start", "window_id").agg(F.max("exact").alias("exact"))


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Per document: how many of its words lie in benchmark windows, and of which items.

    Returns doc_id, n_words, n_hit, items (ids as sorted strings, each once). Null and empty texts
    have no words. A repeated doc_id gets the hits of all its rows; other columns are ignored.
    """
    phrases = stored(windows(benchmark, length), "benchmark-windows")
    found = stored(phrase_matches(documents, phrases).join(
        small_side(phrases.select("window_id", "items", F.size("window").alias("n"))), "window_id"), "occurrences")
    # Occurrences overlap: each adds the words after the furthest end so far.
    before = Window.partitionBy("doc_id").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    ends = found.select("doc_id", "start", "n").distinct().withColumn("reach", F.coalesce(F.max(F.col("start") + F.col("n")).over(before), F.lit(0)))
    hits = ends.groupBy("doc_id").agg(F.sum(F.greatest(F.col("start") + F.col("n") - F.greatest("start", "reach"), F.lit(0))).alias("n_hit"))
    items = (found.select("doc_id", F.explode("items").alias("item")).distinct()
             .groupBy("doc_id").agg(F.sort_array(F.collect_list("item")).alias("items")))
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.size(word_list("text")).cast("long").alias("n_words"))
            .join(hits.join(items, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
