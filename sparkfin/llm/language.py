"""Language identification by prediction with partial matching over bytes.

For each language, counts of every byte after every context of up to ``ORDER - 1`` bytes are kept
as they were after training. A byte costs minus the logarithm of its probability in the longest
context seen before it; where the byte is new in that context, the cost of an escape is added and
the next shorter context is asked. The language under which a text is cheapest wins.

Letters are lowered first, and everything that is not a letter counts as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkfin.llm import text as tx

#: Bytes in the longest context and the byte after it.
ORDER = 4
#: Entries of a task's table of known costs, over all languages.
COST_ENTRIES = 1 << 23

_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """At each byte, that byte and the ``ORDER - 1`` before it as one number; texts start after spaces."""
    folded = _FOLD[tx.lowered(data)]
    packed = np.zeros(len(data), np.uint64)
    into = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(ORDER):
        shifted = np.full(len(data), 32, np.uint64)
        shifted[back:] = folded[:len(data) - back]
        if back:
            shifted[into < back] = 32
        packed |= shifted << np.uint64(8 * back)
    return packed


@dataclass
class ContextTree:
    """Frozen counts of one language: per length, the known byte strings and what followed contexts."""

    strings: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    totals: list[np.ndarray]
    kinds: list[np.ndarray]

    @classmethod
    def grown(cls, packed: np.ndarray, count: np.ndarray) -> ContextTree:
        """From the counts of the longest strings; those of shorter ones are sums over them."""
        tree = cls([], [], [], [], [])
        for length in range(1, ORDER + 1):
            strings, at = np.unique(packed & np.uint64((1 << 8 * length) - 1), return_inverse=True)
            counts = np.bincount(at, count)
            contexts, at = np.unique(strings >> np.uint64(8), return_inverse=True)
            for own, value in ((tree.strings, strings), (tree.counts, counts), (tree.contexts, contexts),
                               (tree.totals, np.bincount(at, counts)), (tree.kinds, np.bincount(at))):
                own.append(value)
        return tree

    def bits(self, packed: np.ndarray) -> np.ndarray:
        """Code length in bits of the last byte of each string after the bytes before it."""
        cost, open_ = np.zeros(len(packed)), np.ones(len(packed), bool)
        for k in range(ORDER - 1, -1, -1):
            string = packed & np.uint64((1 << 8 * (k + 1)) - 1)
            context = string >> np.uint64(8)
            at = np.minimum(np.searchsorted(self.contexts[k], context), len(self.contexts[k]) - 1)
            known = open_ & (self.contexts[k][at] == context)
            mass = self.totals[k][at] + self.kinds[k][at]
            there = np.minimum(np.searchsorted(self.strings[k], string), len(self.strings[k]) - 1)
            found = known & (self.strings[k][there] == string)
            cost[found] -= np.log2(self.counts[k][there[found]] / mass[found])
            escape = known & ~found
            cost[escape] -= np.log2(self.kinds[k][at[escape]] / mass[escape])
            open_ &= ~found
        return cost + 8 * open_


class Costs:
    """Code lengths of byte strings under all languages, computed once per string and then looked up."""

    def __init__(self, trees: list[ContextTree], entries: int = COST_ENTRIES):
        self.trees = trees
        self.shift = np.uint64(64 - int(np.log2(max(entries // max(len(trees), 1), 2))))
        size = 1 << (64 - int(self.shift))
        self.known = np.full(size, np.iinfo(np.uint64).max, np.uint64)
        self.bits = np.zeros((size, len(trees)), np.float32)

    def slots(self, packed: np.ndarray) -> np.ndarray:
        return (packed * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def of(self, packed: np.ndarray) -> np.ndarray:
        slot = self.slots(packed)
        out, missing = self.bits[slot], np.flatnonzero(self.known[slot] != packed)
        if len(missing):
            new, at = np.unique(packed[missing], return_inverse=True)
            bits = np.column_stack([tree.bits(new) for tree in self.trees]).astype(np.float32)
            out[missing] = bits[at]
            place, first = np.unique(self.slots(new), return_index=True)  # one string a slot; it may push out another
            self.known[place], self.bits[place] = new[first], bits[first]
        return out


def fit_languages(documents: DataFrame, max_documents: int = 1000) -> dict[str, ContextTree]:
    """Learn every language from at most ``max_documents`` of its documents, taken in hash order of
    their ids. ``documents`` needs doc_id, text and lang; rows without text or lang are left out."""
    known = documents.where("lang is not null and text is not null")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= max_documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in tx.pieces(batches):
            packed, langs = grams(data, offsets), batch.column("lang").dictionary_encode()
            of = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                strings, counts = np.unique(packed[of == k], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(strings), pa.string()),
                                                  "string": pa.array(strings.astype(np.int64)), "n": pa.array(counts)})

    rows = (known.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "lang")), "doc_id").select("text", "lang")
            .mapInArrow(count, "lang string, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n")).toPandas())
    return {lang: ContextTree.grown(part["string"].to_numpy().astype(np.uint64), part["n"].to_numpy())
            for lang, part in rows.groupby("lang")}


def identify_language(documents: DataFrame, trees: dict[str, ContextTree]) -> DataFrame:
    """Per document: doc_id, lang_pred and score, the winner's share of probability among the languages.

    A text that is null or has no letter, or a model without languages, gives ``und`` with score 0.
    """
    names = sorted(trees)
    shared = documents.sparkSession.sparkContext.broadcast([trees[x] for x in names])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = Costs(shared.value)
        for batch, data, offsets in tx.pieces(batches):
            bits = np.zeros((batch.num_rows, len(names)))
            full = np.flatnonzero(np.diff(offsets))
            if len(full) and names:
                bits[full] = np.add.reduceat(costs.of(grams(data, offsets)), offsets[full], axis=0, dtype=np.float64)
            judged = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & bool(names)
            best = bits.argmin(1) if names else np.zeros(batch.num_rows, int)
            share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1) if names else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array([names[b] if ok else "und" for b, ok in zip(best, judged)], pa.string()),
                "score": pa.array(np.where(judged, share, 0.0))})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), has_letter.alias("has_letter")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double")
